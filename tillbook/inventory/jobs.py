"""Inventory jobs that read their inputs from a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.calendar import TRADING_YEAR, Calendar
from tillbook.inventory import balancing, movements, replenishment, valuation
from tillbook.inventory.replenishment import ReplenishmentPolicy
from tillbook.plans.silver import load_unit_costs, reportable_totals
from tillbook.sources.folder import DataFolder


def _load_movements(data: DataFolder) -> DataFrame:
    return movements.build_movements(data.purchases, data.sales)


def stock_rollforward(
    spark: SparkSession, data_dir: str, calendar: Calendar = TRADING_YEAR
) -> DataFrame:
    """Roll each item's opening stock forward and compare it with the closing count to measure shrinkage."""
    data = DataFolder(spark, data_dir)
    return movements.roll_forward_stock(
        data.opening_stock, _load_movements(data), data.closing_stock, calendar
    )


def stockout_spells(
    spark: SparkSession, data_dir: str, calendar: Calendar = TRADING_YEAR
) -> DataFrame:
    """Find the periods when an item's book stock was zero or negative."""
    data = DataFolder(spark, data_dir)
    return movements.find_stockout_periods(
        data.opening_stock, _load_movements(data), calendar
    )


def stockout_lost_profit(
    spark: SparkSession, data_dir: str, calendar: Calendar = TRADING_YEAR
) -> DataFrame:
    """Estimate the profit each item lost to stockouts."""
    data = DataFolder(spark, data_dir)
    sales_totals = reportable_totals(
        data.sales, load_unit_costs(data), ["store"], calendar=calendar
    )
    return movements.lost_profit(
        movements.compute_stock_levels(
            data.opening_stock, _load_movements(data), calendar
        ),
        sales_totals,
    )


def dead_stock(
    spark: SparkSession, data_dir: str, calendar: Calendar = TRADING_YEAR
) -> DataFrame:
    """Find stock on hand at year end that has not sold for 90 days."""
    data = DataFolder(spark, data_dir)
    return movements.find_dead_stock(data.closing_stock, data.sales, calendar)


def inventory_turnover(
    spark: SparkSession, data_dir: str, calendar: Calendar = TRADING_YEAR
) -> DataFrame:
    """Compute each store's opening and closing stock at cost and its annual inventory turnover."""
    data = DataFolder(spark, data_dir)
    return valuation.compute_turnover(
        data.opening_stock,
        data.closing_stock,
        data.sales,
        load_unit_costs(data),
        calendar,
    )


def cost_as_of_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cost of sales using only purchases received by the sale date."""
    data = DataFolder(spark, data_dir)
    return valuation.compute_cost_as_of_sale(data.sales, data.purchases, data.catalog)


def fifo_cost_of_sales(
    spark: SparkSession, data_dir: str, calendar: Calendar = TRADING_YEAR
) -> DataFrame:
    """Compute monthly cost of goods sold per item using FIFO costing."""
    data = DataFolder(spark, data_dir)
    return valuation.compute_fifo_cost_of_sales(
        data.opening_stock, _load_movements(data), data.catalog, calendar
    )


def moving_average_cost(
    spark: SparkSession, data_dir: str, calendar: Calendar = TRADING_YEAR
) -> DataFrame:
    """Compute each item's moving average cost, reweighted by the stock on hand at each delivery."""
    data = DataFolder(spark, data_dir)
    return valuation.compute_moving_average_cost(
        data.opening_stock, _load_movements(data), data.catalog, calendar
    )


def reorder_points(
    spark: SparkSession, data_dir: str, calendar: Calendar = TRADING_YEAR
) -> DataFrame:
    """Compute each item's reorder point from its demand and lead time."""
    data = DataFolder(spark, data_dir)
    return balancing.compute_reorder_points(data.sales, data.purchases, calendar)


def stock_transfers(
    spark: SparkSession, data_dir: str, calendar: Calendar = TRADING_YEAR
) -> DataFrame:
    """Plan transfers of surplus year-end stock to stores that are short of the same product."""
    data = DataFolder(spark, data_dir)
    return balancing.plan_stock_transfers(data.closing_stock, data.sales, calendar)


def replenishment_plan(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = TRADING_YEAR,
    policy: ReplenishmentPolicy = ReplenishmentPolicy(),
) -> DataFrame:
    """Plan eight weeks of orders per vendor, store and product, balancing stockout, freight and holding costs."""
    data = DataFolder(spark, data_dir)
    return replenishment.plan_replenishment(
        data.sales,
        data.purchases,
        data.catalog,
        data.closing_stock,
        data.invoices,
        calendar,
        policy,
    )
