"""Inventory balancing: reorder points and transfers of surplus stock between stores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, expr, last, lead

from tillbook.functions.calendar import TRADING_YEAR, Calendar
from tillbook.functions.measures import lead_days, all_not_null, sum_columns
from tillbook.inventory.movements import ITEM_KEY, select_stock_units
from tillbook.operators.joins import lookup_join, union_by_name
from tillbook.operators.ordering import with_window_columns

# Safety stock in standard deviations of demand, for a cycle service level of about 95%.
SAFETY_FACTOR = 1.65

# Transfers are matched in buckets of this many units, which also limits the number of stores one task sorts.
_STRETCH_UNITS = 2**16


def filter_sales_in_period(sales: DataFrame, period: Calendar) -> DataFrame:
    """Keep sales in ``period`` with a non-null item key and positive quantity. Returns do not count as demand."""
    return sales.filter(
        period.covers("sales_date")
        & all_not_null(*ITEM_KEY)
        & (col("sales_quantity") > 0)
    )


def compute_daily_demand(sales: DataFrame, period: Calendar) -> DataFrame:
    """Compute ``mean_daily`` and ``sd_daily`` units per item over ``period``, counting days without sales as 0.

    The pooled variance formula accounts for those days without generating rows for them.
    """
    daily_sales = (
        filter_sales_in_period(sales, period)
        .groupBy(*ITEM_KEY, "sales_date")
        .agg(F.sum("sales_quantity").alias("units"))
    )
    active_ratio = f"(count(*) / {period.n_days})"
    return daily_sales.groupBy(*ITEM_KEY).agg(
        expr(f"sum(units) / {period.n_days} AS mean_daily"),
        expr(
            f"sqrt({active_ratio} * (var_pop(units) + (1 - {active_ratio}) * pow(avg(units), 2))) AS sd_daily"
        ),
    )


def compute_reorder_points(
    sales: DataFrame,
    purchases: DataFrame,
    calendar: Calendar = TRADING_YEAR,
    safety_factor: float = SAFETY_FACTOR,
) -> DataFrame:
    """Compute each item's reorder point as lead time demand plus safety stock.

    Items with no deliveries fall back to the product's mean lead time in the other stores.
    """
    deliveries = purchases.filter(all_not_null(*ITEM_KEY)).select(
        *ITEM_KEY, lead_days().alias("days")
    )
    item_lead_times = deliveries.groupBy(*ITEM_KEY).agg(avg("days").alias("item_days"))
    product_lead_times = deliveries.groupBy("brand").agg(
        avg("days").alias("product_days")
    )
    items = compute_daily_demand(sales, calendar).join(
        item_lead_times, ITEM_KEY, "left"
    )
    return (
        lookup_join(items, product_lead_times, "brand", keys_from=sales)
        .selectExpr(
            *ITEM_KEY,
            "mean_daily",
            "sd_daily",
            "coalesce(item_days, product_days) AS lead_days",
        )
        .selectExpr(
            "*",
            f"mean_daily * lead_days + {safety_factor} * sd_daily * sqrt(lead_days) AS reorder_point",
        )
    )


def plan_stock_transfers(
    closing: DataFrame, sales: DataFrame, calendar: Calendar = TRADING_YEAR
) -> DataFrame:
    """Plan transfers of surplus closing stock to stores holding less of a product than they sold in the last month.

    For each product, store surpluses and shortages are each sorted largest first, and the k-th surplus unit
    is allocated to the k-th shortage unit. The two sides are merged on their running totals, which takes
    one row per store and avoids a cross join of stores.
    """
    last_month = Calendar(calendar.last_day.replace(day=1), calendar.last_day)
    balances = (
        union_by_name(
            select_stock_units(closing, "on_hand"),
            filter_sales_in_period(sales, last_month).select(
                *ITEM_KEY, "sales_quantity"
            ),
        )
        .groupBy(*ITEM_KEY)
        .agg(F.sum("on_hand").alias("stock"), F.sum("sales_quantity").alias("target"))
        .filter(all_not_null("stock"))
        .selectExpr(*ITEM_KEY, "greatest(stock, 0) - coalesce(target, 0) AS balance")
        .filter("balance != 0")
    )
    imbalances = balances.select(
        *ITEM_KEY,
        (col("balance") > 0).alias("is_spare"),
        F.abs("balance").alias("units"),
    )
    running_totals = with_window_columns(
        imbalances,
        ["brand", "is_spare"],
        [desc("units"), "store"],
        running={"end": col("units")},
    )
    return (
        _match_surplus_to_shortages(running_totals)
        .groupBy("brand", "from_store", "to_store")
        .agg(*sum_columns("units"))
    )


def _match_surplus_to_shortages(running_totals: DataFrame) -> DataFrame:
    """Match surplus and shortage ranges per product and bucket, where ``end`` is the running total of ``units``."""
    buckets_sql = f"explode(sequence((end - units) DIV {_STRETCH_UNITS}, (end - 1) DIV {_STRETCH_UNITS})) AS stretch"
    boundaries = (
        running_totals.selectExpr("*", buckets_sql)
        .withColumn(
            "end", expr(f"least(end - stretch * {_STRETCH_UNITS}, {_STRETCH_UNITS})")
        )
        .groupBy("brand", "stretch", "end")
        .agg(
            expr("max(IF(is_spare, store, NULL)) AS giver"),
            expr("max(IF(is_spare, NULL, store)) AS taker"),
        )
    )
    # Backfill stores: on each side, the units before a boundary belong to the store whose range ends next.
    backfill_window = Window.partitionBy("brand", "stretch").orderBy(desc("end"))
    transfers = boundaries.select(
        "brand",
        last("giver", ignorenulls=True).over(backfill_window).alias("from_store"),
        last("taker", ignorenulls=True).over(backfill_window).alias("to_store"),
        (col("end") - lead("end", default=0).over(backfill_window)).alias("units"),
    )
    return transfers.filter(all_not_null("from_store", "to_store"))
