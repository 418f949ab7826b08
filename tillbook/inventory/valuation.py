"""Inventory valuation and cost of sales, including time-based alternatives to the warehouse's single average cost."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    lag,
    last,
    lit,
    month,
    struct,
    when,
)

from tillbook.functions.calendar import TRADING_YEAR, Calendar, month_start
from tillbook.functions.measures import (
    HALF_CENT,
    all_not_null,
    sum_columns,
    sum_or_zero,
)
from tillbook.inventory.movements import ITEM_KEY, select_stock_units
from tillbook.operators.joins import LookupTable, union_by_name
from tillbook.plans.costing import (
    UnitCosts,
    product_costs,
    receipt_aggregates,
    filter_receipts,
    with_catalog_cost,
)


def compute_turnover(
    opening: DataFrame,
    closing: DataFrame,
    sales: DataFrame,
    costs: UnitCosts,
    calendar: Calendar = TRADING_YEAR,
) -> DataFrame:
    """Compute each store's opening and closing stock at cost, cost of sales and inventory turnover."""
    group_keys = ("store", "inventory_id", "brand")
    value_columns = {
        "opening": "opening_value",
        "closing": "closing_value",
        "sold": "cost_of_sales",
    }
    quantities = union_by_name(
        opening.selectExpr(*group_keys, "on_hand AS opening"),
        closing.selectExpr(*group_keys, "on_hand AS closing"),
        sales.filter(calendar.covers("sales_date")).selectExpr(
            *group_keys, "sales_quantity AS sold"
        ),
    ).filter(all_not_null("store"))
    mean_value = (col("opening_value") + col("closing_value")) / 2
    return (
        costs.attach(
            quantities.groupBy(*group_keys).agg(*sum_columns(*value_columns)),
            summed=True,
        )
        .groupBy("store")
        .agg(
            *(
                sum_or_zero(col(units) * col("cost_unit")).alias(value)
                for units, value in value_columns.items()
            )
        )
        .withColumn(
            "turns", when(mean_value >= HALF_CENT, col("cost_of_sales") / mean_value)
        )
    )


def compute_cost_as_of_sale(
    sales: DataFrame, purchases: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute monthly cost of sales per ``inventory_id``, using only purchases received by each sale date.

    Later purchases therefore never change a closed month. The catalog cost applies until an item's first
    delivery. Sales and deliveries are aggregated per item and day, then unioned and windowed instead of joined.
    """
    lines = sales.filter(
        all_not_null("inventory_id", "sales_date", "sales_quantity")
    ).withColumn("n_lines", lit(1))
    catalog_costs = LookupTable.of(product_costs(catalog))
    # Pre-aggregating by product adds a shuffle, which is only worthwhile if the join would otherwise shuffle every line.
    if not catalog_costs.is_small:
        lines = lines.groupBy("inventory_id", "brand", "sales_date").agg(
            *sum_columns("n_lines", "sales_quantity")
        )
    daily_sales = (
        with_catalog_cost(lines, catalog_costs, keys_from=sales)
        .groupBy(col("sales_date").alias("day"), "inventory_id")
        .agg(
            expr("sum(sales_quantity * cost_catalog) AS listed_cost"),
            *sum_columns("sales_quantity", "n_lines"),
            expr("sum(IF(cost_catalog IS NULL, n_lines, 0)) AS unlisted_lines"),
        )
    )
    daily_receipts = (
        filter_receipts(purchases)
        .filter(all_not_null("receiving_date"))
        .groupBy(col("receiving_date").alias("day"), "inventory_id")
        .agg(*receipt_aggregates())
    )
    # A range frame includes deliveries on the sale date, regardless of row order within that day.
    cumulative_window = (
        Window.partitionBy("inventory_id")
        .orderBy("day")
        .rangeBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_by_name(daily_sales, daily_receipts)
        .withColumn(
            "cost",
            F.sum("goods_cost").over(cumulative_window)
            / F.sum("total_quantity").over(cumulative_window),
        )
        .filter(all_not_null("n_lines"))
        .groupBy("inventory_id", month_start("day"))
        .agg(
            *sum_columns("n_lines"),
            expr("sum(IF(cost IS NULL, 0, n_lines)) AS n_from_purchases"),
            expr("sum(IF(cost IS NULL, unlisted_lines, 0)) AS n_uncosted"),
            expr("sum(coalesce(cost * sales_quantity, listed_cost)) AS total_cost"),
        )
    )


def compute_fifo_cost_of_sales(
    opening: DataFrame,
    movements: DataFrame,
    catalog: DataFrame,
    calendar: Calendar = TRADING_YEAR,
) -> DataFrame:
    """Compute monthly FIFO cost of goods sold per item. Returns are ignored.

    An item's cost layers are its opening stock at catalog cost, then priced deliveries ordered by day and
    ascending price. A month's cost is the cumulative cost of the units consumed by its end minus that at
    its start, so months and layers can be unioned and windowed instead of joined. Units beyond the last
    layer, or without a price, stay uncosted.
    """
    movements = movements.filter(calendar.covers("day"))
    opening_stock = with_catalog_cost(select_stock_units(opening, "received"), catalog)
    receipts = union_by_name(
        opening_stock.withColumnRenamed("cost_catalog", "purchase_price"),
        movements.filter(all_not_null("purchase_price")),
    )
    item_window = Window.partitionBy(*ITEM_KEY)
    fifo_window = item_window.orderBy(asc_nulls_first("day"), "purchase_price")
    month_window = item_window.orderBy("month")
    layers = (
        receipts.filter("received > 0")
        .groupBy(*ITEM_KEY, "day", "purchase_price")
        .agg(*sum_columns("received"))
        .withColumn("priced", expr("IF(purchase_price IS NULL, 0, 1)"))
        .select(
            *ITEM_KEY,
            F.sum("received").over(fifo_window).alias("place"),
            struct(
                F.sum("received").over(fifo_window).alias("end"),
                expr("sum(received * priced)").over(fifo_window).alias("units"),
                expr("sum(received * coalesce(purchase_price, 0))")
                .over(fifo_window)
                .alias("cost"),
                "priced",
                expr("coalesce(purchase_price, 0) AS price"),
            ).alias("layer"),
        )
    )
    monthly_sales = (
        movements.filter("sold > 0")
        .groupBy(*ITEM_KEY, month("day").alias("month"))
        .agg(F.sum("sold").alias("units_sold"))
        .withColumn("place", F.sum("units_sold").over(month_window))
    )
    # Match each month to the first layer whose cumulative units cover its cumulative sales, or else to the last layer.
    reverse_window = item_window.orderBy(desc("place"), "month").rowsBetween(
        Window.unboundedPreceding, 0
    )
    month_end_layer = coalesce(
        last("layer", ignorenulls=True).over(reverse_window),
        F.max("layer").over(item_window),
    )
    unsold_units = "greatest(layer.end - place, 0)"

    def monthly_delta(cumulative_expr: str) -> Column:
        running_total = expr(f"coalesce({cumulative_expr}, 0)")
        return running_total - lag(running_total, 1, 0).over(month_window)

    return (
        union_by_name(monthly_sales, layers)
        .withColumn("layer", month_end_layer)
        .filter(all_not_null("month"))
        .select(
            *ITEM_KEY,
            "month",
            "units_sold",
            monthly_delta(f"layer.units - {unsold_units} * layer.priced").alias(
                "costed_units"
            ),
            monthly_delta(f"layer.cost - {unsold_units} * layer.price").alias(
                "fifo_cost"
            ),
        )
    )


def compute_moving_average_cost(
    opening: DataFrame,
    movements: DataFrame,
    catalog: DataFrame,
    calendar: Calendar = TRADING_YEAR,
) -> DataFrame:
    """Compute each item's perpetual moving average cost after every day with a priced delivery.

    Each delivery is averaged with the start-of-day stock on hand, floored at zero. That stock is valued
    at the previous average, or at catalog cost for the first delivery.
    """
    priced_units = "IF(received > 0 AND purchase_price IS NOT NULL, received, NULL)"
    stock_changes = union_by_name(
        select_stock_units(opening, "change").withColumn(
            "day", lit(calendar.first_day - timedelta(1))
        ),
        movements.filter(calendar.covers("day")).selectExpr(
            *ITEM_KEY,
            "received - sold AS change",
            "day",
            f"{priced_units} AS units",
            f"{priced_units} * purchase_price AS value",
        ),
    )
    prior_days_window = (
        Window.partitionBy(*ITEM_KEY)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    items = (
        stock_changes.groupBy(*ITEM_KEY, "day")
        .agg(*sum_columns("change", "units", "value"))
        .withColumn("stock", greatest(F.sum("change").over(prior_days_window), lit(0)))
        .filter(all_not_null("units"))
        .groupBy(*ITEM_KEY)
        .agg(
            expr(
                "sort_array(collect_list(struct(day, stock, units, value))) AS deliveries"
            )
        )
    )
    # Each average depends on the previous one, so fold over an item's deliveries (at most one per day) in date order.
    averages_expr = """
        aggregate(
            deliveries,
            array(coalesce(cost_catalog, deliveries[0].value / deliveries[0].units)),
            (costs, d) -> array_append(costs, (d.stock * element_at(costs, -1) + d.value) / (d.stock + d.units))
        ) AS costs"""
    return (
        with_catalog_cost(items, catalog, keys_from=stock_changes)
        .selectExpr(*ITEM_KEY, "deliveries", averages_expr)
        .selectExpr(*ITEM_KEY, "costs", "posexplode(deliveries) AS (place, d)")
        .selectExpr(
            *ITEM_KEY,
            "d.day AS receiving_date",
            "d.stock AS stock_before",
            "d.units AS received",
            "costs[place + 1] AS average_cost",
        )
    )
