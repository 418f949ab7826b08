"""Profitability breakdowns and trends. Every function takes reportable sales lines or their totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping_id, lit, month, when

from tillbook.functions.measures import (
    RANK_DECIMALS,
    ranking_order,
    margin_pct,
    all_not_null,
    profit_totals,
    sum_columns,
)
from tillbook.operators.ordering import with_window_columns, with_row_number
from tillbook.sinks.scratch import checkpoint

# Cumulative profit share cutoffs for classes A and B.
CLASS_A_SHARE = 0.8
CLASS_B_SHARE = 0.95


def profit_cube(reportable_sales: DataFrame) -> DataFrame:
    """Aggregate line count, revenue, profit and margin by store, vendor and month, with all subtotals.

    A rolled-up dimension is null. The ``total_mask`` bitmask distinguishes it from a missing id:
    4 if store is rolled up, 2 for vendor and 1 for month.
    """
    dimensions = ("store", "vendor_no", "month")
    measures = ("n_lines", "revenue_net", "profit_net")
    # Pre-aggregate because the cube expands each input row into eight grouping sets.
    totals = (
        reportable_sales.withColumn("month", month("sales_date"))
        .groupBy(*dimensions)
        .agg(*sum_columns(*measures))
    )
    cube = totals.cube(*dimensions).agg(
        grouping_id().cast("int").alias("total_mask"), *sum_columns(*measures)
    )
    return cube.select(
        "total_mask", *dimensions, *measures, margin_pct().alias("margin_net_pct")
    )


def loss_making_items(reportable_sales: DataFrame) -> DataFrame:
    """Return the products that each store sold at a loss, keeping only those with positive net units sold."""
    return (
        reportable_sales.filter(all_not_null("store", "brand"))
        .groupBy("store", "brand")
        .agg(*profit_totals())
        .filter(
            f"units_sold > 0 AND profit_net < 0 AND round(profit_net, {RANK_DECIMALS}) < 0"
        )
        .select("store", "brand", "units_sold", "revenue_net", "profit_net")
        .withColumn("margin_net_pct", margin_pct())
    )


def abc_classes(reportable_sales: DataFrame) -> DataFrame:
    """Rank profitable products and classify each as A, B or C by the cumulative profit share of those ranked above it."""
    totals = (
        reportable_sales.filter("brand IS NOT NULL")
        .groupBy("brand")
        .agg(*sum_columns("profit_net"))
    )
    products = checkpoint(totals.filter(col("profit_net") >= 10**-RANK_DECIMALS))
    total_profit = lit(products.agg(F.sum("profit_net")).first()[0]).cast("double")
    running_sums = {"position": lit(1), "profit_so_far": col("profit_net")}
    preceding_share = (col("profit_so_far") - col("profit_net")) / total_profit
    abc_class = (
        when(preceding_share < CLASS_A_SHARE, "A")
        .when(preceding_share < CLASS_B_SHARE, "B")
        .otherwise("C")
    )
    return with_window_columns(
        products, [], ranking_order("profit_net", "brand"), running=running_sums
    ).select(
        "brand",
        "profit_net",
        "position",
        (col("profit_so_far") / total_profit).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def vendor_monthly_trend(reportable_sales: DataFrame) -> DataFrame:
    """Compute each vendor's monthly profit, previous calendar month's profit, year-to-date profit and rank."""
    monthly_profit = (
        reportable_sales.filter("vendor_no IS NOT NULL")
        .groupBy("vendor_no", month("sales_date").alias("month"))
        .agg(*sum_columns("profit_net"))
    )
    vendor_window = Window.partitionBy("vendor_no").orderBy("month")
    return with_row_number(
        monthly_profit, ["month"], ranking_order("profit_net", "vendor_no")
    ).select(
        *monthly_profit.columns,
        F.sum("profit_net")
        .over(vendor_window.rangeBetween(-1, -1))
        .alias("previous_profit"),
        F.sum("profit_net").over(vendor_window).alias("ytd_profit"),
        "position",
    )


def profit_change_bridge(reportable_sales: DataFrame) -> DataFrame:
    """Decompose each product's profit change between half-years into volume, price and cost effects.

    The volume effect uses first-half unit profit, and the price and cost effects use second-half volume,
    so the three sum to the total change. Only products with positive net units in both halves are included.
    """
    half_year_filters = {
        "first": "month(sales_date) <= 6",
        "second": "month(sales_date) > 6",
    }
    measures = {
        "units": "sales_quantity",
        "revenue": "revenue_net",
        "cost": "total_cost",
    }
    agg_exprs = (
        F.expr(f"sum({column}) FILTER (WHERE {condition}) AS {name}_{half}")
        for half, condition in half_year_filters.items()
        for name, column in measures.items()
    )
    metric_exprs = {
        "profit_first": "revenue_first - cost_first",
        "profit_second": "revenue_second - cost_second",
        "volume_effect": "(units_second - units_first) * (revenue_first / units_first - cost_first / units_first)",
        "price_effect": "units_second * (revenue_second / units_second - revenue_first / units_first)",
        "cost_effect": "units_second * (cost_first / units_first - cost_second / units_second)",
    }
    return (
        reportable_sales.filter(all_not_null("brand", "profit_net"))
        .groupBy("brand")
        .agg(*agg_exprs)
        .filter("units_first > 0 AND units_second > 0")
        .selectExpr(
            "brand",
            *(f"round({expr}, 6) AS {name}" for name, expr in metric_exprs.items()),
        )
    )


def restatement_impact(reportable_sales: DataFrame) -> DataFrame:
    """Compute each vendor's profit and rank before and after corrections, using the flags from ``with_correction_flags``."""
    versions = ("before", "after")
    profits = (
        reportable_sales.filter("vendor_no IS NOT NULL")
        .unpivot(
            ["vendor_no", "profit_net"],
            [col(f"is_{version}").alias(version) for version in versions],
            "side",
            "is_in",
        )
        .filter("is_in")
        .groupBy("side", "vendor_no")
        .agg(F.sum("profit_net").alias("profit"))
    )
    ranked = with_row_number(profits, ["side"], ranking_order("profit", "vendor_no"))
    return ranked.groupBy("vendor_no").agg(
        *(
            F.expr(
                f"max({metric}) FILTER (WHERE side = '{version}') AS {metric}_{version}"
            )
            for metric in ("profit", "position")
            for version in versions
        )
    )
