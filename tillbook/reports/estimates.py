"""Approximate aggregations over the full sales table, using mergeable summaries with bounded error."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    percentile_approx,
)

from tillbook.functions.calendar import month_start
from tillbook.functions.measures import margin_pct, all_not_null, sum_columns
from tillbook.operators.joins import lookup_join
from tillbook.sinks.scratch import checkpoint

# 2**13 HyperLogLog registers: a standard error of about 1.2% in at most 8 KB per group.
_SKETCH_BITS = 13

# The quantile rank error is at most 1 / accuracy of a group's row count.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

BEST_SELLER_SHARE = 0.002


def estimate_distinct_items(sales: DataFrame) -> DataFrame:
    """Estimate the number of distinct items sold per vendor and month, with totals under a null key.

    Totals merge the vendor-month sketches, so sales are scanned once and no item ids are shuffled.
    """
    sketches = (
        sales.filter(all_not_null("inventory_id", "vendor_no", "sales_date"))
        .groupBy("vendor_no", month_start("sales_date"))
        .agg(
            count("*").alias("n_lines"),
            hll_sketch_agg("inventory_id", _SKETCH_BITS).alias("items"),
        )
    )
    # An unmerged sketch's estimate depends on update order; a self-union makes it order-independent.
    merged_sketch = hll_union_agg("items")
    estimate = hll_sketch_estimate(hll_union(merged_sketch, merged_sketch))
    return sketches.cube("vendor_no", "month_start").agg(
        *sum_columns("n_lines"), estimate.alias("approx_items")
    )


def margin_quantiles(reportable_lines: DataFrame) -> DataFrame:
    """Estimate the p5, p50 and p95 line margins per vendor, showing the spread that a weighted margin hides."""
    quantiles = percentile_approx(
        "margin", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        reportable_lines.select("vendor_no", margin_pct().alias("margin"))
        .filter(all_not_null("vendor_no", "margin"))
        .groupBy("vendor_no")
        .agg(count("*").alias("n_lines"), quantiles.alias("quantiles"))
        .selectExpr(
            "vendor_no",
            "n_lines",
            *(f"quantiles[{i}] AS {name}" for i, name in enumerate(_QUANTILES)),
        )
    )


def best_sellers(sales: DataFrame, min_share: float = BEST_SELLER_SHARE) -> DataFrame:
    """Return the products that account for at least ``min_share`` of a month's sales lines.

    A count per product and month is already a small, mergeable summary, so the results are exact.
    """
    product_counts = checkpoint(
        sales.filter(all_not_null("brand", "sales_date"))
        .groupBy(month_start("sales_date"), "brand")
        .agg(count("*").alias("approx_lines"))
    )
    monthly_totals = product_counts.groupBy("month_start").agg(
        F.sum("approx_lines").alias("month_lines")
    )
    return lookup_join(product_counts, monthly_totals, "month_start").filter(
        col("approx_lines") / col("month_lines") >= min_share
    )
