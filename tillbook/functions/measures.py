"""Business rules and measures shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, expr, greatest, least, lit, when

# Amounts below half a cent are treated as rounding error from summation.
HALF_CENT = 0.005

# Round to this precision when ranking, so that summation order cannot reorder tied groups.
RANK_DECIMALS = 4


def is_zero_price() -> Column:
    """Return whether a line sold units at zero price. Null if a missing price or quantity leaves it undetermined."""
    return expr("sales_price = 0 AND sales_quantity > 0")


def is_unflagged() -> Column:
    """Return whether a costed line's zero-price and missing-cost flags are both false. Returns are not anomalies."""
    return expr("NOT is_anomalous_zero_price AND NOT is_cost_missing")


def profit_totals() -> list[Column]:
    """Return the ``profit_net``, ``revenue_net`` and ``units_sold`` aggregates for costed lines."""
    return [
        *sum_columns("profit_net", "revenue_net"),
        F.sum("sales_quantity").alias("units_sold"),
    ]


def margin_pct() -> Column:
    """Return net profit as a percentage of net revenue, or null if revenue is not positive.

    Applied to sums, this gives the revenue-weighted margin rather than the mean of line margins.
    """
    revenue = col("revenue_net")
    return when(revenue >= HALF_CENT, 100 * col("profit_net") / revenue)


def ranking_order(measure: str, key: str) -> list[Column]:
    """Return the sort order for all rankings: ``measure`` descending, nulls last, ties broken by ascending ``key``."""
    return [F.round(measure, RANK_DECIMALS).desc_nulls_last(), asc(key)]


def lead_days() -> Column:
    """Return a purchase line's lead time in days from order to delivery, or null if unknown or negative."""
    return expr(
        "IF(receiving_date >= po_date, datediff(receiving_date, po_date), NULL)"
    )


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, keeping its original name."""
    return [F.sum(name).alias(name) for name in names]


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning 0 when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def clamp(
    value: Column, lower_bound: Column | float, upper_bound: Column | float
) -> Column:
    """Clamp ``value`` to the given bounds. Null becomes ``lower_bound``."""
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))


def all_not_null(*names: str) -> Column:
    """Return whether all the columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in names))
