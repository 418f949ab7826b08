"""The five headline metrics: net revenue, net profit and the line count for each flag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tillbook.functions.calendar import TRADING_YEAR, Calendar
from tillbook.functions.measures import is_unflagged, sum_columns
from tillbook.plans.sums import FLAG_COUNTS
from tillbook.reports.scopes import join_saved_scopes

_AMOUNT_COLUMNS = {"total_revenue_net": "revenue_net", "total_profit_net": "profit_net"}
METRIC_COLUMNS = (*_AMOUNT_COLUMNS, *FLAG_COUNTS)


def headline_metrics(costed_sales: DataFrame, *keys: str) -> DataFrame:
    """Aggregate costed lines or their ``costed_totals`` into headline metrics, per ``keys`` or as a single row.

    The input should include flagged lines, which are counted but excluded from the amounts. Without ``keys``,
    empty input yields five nulls, which distinguishes an empty scope from one that broke even.
    """
    unflagged = is_unflagged()
    line_count_expr = "n_lines" if "n_lines" in costed_sales.columns else "1"
    return costed_sales.groupBy(*keys).agg(
        *(
            F.sum(when(unflagged, col(column)).otherwise(0)).alias(name)
            for name, column in _AMOUNT_COLUMNS.items()
        ),
        *(
            expr(f"sum(IF({flag}, {line_count_expr}, 0)) AS {name}")
            for name, flag in FLAG_COUNTS.items()
        ),
    )


def stored_metrics(store_aggregates: DataFrame) -> DataFrame:
    """Map the stored per-store aggregates to the column names used by ``headline_metrics``."""
    amounts = {
        name: expr(f"coalesce({column}, IF(n_counted < n_lines, 0, NULL))")
        for name, column in _AMOUNT_COLUMNS.items()
    }
    return store_aggregates.withColumns({**amounts, "store": col("group_key")})


def headline_metrics_per_scope(
    daily_metrics: DataFrame,
    scopes: DataFrame,
    scope_stores: DataFrame,
    calendar: Calendar = TRADING_YEAR,
) -> DataFrame:
    """Roll up daily per-store metrics to one row per saved scope."""
    metrics = (
        join_saved_scopes(daily_metrics, scopes, scope_stores, calendar)
        .groupBy("scope_id")
        .agg(*sum_columns(*METRIC_COLUMNS))
    )
    return scopes.select("scope_id").join(metrics, "scope_id", "left")
