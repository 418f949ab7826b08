"""Report filtering by store and date, for a single scope or for all saved scopes in one pass."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    trunc,
    when,
)

from tillbook.functions.calendar import TRADING_YEAR, Calendar
from tillbook.functions.measures import is_unflagged, all_not_null
from tillbook.operators.joins import lookup_join


@dataclass(frozen=True)
class Scope:
    """A report filter made up of a set of stores and an inclusive date range.

    An empty ``stores`` disables the store filter. If either date is missing, the full calendar is used.
    A large set of stores can be passed as a DataFrame with a ``store`` column.
    """

    stores: Sequence[int] | DataFrame = ()
    date_from: date | None = None
    date_to: date | None = None

    @cached_property
    def has_all_stores(self) -> bool:
        """Whether the scope has no store filter."""
        return (
            self.stores.isEmpty()
            if isinstance(self.stores, DataFrame)
            else not self.stores
        )

    def days(self, calendar: Calendar) -> tuple[date, date]:
        """Return the start and end dates, clamped to the calendar. An empty range has its start after its end."""
        if self.date_from is None or self.date_to is None:
            return calendar.first_day, calendar.last_day
        start = max(self.date_from, calendar.first_day)
        end = min(self.date_to, calendar.last_day)
        return (
            (start, end)
            if start <= end
            else (calendar.last_day + timedelta(1), calendar.last_day)
        )

    def narrow(self, sales: DataFrame, calendar: Calendar = TRADING_YEAR) -> DataFrame:
        """Filter sales lines, costed or not, to this scope."""
        sales = sales.filter(col("sales_date").between(*self.days(calendar)))
        if self.has_all_stores:
            return sales
        if isinstance(self.stores, DataFrame):
            return lookup_join(sales, self.stores, "store", "left_semi")
        return sales.filter(col("store").isin(*self.stores))


FULL_SCOPE = Scope()
EMPTY_SCOPE = Scope(date_from=date.max, date_to=date.min)


def scope_sales(
    sales: DataFrame,
    scope: Scope = FULL_SCOPE,
    calendar: Calendar = TRADING_YEAR,
    *,
    keep_flagged: bool = False
) -> DataFrame:
    """Filter costed sales lines to ``scope``. Set ``keep_flagged`` to include zero-price and uncosted lines."""
    scoped_sales = scope.narrow(sales, calendar)
    return scoped_sales if keep_flagged else scoped_sales.filter(is_unflagged())


def get_saved_scope(
    scopes: DataFrame, scope_stores: DataFrame, scope_id: int | None = None
) -> Scope:
    """Load a saved scope by id, defaulting to the lowest id. Return ``EMPTY_SCOPE`` if it does not exist."""
    candidates = (
        scopes if scope_id is None else scopes.filter(col("scope_id") == scope_id)
    )
    scope_row = candidates.orderBy("scope_id").first()
    if scope_row is None:
        return EMPTY_SCOPE
    stores = scope_stores.filter(col("scope_id") == scope_row.scope_id).select("store")
    return Scope(stores, scope_row.date_from, scope_row.date_to)


def join_saved_scopes(
    df: DataFrame,
    scopes: DataFrame,
    scope_stores: DataFrame,
    calendar: Calendar = TRADING_YEAR,
) -> DataFrame:
    """Join each row to every saved scope that matches its store and date, adding ``scope_id``.

    Rows are duplicated to match both store-level and chain-wide scopes, so use this on aggregates, not raw lines.
    """
    exploded_df = df.selectExpr(
        "*", "explode(array(true, false)) AS _whole_chain"
    ).withColumn("_store", expr("IF(_whole_chain, 0, store)"))
    return _join_scope_index(
        exploded_df,
        _build_scope_index(scopes, scope_stores, calendar),
        ["_whole_chain", "_store"],
        df.columns,
    )


def join_chain_scopes(
    df: DataFrame, scopes: DataFrame, scope_stores: DataFrame, calendar: Calendar
) -> DataFrame:
    """Like ``join_saved_scopes``, but for chain-wide scopes only, so ``df`` needs no ``store`` column."""
    return _join_scope_index(
        df,
        _build_scope_index(scopes, scope_stores, calendar).filter("_whole_chain"),
        [],
        df.columns,
    )


def join_store_scopes(
    df: DataFrame, scopes: DataFrame, scope_stores: DataFrame, calendar: Calendar
) -> DataFrame:
    """Like ``join_saved_scopes``, but for store-level scopes only. Rows for other stores are dropped early."""
    scope_index = _build_scope_index(scopes, scope_stores, calendar).filter(
        "NOT _whole_chain"
    )
    return _join_scope_index(
        df.withColumn("_store", col("store")), scope_index, ["_store"], df.columns
    )


def _build_scope_index(
    scopes: DataFrame, scope_stores: DataFrame, calendar: Calendar
) -> DataFrame:
    """Index scopes by store and month, so each row is compared with likely matches instead of every scope."""
    has_range = all_not_null("date_from", "date_to")
    date_ranges = scopes.select(
        "scope_id",
        greatest(when(has_range, col("date_from")), lit(calendar.first_day)).alias(
            "_from"
        ),
        least(when(has_range, col("date_to")), lit(calendar.last_day)).alias("_to"),
    )
    return (
        date_ranges.filter("_from <= _to")
        .join(scope_stores.distinct(), "scope_id", "left")
        .selectExpr(
            *date_ranges.columns,
            "store IS NULL AS _whole_chain",
            "coalesce(store, 0) AS _store",
            "explode(sequence(trunc(_from, 'month'), _to, INTERVAL 1 MONTH)) AS _month",
        )
    )


def _join_scope_index(
    df: DataFrame,
    scope_index: DataFrame,
    join_keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    joined_df = lookup_join(
        df.withColumn("_month", trunc("sales_date", "month")),
        scope_index,
        [*join_keys, "_month"],
        "inner",
    )
    return joined_df.filter("sales_date BETWEEN _from AND _to").selectExpr(
        "scope_id", *columns
    )


def store_options(stores: DataFrame) -> DataFrame:
    """Return the store dimension sorted by id, with an ``<id> - <city>`` display label for filters."""
    label_expr = "concat(coalesce(string(store_id), 'None'), ' - ', coalesce(city, 'None')) AS store_label"
    return stores.selectExpr("store_id", "city", label_expr).orderBy(
        asc_nulls_last("store_id")
    )


def date_bounds(sales: DataFrame, calendar: Calendar = TRADING_YEAR) -> DataFrame:
    """Return the selectable date range, the sales date range and the number of lines outside the calendar."""
    return sales.agg(
        lit(calendar.first_day).alias("min_date"),
        lit(calendar.last_day).alias("max_date"),
        F.min("sales_date").alias("first_sale"),
        F.max("sales_date").alias("last_sale"),
        (count("*") - count_if(calendar.covers("sales_date"))).alias("n_lines_outside"),
    )


def filter_options(stores: DataFrame, calendar: Calendar = TRADING_YEAR) -> DataFrame:
    """Return the store options with the selectable date range added to each row."""
    bounds = {"min_date": lit(calendar.first_day), "max_date": lit(calendar.last_day)}
    return store_options(stores).withColumns(bounds)
