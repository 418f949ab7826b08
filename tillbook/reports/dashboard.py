"""Profitability dashboard queries over a published warehouse."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from tillbook.functions.calendar import Calendar
from tillbook.functions.measures import sum_columns
from tillbook.operators.joins import union_by_name
from tillbook.operators.tasks import in_bounded_tasks
from tillbook.plans.star import FACT_TABLE, infer_calendar, fact_lines
from tillbook.plans.sums import StoredSums, over_days
from tillbook.reports import rankings, scopes
from tillbook.reports.headline import (
    METRIC_COLUMNS,
    headline_metrics,
    headline_metrics_per_scope,
    stored_metrics,
)
from tillbook.reports.rankings import RANKING_ENTITIES, TOP_N
from tillbook.reports.scopes import FULL_SCOPE, Scope
from tillbook.session import run_concurrently
from tillbook.sinks.scratch import stage
from tillbook.sinks.stored import StoredTable
from tillbook.sinks.warehouse import Warehouse

REPORT_TABLES = (FACT_TABLE, "dim_product", "dim_vendor", "dim_date")


@dataclass(frozen=True)
class _Publication:
    """Snapshot of one warehouse version: its tables and any stored aggregates, keyed by grouping."""

    version: int
    tables: dict[str, DataFrame]
    calendar: Calendar
    daily: dict[str, DataFrame]
    totals: dict[str, DataFrame]

    @classmethod
    def latest(cls, warehouse: Warehouse) -> "_Publication":
        version = warehouse.version()
        aggregates = StoredSums(warehouse)
        tables = warehouse.open(*REPORT_TABLES)

        def read_by_grouping(table: StoredTable) -> dict[str, DataFrame]:
            if not aggregates.are_of(version):
                return {}
            return {
                "store": stored_metrics(table.read(["store"])),
                **{name: table.read([name]) for name in RANKING_ENTITIES},
            }

        calendar = infer_calendar(tables["dim_date"])
        return cls(
            version,
            tables,
            calendar,
            read_by_grouping(aggregates.daily),
            read_by_grouping(aggregates.totals),
        )

    def lines(self, scope: Scope = FULL_SCOPE, keep_flagged: bool = False) -> DataFrame:
        lines = fact_lines(
            self.tables[FACT_TABLE], self.calendar, scope.days(self.calendar)
        )
        return scopes.scope_sales(
            lines, scope, self.calendar, keep_flagged=keep_flagged
        )


class Dashboard:
    """Read-only reports on the latest warehouse version. Raises ``MissingTableError`` if the warehouse is not built.

    Headline metrics and all-store rankings use the stored aggregates. The fact table is read for sales lines,
    for store-filtered rankings, and whenever the aggregates are missing or stale.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._opened = _Publication.latest(warehouse)

    def date_bounds(self) -> DataFrame:
        """Return the first and last calendar dates, whether or not they have sales."""
        return (
            self._current()
            .tables["dim_date"]
            .selectExpr("min(date) AS min_date", "max(date) AS max_date")
        )

    def store_options(self) -> DataFrame:
        """Return the store filter options, labelled and sorted."""
        return scopes.store_options(self._warehouse.table("dim_store"))

    def lines(
        self, scope: Scope = FULL_SCOPE, *, keep_flagged: bool = False
    ) -> DataFrame:
        """Return the sales lines underlying a scope's metrics."""
        return self._current().lines(scope, keep_flagged)

    def summary(self, scope: Scope = FULL_SCOPE) -> DataFrame:
        """Return the five headline metrics as a single row."""
        snapshot = self._current()
        if not snapshot.daily:
            return headline_metrics(snapshot.lines(scope, keep_flagged=True))
        return scope.narrow(snapshot.daily["store"], snapshot.calendar).agg(
            *sum_columns(*METRIC_COLUMNS)
        )

    def top(
        self, group_by: str, rank_by: str, scope: Scope = FULL_SCOPE, n: int = TOP_N
    ) -> DataFrame:
        """Return the top ``n`` for ``"product"`` or ``"vendor"``, ranked by ``"profit"`` or ``"margin"``."""
        snapshot = self._current()
        if not (snapshot.daily and scope.has_all_stores):
            return rankings.top_n(
                snapshot.lines(scope),
                snapshot.tables[RANKING_ENTITIES[group_by].dimension],
                group_by,
                rank_by,
                n,
            )
        has_all_days = scope.days(snapshot.calendar) == FULL_SCOPE.days(
            snapshot.calendar
        )
        totals = (
            snapshot.totals[group_by]
            if has_all_days
            else over_days(scope.narrow(snapshot.daily[group_by], snapshot.calendar))
        )
        return rankings.rank_totals(
            totals.filter("in_dimension AND n_counted > 0"), rank_by, n
        )

    def rankings(self, scope: Scope = FULL_SCOPE, n: int = TOP_N) -> DataFrame:
        """Compute all four rankings for a scope in a single scan."""
        snapshot = self._current()
        if snapshot.daily and scope.has_all_stores:
            totals = scope.narrow(_daily_entity_totals(snapshot), snapshot.calendar)
        else:
            totals = rankings.entity_totals(snapshot.lines(scope))
        report = rankings.all_rankings(
            totals.withColumn("scope_id", lit(0)), snapshot.tables, n
        )
        return report.drop("scope_id").orderBy("group_by", desc("rank_by"), "position")

    def saved_summaries(
        self, saved_scopes: DataFrame, scope_stores: DataFrame
    ) -> DataFrame:
        """Compute the headline metrics for every saved scope."""
        snapshot = self._current()
        daily_metrics = snapshot.daily.get("store") or headline_metrics(
            snapshot.lines(keep_flagged=True), "store", "sales_date"
        )
        return headline_metrics_per_scope(
            daily_metrics, saved_scopes, scope_stores, snapshot.calendar
        )

    def saved_rankings(
        self, saved_scopes: DataFrame, scope_stores: DataFrame, n: int = TOP_N
    ) -> DataFrame:
        """Compute all four rankings for every saved scope. Only store-filtered scopes are joined to individual lines.

        Each task holds a total per product and day it reads, so the result is materialized eagerly with bounded task sizes.
        """
        latest = self._current()
        with in_bounded_tasks(latest.tables[FACT_TABLE]) as fact:
            snapshot = replace(latest, tables={**latest.tables, FACT_TABLE: fact})
            all_store_totals = scopes.join_chain_scopes(
                _daily_entity_totals(snapshot),
                saved_scopes,
                scope_stores,
                snapshot.calendar,
            )
            store_scope_lines = scopes.join_store_scopes(
                snapshot.lines(), saved_scopes, scope_stores, snapshot.calendar
            )
            totals = union_by_name(
                all_store_totals, rankings.entity_totals(store_scope_lines, "scope_id")
            )
            return stage(rankings.all_rankings(totals, snapshot.tables, n))

    def _current(self) -> _Publication:
        if self._opened.version != self._warehouse.version():
            self._opened = _Publication.latest(self._warehouse)
        return self._opened


def saved_report_table(warehouse: Warehouse, name: str) -> StoredTable:
    """Return the table where ``publish_dashboard`` writes the ``"summaries"`` or ``"rankings"`` for saved scopes."""
    return StoredTable(warehouse.spark, f"{warehouse.folder}/sums/saved_{name}")


def publish_dashboard(
    warehouse: Warehouse, saved_scopes: DataFrame, scope_stores: DataFrame
) -> DataFrame:
    """Overwrite the stored aggregates and the reports for all saved scopes, and return the daily aggregates."""
    daily_aggregates = StoredSums(warehouse).refresh()
    dashboard = Dashboard(warehouse)
    report_builders = {
        "summaries": dashboard.saved_summaries,
        "rankings": dashboard.saved_rankings,
    }

    def write_report(name: str) -> None:
        saved_report_table(warehouse, name).replace(
            report_builders[name](saved_scopes, scope_stores)
        )

    run_concurrently(warehouse.spark, write_report, report_builders)
    return daily_aggregates


def _daily_entity_totals(snapshot: _Publication) -> DataFrame:
    """Return daily totals for each product and vendor, for the days on which it has reportable lines."""
    if snapshot.daily:
        return union_by_name(
            *(snapshot.daily[name] for name in RANKING_ENTITIES)
        ).filter("n_counted > 0")
    return rankings.entity_totals(snapshot.lines(), "sales_date")
