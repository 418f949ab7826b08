"""Incremental loading of the fact table by month partition.

Rows can arrive weeks late, so no month is considered final: each load compares monthly checksums with the stored
ones and loads the months that are new or have changed. An item's cost is averaged over all purchases, so a new
receipt also changes the profit of previously loaded lines. Those lines are restated in the same commit.
"""

from contextlib import ExitStack
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    isnull,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tillbook.functions.calendar import TRADING_YEAR, Calendar
from tillbook.operators.joins import LookupTable, lookup_join, union_by_name
from tillbook.operators.tasks import in_bounded_tasks
from tillbook.plans.costing import (
    UnitCosts,
    product_costs,
    receipt_aggregates,
    filter_receipts,
)
from tillbook.plans.silver import COSTING_COLUMNS, enrich_sales, with_measures
from tillbook.plans.star import fact_lines, fact_sales
from tillbook.sinks.scratch import short_lived, stage
from tillbook.sinks.stored import UNDATED_PARTITION, StoredTable, month_partition

# Metadata keys stored in ``marks`` alongside the monthly checksums: the item cost version and the catalog checksum.
_COST_VERSION = "cost_version"
_CATALOG = "catalog"

_RECEIPT_COLUMNS = ("inventory_id", "quantity", "purchase_price")
_COSTED_COLUMNS = (
    "cost_source",
    "is_cost_missing",
    "total_cost",
    "revenue_net",
    "profit_gross",
    "profit_net",
)


class IncrementalFact:
    """A fact table and the per-item purchase totals used to cost it, both partitioned by month.

    Each table commits its checksums atomically with its rows, and the fact table also records the cost version. Loads
    are therefore idempotent and can resume after a failure between the two commits. Readers never see mixed cost versions.
    """

    def __init__(
        self, catalog: DataFrame, output_dir: str, calendar: Calendar = TRADING_YEAR
    ) -> None:
        spark = catalog.sparkSession
        self.item_costs = StoredTable(
            spark, f"{output_dir}/silver/item_costs", col("month")
        )
        self.fact = StoredTable(
            spark,
            f"{output_dir}/gold/monthly_fact",
            month_partition(calendar.day_of("date_fk")),
        )
        self._catalog = catalog
        self._calendar = calendar

    def load(
        self, sales: DataFrame, purchases: DataFrame, through: date | None = None
    ) -> None:
        """Update the fact table from all ``sales`` and ``purchases`` to date, committing any backlog atomically.

        Months after ``through``, if given, are deferred to a later load. Undated rows, rows after the calendar range
        and sales before it sort last; receipts before it are assigned to its first month.
        """
        first_day = self._calendar.first_day
        last_day = self._calendar.last_day
        receiving_date = col("receiving_date")
        sales_month = month_partition(
            when(self._calendar.covers("sales_date"), col("sales_date"))
        )
        receipt_month = month_partition(
            when(receiving_date <= last_day, greatest(receiving_date, lit(first_day)))
        )
        last_month = str(through or UNDATED_PARTITION)
        with short_lived(self.fact.spark):
            self._merge_purchases(
                filter_receipts(purchases).select(
                    *_RECEIPT_COLUMNS, receipt_month.alias("month")
                ),
                last_month,
            )
            self._merge_sales(
                sales.select(*COSTING_COLUMNS, sales_month.alias("month")), last_month
            )

    def _merge_purchases(self, receipts: DataFrame, last_month: str) -> None:
        """Overwrite the totals of changed months. ``moved_in`` is the cost version in which a row last changed."""
        table = self.item_costs
        keys = ["month", "inventory_id"]
        changed_months = _find_changed_months(receipts, table, last_month)
        if table.exists and not changed_months:
            return
        version = table.marks.get(_COST_VERSION, 0) + 1
        aggregates = (
            *receipt_aggregates(),
            _checksum(*_RECEIPT_COLUMNS),
            lit(version).alias("moved_in"),
        )
        totals = (
            receipts.filter(col("month").isin(*changed_months))
            .groupBy(*keys)
            .agg(*aggregates)
        )
        if table.exists:
            stored = table.read(changed_months).selectExpr(
                *keys, "checksum AS stored_checksum", "moved_in AS stored_version"
            )
            row_version = expr(
                f"IF(checksum <=> stored_checksum, stored_version, {version})"
            )
            totals = (
                totals.join(stored, keys, "full")
                .withColumn("moved_in", row_version)
                .select(*totals.columns)
            )
        table.replace_parts(
            changed_months, totals, {**changed_months, _COST_VERSION: version}
        )

    def _merge_sales(self, sales: DataFrame, last_month: str) -> None:
        changed_months = _find_changed_months(sales, self.fact, last_month)
        catalog_checksum = int(
            self._catalog.agg(_checksum("brand", "purchase_price")).first()[0] or 0
        )
        metadata = {
            **changed_months,
            _COST_VERSION: self.item_costs.marks[_COST_VERSION],
            _CATALOG: catalog_checksum,
        }
        if metadata.items() <= self.fact.marks.items():
            return
        costs = self._costs()
        stale_months = self._stale_months(
            [month for month in self.fact.parts if month not in changed_months],
            catalog_checksum,
        )
        # Bound the task size, because each task sorts its rows by month for the partitioned write.
        with ExitStack() as stack:
            sales = stack.enter_context(in_bounded_tasks(sales))
            lines = enrich_sales(
                sales.filter(col("month").isin(*changed_months)), costs
            )
            if stale_months:
                stored = stack.enter_context(
                    in_bounded_tasks(self.fact.read(stale_months))
                )
                lines = union_by_name(
                    lines, _recompute_costs(fact_lines(stored, self._calendar), costs)
                )
            self.fact.replace_parts(
                [*changed_months, *stale_months],
                fact_sales(lines, self._calendar),
                metadata,
            )

    def _costs(self) -> UnitCosts:
        average_cost = expr("sum(goods_cost) / sum(total_quantity) AS cost_purch")
        by_item = stage(
            self.item_costs.read().groupBy("inventory_id").agg(average_cost)
        )
        return UnitCosts(
            LookupTable.of(by_item), LookupTable.of(product_costs(self._catalog))
        )

    def _stale_months(self, months: list[str], catalog_checksum: int) -> list[str]:
        """Return the ``months`` with sales of items whose cost changed since the last load, or all if the catalog changed."""
        if not months or self.fact.marks[_CATALOG] != catalog_checksum:
            return months
        changed_costs = self.item_costs.read().filter(
            col("moved_in") > self.fact.marks[_COST_VERSION]
        )
        changed_items = changed_costs.selectExpr("inventory_id AS inventory_fk")
        fact_keys = self.fact.read(months).select("inventory_fk", "date_fk")
        return self.fact.parts_of(
            lookup_join(fact_keys, changed_items, "inventory_fk", "left_semi")
        )


def _checksum(*columns: str) -> Column:
    """Return a positive, order-independent checksum aggregate over all rows, including duplicates."""
    # xxhash64 skips nulls, so also hash each column's null indicator.
    row_hash = xxhash64(*columns, *(isnull(name) for name in columns))
    return F.sum(
        shiftrightunsigned(row_hash, 4).bitwiseOR(1).cast("decimal(19, 0)")
    ).alias("checksum")


def _find_changed_months(
    df: DataFrame, table: StoredTable, last_month: str
) -> dict[str, int]:
    """Map each new or changed month up to ``last_month`` to its checksum, or 0 if it no longer has any rows."""
    source_checksums = {
        month: int(checksum)
        for month, checksum in df.groupBy("month").agg(_checksum(*df.columns)).collect()
    }
    checksums = {**dict.fromkeys(table.parts, 0), **source_checksums}
    return {
        month: checksum
        for month, checksum in checksums.items() - table.marks.items()
        if month <= last_month
    }


def _recompute_costs(lines: DataFrame, costs: UnitCosts) -> DataFrame:
    """Recompute the cost and profit of stored lines using the current unit costs."""
    return with_measures(
        costs.attach(
            lines.drop(*_COSTED_COLUMNS).withColumnRenamed(
                "revenue_gross", "sales_dollars"
            )
        )
    )
