"""Sales corrections: the latest delivery for a store and date replaces all earlier rows for that key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tillbook.functions.measures import all_not_null
from tillbook.operators.joins import lookup_join, union_by_name
from tillbook.operators.ordering import deduplicate_by_key
from tillbook.operators.upserts import MergeOnReadTable
from tillbook.sinks.scratch import short_lived, stage

_STORE_DAY_KEYS = ["store", "sales_date"]
_VERSION_COLUMNS = ["delivered_at", "delivery_id"]


def latest_deliveries(corrections: DataFrame) -> DataFrame:
    """Return the latest delivery for each store and date, breaking ties by the highest id."""
    deliveries = (
        corrections.filter(all_not_null(*_STORE_DAY_KEYS, *_VERSION_COLUMNS))
        .select(*_STORE_DAY_KEYS, *_VERSION_COLUMNS)
        .distinct()
    )
    return deduplicate_by_key(
        deliveries, _STORE_DAY_KEYS, [desc(name) for name in _VERSION_COLUMNS]
    )


def with_correction_flags(sales: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return sales lines flagged ``is_before`` if in the original sales and ``is_after`` if in the corrected sales.

    Most lines are in both, so a single scan covers both sides of a comparison.
    """
    latest = stage(latest_deliveries(corrections))
    original_lines = lookup_join(sales, latest, _STORE_DAY_KEYS)
    replacement_lines = lookup_join(
        corrections, latest, _STORE_DAY_KEYS + _VERSION_COLUMNS, "left_semi"
    )
    return union_by_name(
        original_lines.selectExpr(
            *sales.columns, "true AS is_before", "delivery_id IS NULL AS is_after"
        ),
        replacement_lines.selectExpr(
            *sales.columns, "false AS is_before", "true AS is_after"
        ),
    )


class CorrectedSales:
    """A stored sales table that tracks the source delivery of each row."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.table = MergeOnReadTable(
            spark, f"{output_dir}/bronze/corrected_sales", _STORE_DAY_KEYS
        )

    def seed(self, sales: DataFrame) -> None:
        """Initialize the table from the original sales if it does not exist."""
        if not self.table.exists:
            null_delivery_columns = (
                "bigint(NULL) AS delivery_id",
                "CAST(NULL AS TIMESTAMP_NTZ) AS delivered_at",
            )
            self.table.upsert(sales.selectExpr("*", *null_delivery_columns))

    def merge(self, corrections: DataFrame) -> None:
        """Upsert only the lines from deliveries that are newer than the stored ones.

        Stale and duplicate deliveries are ignored, so arrival order does not matter. All days in a
        merge are committed atomically.
        """
        with short_lived(self.table.spark):
            # Superseded deliveries are older than their replacements, so the files can be read without merging.
            applied = stage(latest_deliveries(self.table.stored.read()))
            pending = stage(
                latest_deliveries(union_by_name(corrections, applied)).join(
                    applied, _STORE_DAY_KEYS + _VERSION_COLUMNS, "left_anti"
                )
            )
            if not pending.isEmpty():
                self.table.upsert(
                    lookup_join(
                        corrections,
                        pending,
                        _STORE_DAY_KEYS + _VERSION_COLUMNS,
                        "left_semi",
                    )
                )
