"""A merge-on-read table whose upsert cost scales with the size of the changes rather than the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillbook.operators.joins import lookup_join, union_by_name
from tillbook.sinks.stored import StoredTable

# Compact once the change log exceeds this fraction of the base row count.
COMPACTION_RATIO = 0.25

_BASE, _CHANGES = "base", "changes"
_REVISION = "table_revision"
_DELETED = "table_deleted"


class MergeOnReadTable:
    """A base snapshot plus a change log versioned by revision number.

    A key may have multiple rows; reads return those from its latest revision. Rows with a null key are never replaced.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        self.stored = StoredTable(
            spark, path, when(col(_REVISION) == 0, _BASE).otherwise(_CHANGES)
        )
        self.spark, self.path = spark, self.stored.path
        self._keys = list(keys)
        self._n_base_rows: int | None = None

    @property
    def exists(self) -> bool:
        """Whether the table has at least one completed write."""
        return self.stored.exists

    def read(self) -> DataFrame:
        """Return the current rows, merging the change log with the base snapshot."""
        df = self.stored.read()
        if _CHANGES in self.stored.parts:
            latest_revisions = (
                self.stored.read([_CHANGES])
                .groupBy(*self._keys)
                .agg(F.max(_REVISION).alias("table_latest"))
            )
            is_current = f"table_latest IS NULL OR table_latest = {_REVISION}"
            df = (
                lookup_join(df, latest_revisions, self._keys)
                .filter(is_current)
                .select(*df.columns)
            )
        return df.filter(f"NOT {_DELETED}").drop(_REVISION, _DELETED)

    def upsert(self, df: DataFrame, deleting: DataFrame | None = None) -> None:
        """Atomically insert or replace all rows for the keys in ``df`` and delete the keys in ``deleting``."""
        if not self.exists:
            self._rebase(df)
            return
        revision = self.stored.marks[_REVISION] + 1
        changes = df.withColumn(_DELETED, lit(False))
        if deleting is not None:
            changes = union_by_name(
                changes, deleting.select(*self._keys, lit(True).alias(_DELETED))
            )
        changes = changes.withColumn(_REVISION, lit(revision)).select(
            *self.stored.schema.names
        )
        self.stored.append(changes, {_REVISION: revision})
        self._n_base_rows = self._n_base_rows or self.stored.read([_BASE]).count()
        if self.stored.read([_CHANGES]).count() > COMPACTION_RATIO * self._n_base_rows:
            self.compact()

    def compact(self) -> None:
        """Merge the change log into the base snapshot so that reads need no join."""
        self._rebase(self.read().hint("rebalance"))

    def _rebase(self, df: DataFrame) -> None:
        self.stored.replace(
            df.withColumns({_DELETED: lit(False), _REVISION: lit(0)}), {_REVISION: 0}
        )
        self._n_base_rows = None
