"""Exactly-once streaming writes to stored tables.

Spark can replay the last micro-batch after a restart. ``append_batch_once`` and ``merge_totals_once``
commit the batch ID atomically with the rows and skip batches already applied; upserts write full
totals, so they are idempotent. No watermarks are used, because a store's daily data can arrive weeks
late and must still be included.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillbook.functions.measures import sum_columns
from tillbook.operators.joins import union_by_name
from tillbook.operators.upserts import MergeOnReadTable
from tillbook.sinks.scratch import short_lived, stage
from tillbook.sinks.stored import StoredTable, empty_dataframe

_BATCH_ID_KEY = "batch"


@dataclass(frozen=True)
class LiveTable:
    """A target table, its source stream, and the function that processes each micro-batch.

    The checkpoint is stored inside the table's directory, so deleting the table also deletes the checkpoint.
    """

    table: StoredTable | MergeOnReadTable
    stream: DataFrame
    apply: Callable[[DataFrame, int], None]
    output_mode: str = "append"

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run and return the table."""
        self._writer().trigger(availableNow=True).start().awaitTermination()
        if not self.table.exists:
            self._apply_and_tidy(
                empty_dataframe(self.table.spark, self.stream.schema), -1
            )
        return self.table.read()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Update the table at each trigger interval until the returned query is stopped."""
        return self._writer().trigger(processingTime=interval).start()

    def _apply_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived(self.table.spark):
            self.apply(batch_df, batch_id)

    def _writer(self) -> DataStreamWriter:
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self._apply_and_tidy
        )
        return writer.option("checkpointLocation", f"{self.table.path}/stream")


def is_batch_applied(table: StoredTable, batch_id: int) -> bool:
    """Return whether this micro-batch has already been committed to the table."""
    return _BATCH_ID_KEY in table.marks and table.marks[_BATCH_ID_KEY] >= batch_id


def append_batch_once(table: StoredTable, batch_df: DataFrame, batch_id: int) -> None:
    """Append a micro-batch unless it has already been applied."""
    if not is_batch_applied(table, batch_id):
        table.append(batch_df, {_BATCH_ID_KEY: batch_id})


def merge_totals_once(
    table: StoredTable, totals: DataFrame, keys: Sequence[str], batch_id: int
) -> list[str]:
    """Idempotently add a micro-batch's totals to the stored totals by key and return the affected partitions."""
    totals = stage(totals)
    partitions = table.parts_of(totals)
    if not is_batch_applied(table, batch_id):
        if table.exists:
            metric_columns = [name for name in totals.columns if name not in keys]
            totals = (
                union_by_name(table.read(partitions), totals)
                .groupBy(*keys)
                .agg(*sum_columns(*metric_columns))
            )
        table.replace_parts(
            partitions, table.clustered(totals), {_BATCH_ID_KEY: batch_id}
        )
    return partitions
