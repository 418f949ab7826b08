"""Size tasks by row count, for operations that hold a whole partition in memory.

Spark sizes tasks by compressed bytes and core count, which can assign many millions of rows to one task.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from tillbook.operators.sizes import estimate_size_bytes
from tillbook.session import using

# Target rows per task. Sorting this many sales lines takes about 100 MB.
TASK_ROWS = 500_000

# Files split only at row group boundaries, so allow this multiple of the target before paying for a repartition.
_TOLERANCE = 3

# Pre-aggregation takes at least two shuffles instead of one, so it must halve the row count to be worthwhile.
_MIN_REDUCTION_FACTOR = 2


def choose_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that uses every core and gives each task at most ``TASK_ROWS`` rows."""
    return max(math.ceil(n_rows / TASK_ROWS), spark.sparkContext.defaultParallelism)


@contextmanager
def in_bounded_tasks(rows: DataFrame, *, shuffled: bool = False) -> Iterator[DataFrame]:
    """Yield ``rows`` so that scans and joins within the context process about ``TASK_ROWS`` rows per task.

    Temporarily raises the session's file and shuffle partition counts, and repartitions only if the input files
    cannot be split finely enough. The rows are counted first, which reads no columns for a Parquet table.

    Set ``shuffled`` if the jobs shuffle all rows, as in a join with a large table. Otherwise adaptive query
    execution would coalesce the shuffle partitions again based on their compressed size.
    """
    spark = rows.sparkSession
    # In practice rows take more than a byte each, so skip the count for small inputs.
    if estimate_size_bytes(rows) <= TASK_ROWS or (n_rows := rows.count()) <= TASK_ROWS:
        yield rows
        return
    n_tasks = choose_task_count(spark, n_rows)
    config_keys = ("spark.sql.files.minPartitionNum", "spark.sql.shuffle.partitions")
    settings = {
        key: str(max(n_tasks, int(spark.conf.get(key) or 0))) for key in config_keys
    }
    if shuffled:
        settings["spark.sql.adaptive.coalescePartitions.enabled"] = "false"
    with using(spark, settings):
        (max_rows,) = (
            rows.groupBy(spark_partition_id()).count().agg(F.max("count")).first()
        )
        yield (
            rows
            if max_rows <= _TOLERANCE * TASK_ROWS
            else rows.repartition(n_tasks, monotonically_increasing_id())
        )


def should_preaggregate(rows: DataFrame, keys: Sequence[str], per: str) -> Column:
    """Return a predicate for rows to pre-aggregate by ``keys`` and ``per`` before shuffling by ``keys``. Triggers a job.

    Estimates the reduction for each shuffle partition in a single pass. Pre-aggregation helps partitions with hot keys
    or mostly duplicates; any other partition is at most about twice its aggregated size. The predicate has the same
    value for all rows of a key.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = pmod(F.hash(*keys), lit(n_partitions))
    n_groups = approx_count_distinct(xxhash64(*keys, per), rsd=0.1)
    partitions = (
        rows.groupBy(partition_id)
        .agg(count("*") > _MIN_REDUCTION_FACTOR * n_groups)
        .collect()
    )
    reducible_ids = [index for index, is_reducible in partitions if is_reducible]
    # A literal predicate lets Spark prune the scan for the empty branch.
    return (
        partition_id.isin(reducible_ids)
        if 0 < len(reducible_ids) < len(partitions)
        else lit(bool(reducible_ids))
    )
