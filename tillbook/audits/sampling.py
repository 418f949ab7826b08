"""Reproducible random sampling of sales lines, stratified by store, for manual audits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from tillbook.operators.ordering import top_k

SAMPLE_SIZE = 100

_SALES_LINE_COLUMNS = (
    "store",
    "brand",
    "sales_date",
    "sales_quantity",
    "sales_dollars",
)


def sample_per_store(
    sales_df: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Sample ``size`` lines per store without replacement, or all lines if the store has fewer.

    ``weight`` is the number of lines each sampled line represents. Every line gets an exponentially
    distributed arrival time, and the earliest arrivals are selected. The times are derived from a hash of the
    line's values and ``seed``, so the sample is independent of row order, partitioning and task retries.

    Duplicate lines must still be sampled independently. They are counted rather than numbered: with ``n`` copies
    remaining, the next interarrival time is divided by ``n``, so each distinct line expands to at most ``size`` rows.
    """
    if size < 1:
        raise ValueError(f"The sample size must be at least 1, not {size}")
    population_df = sales_df.filter("store IS NOT NULL")
    line_counts_df = population_df.groupBy(*_SALES_LINE_COLUMNS).agg(
        count("*").alias("copies")
    )
    # Prune before exploding: if a line's first copy is not in the top k, none of its copies can be.
    candidates_df = top_k(
        line_counts_df,
        ["store"],
        [_interarrival_time(lit(1), seed), *_SALES_LINE_COLUMNS[1:]],
        size,
    )
    copies_df = candidates_df.selectExpr(
        *_SALES_LINE_COLUMNS,
        "copies",
        f"explode(sequence(1, int(least(copies, {size})))) AS copy",
    )
    arrival_time = F.sum(_interarrival_time(col("copy"), seed)).over(
        Window.partitionBy(*_SALES_LINE_COLUMNS).orderBy("copy")
    )
    sample_df = top_k(
        copies_df.withColumn("arrival", arrival_time),
        ["store"],
        ["arrival", *_SALES_LINE_COLUMNS[1:]],
        size,
    )
    return sample_df.join(population_df.groupBy("store").count(), "store").selectExpr(
        "store",
        "position AS draw_no",
        f"count / least(count, {size}) AS weight",
        *_SALES_LINE_COLUMNS[1:],
    )


def _interarrival_time(copy_no: Column, seed: int) -> Column:
    """Return the exponentially distributed time between the arrival of a line's previous copy and this one."""
    row_hash = xxhash64(
        lit(seed),
        copy_no,
        *_SALES_LINE_COLUMNS,
        *(isnull(name) for name in _SALES_LINE_COLUMNS),
    )
    uniform = (shiftrightunsigned(row_hash, 12) + 0.5) / 2.0**52
    return -log(uniform) / (col("copies") - copy_no + 1)
