"""Rankings and running totals that avoid sorting an entire group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from tillbook.sinks.scratch import checkpoint


def top_k(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``position`` column.

    Spark applies the limit in each task before the shuffle, so even a skewed group shuffles few rows.
    """
    position = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key in sort order, as a deterministic alternative to ``dropDuplicates``."""
    return top_k(df, keys, order_by, 1).drop("position")


def with_window_columns(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    running: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute window functions over groups of any size, including the whole table.

    Each mapping is keyed by output column: ``running`` adds cumulative sums of non-null values, ``previous``
    adds lags and ``following`` adds leads. ``order_by`` must have no ties within a group.

    Rows are range-partitioned in sort order and each partition is windowed independently. Boundary
    values are then propagated across partitions, which takes at most two rows per partition.
    """
    running, previous, following = running or {}, previous or {}, following or {}
    partitioned_df = df.repartitionByRange(*group_by, *order_by).withColumns(
        {
            "_group": struct(*group_by) if group_by else lit(0),
            "_slice": spark_partition_id(),
        }
    )
    local_window = Window.partitionBy("_slice", *group_by).orderBy(*order_by)
    running_window = local_window.rowsBetween(Window.unboundedPreceding, 0)
    # Range boundaries are sampled, so checkpoint to give both downstream branches the same partitioning.
    windowed_df = checkpoint(
        partitioned_df.select(
            "*",
            row_number().over(local_window).alias("_place"),
            *(
                F.sum(value).over(running_window).alias(name)
                for name, value in running.items()
            ),
            *(
                lag(struct(value.alias("value"))).over(local_window).alias(n)
                for n, value in previous.items()
            ),
            *(
                lead(struct(value.alias("value"))).over(local_window).alias(n)
                for n, value in following.items()
            ),
        )
    )

    partition_summaries = windowed_df.groupBy("_group", "_slice").agg(
        *(F.sum(value).alias(name) for name, value in running.items()),
        *(max_by(value, "_place").alias(name) for name, value in previous.items()),
        *(min_by(value, "_place").alias(name) for name, value in following.items()),
    )
    group_window = Window.partitionBy("_group").orderBy("_slice")
    carryover = struct(
        *(
            F.sum(name)
            .over(group_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias(name)
            for name in running
        ),
        *(lag(name).over(group_window).alias(name) for name in previous),
        *(lead(name).over(group_window).alias(name) for name in following),
    )
    spans_partitions = count("*").over(Window.partitionBy("_group")) > 1
    carryover_df = partition_summaries.select(
        "_group",
        "_slice",
        carryover.alias("_carried"),
        spans_partitions.alias("_is_cut"),
    )

    return windowed_df.join(
        broadcast(carryover_df.filter("_is_cut")), ["_group", "_slice"], "left"
    ).selectExpr(
        *df.columns,
        *(f"{name} + coalesce(_carried.{name}, 0) AS {name}" for name in running),
        *(
            f"IF({name} IS NULL, _carried.{name}, {name}.value) AS {name}"
            for name in (*previous, *following)
        ),
    )


def with_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a ``position`` column with the 1-based row number within each group."""
    numbered_df = with_window_columns(
        df, group_by, order_by, running={"position": lit(1)}
    )
    return numbered_df.withColumn("position", col("position").cast("int"))
