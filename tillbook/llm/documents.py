"""Shared transformations for document tables.

A document table has an integer ``doc_id`` and a string ``text``. Operators read only those two columns, so
other columns may have any name.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, row_number, when, xxhash64

from tillbook.operators.joins import lookup_join, union_by_name
from tillbook.sinks.scratch import stage


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as a string, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )


def find_exact_duplicates(digests: DataFrame) -> DataFrame:
    """Given ``doc_id`` and ``digest``, return the duplicate and ambiguous ids that later steps can skip.

    ``original_id`` is the smallest id with the same digest. It is null for an id with multiple digests,
    because such an id does not identify a single document. Null ids are ignored.
    """
    min_digest = F.min("digest")
    max_digest = F.max("digest")
    valid_digests = digests.filter("doc_id IS NOT NULL")
    digest_per_id = stage(
        valid_digests.groupBy("doc_id").agg(
            when(min_digest == max_digest, min_digest).alias("digest")
        )
    )
    groups = digest_per_id.groupBy("digest").agg(
        F.min("doc_id").alias("original_id"), count("*").alias("n_copies")
    )
    duplicates = lookup_join(
        digest_per_id, groups.filter("n_copies > 1"), "digest", "inner"
    ).filter("doc_id > original_id")
    return stage(
        union_by_name(duplicates, digest_per_id.filter("digest IS NULL")).select(
            "doc_id", "original_id"
        )
    )


def sample_by_hash(df: DataFrame, key: str, n_rows: int, sample_size: int) -> DataFrame:
    """Deterministically sample ``sample_size`` of the ``n_rows`` rows, taking the lowest hashes of the unique ``key``.

    Rows are prefiltered by hash with a wide margin, so the amount sorted does not depend on the partition count.
    """
    key_hash = xxhash64(key)
    fraction = min((2 * sample_size + 100) / max(n_rows, 1), 1)
    return (
        df.filter(key_hash <= min(int(2**64 * fraction) - 2**63, 2**63 - 1))
        .orderBy(key_hash, key)
        .limit(sample_size)
    )


def add_group_row_number(
    df: DataFrame, group_col: str, bucket_col: str, order_by: list[str], output_col: str
) -> DataFrame:
    """Add a consecutive, zero-based row number within each group, ordered by ``bucket_col`` and then ``order_by``.

    To scale to large groups, each bucket is sorted separately and offset by the row count of the preceding buckets.
    ``bucket_col`` must have bounded cardinality and distribute rows evenly, as a hash does. ``df`` is read twice.
    """
    cumulative_window = (
        Window.partitionBy(group_col)
        .orderBy(bucket_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    bucket_counts = df.groupBy(group_col, bucket_col).count()
    offsets = bucket_counts.select(
        group_col,
        bucket_col,
        (F.sum("count").over(cumulative_window) - col("count")).alias(output_col),
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy(group_col, bucket_col).orderBy(*order_by))
        - 1
    )
    return df.join(offsets, [group_col, bucket_col]).withColumn(
        output_col, col(output_col) + index_in_bucket
    )
