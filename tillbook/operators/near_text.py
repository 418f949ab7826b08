"""Fuzzy string matching within edit distance 1, without an all-pairs comparison."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least, xxhash64

from tillbook.operators.joins import lookup_join
from tillbook.sinks.scratch import stage


def find_one_edit_matches(df: DataFrame) -> DataFrame:
    """Find all ``id`` pairs in the same ``block`` whose ``text`` values are within edit distance 1.

    Returns ``id_a`` < ``id_b`` and their minimum ``distance``. Each distinct text gets one key per wildcard
    position, on or between its characters. Two texts share a key exactly when they differ by one
    insertion, deletion or substitution, so the candidate pairs are exactly the matches.
    Only hashes are shuffled; the texts are compared once at the end.
    """
    distinct_df = df.select("id", "block", "text").distinct()
    hashed_df = stage(distinct_df.withColumn("own", xxhash64("block", "text")))
    text_counts = hashed_df.groupBy("own", "block", "text").count()
    keys = stage(_wildcard_keys(text_counts))
    shared_keys = lookup_join(
        keys, keys.groupBy("key").count().filter("count > 1"), "key", "left_semi"
    )
    fuzzy_pairs = (
        lookup_join(keys, shared_keys.withColumnRenamed("own", "other"), "key", "inner")
        .filter("own < other")
        .drop("key")
    )
    exact_pairs = text_counts.filter("count > 1").selectExpr("own", "own AS other")
    candidate_pairs = stage(fuzzy_pairs.union(exact_pairs).distinct())

    right_df = hashed_df.selectExpr(
        "own AS other", "id AS other_id", "block AS other_block", "text AS other_text"
    )
    return (
        lookup_join(
            lookup_join(hashed_df, candidate_pairs, "own", "inner"),
            right_df,
            "other",
            "inner",
        )
        .filter("id != other_id AND block = other_block")
        .groupBy(
            least("id", "other_id").alias("id_a"),
            greatest("id", "other_id").alias("id_b"),
        )
        .agg(expr("min(nullif(levenshtein(text, other_text, 1), -1)) AS distance"))
        .filter("distance IS NOT NULL")
    )


def _wildcard_keys(texts: DataFrame) -> DataFrame:
    """Generate one ``key`` per wildcard position. Even slots fall between characters; odd slots replace one."""
    prefix = "left(text, slot DIV 2)"
    suffix = "substring(text, (slot + 3) DIV 2)"
    slots = texts.selectExpr("*", "explode(sequence(0, 2 * length(text))) AS slot")
    return slots.selectExpr("own", f"xxhash64(block, {prefix}, {suffix}) AS key")
