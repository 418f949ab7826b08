"""Join operators that handle skewed keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    create_map,
    desc,
    explode,
    getbit,
    last,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from tillbook.functions.text import quoted
from tillbook.operators.sizes import (
    get_broadcast_threshold,
    estimate_size_bytes,
    can_broadcast,
)
from tillbook.sinks.scratch import stage

# Any key outside the top 200 holds under 0.5% of the rows; adaptive query execution handles that skew.
_MAX_HOT_KEYS = 200
_HOT_KEY_SAMPLE_FRACTION = 0.01

# Salts hash to arbitrary tasks, so several per task are needed to balance the load.
_SALTS_PER_TASK = 8

# Salts are derived from columns of these types, which are cheap to read and deterministic across task retries.
_SALT_TYPES = ("tinyint", "smallint", "int", "bigint", "date")

# Each Bloom filter block has eight words, and a key sets one bit per word. At 32 keys per block, the false positive
# rate is about 0.1%. At its maximum size the filter takes 64 MB and has a 1% false positive rate at 50 million keys.
_BLOOM_WORDS_PER_BLOCK = 8
_BLOOM_KEYS_PER_BLOCK = 32
_BLOOM_MAX_BLOCKS = 2**20

# Maps the hash of each hot key to its number of salts.
SaltCounts = dict[int, int]


@dataclass(frozen=True)
class LookupTable:
    """The smaller side of a join, with a flag for whether it is known to be broadcastable."""

    rows: DataFrame
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame) -> "LookupTable":
        """Wrap ``df``, checking its size once for reuse across joins.

        It is broadcastable if its estimated size is within ``spark.sql.autoBroadcastJoinThreshold``. Spark
        cannot predict how much filters and aggregations reduce a larger input, so in that case ``df`` is
        materialised and measured. A threshold of -1 disables broadcasting.
        """
        threshold = get_broadcast_threshold(df.sparkSession)
        if threshold <= 0:
            return cls(df, is_small=False)
        if estimate_size_bytes(df) <= threshold:
            return cls(df, is_small=True)
        staged_df = stage(df)
        return cls(staged_df, can_broadcast(staged_df))


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | LookupTable,
    on: str | Sequence[str],
    how: str = "left",
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a smaller ``lookup`` table, using a broadcast join if it fits and ``salted_join`` otherwise."""
    keys = [on] if isinstance(on, str) else list(on)
    if isinstance(lookup, DataFrame):
        lookup = LookupTable.of(lookup)
    if lookup.is_small:
        return df.join(broadcast(lookup.rows), keys, how)
    (salt_counts,) = detect_hot_keys(df if keys_from is None else keys_from, [keys])
    return salted_join(df, lookup.rows, keys, how, salt_counts)


def sparse_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str, how: str = "left"
) -> DataFrame:
    """Run ``lookup_join`` on a large ``df`` with a low match rate, avoiding a shuffle of the unmatched rows.

    If ``lookup_df`` is too large to broadcast, a Bloom filter of its keys is broadcast to prefilter ``df``.
    Left and anti joins scan ``df`` a second time for the rejected rows. The filter's size is capped:
    a saturated filter shuffles more false positives but does not change the result.
    """
    lookup = LookupTable.of(lookup_df)
    if lookup.is_small or get_broadcast_threshold(df.sparkSession) <= 0:
        return lookup_join(df, lookup, on, how)
    blocks, might_contain = _build_bloom_filter(lookup.rows, _key_hash(df, [on]))
    joined_df = lookup_join(
        df.join(blocks, might_contain, "left_semi"), lookup, on, how
    )
    return (
        joined_df
        if how in ("inner", "left_semi")
        else union_by_name(joined_df, df.join(blocks, might_contain, "left_anti"))
    )


def _build_bloom_filter(df: DataFrame, key_hash: Column) -> tuple[DataFrame, Column]:
    """Build a split-block Bloom filter on the keys of ``df``, returning its blocks and the membership join condition."""
    n_blocks = min(df.count() // _BLOOM_KEYS_PER_BLOCK + 1, _BLOOM_MAX_BLOCKS)
    block_id = pmod(xxhash64(key_hash), lit(n_blocks))
    bit_positions = {
        f"_word{i}": shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BLOOM_WORDS_PER_BLOCK)
    }
    one = lit(1).cast("long")
    words = (
        bit_or(call_function("shiftleft", one, position)).alias(word)
        for word, position in bit_positions.items()
    )
    blocks = stage(df.groupBy(block_id.alias("_block")).agg(*words))
    bit_checks = (
        getbit(word, position) == 1 for word, position in bit_positions.items()
    )
    return broadcast(blocks), reduce(and_, bit_checks, block_id == col("_block"))


def multi_lookup_join(df: DataFrame, lookups: Mapping[str, LookupTable]) -> DataFrame:
    """Left-join ``df`` to one lookup table per join key, detecting the hot keys for all joins in a single pass."""
    shuffle_keys = [key for key, lookup in lookups.items() if not lookup.is_small]
    salt_counts = (
        dict(zip(shuffle_keys, detect_hot_keys(df, [[key] for key in shuffle_keys])))
        if shuffle_keys
        else {}
    )
    for key, lookup in lookups.items():
        df = (
            lookup_join(df, lookup, key)
            if lookup.is_small
            else salted_join(df, lookup.rows, [key], "left", salt_counts[key])
        )
    return df


def detect_hot_keys(
    df: DataFrame, key_sets: Sequence[Sequence[str]]
) -> list[SaltCounts]:
    """Return salt counts per key set, proportional to each hot key's sample frequency and capped at its sampled rows."""
    hashes = posexplode(array(*(_key_hash(df, keys) for keys in key_sets))).alias(
        "key_set", "key"
    )
    key_counts = (
        df.sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
        .select(hashes)
        .rollup("key_set", "key")
        .count()
    )
    top_keys = (
        key_counts.filter("key_set IS NOT NULL")
        .orderBy(desc("count"))
        .take((_MAX_HOT_KEYS + 1) * len(key_sets))
    )
    n_sampled = max((n_rows for _, _, n_rows in top_keys), default=0)
    total_salts = _SALTS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salt_counts: list[SaltCounts] = [{} for _ in key_sets]
    for key_set, key, n_rows in top_keys:
        if (
            key is not None
            and (n_salts := min(n_rows, total_salts * n_rows // n_sampled)) > 1
        ):
            salt_counts[key_set][key] = n_salts
    return salt_counts


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_counts: SaltCounts,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys by the ``salt_counts`` from ``detect_hot_keys``.

    Only lookup rows with hot keys are replicated, once per salt, so salting affects load balance but never
    the result. Each salt is derived from the row's input partition id, join keys and integer and date columns.
    This spreads both duplicate rows and keys confined to one partition, and is deterministic across retries.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would repeat the copied rows")
    if not salt_counts:
        return df.join(lookup_df, list(keys), how)

    salt_count_map = create_map(
        *(lit(value).cast("long") for entry in salt_counts.items() for value in entry)
    )
    n_salts = coalesce(salt_count_map[_key_hash(df, keys)], lit(1))
    salt_columns = (quoted(name) for name, dtype in df.dtypes if dtype in _SALT_TYPES)
    row_hash = spark_partition_id() + F.hash(*keys, *salt_columns).cast("long")
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        df.withColumn("_salt", pmod(row_hash, n_salts))
        .join(replicated_df, [*keys, "_salt"], how)
        .drop("_salt")
    )


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the key columns, cast to their types in ``df`` so that both sides of a join hash consistently."""
    dtypes = dict(df.dtypes)
    return xxhash64(*(col(key).cast(dtypes[key]) for key in keys))


def as_of_join(
    df: DataFrame, history: DataFrame, keys: Sequence[str], date_column: str
) -> DataFrame:
    """Join each row to the latest ``history`` record for its key on or before its date.

    ``history`` must have one row per key and date; null dates sort first. It is unioned and sorted with the
    distinct dates of ``df``, so the calendar bounds the sort size per task and no range join is needed.
    Rows with a null key or date get no match.
    """
    join_keys = [*keys, date_column]
    value_columns = [name for name in history.columns if name not in join_keys]
    timeline = union_by_name(
        df.select(*join_keys).distinct(),
        history.select(*join_keys, struct(*value_columns).alias("_entry")),
    )
    is_left_row = col("_entry").isNull()
    fill_window = (
        Window.partitionBy(*keys)
        .orderBy(date_column, is_left_row)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = timeline.withColumn(
        "_latest", last("_entry", ignorenulls=True).over(fill_window)
    )
    return lookup_join(
        df, filled_df.filter(is_left_row).select(*join_keys, "_latest.*"), join_keys
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by a group-by replaces a multi-way outer join with one pre-aggregated shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
