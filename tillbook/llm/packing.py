"""Length-bucketed training batches, with bucket boundaries chosen to minimise padding.

Every sequence is padded to the upper boundary of its bucket. The boundaries are computed by dynamic programming over
the histogram of all sequence lengths, which has at most ``max_length`` rows regardless of corpus size.
"""

from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    collect_list,
    concat,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from tillbook.llm.arrays import lengths_to_offsets
from tillbook.llm.documents import add_group_row_number, select_texts
from tillbook.llm.tokens import Tokenizer
from tillbook.operators.joins import union_by_name
from tillbook.sinks.scratch import stage

# Row numbers are computed over this many subpartitions per bucket, so that no task sorts a whole bucket.
_N_SUBPARTITIONS = 4096


@dataclass(frozen=True)
class PackingConfig:
    """Limits on sequence length, number of buckets and tokens per batch (including padding)."""

    max_length: int = 2048
    n_buckets: int = 16
    token_budget: int = 65_536

    def __post_init__(self) -> None:
        if not 0 < self.max_length <= self.token_budget or self.n_buckets < 1:
            raise ValueError(
                "There must be a bucket, and room in a batch for one sequence of max_length"
            )


def plan_batches(
    docs: DataFrame, tokenizer: Tokenizer, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Split documents into sequences and assign them to batches, dropping no tokens. Returns one row per sequence.

    A text longer than ``max_length`` is split into several sequences, each with ``doc_id``, a 0-based ``piece``,
    ``token_start`` and ``n_tokens``. Each is assigned a ``bucket`` with its ``padded_length``, a ``batch_id`` and a
    ``position`` in the batch; the last two are consecutive from 0. Sequences in a bucket are ordered by a hash, with
    ties broken by id, and only the bucket's last batch can be partial.

    A null or empty text yields one row with zero tokens and a null bucket and batch. Null ids are preserved, and
    duplicate rows are packed separately. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    token_counts = select_texts(docs).select(
        "doc_id", tokenizer.count("text").alias("length")
    )
    return _assign_batches(_split_into_sequences(token_counts, config), config)


def build_batches(
    docs: DataFrame,
    tokenizer: Tokenizer,
    pad_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Build the batches described by ``plan_batches``, with ``batch_id``, ``padded_length`` and ordered ``sequences``.

    Each sequence has its ``position``, ``doc_id``, ``piece``, ``n_tokens`` and ``token_ids`` padded with ``pad_id``.
    """
    encoded = select_texts(docs).select(
        "doc_id", tokenizer.encode("text").alias("token_ids")
    )
    sequences = _split_into_sequences(
        encoded.withColumn("length", F.size("token_ids").cast("long")), config
    )
    token_slice = F.slice("token_ids", (col("token_start") + 1).cast("int"), "n_tokens")
    batched = _assign_batches(
        sequences.withColumn("token_ids", token_slice), config
    ).filter("n_tokens > 0")
    padded = concat(
        "token_ids", array_repeat(lit(pad_id), col("padded_length") - col("n_tokens"))
    )
    sequence = struct(
        "position", "doc_id", "piece", "n_tokens", padded.alias("token_ids")
    )
    return batched.groupBy("batch_id", "padded_length").agg(
        sort_array(collect_list(sequence)).alias("sequences")
    )


def optimal_boundaries(histogram: dict[int, int], n_buckets: int) -> list[int]:
    """Return the ascending upper bounds of at most ``n_buckets`` buckets that minimise padding for a length histogram.

    The optimal start of the last bucket is non-decreasing in its end, so divide-and-conquer optimisation solves each
    additional bucket in O(n log n) time.
    """
    lengths = sorted(histogram)
    cumulative_counts = lengths_to_offsets([histogram[length] for length in lengths])
    costs = cumulative_counts * np.array([0, *lengths])
    backpointers = [np.zeros(len(costs), int)]
    for _ in range(min(n_buckets, len(lengths)) - 1):
        prev_costs, costs, best_start = costs, costs.copy(), np.zeros(len(costs), int)
        stack = [(1, len(lengths), 0, len(lengths))]
        while stack:
            min_end, max_end, min_start, max_start = stack.pop()
            end = (min_end + max_end) // 2
            starts = slice(min_start, min(max_start + 1, end))
            candidate_costs = (
                prev_costs[starts]
                + (cumulative_counts[end] - cumulative_counts[starts])
                * lengths[end - 1]
            )
            best_start[end], costs[end] = (
                min_start + candidate_costs.argmin(),
                candidate_costs.min(),
            )
            halves = (min_end, end - 1, min_start, best_start[end]), (
                end + 1,
                max_end,
                best_start[end],
                max_start,
            )
            stack += [half for half in halves if half[0] <= half[1]]
        backpointers.append(best_start)

    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = backpointers.pop()[end]
    return boundaries[::-1]


def _split_into_sequences(docs: DataFrame, config: PackingConfig) -> DataFrame:
    """Split documents into sequences of at most ``max_length`` tokens, using the token count in ``length``."""
    starts = F.sequence(
        lit(0), greatest(col("length") - 1, lit(0)), lit(config.max_length)
    )
    n_tokens = least(col("length") - col("token_start"), lit(config.max_length)).cast(
        "int"
    )
    sequences = docs.select("*", posexplode(starts).alias("piece", "token_start"))
    return sequences.withColumn("n_tokens", n_tokens).drop("length")


def _assign_batches(sequences: DataFrame, config: PackingConfig) -> DataFrame:
    sequences = stage(sequences)
    non_empty = sequences.filter("n_tokens > 0")
    histogram = dict(non_empty.groupBy("n_tokens").count().collect())
    boundaries = optimal_boundaries(histogram, config.n_buckets) or [config.max_length]
    batch_sizes = [config.token_budget // boundary for boundary in boundaries]
    bucket_counts = [0] * len(boundaries)
    for length, count in histogram.items():
        bucket_counts[bisect_left(boundaries, length)] += count
    batch_offsets = list(
        accumulate(
            (-(-count // size) for count, size in zip(bucket_counts, batch_sizes)),
            initial=0,
        )
    )

    bucket = sum((col("n_tokens") > boundary).cast("int") for boundary in boundaries)
    sort_hash = xxhash64("doc_id", "piece", "n_tokens")
    bucketed = non_empty.withColumns(
        {
            "bucket": bucket,
            "draw": sort_hash,
            "lane": pmod(sort_hash, lit(_N_SUBPARTITIONS)),
        }
    )
    numbered = add_group_row_number(
        bucketed, "bucket", "lane", ["draw", *sequences.columns], "place"
    )
    batch_size = get(lit(batch_sizes), "bucket")
    batch_offset = get(lit(batch_offsets).cast("array<long>"), "bucket")
    batched = numbered.select(
        *sequences.columns,
        "bucket",
        get(lit(boundaries), "bucket").alias("padded_length"),
        (batch_offset + call_function("div", "place", batch_size)).alias("batch_id"),
        (col("place") % batch_size).cast("int").alias("position"),
    )
    return union_by_name(batched, sequences.filter("n_tokens = 0"))
