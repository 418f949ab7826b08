"""Benchmark contamination detection, using containment search over MinHash signatures partitioned by size.

MinHash estimates Jaccard similarity, which is tiny between a short item and a long document even if the document
contains the whole item. Following Zhu et al., "LSH Ensemble: Internet-Scale Domain Search" (VLDB 2016), items are
partitioned by size, and for each partition documents are split into blocks no larger than its smallest item. For a given
permutation, an item's minimum shingle is in the document with probability equal to the containment, and if so is
the minimum of its block with probability at least 1/2. This holds wherever the shingles occur in the document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    array_union,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)

from tillbook.llm.arrays import (
    to_list_array,
    list_sums,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    make_text_udf,
)
from tillbook.llm.documents import select_texts
from tillbook.llm.words import (
    SHINGLE_WORDS,
    Words,
    compute_minhashes,
    permutation_multipliers,
    truncate_hashes,
)
from tillbook.sinks.scratch import stage

# Probability that candidate generation misses an item whose containment is exactly at the threshold.
_FALSE_NEGATIVE_RATE = 1e-7

# Size of the boolean prefilter. Most blocks match no item, and it rejects them without a binary search.
_FILTER_SIZE = 2**18

_MATCHES_TYPE = "array<struct<item_id: long, containment: double>>"


@dataclass(frozen=True)
class ContainmentRule:
    """Match settings: a document is contaminated if it contains at least ``percent`` of an item's distinct shingles.

    ``index_bytes`` is the approximate limit on benchmark text indexed and sent to the executors at once. Larger
    benchmarks are searched in multiple chunks.
    """

    percent: int = 80
    shingle_words: int = SHINGLE_WORDS
    index_bytes: int = 32 * 2**20

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")

    @property
    def n_permutations(self) -> int:
        """The number of MinHash permutations needed to meet the target false negative rate."""
        return ceil(log(_FALSE_NEGATIVE_RATE) / log(1 - self.percent / 200))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return ``doc_id``, ``is_contaminated`` and ``matches`` (each leaked ``item_id`` and its containment) per row.

    ``benchmark`` has ``item_id`` and ``text``. Words are case-insensitive runs of letters and digits, and an item shorter
    than a shingle must occur in full. Containment is exact over the 64-bit hashes of all shingles in the text.

    Documents and items with null text or no words never match. Null ids are passed through, duplicate documents each
    get a result row, and duplicate items are listed once. Other columns are ignored. Empty input returns no rows,
    and an empty benchmark flags no documents.
    """
    matched = _with_matches(select_texts(docs), benchmark, rule)
    return matched.select(
        "doc_id", (size("matches") > 0).alias("is_contaminated"), "matches"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, preserving all columns."""
    matched = _with_matches(
        docs.select("text", struct("*").alias("row")), benchmark, rule
    )
    return matched.filter(size("matches") == 0).select("row.*")


def _with_matches(
    df: DataFrame, benchmark: DataFrame, rule: ContainmentRule
) -> DataFrame:
    df = df.withColumn("matches", array().cast(_MATCHES_TYPE))
    for chunk_idx, items in enumerate(_parts(benchmark, rule)):
        matches = array_sort(
            array_union("matches", _BenchmarkIndex(items, rule).matches("text"))
        )
        df = (stage(df) if chunk_idx else df).withColumn("matches", matches)
    return df


def _parts(benchmark: DataFrame, rule: ContainmentRule) -> Iterator[pa.Table]:
    """Yield the distinct benchmark items, hash-partitioned into chunks of about ``rule.index_bytes``."""
    items = benchmark.select(
        col("item_id").cast("long"), make_valid_utf8("text").alias("text")
    ).distinct()
    n_bytes = (
        items.agg(F.sum(octet_length("text") + 4 * rule.n_permutations)).first()[0] or 0
    )
    n_chunks = ceil(n_bytes / rule.index_bytes)
    for chunk_idx in range(n_chunks):
        yield items.filter(
            col("text").isNotNull() & (pmod(xxhash64("*"), lit(n_chunks)) == chunk_idx)
        ).toArrow()


def _keys(permutation: np.ndarray, minhash: np.ndarray) -> np.ndarray:
    return permutation.astype(np.int64) << 32 | minhash


class _SizePartition:
    """An inverted index from (permutation, MinHash value) to the items of one size class."""

    def __init__(self, items: np.ndarray, signatures: np.ndarray) -> None:
        keys = _keys(np.arange(len(signatures))[:, None], signatures).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._items = np.tile(items, len(signatures))[order]
        self._may_occur = np.zeros(_FILTER_SIZE, bool)
        self._may_occur[signatures % _FILTER_SIZE] = True

    def collisions(self, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (block, item) pairs that collide under any permutation. Each column of ``signatures`` is a block."""
        permutation, block_idx = np.nonzero(
            self._may_occur.take(signatures & np.uint32(_FILTER_SIZE - 1))
        )
        keys = _keys(permutation, signatures[permutation, block_idx])
        starts = self._keys.searchsorted(keys)
        counts = self._keys.searchsorted(keys, "right") - starts
        return np.repeat(block_idx, counts), self._items[concat_ranges(starts, counts)]


class _BenchmarkIndex:
    """An index of benchmark items' shingle sets, partitioned by shingle width and power-of-two size class."""

    def __init__(self, items: pa.Table, rule: ContainmentRule) -> None:
        words = Words.plain(items["text"].combine_chunks())
        self._rule = rule
        self._item_ids = items["item_id"].combine_chunks()
        self._shingles, self._offsets = words.shingle_sets(rule.shingle_words)
        signatures = compute_minhashes(
            self._shingles, self._offsets, rule.n_permutations
        )
        widths = np.minimum(words.counts, rule.shingle_words)
        levels = np.frexp(np.diff(self._offsets))[1] - 1
        self._partitions: dict[int, dict[int, _SizePartition]] = {}
        for width, level in np.unique(
            np.column_stack([widths, levels])[widths > 0], axis=0
        ).tolist():
            item_idx = np.flatnonzero((widths == width) & (levels == level))
            self._partitions.setdefault(width, {})[level] = _SizePartition(
                item_idx, signatures[:, item_idx]
            )

    def matches(self, text: Column | str) -> Column:
        """Return an array column of the benchmark items contained in ``text``."""
        return make_text_udf(self._search, _MATCHES_TYPE)(text)

    def _search(self, texts: pa.Array) -> pa.Array:
        words = Words.plain(texts)
        overlaps = [np.empty((3, 0), np.int64)]
        for width, partitions in self._partitions.items():
            shingles, offsets = words.shingles(width)
            text_idx, item_idx = self._candidates(partitions, shingles, offsets)
            overlaps.append(
                np.stack(
                    [
                        text_idx,
                        item_idx,
                        self._n_shared(text_idx, item_idx, shingles, offsets),
                    ]
                )
            )
        text_idx, item_idx, n_shared = np.hstack(overlaps)
        sizes = self._offsets[item_idx + 1] - self._offsets[item_idx]
        match_idx = np.flatnonzero(100 * n_shared >= self._rule.percent * sizes)
        match_idx = match_idx[np.argsort(text_idx[match_idx])]
        fields = [
            self._item_ids.take(item_idx[match_idx]),
            n_shared[match_idx] / sizes[match_idx],
        ]
        matches = pa.StructArray.from_arrays(fields, ["item_id", "containment"])
        return to_list_array(
            matches, text_idx[match_idx].searchsorted(np.arange(len(texts) + 1))
        )

    def _candidates(
        self,
        partitions: dict[int, _SizePartition],
        shingles: np.ndarray,
        offsets: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (text, item) candidates, sorted by text. A colliding block yields one for each text it spans."""
        min_level = min(partitions)
        max_level = max(partitions)
        padded_hashes = np.resize(
            truncate_hashes(shingles), -(-len(shingles) >> max_level) << max_level
        )
        blocks = np.ascontiguousarray(padded_hashes.reshape(-1, 2**min_level).T)
        signatures = np.stack(
            [
                (blocks * factor).min(axis=0)
                for factor in permutation_multipliers(self._rule.n_permutations)
            ]
        )
        pairs = []
        for level in range(min_level, max_level + 1):
            if level > min_level:
                signatures = np.minimum(signatures[:, 0::2], signatures[:, 1::2])
            if level in partitions:
                block_idx, item_idx = partitions[level].collisions(signatures)
                first_text_idx = (
                    offsets[:-1].searchsorted(block_idx << level, "right") - 1
                )
                n_texts = (
                    offsets[:-1].searchsorted((block_idx + 1) << level) - first_text_idx
                )
                pairs.append(
                    concat_ranges(first_text_idx, n_texts) << 32
                    | np.repeat(item_idx, n_texts)
                )
        text_idx, item_idx = np.divmod(np.unique(np.concatenate(pairs)), 2**32)
        has_words = offsets[text_idx + 1] > offsets[text_idx]
        return text_idx[has_words], item_idx[has_words]

    def _n_shared(
        self,
        text_idx: np.ndarray,
        item_idx: np.ndarray,
        shingles: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Count the item's shingles that occur in the text, for each (text, item) pair."""
        n_shared = np.zeros(len(text_idx), np.int64)
        for start, end in pairwise(run_offsets(text_idx)):
            item_starts = self._offsets[item_idx[start:end]]
            sizes = self._offsets[item_idx[start:end] + 1] - item_starts
            text_shingles = np.sort(
                shingles[offsets[text_idx[start]] : offsets[text_idx[start] + 1]]
            )
            item_shingles = self._shingles[concat_ranges(item_starts, sizes)]
            is_shared = (
                text_shingles.take(
                    text_shingles.searchsorted(item_shingles), mode="clip"
                )
                == item_shingles
            )
            n_shared[start:end] = list_sums(
                is_shared, lengths_to_offsets(sizes), np.int64
            )
        return n_shared
