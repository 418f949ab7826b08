"""An LSH forest, based on Bawa, Condie and Ganesan, "LSH Forest: Self-Tuning Indexes for Similarity Search" (WWW 2005).

Each tree is represented by sorting the documents by a *path* of MinHash labels, so that those with the longest common
prefix are adjacent. A path is a 64-bit integer: a 48-bit hash of the tree index and the leading labels identifies a
*region* (an LSH bucket), and eight more 2-bit labels subdivide oversized regions.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from tillbook.llm.arrays import chain, mix64
from tillbook.llm.words import compute_minhashes
from tillbook.sinks.scratch import stage

# Minimum number of regions that similar documents are expected to share. A pair exactly at the similarity threshold
# shares fewer with probability at most ``_FALSE_NEGATIVE_RATE``.
SHARED_REGIONS = 3
_FALSE_NEGATIVE_RATE = 2e-5

_MAX_REGION_LABELS = 8
_DEEP_LABELS = 8
_LABEL_BITS = 2
_DEEP_BITS = _DEEP_LABELS * _LABEL_BITS


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest for finding sets with a Jaccard similarity of at least ``percent / 100``."""

    percent: int = 80
    n_trees: int = 32
    leaf_size: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.leaf_size < 1:
            raise ValueError("percent must be from 1 to 100 and leaf_size positive")
        if self.miss_rate(1) > _FALSE_NEGATIVE_RATE:
            raise ValueError(
                f"{self.n_trees} trees are too few for a similarity of {self.percent}%"
            )

    def miss_rate(self, n_labels: int) -> float:
        """Return the probability that a pair at the threshold shares too few regions of prefix length ``n_labels``."""
        p_collision = (self.percent / 100) ** n_labels
        collision_counts = range(min(SHARED_REGIONS, self.n_trees + 1))
        return sum(
            comb(self.n_trees, n)
            * p_collision**n
            * (1 - p_collision) ** (self.n_trees - n)
            for n in collision_counts
        )

    @property
    def region_labels(self) -> int:
        """The prefix length that candidates must share: the longest that meets the target false negative rate."""
        return max(
            n
            for n in range(1, _MAX_REGION_LABELS + 1)
            if self.miss_rate(n) <= _FALSE_NEGATIVE_RATE
        )

    def paths(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the paths as a matrix with one row per shingle set and one column per tree."""
        n_labels = self.region_labels + _DEEP_LABELS
        labels = mix64(
            compute_minhashes(shingles, offsets, n_labels * self.n_trees)
        ).reshape(n_labels, self.n_trees, -1)
        paths = reduce(
            chain,
            labels[_DEEP_LABELS:],
            mix64(np.arange(self.n_trees))[:, None] + np.zeros_like(labels[0]),
        )
        for label in labels[:_DEEP_LABELS]:
            paths = paths << np.uint64(_LABEL_BITS) | label >> np.uint64(
                64 - _LABEL_BITS
            )
        return paths.T.astype(np.int64)


def search_trees(sketches: DataFrame, forest: LSHForest) -> tuple[DataFrame, DataFrame]:
    """Find candidate pairs and dense regions in ``sketches`` (``doc_id``, ``n_shingles``, ``paths``).

    Returns two DataFrames. The first (``high``, ``low``, ``depth``) holds pairs that share a leaf: the shallowest node
    with at most ``leaf_size`` documents, ``depth`` labels below its region. The second (``doc_id``, ``region``) holds
    the members of dense regions, meaning those that do not fit in one leaf. The trees are range-partitioned evenly,
    so even a very large region is spread across tasks and causes no skew.
    """
    entries = sketches.select("doc_id", "n_shingles", explode("paths").alias("path"))
    trees = entries.repartitionByRange("path", "doc_id").sortWithinPartitions(
        "path", "doc_id"
    )
    pairs = stage(
        trees.mapInArrow(
            partial(_generate_candidate_pairs, forest=forest),
            "high long, low long, depth int, region long",
        )
    )
    neighbours = pairs.filter("high > low").select("high", "low", "depth")
    return neighbours, pairs.filter("high = low").selectExpr("high AS doc_id", "region")


def _generate_candidate_pairs(
    batches: Iterable[pa.RecordBatch], forest: LSHForest
) -> Iterator[pa.RecordBatch]:
    """Yield same-leaf pairs that pass the Jaccard size filter, plus a self-pair for each entry in a dense region."""
    for batch in batches:
        ids, sizes, paths = (
            batch[name].to_numpy() for name in ("doc_id", "n_shingles", "path")
        )
        regions = paths >> _DEEP_BITS
        depths = _leaf_depths(paths, forest.leaf_size)
        # The first and last regions may span a batch boundary, so treat them as dense too.
        indices_by_offset = [
            np.flatnonzero(
                (depths > 0) | (regions == regions[0]) | (regions == regions[-1])
            )
        ]
        for offset in range(1, forest.leaf_size):
            same_leaf = (
                _common_prefix_length(paths[:-offset], paths[offset:])
                >= depths[:-offset]
            )
            min_sizes = np.minimum(sizes[:-offset], sizes[offset:])
            max_sizes = np.maximum(sizes[:-offset], sizes[offset:])
            indices_by_offset.append(
                np.flatnonzero(
                    same_leaf & (100 * min_sizes >= forest.percent * max_sizes)
                )
            )
        left = np.concatenate(indices_by_offset)
        right = np.concatenate(
            [indices + offset for offset, indices in enumerate(indices_by_offset)]
        )
        high = np.maximum(ids[left], ids[right])
        low = np.minimum(ids[left], ids[right])
        yield pa.record_batch(
            {"high": high, "low": low, "depth": depths[left], "region": regions[left]}
        )


def _leaf_depths(paths: np.ndarray, leaf_size: int) -> np.ndarray:
    """Return one plus the longest prefix each entry shares with ``leaf_size`` others, capped at ``_DEEP_LABELS``."""
    prefix_lengths = _common_prefix_length(paths[:-leaf_size], paths[leaf_size:])
    depths = np.zeros(len(paths), np.int32)
    for offset in range(leaf_size + 1):
        depths_view = depths[offset : offset + len(prefix_lengths)]
        depths_view[:] = np.maximum(depths_view, prefix_lengths + 1)
    return np.minimum(depths, _DEEP_LABELS)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the number of leading labels two paths share below their region, or -1 if their regions differ."""
    label_thresholds = np.uint64(1) << np.arange(
        0, _DEEP_BITS + 1, _LABEL_BITS, dtype=np.uint64
    )
    return _DEEP_LABELS - np.searchsorted(
        label_thresholds, (left ^ right).view(np.uint64), "right"
    )
