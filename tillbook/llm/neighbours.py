"""Approximate nearest neighbour search with a permutation index.

Nearby vectors rank the pivots in a similar order by distance. Each vector is added to the posting lists of its nearest
pivots, along with each pivot's rank. A query reads the posting lists of its own nearest pivots, orders the candidates
by Spearman's footrule, and reranks the best by exact distance. See Amato, Gennaro and Savino, "MI-File: Using Inverted
Files for Scalable Approximate Similarity Search" (2014).

The index is hash-partitioned by id into segments of bounded size, so neither a hot pivot nor a heavily duplicated
vector causes task skew. Each segment is searched with query blocks of bounded size. Its inverted index is built in the
search task, because rebuilding it is cheaper than storing and shuffling it.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tillbook.llm.arrays import (
    to_list_array,
    flatten_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from tillbook.llm.documents import sample_by_hash
from tillbook.operators.joins import union_by_name
from tillbook.operators.ordering import deduplicate_by_key, top_k
from tillbook.sinks.scratch import stage

_BLOCK_QUERIES = 1024

# Sample size for pivot selection, as a multiple of the number of pivots.
PIVOT_SAMPLE_FACTOR = 4

# Footrule distances that differ by less than this fraction of the maximum distance are treated as ties.
_TIE_TOLERANCE = 0.02


@dataclass(frozen=True)
class PermutationIndex:
    """An index of ``pivots`` and segmented ``vectors``, whose posting lists are built at search time.

    Vectors are excluded from both the index and the queries if they are null or all zero, contain a null or non-finite
    component, have a null id or do not have the most common dimension. Duplicate ids keep the vector that sorts first.
    Other columns are ignored, and an index built from empty input returns no results.
    """

    pivots: np.ndarray
    prefix: int
    n_segments: int
    vectors: DataFrame

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        n_pivots: int = 512,
        prefix: int = 128,
        segment_rows: int = 2048,
    ) -> "PermutationIndex":
        """Index each row of ``embeddings`` (``vec_id``, ``embedding``) by its ``prefix`` nearest pivots.

        Only pivot selection uses sampling: a deterministic sample of ``PIVOT_SAMPLE_FACTOR * n_pivots`` rows.
        """
        valid_vectors = stage(_select_valid_vectors(embeddings))
        most_common_dim = (
            valid_vectors.groupBy(size("vector").alias("length"))
            .count()
            .orderBy(desc("count"), "length")
            .first()
        )
        dim, n_rows = most_common_dim or (1, 0)
        n_segments = max(ceil(n_rows / segment_rows), 1)
        vectors = valid_vectors.filter(size("vector") == dim)
        sample = sample_by_hash(
            vectors, "vec_id", n_rows, PIVOT_SAMPLE_FACTOR * n_pivots
        ).toArrow()
        pivots = _select_farthest_first_pivots(
            _to_matrix(sample["vector"], dim), n_pivots
        )
        prefix = min(prefix, len(pivots))

        vectors = vectors.withColumn(
            "segment", pmod(xxhash64("vec_id"), lit(n_segments))
        )
        return cls(pivots, prefix, n_segments, vectors)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        rerank: int = 10,
        skip_own_id: bool = True,
    ) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each query, by Euclidean distance in double precision.

        ``queries`` has ``vec_id`` and ``embedding``. In each segment, the ``rerank * k`` vectors with the smallest
        footrule distance are reranked by exact distance, along with any near ties, such as a cluster of near
        duplicates. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``distance``; ties are broken by ascending
        ``vec_id``.
        """
        valid_queries = stage(
            _select_valid_vectors(queries).filter(
                size("vector") == self.pivots.shape[1]
            )
        )
        n_blocks = max(ceil(valid_queries.count() / _BLOCK_QUERIES), 1)
        replicated_index = self.vectors.withColumn("block", _explode_range(n_blocks))
        query_blocks = valid_queries.select(
            col("vec_id").alias("query_id"),
            "vector",
            pmod(xxhash64("vec_id"), lit(n_blocks)).alias("block"),
            _explode_range(self.n_segments).alias("segment"),
        )
        search_tile = partial(
            _search,
            pivots=self.pivots,
            prefix=self.prefix,
            k=k,
            depth=rerank * k,
            skip_own=skip_own_id,
        )
        tiles = union_by_name(replicated_index, query_blocks).groupBy(
            "segment", "block"
        )
        candidates = tiles.applyInArrow(
            lambda tile: search_tile(tile),
            "query_id long, vec_id long, distance double",
        )
        nearest = top_k(candidates, ["query_id"], ["distance", "vec_id"], k)
        return nearest.select(
            "query_id", col("position").alias("rank"), "vec_id", "distance"
        )


def _select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )
    return deduplicate_by_key(vectors.filter(is_valid), ["vec_id"], ["vector"])


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1)))


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    return flatten_list_array(vectors.combine_chunks())[0].reshape(-1, dim)


def _select_farthest_first_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select distinct pivots by farthest-first traversal, so that duplicate vectors yield at most one pivot."""
    pivot_indices = []
    min_sq_distances = np.full(len(sample), np.inf)
    while len(pivot_indices) < n_pivots and min_sq_distances.any():
        pivot_indices.append(min_sq_distances.argmax())
        min_sq_distances = np.minimum(
            min_sq_distances, np.square(sample - sample[pivot_indices[-1]]).sum(axis=1)
        )
    return sample[pivot_indices]


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """Return the indices of each vector's ``prefix`` nearest pivots, nearest first."""
    centroid = pivots.mean(axis=0)
    distance_scores = (
        np.square(pivots - centroid).sum(axis=1)
        - 2 * (vectors - centroid) @ (pivots - centroid).T
    )
    return np.argsort(distance_scores, axis=1)[:, :prefix].astype(
        np.min_scalar_type(len(pivots))
    )


def _build_posting_lists(
    vectors: np.ndarray, pivots: np.ndarray, prefix: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build each pivot's posting list as flat arrays: vector indices, the pivot's rank for each vector, and offsets."""
    nearest = _nearest_pivots(vectors, pivots, prefix).ravel()
    vector_indices, ranks = np.divmod(
        np.argsort(nearest, kind="stable").astype(np.int32), prefix
    )
    return (
        vector_indices,
        ranks,
        lengths_to_offsets(np.bincount(nearest, minlength=len(pivots))),
    )


def _build_inverted_index(
    segment: pa.Table, pivots: np.ndarray, prefix: int
) -> pa.Table:
    """Build a segment's inverted index, one row per pivot. Vectors are referenced by position in ``vec_id`` order."""
    vector_indices, ranks, offsets = _build_posting_lists(
        _to_matrix(segment.sort_by("vec_id")["vector"], pivots.shape[1]), pivots, prefix
    )
    return pa.table(
        {
            "members": to_list_array(vector_indices, offsets),
            "ranks": to_list_array(ranks, offsets),
        }
    )


def _footrule_distances(
    inverted_index: pa.Table,
    n_vectors: int,
    queries: np.ndarray,
    pivots: np.ndarray,
    prefix: int,
) -> np.ndarray:
    """Compute Spearman's footrule, the sum of absolute rank differences, between each query and each vector.

    Pivots outside the prefix are ranked just after it. Rankings with no pivot in common have the maximum distance,
    and each shared pivot reduces it.
    """
    max_distance = prefix * (prefix + 1)
    vector_indices, offsets = flatten_list_array(
        inverted_index["members"].combine_chunks()
    )
    # Every query reads these weights, so use the smallest dtype that can hold their sums.
    weights = np.zeros((len(pivots), n_vectors), np.min_scalar_type(max_distance))
    weights[offsets_to_parent_indices(offsets), vector_indices] = (
        prefix - flatten_list_array(inverted_index["ranks"].combine_chunks())[0]
    )
    query_weights = (prefix - np.arange(prefix))[:, None].astype(weights.dtype)
    overlap = np.empty((len(queries), n_vectors), np.int32)
    for query_idx, nearest in enumerate(_nearest_pivots(queries, pivots, prefix)):
        overlap[query_idx] = np.minimum(weights[nearest], query_weights).sum(
            axis=0, dtype=weights.dtype
        )
    return max_distance - 2 * overlap


def _search(
    tile: pa.Table, pivots: np.ndarray, prefix: int, k: int, depth: int, skip_own: bool
) -> pa.Table:
    """Return the top ``k`` neighbours within one segment for each query in one block."""
    index_rows, query_rows = (
        tile.filter(pc.field(key).is_valid()).sort_by(key)
        for key in ("vec_id", "query_id")
    )
    ids = index_rows["vec_id"].to_numpy()
    query_ids = query_rows["query_id"].to_numpy()
    vectors = _to_matrix(index_rows["vector"], pivots.shape[1])
    queries = _to_matrix(query_rows["vector"], pivots.shape[1])

    footrules = _footrule_distances(
        _build_inverted_index(index_rows, pivots, prefix),
        len(ids),
        queries,
        pivots,
        prefix,
    )
    smallest_footrules = np.sort(footrules, axis=1)[:, : depth + 1]
    cutoffs = smallest_footrules.max(
        axis=1, keepdims=True, initial=0
    ) + _TIE_TOLERANCE * prefix * (prefix + 1)
    is_candidate = (footrules <= cutoffs) & ~(skip_own & (ids == query_ids[:, None]))

    indices = np.full((len(queries), min(k, len(ids))), -1)
    distances = np.empty(indices.shape)
    for query_idx, query in enumerate(queries):
        candidates = np.flatnonzero(is_candidate[query_idx])
        exact_distances = np.sqrt(np.square(vectors[candidates] - query).sum(axis=1))
        nearest = np.argsort(exact_distances, kind="stable")[:k]
        indices[query_idx, : len(nearest)], distances[query_idx, : len(nearest)] = (
            candidates[nearest],
            exact_distances[nearest],
        )
    hits = np.nonzero(indices >= 0)
    return pa.table(
        {
            "query_id": query_ids[hits[0]],
            "vec_id": ids[indices[hits]],
            "distance": distances[hits],
        }
    )
