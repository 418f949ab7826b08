"""Test the permutation index against brute-force nearest-neighbour search."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows_equal
from tests.history import executions, plans
from tests.llm.corpus import add_conflicting_columns
from tillbook.llm import neighbours
from tillbook.llm.neighbours import PermutationIndex


def make_vectors_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def test_inverted_index_footrule_distances_match_brute_force():
    points = np.random.default_rng(1).normal(size=(60, 5))
    pivots = points[:20]
    vectors = points[20:]
    prefix = 6
    segment = pa.table(
        {"segment": [0] * 40, "vec_id": range(40), "vector": vectors.tolist()}
    )
    distances = neighbours._footrule_distances(
        neighbours._build_inverted_index(segment, pivots, prefix),
        40,
        vectors[:3],
        pivots,
        prefix,
    )
    ranks = (
        np.linalg.norm(vectors[:, None] - pivots, axis=2)
        .argsort()
        .argsort()
        .clip(max=prefix)
    )
    assert (distances == np.abs(ranks[:3, None] - ranks).sum(axis=2)).all()


@pytest.mark.parametrize("prefix", [1, 15, 16, 255, 256, 400])
def test_footrule_distances_do_not_overflow_at_any_prefix(prefix):
    points = np.random.default_rng(1).normal(size=(440, 5))
    pivots, vectors = points[:400], points[400:]
    segment = pa.table(
        {"segment": [0] * 40, "vec_id": range(40), "vector": vectors.tolist()}
    )
    distances = neighbours._footrule_distances(
        neighbours._build_inverted_index(segment, pivots, prefix),
        40,
        vectors,
        pivots,
        prefix,
    )
    ranks = (
        np.linalg.norm(vectors[:, None] - pivots, axis=2)
        .argsort()
        .argsort()
        .clip(max=prefix)
    )
    assert (distances == np.abs(ranks[:, None] - ranks).sum(axis=2)).all()


def test_reranking_stores_distances_only_for_candidate_pairs():
    points = np.random.default_rng(1).normal(size=(1000, 8))
    prefix = 16
    pivots = points[:64]
    segment = pa.table(
        {"segment": [0] * 1000, "vec_id": range(1000), "vector": points.tolist()}
    )
    queries = pa.table({"query_id": range(1000), "vector": points.tolist()})
    tile = pa.concat_tables([segment, queries], promote_options="default")
    tracemalloc.start()
    try:
        result = neighbours._search(tile, pivots, prefix, k=3, depth=30, skip_own=True)
        current_bytes, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert result.num_rows == 3 * len(points)
    # Storing a distance and a sort index for all pairs would take 16 bytes per pair.
    assert peak_bytes - current_bytes < 16 * len(points) ** 2


def test_ties_are_broken_by_smallest_id_across_segments_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_BLOCK_QUERIES", 1)
    points = np.random.default_rng(1).normal(size=(900, 8))
    points[::3] = points[0]
    vectors_df = make_vectors_df(spark, list(enumerate(points.tolist())))
    index = PermutationIndex.build(vectors_df, segment_rows=300)
    result = index.search(vectors_df.filter("vec_id IN (3, 600, 603)"), k=2).drop(
        "distance"
    )
    assert_rows_equal(
        result,
        [(3, 1, 0), (3, 2, 6), (600, 1, 0), (600, 2, 3), (603, 1, 0), (603, 2, 3)],
    )
    assert_rows_equal(
        index.search(vectors_df.filter("vec_id = 1"), k=1, skip_own_id=False),
        [(1, 1, 1, 0.0)],
    )


def test_inverted_index_stays_local_to_search_task(spark):
    vectors_df = make_vectors_df(
        spark, list(enumerate(np.random.default_rng(1).normal(size=(50, 4)).tolist()))
    )
    with executions(spark) as executed_queries:
        assert (
            len(PermutationIndex.build(vectors_df).search(vectors_df, k=1).collect())
            == 50
        )
    assert "FlatMapGroupsInArrow" in plans(executed_queries) and "members" not in plans(
        executed_queries
    )


def test_dense_cluster_does_not_degrade_recall(spark):
    points = np.random.default_rng(1).normal(size=(4000, 64))
    points[::3] = points[0] + 1e-3 * points[::3]
    vectors_df = make_vectors_df(spark, list(enumerate(points.tolist())))
    result = (
        PermutationIndex.build(vectors_df)
        .search(vectors_df.filter("vec_id < 60"))
        .select("query_id", "vec_id")
        .collect()
    )
    ground_truth = {
        (i, j)
        for i in range(60)
        for j in np.linalg.norm(points - points[i], axis=1).argsort()[1:11]
    }
    assert len(ground_truth.intersection(map(tuple, result))) >= 0.9 * len(ground_truth)


def test_ignores_invalid_vectors(spark):
    valid_rows = [(1, [1.0, 1.0]), (2, [4.0, 5.0]), (2, [4.0, 5.0]), (2, [9.0, 9.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, (None, [1.0, 2.0]), *enumerate(invalid_vectors, 3)]
    )
    assert_rows_equal(
        PermutationIndex.build(vectors_df).search(vectors_df),
        [(1, 1, 2, 5.0), (2, 1, 1, 5.0)],
    )


@pytest.mark.parametrize(
    ("indexed", "asked"),
    [([], []), ([], [(1, [1.0])]), ([(1, [1.0])], []), ([(1, [1.0])],) * 2],
)
def test_search_returns_no_rows_without_candidate_pairs(spark, indexed, asked):
    assert (
        PermutationIndex.build(make_vectors_df(spark, indexed))
        .search(make_vectors_df(spark, asked))
        .collect()
        == []
    )
