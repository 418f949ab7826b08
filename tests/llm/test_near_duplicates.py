"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import re
from itertools import combinations

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    replace_random_words,
    make_docs_df,
    generate_text,
    shingle_set,
)
from tillbook.llm import crowds
from tillbook.llm.forest import LSHForest, search_trees
from tillbook.llm.near_duplicates import drop_near_duplicates, near_duplicates


def brute_force_near_duplicates(rows, threshold_pct):
    shingles = {
        doc_id: shingle_set(re.findall(rb"\S+", (text or "").encode().lower()))
        for doc_id, text in rows
    }
    component = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        n_shared = len(shingles[a] & shingles[b])
        if n_shared and 100 * n_shared >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        ):
            low, high = sorted((component[a], component[b]))
            component = {
                doc_id: low if root == high else root
                for doc_id, root in component.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), component[doc_id], component[doc_id] == doc_id)
        for doc_id, _ in rows
    ]


def test_threshold_transitive_matches_short_texts_and_edge_case_rows(spark):
    words = generate_text(1, 104).split()
    chain_words = generate_text(2, 400).split()
    long_text = generate_text(3, 100_000)
    rows = [(1, " ".join(words)), (2, " ".join(words[:89])), (3, " ".join(words[16:]))]
    rows += [
        (40 - step, " ".join(chain_words[10 * step : 10 * step + 200]))
        for step in range(20)
    ]
    rows += [
        (50, "Two\tWORDS"),
        (51, " two\nwords "),
        (52, "two words."),
        (53, "É"),
        (54, "é"),
        (55, "a\xa0b"),
    ]
    rows += [(56, "a b"), (57, "a " * 9), (58, "a " * 5), (59, "a " * 4)]
    rows += [
        (60, None),
        (61, ""),
        (62, " \n"),
        (63, ""),
        (70, long_text),
        (-(2**62), replace_random_words(long_text, 1, 500)),
    ]
    rows += [rows[0], rows[1]]
    expected = brute_force_near_duplicates(rows, 85)
    assert [row[2] for row in expected[:5]] == [1, 1, 3, 21, 21]
    assert_rows_equal(
        near_duplicates(make_docs_df(spark, rows), LSHForest(85)), expected
    )


@pytest.mark.usefixtures("no_broadcast")
def test_dense_clusters_near_threshold_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(crowds, "_BLOCK_WEIGHT", 2**16)
    monkeypatch.setattr(crowds, "_MATRIX_COLUMNS", 64)
    borderline_text = generate_text(1, 170)
    similar_text = generate_text(2, 300)
    boilerplate = generate_text(3, 100)
    rows = [(i, replace_random_words(borderline_text, i, 2)) for i in range(400)]
    rows += [
        (i, replace_random_words(similar_text, i, 1 + i % 5)) for i in range(400, 550)
    ] + [(i, similar_text) for i in range(550, 650)]
    rows += [
        (i, f"{boilerplate} {generate_text(i // 2, 30)} {i}") for i in range(650, 800)
    ]
    expected = brute_force_near_duplicates(rows, 85)
    assert 20 < sum(is_canonical for *_, is_canonical in expected[:400]) < 380
    assert_rows_equal(
        near_duplicates(make_docs_df(spark, rows), LSHForest(85)), expected
    )


def test_variants_of_one_text_are_clustered_without_tiled_comparison(
    spark, monkeypatch
):
    tile_row_counts, build_tiles = [], crowds._tiles
    monkeypatch.setattr(
        crowds,
        "_tiles",
        lambda members: tile_row_counts.append(build_tiles(members).count())
        or build_tiles(members),
    )
    original = generate_text(1, 200)
    rows = [(i, replace_random_words(original, i, 1 + i % 6)) for i in range(300)] + [
        (300, original)
    ]
    assert_rows_equal(
        near_duplicates(make_docs_df(spark, rows), LSHForest(85)),
        brute_force_near_duplicates(rows, 85),
    )
    assert tile_row_counts == [0]


def test_trees_split_only_nodes_exceeding_leaf_size(spark):
    paths = {
        1: 1 << 16,
        2: 1 << 16 | 0xFFFF,
        3: 2 << 16,
        4: 2 << 16 | 0x3000,
        5: 2 << 16 | 0x4000,
        6: 3 << 16,
    }
    members = spark.createDataFrame(
        [(i, 10, [path]) for i, path in paths.items()],
        ["doc_id", "n_shingles", "paths"],
    )
    neighbours, _ = search_trees(members, LSHForest(leaf_size=2))
    assert_rows_equal(neighbours, [(2, 1, 0), (4, 3, 1)])


def test_rejects_too_few_trees():
    with pytest.raises(ValueError, match="too few"):
        LSHForest(percent=20, n_trees=8)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    expected = [
        (1, text),
        (4, None),
        (5, None),
        (None, text),
        (None, text),
        (6, text),
        (6, other_text),
    ]
    docs = make_docs_df(
        spark,
        [
            *expected,
            (1, text),
            (2, text),
            (2, text),
            (3, replace_random_words(text, 1, 3)),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows_equal(deduplicated, make_docs_df(spark, expected))


def test_empty_table(spark):
    assert drop_near_duplicates(make_docs_df(spark, [])).collect() == []
