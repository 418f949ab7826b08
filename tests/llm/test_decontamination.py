"""Test containment search against a brute-force comparison of every benchmark item with every document."""

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    replace_random_words,
    make_docs_df,
    tokenize_words,
    generate_text,
    shingle_set,
)
from tillbook.llm.decontamination import (
    ContainmentRule,
    drop_contaminated,
    find_contamination,
)


def brute_force_contamination(rows, items, threshold_pct=80):
    item_shingles = sorted(
        (item_id, shingle_set(tokenize_words(text)))
        for item_id, text in set(items)
        if tokenize_words(text)
    )
    widths = {len(shingle) for _, shingles in item_shingles for shingle in shingles}
    for doc_id, text in rows:
        doc_shingles = set().union(
            *(shingle_set(tokenize_words(text), width) for width in widths)
        )
        overlaps = (
            (item_id, len(doc_shingles & shingles), len(shingles))
            for item_id, shingles in item_shingles
        )
        matches = [
            (item_id, n / size)
            for item_id, n, size in overlaps
            if 100 * n >= threshold_pct * size
        ]
        yield doc_id, bool(matches), matches


@pytest.mark.parametrize(
    "rule", [ContainmentRule(), ContainmentRule(percent=50, index_bytes=5000)]
)
def test_items_of_all_sizes_match_brute_force(spark, rule):
    items = [
        (n, generate_text(n, n))
        for n in (2, 4, 5, 6, 9, 14, 20, 35, 36, 37, 70, 150, 900)
    ]
    rows = [
        (
            n,
            f"{generate_text(n + 1000, 300)} {text.upper()}… {generate_text(n + 2000, 300)}",
        )
        for n, text in items
    ]
    rows += [(-n, text) for n, text in items]
    rows += [
        (
            n * 100 + k,
            f"{generate_text(k + 3000, 40)} {replace_random_words(text, k, k)}",
        )
        for n, text in items[4:]
        for k in range(1, 7)
    ]
    long_item = items[-2][1]
    rows.append(
        (7, f"{long_item[:500]} {generate_text(4000, 150_000)} {long_item[500:]}")
    )
    expected = list(brute_force_contamination(rows, items, rule.percent))
    assert expected[-1][1] and not all(
        is_contaminated for _, is_contaminated, _ in expected
    )
    assert_rows_equal(
        find_contamination(
            make_docs_df(spark, rows), make_docs_df(spark, items, "item_id"), rule
        ),
        expected,
    )


def test_threshold_is_inclusive(spark):
    words = generate_text(1, 24).split()
    docs = make_docs_df(spark, [(1, " ".join(words[:20])), (2, " ".join(words[:19]))])
    result = find_contamination(
        docs, make_docs_df(spark, [(9, " ".join(words))], "item_id")
    )
    assert_rows_equal(result, [(1, True, [(9, 0.8)]), (2, False, [])])


def test_handles_edge_case_rows_in_docs_and_benchmark(spark):
    item = generate_text(1, 20)
    benchmark = make_docs_df(
        spark,
        [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "?!")],
        "item_id",
    )
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "other"),
        (5, "other"),
        (5, "other"),
    ]
    docs = make_docs_df(spark, [*clean_rows, (4, item), (4, item), (None, item)])
    contaminated = (
        find_contamination(docs, benchmark)
        .filter("is_contaminated")
        .select("doc_id", "matches.item_id")
    )
    assert_rows_equal(contaminated, [(4, [None, 1]), (4, [None, 1]), (None, [None, 1])])
    assert_rows_equal(
        drop_contaminated(docs, benchmark), make_docs_df(spark, clean_rows)
    )


def test_empty_tables(spark):
    rows = [(1, generate_text(1, 20))]
    assert_rows_equal(
        find_contamination(
            make_docs_df(spark, rows), make_docs_df(spark, [], "item_id")
        ),
        [(1, False, [])],
    )
    assert (
        find_contamination(
            make_docs_df(spark, []), make_docs_df(spark, rows, "item_id")
        ).collect()
        == []
    )
