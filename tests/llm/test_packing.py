"""Test bucket boundaries against exhaustive search, and check that batching preserves every token."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tests.llm.corpus import make_docs_df, generate_text
from tillbook.llm.packing import (
    PackingConfig,
    build_batches,
    optimal_boundaries,
    plan_batches,
)
from tillbook.llm.tokens import Tokenizer


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer(spark)


def count_padded_tokens(histogram, boundaries):
    return sum(
        count * min(end for end in boundaries if end >= length)
        for length, count in histogram.items()
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(1, 60), st.integers(1, 10**12), min_size=1, max_size=11
    ),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    boundaries = optimal_boundaries(histogram, n_buckets)
    candidates = (
        (*inner, max(histogram))
        for inner in combinations(histogram, min(n_buckets, len(histogram)) - 1)
    )
    assert len(boundaries) <= n_buckets and boundaries == sorted(set(boundaries))
    assert count_padded_tokens(histogram, boundaries) == min(
        count_padded_tokens(histogram, candidate) for candidate in candidates
    )


def test_token_count_matches_encoded_length(spark, tokenizer):
    rng = random.Random(1)
    parts = [
        *" " * 6,
        *"\n\t\xa0 　\x1c.'…é字😀1",
        "'s",
        "the",
        "word",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(3000)]
    texts += [None, "Hello world", " " * 1_500_000 + "x", "x" * 300_000]
    result = (
        make_docs_df(spark, enumerate(texts))
        .select(tokenizer.count("text"), tokenizer.encode("text"))
        .collect()
    )
    assert [count for count, _ in result] == [len(ids) for _, ids in result]
    assert (2, [15496, 995]) in result


def test_batches_preserve_all_tokens_in_order(spark, tokenizer):
    docs = make_docs_df(spark, [(i, generate_text(i, i)) for i in range(1, 60)])
    config = PackingConfig(32, 4, 100)
    batches = build_batches(docs, tokenizer, -1, config).collect()
    chunks_by_doc = defaultdict(dict)
    assignments = []
    for batch in batches:
        for sequence in batch.sequences:
            assert sequence.token_ids[sequence.n_tokens :] == [-1] * (
                batch.padded_length - sequence.n_tokens
            )
            chunks_by_doc[sequence.doc_id][sequence.piece] = sequence.token_ids[
                : sequence.n_tokens
            ]
            assignments.append(
                (sequence.doc_id, sequence.piece, batch.batch_id, sequence.position)
            )
    reassembled = [
        (doc_id, [token for index in sorted(chunks) for token in chunks[index]])
        for doc_id, chunks in chunks_by_doc.items()
    ]
    assert_rows_equal(docs.select("doc_id", tokenizer.encode("text")), reassembled)
    assert_rows_equal(
        plan_batches(docs, tokenizer, config).select(
            "doc_id", "piece", "batch_id", "position"
        ),
        assignments,
    )


def test_handles_edge_case_rows(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (3, " a" * 4),
        (3, " a" * 4),
        (None, " a"),
        (4, " a" * 9),
    ]
    plan = plan_batches(make_docs_df(spark, rows), tokenizer, PackingConfig(4, 2, 8))
    expected = [
        (1, 0, 0, None),
        (2, 0, 0, None),
        (3, 0, 4, 4),
        (3, 0, 4, 4),
        (None, 0, 1, 1),
    ]
    expected += [(4, 0, 4, 4), (4, 4, 4, 4), (4, 8, 1, 1)]
    assert_rows_equal(
        plan.select("doc_id", "token_start", "n_tokens", "padded_length"), expected
    )
    assignments = [
        (batch_id, position) for batch_id in range(3) for position in range(2)
    ]
    assert_rows_equal(
        plan.select("batch_id", "position"), [*assignments, (None, None), (None, None)]
    )
    assert plan_batches(make_docs_df(spark, []), tokenizer).collect() == []
    assert plan_batches(make_docs_df(spark, rows[:2]), tokenizer).count() == 2
