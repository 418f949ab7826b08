"""Test suffix arrays against naive sorting, and substring deduplication against a brute-force sliding window."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tests.llm.corpus import replace_random_words, make_docs_df, generate_text
from tillbook.llm import repeats
from tillbook.llm.arrays import lengths_to_offsets
from tillbook.llm.repeats import remove_repeats
from tillbook.llm.suffix_arrays import build_suffix_arrays


def brute_force_repeats(rows, min_bytes):
    seen = set()
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                duplicate_mask[start : start + min_bytes] = b"x" * min_bytes
            seen.add(data[start : start + min_bytes])
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], deduplicated


small_alphabet_bytes = st.lists(st.sampled_from(b"\0ab\xff"), max_size=30).map(bytes)


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        small_alphabet_bytes
        | small_alphabet_bytes.map(lambda text: text * 3)
        | st.binary(max_size=30),
        max_size=6,
    )
)
def test_suffix_arrays_sort_the_suffixes_of_each_text(texts):
    offsets = (
        lengths_to_offsets([len(text) for text in texts]) if texts else np.zeros(1, int)
    )
    result = build_suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), offsets)
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert [text[index:] for index in result[start:end] - start] == sorted(
            text[i:] for i in range(len(text))
        )


def test_repeat_must_span_100_bytes_within_one_document(spark):
    passage = generate_text(1, 50)[:100]
    rows = [
        (1, passage),
        (2, f"<{passage}>"),
        (3, f"[{passage[:99]}]"),
        (4, passage[:50]),
        (5, passage[50:]),
    ]
    rows_by_id = {
        row.doc_id: row for row in remove_repeats(make_docs_df(spark, rows)).collect()
    }
    assert {doc_id: row.spans for doc_id, row in rows_by_id.items() if row.spans} == {
        2: [(1, 101)]
    }
    assert rows_by_id[2].kept == b"<>"


@pytest.mark.parametrize("min_bytes", [1, 12])
def test_random_small_alphabet_texts_match_brute_force(spark, monkeypatch, min_bytes):
    monkeypatch.setattr(repeats, "_HASHING_BYTES", 70)
    monkeypatch.setattr(repeats, "_WORKING_BYTES", 2000)
    monkeypatch.setattr(repeats, "_LOCKSTEP_BYTES", 3000)
    rng = random.Random(min_bytes)
    rows = [
        (
            i * 7 % 101 - 50,
            "".join(rng.choices("ab\0é", [9, 9, 1, 1], k=rng.randrange(90))),
        )
        for i in range(101)
    ]
    assert_rows_equal(
        remove_repeats(make_docs_df(spark, rows), min_bytes),
        brute_force_repeats(rows, min_bytes),
    )


@pytest.mark.usefixtures("no_broadcast")
def test_frequent_passages_duplicates_and_periodic_texts_match_brute_force(spark):
    passage = generate_text(0, 60)
    long_text = generate_text(1, 60_000)
    rows = [
        (i, f"{generate_text(i % 90, 20)} {passage} {generate_text(i + 500, 20)}")
        for i in range(10, 200)
    ]
    rows += [(i, replace_random_words(passage, i, 1)) for i in range(200, 260)] + [
        (i, passage) for i in range(260, 400)
    ]
    rows += [
        (1, "a" * 101),
        (2, "über " * 2000),
        (3, "a" * 5000),
        (4, long_text + long_text[1000:9000]),
    ]
    rows += [
        (5, None),
        (6, ""),
        (7, "short"),
        (8, "short"),
        (9, generate_text(2, 9)[:37] * 4),
        (-(2**62), passage[:150]),
    ]
    assert_rows_equal(
        remove_repeats(make_docs_df(spark, rows)), brute_force_repeats(rows, 100)
    )


def test_duplicate_rows_count_as_one_document_and_null_or_ambiguous_ids_are_preserved(
    spark,
):
    text = generate_text(1, 40)
    other_text = generate_text(2, 40)
    rows = [
        (None, text),
        (0, text),
        (0, other_text),
        (1, text),
        (1, text),
        (2, text),
        (2, text),
        (3, other_text),
    ]
    result = remove_repeats(make_docs_df(spark, rows)).selectExpr(
        "doc_id", "size(spans)"
    )
    assert_rows_equal(
        result, [(None, 0), (0, 0), (0, 0), (1, 0), (1, 0), (2, 1), (2, 1), (3, 0)]
    )


def test_empty_table(spark):
    assert remove_repeats(make_docs_df(spark, [])).collect() == []
