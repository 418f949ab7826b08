"""Compare the indexed secret scan with a brute-force regex scan. All credentials here are fake."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, length

from tests.compare import assert_rows_equal
from tests.llm.corpus import make_docs_df, generate_text
from tillbook.llm.secrets import RULES, SecretRule, find_secrets, redact_secrets
from tillbook.llm.trigrams import Query, find_candidates, encode_trigram, build_postings

FAKE_HEX_SECRET = "0123456789abcdef" * 2
FAKE_AWS_ACCESS_KEY = "AKIA" + "MADEUP42" * 2
FRAGMENTS = [
    *"password PassWd secret TOKEN toKen api_key ApiKey = : \" ' short long_enough_1 AKIA é 😀 \n".split(
        " "
    ),
    *(
        " ",
        FAKE_HEX_SECRET,
        FAKE_HEX_SECRET[:31],
        FAKE_AWS_ACCESS_KEY,
        FAKE_AWS_ACCESS_KEY[:15],
        "https://me:madeup@host",
        "ghp_" + "x" * 36,
        "xoxb-1234567890",
    ),
    *(
        "-----BEGIN RSA PRIVATE KEY-----",
        "Authorization: Bearer ",
        "eyJmadeup00.eyJmadeup00.madeup00",
    ),
]


def find_base_rule_spans(text):
    patterns = (
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    )
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in patterns
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_fuzz_rows():
    rng = random.Random(1)
    return [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=rng.randrange(14))))
        for doc_id in range(4000)
    ]


def is_met(query, text):
    matches = (
        part in text if isinstance(part, str) else is_met(part, text)
        for part in query.parts
    )
    return all(matches) if query.needs_all else any(matches)


regex_patterns = st.recursive(
    st.sampled_from(
        ["a", "B", "ab", "cab", "abca", "[ab]", "[^a]", "[a-c]", ".", "é", r"\d"]
    ),
    lambda inner: st.tuples(inner, inner).map("".join)
    | st.tuples(inner, inner).map(lambda pair: "({}|{})".format(*pair))
    | st.tuples(inner, st.sampled_from("? * + {2} {0,2} {4} {1,5}?".split())).map(
        lambda p: "(?:{}){}".format(*p)
    ),
    max_leaves=7,
)


@settings(deadline=None, database=None, max_examples=300, derandomize=True)
@given(st.data(), regex_patterns)
def test_every_match_satisfies_the_trigram_query(data, pattern):
    text = data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcB1é"))
    assert is_met(Query.of(pattern), text.lower())


@pytest.mark.parametrize(
    ("pattern", "trigrams"),
    [
        ("AKIA.+", "aki kia"),
        ("ab[cd]e", "abc abd bce bde"),
        ("abc|de", ""),
        ("[0-9a-f]{32,}", ""),
        ("(abc)?", ""),
    ],
)
def test_extracts_trigrams_from_pattern(pattern, trigrams):
    assert Query.of(pattern).trigrams == set(trigrams.split())


def test_candidates_contain_all_required_trigrams(spark):
    index = build_postings(
        make_docs_df(
            spark,
            [(1, "to"), (2, "ken toke"), (3, "TOKEN"), (4, "broken"), (5, "passwd")],
        ).coalesce(1)
    )
    assert_rows_equal(
        index.filter(col("trigram") == encode_trigram("tok")).select("doc_ids"),
        [([2, 3],)],
    )
    candidates_df = find_candidates(
        index, {"token": Query.of("token"), "word": Query.of("passw(or)?d")}
    )
    assert_rows_equal(candidates_df, [(2, ["token"]), (3, ["token"]), (5, ["word"])])


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("is_stored", [False, True])
def test_indexed_scan_matches_brute_force_for_all_rules(spark, is_stored):
    rows = generate_fuzz_rows()
    expected = [
        (
            doc_id,
            sorted(
                ((rule.kind, *span) for rule in RULES for span in rule.spans(text)),
                key=lambda span: span[1],
            ),
        )
        for doc_id, text in rows
    ]
    assert {kind for _, spans in expected for kind, *_ in spans} == {
        rule.kind for rule in RULES
    }
    docs_df = make_docs_df(spark, rows)
    assert_rows_equal(
        find_secrets(docs_df, index=build_postings(docs_df) if is_stored else None),
        expected,
    )


def test_find_secrets_handles_edge_case_rows(spark):
    text = f"😀 token={FAKE_HEX_SECRET}"
    long_text = generate_text(1, 200_000)
    rows = [
        (1, text),
        (1, text),
        (None, text),
        (2, None),
        (3, ""),
        (4, f"{long_text}{FAKE_AWS_ACCESS_KEY}"),
    ]
    overlapping = [("assign", 8, 40), ("hex", 8, 40)]
    trailing = [("access", len(long_text), len(long_text) + 20)]
    assert_rows_equal(
        find_secrets(make_docs_df(spark, rows)),
        [
            (1, overlapping),
            (1, overlapping),
            (None, overlapping),
            (2, []),
            (3, []),
            (4, trailing),
        ],
    )
    assert find_secrets(make_docs_df(spark, [])).collect() == []


def test_rules_without_trigrams_fall_back_to_full_scan(spark):
    assert_rows_equal(
        find_secrets(
            make_docs_df(spark, [(1, "pin 1234")]), [SecretRule("pin", r"\d{4}")]
        ),
        [(1, [("pin", 4, 8)])],
    )


def test_redaction_masks_each_secret_once_and_preserves_other_text(spark):
    input_rows = [
        (1, f'é token="{FAKE_HEX_SECRET}" and {FAKE_AWS_ACCESS_KEY}.'),
        (2, f"{FAKE_AWS_ACCESS_KEY}{FAKE_HEX_SECRET}"),
        (3, "clean"),
        (4, None),
        (None, FAKE_HEX_SECRET),
    ]
    expected_rows = [
        (1, 'é token="[SECRET]" and [SECRET].'),
        (2, "[SECRET]"),
        (3, "clean"),
        (4, None),
        (None, "[SECRET]"),
    ]
    docs_df, expected_df = (
        make_docs_df(spark, rows).withColumn("n_chars", length("text"))
        for rows in (input_rows, expected_rows)
    )
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert_rows_equal(redacted_df, expected_df)
