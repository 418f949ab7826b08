"""Detect and redact credentials, using a trigram index to prefilter which rules run on each document."""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    isnull,
    length,
    lit,
    make_valid_utf8,
    struct,
    when,
)

from tillbook.llm.documents import select_texts
from tillbook.llm.trigrams import Query, find_candidates, build_postings
from tillbook.operators.joins import sparse_lookup_join

MASK = "[SECRET]"

Span = tuple[str, int, int]

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that detects one ``kind`` of secret.

    Each leftmost, non-overlapping match counts if its capture ``group`` has at least ``min_length`` characters.
    The reported span is that group, or the entire match if ``whole_match`` is set.
    Character classes and case folding in ``pattern`` are ASCII-only.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each secret in ``text``."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if match.end(self.group) - match.start(self.group) >= self.min_length:
                yield match.span(0 if self.whole_match else self.group)


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# The base rules plus the published formats of other widely used credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]{1,31}-----)?",
    ),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)authorization: *bearer +([\w.~+/=-]+)", 1, 16),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:([^\s/@]{1,128})@", 1),
    SecretRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and the secret ``spans`` (``kind``, ``start``, ``end``) found in its full text.

    Offsets are in code points, end exclusive. Spans are sorted by start, then rule order, and spans of different
    kinds may overlap. ``index`` accepts precomputed ``build_postings`` output for ``docs``; by default an index is
    built for the trigrams that the rules require. A rule that requires no trigram is run on every text.

    Null text has no spans. Rows with a null id are scanned with all rules, and duplicate rows each get a result.
    Other columns are ignored, and empty input gives empty output.
    """

    @arrow_udf(_SPANS_TYPE)
    def find_spans(texts: pa.Array, kinds: pa.Array) -> pa.Array:
        return pa.array(
            [spans for _, spans in _verify_candidates(texts, kinds, rules)],
            _ARROW_SPANS_TYPE,
        )

    candidates_df = _add_candidate_kinds(
        select_texts(docs),
        rules,
        build_postings(docs, _collect_rule_trigrams(rules)) if index is None else index,
    )
    return candidates_df.select(
        "doc_id", find_spans(make_valid_utf8("text"), "kinds").alias("spans")
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = MASK
) -> DataFrame:
    """Replace each secret with ``mask``, keeping all rows and columns. Overlapping or adjacent secrets share one mask.

    Null text stays null. An integer ``n_chars`` column, if present, is updated for redacted texts.
    """

    @arrow_udf("string")
    def mask_texts(texts: pa.Array, kinds: pa.Array) -> pa.Array:
        masked_texts = (
            _mask_spans(text, spans, mask) if spans else None
            for text, spans in _verify_candidates(texts, kinds, rules)
        )
        return pa.array(masked_texts, pa.string())

    row = col("row").withField("text", coalesce("masked", "row.text"))
    if (count_type := dict(docs.dtypes).get("n_chars")) in ("int", "bigint"):
        row = row.withField(
            "n_chars", coalesce(length("masked").cast(count_type), "row.n_chars")
        )
    candidates_df = _add_candidate_kinds(
        docs.select("doc_id", struct("*").alias("row")),
        rules,
        build_postings(docs, _collect_rule_trigrams(rules)),
    )
    masked_df = candidates_df.withColumn(
        "masked", mask_texts(make_valid_utf8("row.text"), "kinds")
    )
    return masked_df.select(row.alias("row")).select("row.*")


def _collect_rule_trigrams(rules: Sequence[SecretRule]) -> set[str]:
    return {trigram for rule in rules for trigram in Query.of(rule.pattern).trigrams}


def _add_candidate_kinds(
    df: DataFrame, rules: Sequence[SecretRule], index: DataFrame
) -> DataFrame:
    """Add a ``kinds`` column listing the rules that may match each ``doc_id`` according to the index."""
    queries = {rule.kind: Query.of(rule.pattern) for rule in rules}
    if len(queries) < len(rules):
        raise ValueError("Every rule needs a kind of its own")
    indexed_queries = {kind: query for kind, query in queries.items() if query.trigrams}
    candidate_kinds = when(
        isnull("doc_id"), _string_array_literal(indexed_queries)
    ).otherwise(coalesce("names", array()))
    kinds = concat(
        candidate_kinds, _string_array_literal(queries.keys() - indexed_queries.keys())
    )
    return sparse_lookup_join(
        df, find_candidates(index, indexed_queries), "doc_id"
    ).withColumn("kinds", kinds)


def _string_array_literal(names: Iterable[str]) -> Column:
    return lit(sorted(names)).cast("array<string>")


def _verify_candidates(
    texts: pa.Array, kinds: pa.Array, rules: Sequence[SecretRule]
) -> Iterator[tuple[str, list[Span]]]:
    """Yield each text with the spans matched by its candidate rules, sorted by start offset."""
    for value, candidate_kinds in zip(texts, kinds.to_pylist()):
        text = value.as_py() or ""
        spans = [
            (rule.kind, *span)
            for rule in rules
            if rule.kind in candidate_kinds
            for span in rule.spans(text)
        ]
        yield text, sorted(spans, key=lambda span: span[1])


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    unmasked_parts, cursor = [], 0
    for _, start, end in spans:
        if start > cursor or not unmasked_parts:
            unmasked_parts.append(text[cursor:start])
        cursor = max(cursor, end)
    return mask.join([*unmasked_parts, text[cursor:]])
