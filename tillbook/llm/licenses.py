"""Licence detection by hashing canonicalised text, using only built-in Spark functions.

Canonicalisation follows the SPDX matching guidelines: case, whitespace, punctuation, list markers and copyright
lines are ignored, and spelling variants are normalised.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_prepend,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    when,
    xxhash64,
)

from tillbook.llm.documents import select_texts
from tillbook.llm.known_licenses import load_known_licenses
from tillbook.operators.joins import LookupTable, lookup_join
from tillbook.sinks.scratch import stage

# Require a year, symbol or placeholder after "copyright", since wrapped licence text can also start a line with it.
_COPYRIGHT_LINE_PATTERN = (
    r"(?m)^[^\p{L}\p{N}\v(©]*+(?:copyright[: ]*+(?:\(c\)|©|[\d\[<{])|©|\(c\) *+\d{4}).*+"
    r"(?:[^\p{L}\p{N}]++all rights reserved)?"
)
_LIST_MARKER_PATTERN = r"(?m)^[^\p{L}\p{N}\v]*+(?:\d{1,2}|[a-z])[.)](?= )"
_NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}\n]++"

# Expanded before symbols and spaces are stripped, so that "a GPL" does not collide with "AGPL".
_ABBREVIATIONS = {"&": "and", "agpl": "affero gpl"}

# Equivalent spellings, normalised after spaces and punctuation are stripped.
_SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}


def license_digest(text: Column | str) -> Column:
    """Return the SHA-256 hex digest of the canonicalised text."""
    return _digest(replace(_canonicalize_lines(text), lit("\n")))


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Detect licences by matching the digests of each full text and each of its lines against a catalogue.

    ``catalogue`` has ``license_id`` and ``text`` and defaults to ``load_known_licenses``; if several ids share a
    digest, the smallest is used. Returns one row per input row with ``doc_id``, the text's ``digest``,
    ``text_license`` (the licence matching the full text, or null), the sorted ``licenses`` matching the text or any
    line, and ``has_license``. Matching is exact after canonicalisation, so a licence with an added or removed
    condition never matches the original.

    Texts that are null or have no words never match, whether in ``docs`` or ``catalogue``, and long texts are not
    truncated. Null ids and duplicate rows are preserved. Other columns are ignored, and empty input returns an empty
    DataFrame.
    """
    texts = select_texts(docs).select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        _canonicalize_lines("text").alias("lines"),
    )
    candidates = array_prepend(
        array_distinct(split("lines", "\n")), replace("lines", lit("\n"))
    )
    digests = texts.select(
        "doc_id", "text_hash", posexplode(candidates).alias("place", "wording")
    ).select(
        "doc_id",
        "text_hash",
        (col("place") == 0).alias("is_whole"),
        _digest(col("wording")).alias("digest"),
    )
    digest_lookup = _build_digest_lookup(
        load_known_licenses(docs.sparkSession) if catalogue is None else catalogue
    )
    lookup_results = lookup_join(digests, digest_lookup, "digest").filter(
        "is_whole OR license_id IS NOT NULL"
    )
    per_text = lookup_results.groupBy("doc_id", "text_hash").agg(
        count_if("is_whole").alias("n_rows"),
        F.max(when(col("is_whole"), col("digest"))).alias("digest"),
        F.max(when(col("is_whole"), col("license_id"))).alias("text_license"),
        sort_array(collect_set("license_id")).alias("licenses"),
    )
    per_row = per_text.withColumn("repeat", explode(sequence(lit(1), "n_rows")))
    return per_row.select(
        "doc_id",
        "digest",
        "text_license",
        "licenses",
        (size("licenses") > 0).alias("has_license"),
    )


def _build_digest_lookup(catalogue: DataFrame) -> LookupTable:
    digests = catalogue.select("license_id", license_digest("text").alias("digest"))
    unique_digests = stage(
        digests.groupBy("digest").agg(F.min("license_id").alias("license_id"))
    )
    return LookupTable.of(unique_digests.filter(col("digest") != sha2(lit(""), 256)))


def _canonicalize_lines(text: Column | str) -> Column:
    """Normalise text to lowercase letters, digits and line breaks, removing copyright lines and list markers."""
    expanded = _apply_replacements(lower(text), _ABBREVIATIONS)
    patterns = (
        _COPYRIGHT_LINE_PATTERN,
        _LIST_MARKER_PATTERN,
        _NON_ALPHANUMERIC_PATTERN,
    )
    return reduce(
        lambda acc, pattern: regexp_replace(acc, pattern, ""), patterns, expanded
    )


def _digest(canonical_text: Column) -> Column:
    return sha2(_apply_replacements(canonical_text, _SPELLING_VARIANTS), 256)


def _apply_replacements(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text
