"""An inverted trigram index, and Boolean queries on it that prefilter documents for a regex with no false negatives.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). A trigram is three bytes with A-Z
lowercased, packed into one integer. Patterns are parsed with Python's built-in regex parser.
"""

import re
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _parser as regex_parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    collect_set,
    explode,
    lit,
    when,
)

from tillbook.llm.arrays import (
    to_list_array,
    run_offsets,
    split_batches,
    to_utf8_buffers,
)
from tillbook.llm.documents import select_texts

# An OR over more trigrams than this matches most texts, so it is not selective enough to be worth querying.
_MAX_ALTERNATIVES = 16

_UNKNOWN_SUFFIXES = frozenset([""])


@dataclass(frozen=True)
class Query:
    """An AND or OR over ``parts``, each a trigram or a subquery. An empty AND matches everything."""

    needs_all: bool
    parts: frozenset["Query | str"]

    @classmethod
    def of(cls, pattern: str) -> "Query":
        """Compile the query that a text must satisfy to contain a match for ``pattern`` under ``re.ASCII``."""
        return _compile_sequence(
            regex_parser.parse(pattern, re.ASCII), _UNKNOWN_SUFFIXES
        )[0]

    @property
    def trigrams(self) -> set[str]:
        """All trigrams referenced by the query. If there are none, the index cannot narrow the search."""
        return {
            trigram
            for part in self.parts
            for trigram in ({part} if isinstance(part, str) else part.trigrams)
        }

    def is_met(self, codes: Column) -> Column:
        """Return whether an array of trigram codes satisfies the query."""
        terms = (
            (
                array_contains(codes, encode_trigram(p))
                if isinstance(p, str)
                else p.is_met(codes)
            )
            for p in self.parts
        )
        return reduce(and_ if self.needs_all else or_, terms, lit(self.needs_all))


MATCH_ALL = Query(True, frozenset())


def encode_trigram(trigram: str) -> int:
    """Encode a trigram as its integer index key."""
    return int.from_bytes(trigram.encode(), "little")


def build_postings(
    docs: DataFrame, allowlist: Collection[str] | None = None
) -> DataFrame:
    """Build posting lists (``trigram``, ``doc_ids``) for all trigrams, or only those in ``allowlist``.

    Each trigram gets one row per small batch of documents, which keeps the lists short even for common trigrams.
    Rows with a null id are not indexed. Building the index requires no shuffle.
    """

    def index_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_indexed = np.full(2**24, allowlist is None)
        is_indexed[[encode_trigram(trigram) for trigram in allowlist or ()]] = True
        for batch in split_batches(batches):
            data, offsets = to_utf8_buffers(pc.ascii_lower(batch["text"]))
            codes = (
                np.ndarray(
                    len(data),
                    "<u4",
                    np.append(data, np.zeros(4, np.uint8)),
                    strides=(1,),
                )
                & 0xFFFFFF
            )
            positions = np.flatnonzero(is_indexed.take(codes))
            rows = offsets.searchsorted(positions, "right") - 1
            postings = np.sort(
                (codes[positions].astype(np.int64) << 32 | rows)[
                    positions + 3 <= offsets[rows + 1]
                ]
            )
            trigrams, rows = np.divmod(postings[run_offsets(postings)[:-1]], 2**32)
            list_offsets = run_offsets(trigrams)
            doc_ids = to_list_array(batch["doc_id"].take(rows), list_offsets)
            yield pa.record_batch(
                {
                    "trigram": trigrams[list_offsets[:-1]].astype(np.int32),
                    "doc_ids": doc_ids,
                }
            )

    return (
        select_texts(docs)
        .dropna()
        .mapInArrow(index_batches, "trigram int, doc_ids array<long>")
    )


def find_candidates(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Return each ``doc_id`` whose postings satisfy at least one query, with the ``names`` of the matching queries."""
    codes = sorted(
        {
            encode_trigram(trigram)
            for query in queries.values()
            for trigram in query.trigrams
        }
    )
    postings = index.filter(col("trigram").isin(codes)).select(
        "trigram", explode("doc_ids").alias("doc_id")
    )
    by_doc = postings.groupBy("doc_id").agg(collect_set("trigram").alias("held"))
    matches = array(
        *(when(query.is_met(col("held")), name) for name, query in queries.items())
    )
    return by_doc.select(
        "doc_id", array_compact(matches).cast("array<string>").alias("names")
    ).filter("size(names) > 0")


def _and_query(queries: Iterable[Query]) -> Query:
    return Query(
        True,
        frozenset(
            part
            for query in queries
            for part in (query.parts if query.needs_all else [query])
        ),
    )


def _or_query(alternatives: Iterable[Query | str]) -> Query:
    parts = frozenset(alternatives)
    return MATCH_ALL if MATCH_ALL in parts else Query(False, parts)


def _compile_sequence(
    nodes: Iterable[tuple], suffixes: frozenset[str]
) -> tuple[Query, frozenset[str]]:
    """Compile consecutive regex nodes to a query. ``suffixes`` are the two preceding characters, as far as known."""
    queries = []
    for opcode, argument in nodes:
        query, suffixes = _compile_node(opcode.name, argument, suffixes)
        queries.append(query)
    return _and_query(queries), suffixes


def _compile_node(
    opcode: str, argument: tuple, suffixes: frozenset[str]
) -> tuple[Query, frozenset[str]]:
    match opcode, argument:
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return MATCH_ALL, suffixes
        case "SUBPATTERN", (_, flags, _, nodes) if not flags & re.UNICODE:
            return _compile_sequence(nodes, suffixes)
        case "BRANCH", (_, branches):
            queries, branch_suffixes = zip(
                *(_compile_sequence(nodes, suffixes) for nodes in branches)
            )
            return _or_query(queries), frozenset().union(*branch_suffixes)
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
            min_count,
            max_count,
            nodes,
        ):
            n_unrolled = min(min_count, 3)
            query, suffixes = _compile_sequence(list(nodes) * n_unrolled, suffixes)
            if max_count > n_unrolled:
                suffixes |= _compile_sequence(
                    nodes,
                    suffixes if max_count == n_unrolled + 1 else _UNKNOWN_SUFFIXES,
                )[1]
            return query, suffixes
    grams = {
        suffix + character
        for suffix in suffixes
        for character in _matchable_chars(opcode, argument)
    }
    is_selective = 0 < len(grams) <= _MAX_ALTERNATIVES and all(
        len(gram) == 3 for gram in grams
    )
    return _or_query(grams) if is_selective else MATCH_ALL, frozenset(
        gram[-2:] for gram in grams
    ) or _UNKNOWN_SUFFIXES


def _matchable_chars(opcode: str, argument: tuple) -> set[str]:
    """Return the lowercased characters a node can match, or an empty set unless they form a small ASCII set."""
    match opcode, argument:
        case "LITERAL", code_point if code_point < 128:
            return {chr(code_point).lower()}
        case "RANGE", (first, last) if last < 128:
            return {chr(code_point).lower() for code_point in range(first, last + 1)}
        case "IN", members:
            char_sets = [
                _matchable_chars(member.name, value) for member, value in members
            ]
            characters = set().union(*char_sets)
            return (
                characters
                if all(char_sets) and len(characters) <= _MAX_ALTERNATIVES
                else set()
            )
    return set()
