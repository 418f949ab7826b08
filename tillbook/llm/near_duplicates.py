"""Near-duplicate detection: generate candidates with a MinHash LSH forest and verify them on full shingle sets."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, struct, to_json

from tillbook.llm.arrays import to_list_array, list_sums, mix64, make_text_udf
from tillbook.llm.crowds import meets_jaccard_threshold, find_missing_edges, remap_ids
from tillbook.llm.documents import find_exact_duplicates, select_texts
from tillbook.llm.forest import SHARED_REGIONS, LSHForest, search_trees
from tillbook.llm.words import SHINGLE_WORDS, Words
from tillbook.operators.components import connected_components
from tillbook.operators.joins import lookup_join, sparse_lookup_join, union_by_name
from tillbook.operators.ordering import deduplicate_by_key
from tillbook.sinks.scratch import stage_and_clean_up, stage

# In dense regions, each document is first compared with this many of its closest neighbours. The ``crowds`` module
# finds the remaining edges.
_CLOSEST_NEIGHBOURS = 3


def near_duplicates(
    docs: DataFrame, forest: LSHForest = LSHForest(), shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Cluster documents into connected components, linking pairs with Jaccard similarity at least ``forest.percent``.

    Each document is represented by its set of word n-grams of size ``shingle_words``, after ASCII lowercasing and
    splitting on ASCII whitespace; a shorter text forms a single shingle. Shingles are compared as 64-bit hashes.
    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component)
    and ``kept`` (whether the row has that id).

    Texts that are null or have no words have an empty shingle set and never match; long texts are not truncated.
    Duplicate rows are treated as one document and all get the same result. Rows with a null id, or with an id shared
    by different shingle sets, never match and are kept. Other columns are ignored, and empty input returns an empty
    DataFrame.
    """
    texts = select_texts(docs)
    sketch_udf = make_text_udf(
        partial(_compute_sketches, forest=forest, width=shingle_words),
        "struct<n_shingles: long, digest: binary, paths: array<long>>",
    )
    sketches = stage(
        texts.select("doc_id", sketch_udf("text").alias("sketch")).select(
            "doc_id", "sketch.*"
        )
    )
    roots = stage_and_clean_up(
        docs.sparkSession,
        lambda: _find_component_roots(texts, sketches, forest, shingle_words),
    )
    return lookup_join(
        sketches.select("doc_id", "n_shingles"), roots, "doc_id"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "IF(n_shingles > 0 AND root IS NOT NULL, root, doc_id) AS component_id",
        "component_id <=> doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, forest: LSHForest = LSHForest(), shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the rows that ``near_duplicates`` marks as ``kept``, with all columns, deduplicated by id and text."""
    components = near_duplicates(docs, forest, shingle_words).filter(
        "doc_id IS NOT NULL"
    )
    affected_ids = stage(
        components.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    deduplicated = sparse_lookup_join(
        rows, affected_ids.select("doc_id"), "doc_id", "left_anti"
    )
    duplicate_ids = affected_ids.filter("kept").select("doc_id")
    if not duplicate_ids.isEmpty():
        duplicate_rows = sparse_lookup_join(rows, duplicate_ids, "doc_id", "left_semi")
        deduplicated = union_by_name(
            deduplicated,
            deduplicate_by_key(
                duplicate_rows, ["doc_id", "row.text"], [to_json("row")]
            ),
        )
    return deduplicated.select("row.*")


def _find_component_roots(
    texts: DataFrame, sketches: DataFrame, forest: LSHForest, width: int
) -> DataFrame:
    """Return ``doc_id`` and ``root`` for every document that is not the root of its component."""
    exact_duplicates = find_exact_duplicates(sketches)
    eligible_sketches = lookup_join(
        sketches.filter("doc_id IS NOT NULL AND n_shingles > 0"),
        exact_duplicates,
        "doc_id",
        "left_anti",
    )
    neighbours, dense_region_docs = search_trees(
        eligible_sketches.dropDuplicates(["doc_id"]), forest
    )
    pairs = stage(_candidates(neighbours))
    n_dense_regions = count("*").over(Window.partitionBy("doc_id"))
    dense_region_docs = stage(
        dense_region_docs.withColumn("n_crowds", n_dense_regions).filter(
            col("n_crowds") >= SHARED_REGIONS
        )
    )

    candidate_ids = union_by_name(
        pairs.selectExpr("explode(array(high, low)) AS doc_id"),
        dense_region_docs.select("doc_id"),
    ).distinct()
    shingle_udf = make_text_udf(
        partial(_build_shingle_array, width=width), "array<long>"
    )
    candidate_texts = sparse_lookup_join(
        texts, candidate_ids, "doc_id", "left_semi"
    ).dropDuplicates(["doc_id"])
    shingle_sets = stage(
        candidate_texts.select("doc_id", shingle_udf("text").alias("shingles"))
    )

    initial_components = connected_components(
        _verify_candidate_pairs(pairs, shingle_sets, forest.percent)
    )
    dense_region_docs = stage(
        remap_ids(
            dense_region_docs.selectExpr("doc_id", "region", "doc_id AS component"),
            "component",
            initial_components,
        )
    )
    merged_components = connected_components(
        find_missing_edges(dense_region_docs, shingle_sets, forest.percent)
    )

    roots = exact_duplicates.dropna().toDF("node", "root")
    for components in (initial_components, merged_components):
        roots = union_by_name(remap_ids(roots, "root", components), components)
    return roots.selectExpr("node AS doc_id", "root")


def _candidates(neighbours: DataFrame) -> DataFrame:
    """Select all pairs from single-leaf regions, plus each document's top-ranked pairs from dense regions."""
    pairs = neighbours.groupBy("high", "low").agg(
        F.min("depth").alias("depth"), F.sum("depth").alias("closeness")
    )
    rank = row_number().over(
        Window.partitionBy("high").orderBy(desc("closeness"), "low")
    )
    return (
        pairs.withColumn("place", rank)
        .filter(f"depth = 0 OR place <= {_CLOSEST_NEIGHBOURS}")
        .select("high", "low")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Keep pairs that meet the Jaccard threshold. The leaf size bounds pairs per document, so no join key is hot."""
    joined = pairs.join(shingle_sets.toDF("high", "high_set"), "high").join(
        shingle_sets.toDF("low", "low_set"), "low"
    )
    return joined.filter(
        meets_jaccard_threshold("high_set", "low_set", percent)
    ).select("high", "low")


def _compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    return Words.spaced(pc.ascii_lower(texts)).shingle_sets(width)


def _build_shingle_array(texts: pa.Array, width: int) -> pa.Array:
    shingles, offsets = _compute_shingle_sets(texts, width)
    return to_list_array(shingles.view(np.int64), offsets)


def _compute_sketches(texts: pa.Array, forest: LSHForest, width: int) -> pa.Array:
    """Compute the size, 128-bit digest and LSH forest paths of each text's shingle set."""
    shingles, offsets = _compute_shingle_sets(texts, width)
    digest_halves = np.column_stack(
        [
            list_sums(values, offsets, np.uint64)
            for values in (mix64(shingles), mix64(~shingles))
        ]
    )
    digests = pa.Array.from_buffers(
        pa.binary(16), len(texts), [None, pa.py_buffer(digest_halves)]
    ).cast(pa.binary())
    paths = to_list_array(
        forest.paths(shingles, offsets).ravel(),
        forest.n_trees * np.arange(len(texts) + 1),
    )
    return pa.StructArray.from_arrays(
        [np.diff(offsets), digests, paths], ["n_shingles", "digest", "paths"]
    )
