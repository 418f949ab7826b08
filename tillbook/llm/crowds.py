"""Exact search for the near-duplicate edges that an LSH forest misses in dense regions.

In a dense region, the forest compares a document with its nearest neighbours only. Three linear-time steps resolve nearly
all remaining candidates: an overlap filter drops pages that only share boilerplate, variants of one text are linked to
their most central member, and a size bound prunes variants too different from it to match any member.
The rest are compared exactly, in bounded-size tiles that emit a spanning forest instead of all pairs. Only this step
can be superlinear, and it skips comparisons within the largest component of a family (components connected by regions).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    size,
    struct,
)

from tillbook.llm.arrays import (
    flatten_list_array,
    offsets_to_parent_indices,
    run_offsets,
)
from tillbook.operators.components import connected_components
from tillbook.operators.joins import lookup_join
from tillbook.operators.ordering import deduplicate_by_key
from tillbook.sinks.scratch import stage

# Target block size, in shingles. The per-document overhead limits a block to about 1,000 documents.
_BLOCK_WEIGHT = 2**19
_DOCUMENT_WEIGHT = 512

# Number of shingles per matrix multiplication when counting shared shingles.
_MATRIX_COLUMNS = 2048


def find_missing_edges(
    dense_regions: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Return component pairs that account for every missed edge between documents in the same dense region.

    ``dense_regions`` has ``doc_id``, ``region`` and ``component``; ``shingle_sets`` has ``doc_id`` and ``shingles``.
    """
    unresolved = stage(_filter_multi_component_regions(dense_regions))
    if unresolved.isEmpty():
        return unresolved.select("component", "lowest")
    members = shingle_sets.join(
        unresolved.select("doc_id", "component").distinct(), "doc_id"
    )
    overlapping_docs = _filter_by_shared_shingles(stage(members), percent)
    candidates = stage(
        _filter_multi_component_regions(
            unresolved.drop("lowest").join(overlapping_docs, "doc_id")
        )
    )

    families = connected_components(candidates.select("component", "lowest")).toDF(
        "component", "family"
    )
    family_members = lookup_join(
        candidates.drop("region", "lowest").distinct(), families, "component"
    )
    family_members = stage(
        family_members.withColumn("family", coalesce("family", "component"))
    )
    centre_edges = stage(_link_to_central_member(family_members, shingle_sets, percent))
    tiles = _tiles(
        stage(
            _filter_by_size_bound(
                remap_ids(family_members, "component", centre_edges), percent
            )
        )
    )
    tile_rows = tiles.join(shingle_sets, "doc_id").select(
        "family", inline("tiles"), "component", "shingles"
    )
    by_tile = tile_rows.groupBy("family", "first_block", "second_block")
    return centre_edges.union(
        by_tile.applyInArrow(
            lambda tile: _merge_tile_components(tile, percent),
            "component long, lowest long",
        )
    )


def meets_jaccard_threshold(left_col: str, right_col: str, percent: int) -> Column:
    """Return whether two set columns have a Jaccard similarity of at least ``percent`` / 100."""
    n_shared = size(array_intersect(left_col, right_col))
    n_total = size(left_col) + size(right_col)
    return (100 + percent) * n_shared.cast("long") >= percent * n_total.cast("long")


def remap_ids(df: DataFrame, column: str, id_mapping: DataFrame) -> DataFrame:
    """Replace the ids in ``column`` using the (old id, new id) table ``id_mapping``. Unmapped ids are unchanged."""
    joined = lookup_join(df, id_mapping.toDF(column, "moved_to"), column)
    return joined.withColumn(column, coalesce("moved_to", column)).drop("moved_to")


def _find_cross_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the ``key`` values found in multiple components, with their ``lowest`` component and row count ``n_uses``."""
    aggregates = (
        F.min("component").alias("lowest"),
        F.max("component").alias("highest"),
        count("*").alias("n_uses"),
    )
    return df.groupBy(key).agg(*aggregates).filter("lowest < highest").drop("highest")


def _filter_multi_component_regions(dense_regions: DataFrame) -> DataFrame:
    return lookup_join(
        dense_regions,
        _find_cross_component_keys(dense_regions, "region").drop("n_uses"),
        "region",
        "inner",
    )


def _filter_by_shared_shingles(members: DataFrame, percent: int) -> DataFrame:
    """Keep documents that share at least ``percent`` of their shingles with other components, as any new edge requires."""
    doc_shingles = members.select(
        "doc_id", "component", explode("shingles").alias("shingle")
    )
    joined = lookup_join(
        doc_shingles, _find_cross_component_keys(doc_shingles, "shingle"), "shingle"
    )
    counts = joined.groupBy("doc_id").agg(
        count("*").alias("n_shingles"),
        count("lowest").alias("n_shared"),
        F.sum("n_uses").alias("n_uses"),
    )
    return counts.filter(100 * col("n_shared") >= percent * col("n_shingles"))


def _link_to_central_member(
    members: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Return component edges for matches with each family's centre, the member with the highest mean shingle frequency."""
    centres = deduplicate_by_key(
        members, ["family"], [-col("n_uses") / col("n_shingles"), "doc_id"]
    )
    centres = centres.join(shingle_sets, "doc_id").selectExpr(
        "family", "component AS centre", "shingles AS centre_shingles"
    )
    pairs = lookup_join(
        members.join(shingle_sets, "doc_id"), centres, "family", keys_from=members
    ).filter("component != centre")
    return (
        pairs.filter(meets_jaccard_threshold("shingles", "centre_shingles", percent))
        .select("component", "centre")
        .distinct()
    )


def _filter_by_size_bound(members: DataFrame, percent: int) -> DataFrame:
    """Keep members with enough shared shingles to reach the Jaccard threshold against their family's smallest set."""
    with_min_size = lookup_join(
        members,
        members.groupBy("family").agg(F.min("n_shingles").alias("smallest")),
        "family",
    )
    return with_min_size.filter(
        (100 + percent) * col("n_shared")
        >= percent * (col("n_shingles") + col("smallest"))
    )


def _tiles(members: DataFrame) -> DataFrame:
    """Assign each document to the tiles (pairs of blocks) in which it is compared.

    A family's largest component (``core``) gets its own blocks, which are numbered last and paired only with non-core blocks.
    """
    weight = F.sum(col("n_shingles") + _DOCUMENT_WEIGHT) / _BLOCK_WEIGHT
    components = members.groupBy("family", "component").agg(weight.alias("weight"))
    families = components.groupBy("family").agg(
        F.max(struct("weight", "component"))["component"].alias("core"),
        ceil(F.max("weight")).alias("n_core"),
        ceil(F.sum("weight") - F.max("weight")).alias("n_rest"),
    )
    blocks = lookup_join(
        members, families.filter("n_rest > 0"), "family", "inner"
    ).selectExpr(
        "doc_id",
        "family",
        "component",
        "IF(component = core, n_rest + pmod(xxhash64(doc_id), n_core), pmod(xxhash64(doc_id), n_rest)) AS block",
        "sequence(0, IF(component = core, n_rest, n_rest + n_core) - 1) AS partners",
    )
    tile = "named_struct('first_block', least(block, other), 'second_block', greatest(block, other))"
    return blocks.withColumn(
        "tiles", expr(f"transform(array_remove(partners, block), other -> {tile})")
    )


def _merge_tile_components(tile: pa.Table, percent: int) -> pa.Table:
    """Map each component to the lowest component id reachable within the tile, omitting unchanged components."""
    tile = tile.sort_by("component")
    components = tile["component"].to_numpy()
    shingles, offsets = flatten_list_array(tile["shingles"].combine_chunks())
    n_shared = _count_shared_shingles(
        shingles, offsets_to_parent_indices(offsets), components
    )
    sizes = np.diff(offsets)
    is_linked = (100 + percent) * n_shared >= percent * (sizes[:, None] + sizes)

    run_starts = run_offsets(components)[:-1]
    adjacency = np.logical_or.reduceat(
        np.logical_or.reduceat(is_linked, run_starts, axis=0), run_starts, axis=1
    )
    labels = np.arange(len(run_starts))
    for root in range(len(run_starts)):
        frontier = [root] if labels[root] == root else []
        while len(frontier):
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels > root))
            labels[frontier] = root
    merged = np.flatnonzero(labels < np.arange(len(run_starts)))
    return pa.table(
        {
            "component": components[run_starts[merged]],
            "lowest": components[run_starts[labels[merged]]],
        }
    )


def _count_shared_shingles(
    shingles: np.ndarray, doc_idx: np.ndarray, components: np.ndarray
) -> np.ndarray:
    """Count the shared shingles for each pair of documents in different components."""
    order = np.argsort(shingles, kind="stable")
    doc_idx = doc_idx[order]
    shingle_offsets = run_offsets(shingles[order])
    is_cross_component = (
        components[doc_idx[shingle_offsets[:-1]]]
        != components[doc_idx[shingle_offsets[1:] - 1]]
    )
    doc_idx = doc_idx[np.repeat(is_cross_component, np.diff(shingle_offsets))]
    columns = np.repeat(
        np.arange(is_cross_component.sum()),
        np.diff(shingle_offsets)[is_cross_component],
    )

    counts = np.zeros((len(components), len(components)), np.int64)
    for start in range(0, is_cross_component.sum(), _MATRIX_COLUMNS):
        chunk = slice(*np.searchsorted(columns, [start, start + _MATRIX_COLUMNS]))
        incidence = np.zeros(
            (len(components), columns[chunk][-1] - start + 1), np.float32
        )
        incidence[doc_idx[chunk], columns[chunk] - start] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    return counts
