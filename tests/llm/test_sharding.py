"""Tests for slot map balance, stability and versioning, and for shard file round trips."""

import zlib
from collections import Counter

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import make_docs_df
from tillbook.llm.sharding import SlotMap, assign_shards, rebalance, write_shards


def shard_count_and_skew(assignments):
    shard_sizes = Counter()
    for row in assignments:
        shard_sizes[row.shard] += row.size
    return len(shard_sizes), max(shard_sizes.values()) / min(shard_sizes.values())


def test_rebalance_updates_slot_map_incrementally_and_retains_versions(
    spark, output_dir
):
    docs_df = make_docs_df(
        spark,
        [(i, "a copy" * 20 if i % 3 == 0 else "x" * (i % 200)) for i in range(20_000)],
    )
    initial_map = rebalance(docs_df, output_dir, 8)
    assert rebalance(docs_df, output_dir, 8) == initial_map

    scaled_up_map = rebalance(docs_df, output_dir, 9)
    move_targets = [
        new for old, new in zip(initial_map.shards, scaled_up_map.shards) if old != new
    ]
    assert len(move_targets) < len(initial_map.shards) / 8 and move_targets.count(
        8
    ) > 0.9 * len(move_targets)
    assert shard_count_and_skew(assign_shards(docs_df, scaled_up_map).collect()) == (
        9,
        pytest.approx(1, abs=0.005),
    )

    scaled_down_map = rebalance(docs_df, output_dir, 7)
    assert shard_count_and_skew(assign_shards(docs_df, scaled_down_map).collect()) == (
        7,
        pytest.approx(1, abs=0.005),
    )
    assert [SlotMap.load(spark, output_dir, version) for version in (1, 2, None)] == [
        initial_map,
        scaled_up_map,
        scaled_down_map,
    ]


def test_null_doc_ids_do_not_skew_shards(spark, output_dir):
    docs_df = make_docs_df(
        spark, [(i if i % 3 else None, f"text {i}") for i in range(9000)]
    )
    assignments = assign_shards(docs_df, rebalance(docs_df, output_dir, 8)).collect()
    assert shard_count_and_skew(assignments) == (8, pytest.approx(1, abs=0.005))


def test_edge_case_rows_round_trip_through_shard_files(spark, output_dir):
    rows = [
        (1, "é"),
        (1, "é"),
        (2, None),
        (3, ""),
        (None, "a"),
        (None, "b"),
        (4, "long " * 400_000),
    ]
    docs_df = make_docs_df(spark, rows)
    slot_map = rebalance(docs_df, f"{output_dir}/map", 3)
    assignments_df = assign_shards(docs_df, slot_map)
    assert_rows_equal(
        assignments_df.select("doc_id", "size"),
        [(i, len((text or "").encode()) + 8) for i, text in rows],
    )
    assert assignments_df.select("shard", "position").distinct().count() == len(rows)

    write_shards(docs_df, slot_map, f"{output_dir}/shards")
    written_df = spark.read.parquet(f"{output_dir}/shards")
    assert_rows_equal(
        written_df.selectExpr("doc_id", "crc32(text)", "shard"),
        assignments_df.select("doc_id", "text_crc32", "shard"),
    )


def test_empty_input_distributes_slots_evenly(spark, output_dir):
    slot_map = rebalance(make_docs_df(spark, []), output_dir, 4)
    assert Counter(slot_map.shards) == dict.fromkeys(range(4), 1024)
    assert assign_shards(make_docs_df(spark, []), slot_map).collect() == []
