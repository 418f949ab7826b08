"""Partition documents into shards of near-equal size using fixed virtual slots.

A document's slot is a hash of its id and never changes. Only the small slot-to-shard map is updated when the
corpus grows or the number of shards changes, so rebalancing moves whole slots and leaves all other rows in place.
"""

import json
from bisect import bisect_left, insort
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    from_json,
    get,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from tillbook.llm.documents import add_group_row_number, select_texts
from tillbook.sinks.files import FileSystem, Manifest
from tillbook.sinks.scratch import stage

N_SLOTS = 4096

# Per-record overhead for the id, in addition to the text.
RECORD_BYTES = 8


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from virtual slots to shards."""

    version: int
    n_shards: int
    shards: tuple[int, ...]

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> "SlotMap | None":
        """Load ``version`` (by default the latest) from ``folder``, or return None if none is stored yet."""
        manifest = _manifest(spark, folder)
        record = manifest.record if version is None else manifest.read(version)
        return (
            cls(record["version"], record["n_shards"], tuple(record["shards"]))
            if record
            else None
        )

    def shard(self, slot: Column | str) -> Column:
        """Return the shard that a virtual slot is assigned to."""
        return get(from_json(lit(json.dumps(self.shards)), "array<int>"), slot)


def virtual_slot(n_slots: int) -> Column:
    """Hash ``doc_id`` to a slot, so duplicate texts do not cause skew. Fall back to ``text`` if the id is null."""
    doc_id = col("doc_id").cast("long")
    return pmod(
        xxhash64(doc_id, when(doc_id.isNull(), col("text"))), lit(n_slots)
    ).cast("int")


def rebalance(
    docs: DataFrame,
    folder: str,
    n_shards: int,
    n_slots: int = N_SLOTS,
    tolerance: float = 0.002,
) -> SlotMap:
    """Sum document bytes per slot and save a slot map to ``folder`` that balances them across the shards.

    An existing map keeps its slot count and is updated incrementally: slots move only out of removed shards, or while
    shard sizes differ by more than ``tolerance`` times their mean. Each change adds a version; old ones are retained.
    """
    spark = docs.sparkSession
    current_map = SlotMap.load(spark, folder) or SlotMap(0, 0, (n_shards,) * n_slots)
    if not 0 < n_shards <= len(current_map.shards):
        raise ValueError(
            f"n_shards must be from 1 to the number of slots, {len(current_map.shards)}"
        )
    bytes_by_slot = dict(
        _doc_metadata(docs, len(current_map.shards))
        .groupBy("virtual_slot")
        .agg(F.sum("size"))
        .collect()
    )
    sizes = [bytes_by_slot.get(slot, 0) for slot in range(len(current_map.shards))]
    shards = _rebalance_slots(sizes, current_map.shards, n_shards, tolerance)
    if (n_shards, shards) == (current_map.n_shards, current_map.shards):
        return current_map
    updated_map = SlotMap(current_map.version + 1, n_shards, shards)
    _manifest(spark, folder).save({**asdict(updated_map), "slot_bytes": sizes})
    return updated_map


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, ``virtual_slot``, ``shard`` and ``position``.

    The size is the full text's length in UTF-8 bytes plus 8; null text is treated as empty. The position is the
    zero-based index within the shard, ordered by slot, id and checksum. Duplicate rows are adjacent, and rows with
    a null id are assigned by their text. Other columns are ignored, and empty input gives empty output.
    """
    metadata_df = stage(
        _doc_metadata(docs, len(slot_map.shards)).withColumn(
            "shard", slot_map.shard("virtual_slot")
        )
    )
    numbered_df = add_group_row_number(
        metadata_df,
        "shard",
        "virtual_slot",
        ["doc_id", "text_crc32", "size"],
        "position",
    )
    return numbered_df.select(*metadata_df.columns, "position")


def write_shards(docs: DataFrame, slot_map: SlotMap, folder: str) -> None:
    """Write ``doc_id`` and ``text`` as Parquet to ``shard=N`` partitions in a new folder, in ``assign_shards`` order.

    Rows are range-partitioned, so a large shard is written by several tasks as several files.
    """
    slot = virtual_slot(len(slot_map.shards))
    sort_keys = ["shard", slot, "doc_id"]
    partitioned_df = (
        select_texts(docs)
        .withColumn("shard", slot_map.shard(slot))
        .repartitionByRange(*sort_keys)
    )
    partitioned_df.sortWithinPartitions(*sort_keys, crc32("text")).write.partitionBy(
        "shard"
    ).parquet(folder)


def _manifest(spark: SparkSession, folder: str) -> Manifest:
    return Manifest(FileSystem(spark, folder), folder)


def _doc_metadata(docs: DataFrame, n_slots: int) -> DataFrame:
    return select_texts(docs).select(
        "doc_id",
        (octet_length("text").cast("long") + RECORD_BYTES).alias("size"),
        crc32("text").alias("text_crc32"),
        virtual_slot(n_slots).alias("virtual_slot"),
    )


def _rebalance_slots(
    sizes: list[int], current_shards: tuple[int, ...], n_shards: int, tolerance: float
) -> tuple[int, ...]:
    """Place unassigned slots on the least-loaded shard, largest first, then greedily move slots to reduce skew."""
    slots_by_shard: list[list[tuple[int, int]]] = [[] for _ in range(n_shards + 1)]
    for size, slot in sorted(zip(sizes, range(len(sizes)))):
        slots_by_shard[min(current_shards[slot], n_shards)].append((size, slot))
    unassigned_slots = slots_by_shard.pop()
    loads = [sum(size for size, _ in slots) for slots in slots_by_shard]

    def assign_slot(shard: int, size: int, slot: int) -> None:
        insort(slots_by_shard[shard], (size, slot))
        loads[shard] += size

    for size, slot in reversed(unassigned_slots):
        # Balance empty slots by slot count, so that the shards also grow evenly.
        assign_slot(
            min(
                range(n_shards),
                key=lambda shard: loads[shard] if size else len(slots_by_shard[shard]),
            ),
            size,
            slot,
        )

    while move := _find_best_move(
        slots_by_shard, loads, tolerance * sum(sizes) / n_shards
    ):
        source_shard, index, target_shard = move
        size, slot = slots_by_shard[source_shard].pop(index)
        loads[source_shard] -= size
        assign_slot(target_shard, size, slot)
    return tuple(
        shard
        for _, shard in sorted(
            (slot, shard)
            for shard, slots in enumerate(slots_by_shard)
            for _, slot in slots
        )
    )


def _find_best_move(
    slots_by_shard: list[list[tuple[int, int]]], loads: list[int], max_gap: float
) -> tuple[int, int, int] | None:
    """Return the next move as (source shard, index into its slots, target shard), or None if there is none.

    The target is the least-loaded shard. The source is the most-loaded shard whose gap to the target exceeds
    ``max_gap`` and can be narrowed by moving one slot.
    """
    target_shard = loads.index(min(loads))
    for source_shard in sorted(range(len(loads)), key=loads.__getitem__, reverse=True):
        gap, slots = (
            loads[source_shard] - loads[target_shard],
            slots_by_shard[source_shard],
        )
        if gap <= max_gap:
            break
        half_gap_index = bisect_left(slots, (gap / 2,))
        candidates = [
            index
            for index in (half_gap_index - 1, half_gap_index)
            if 0 <= index < len(slots) and 0 < slots[index][0] < gap
        ]
        if candidates:
            return source_shard, candidates[0], target_shard
    return None
