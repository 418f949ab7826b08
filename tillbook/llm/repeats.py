"""Exact substring deduplication: use suffix arrays to remove passages that occur earlier in the corpus.

A *window* is a substring of ``min_bytes`` bytes within one document. The suffix array of a whole corpus does not fit
on one machine, so it is sharded by a key that identical windows always share:

1. Each window is keyed by its *anchor* (minimizer), the lowest-hashing substring of a third of its length. Adjacent
   windows usually share an anchor and are shuffled together as one *segment* of text.
2. Segments whose anchor occurs only once in the corpus contain no duplicates, so their text is never shuffled.
3. A suffix array over each anchor's distinct segments makes identical windows adjacent. A skewed anchor with many
   segments is salted across several arrays, whose first occurrences are then merged on a 128-bit hash.

Sets of windows are encoded as *bounds*: the offsets at which their runs start and end. Disjoint union and subset
removal then both reduce to XOR, which keeps the offsets that occur an odd number of times.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tillbook.llm.arrays import (
    chain,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    split_batches,
    to_utf8_buffers,
)
from tillbook.llm.documents import find_exact_duplicates, select_texts
from tillbook.llm.suffix_arrays import build_suffix_arrays
from tillbook.operators.joins import lookup_join, sparse_lookup_join, union_by_name
from tillbook.sinks.scratch import stage_and_clean_up, stage

MIN_BYTES = 100

# An anchor with more distinct segments than this is split into shards of about this many.
_SHARD_SEGMENTS = 16

# Bytes of text per task that are hashed at once (regardless of document length), buffered, and sorted in lockstep.
_HASHING_BYTES = 2**18
_WORKING_BYTES = 2**24
_LOCKSTEP_BYTES = 2**20

# Two independent random values for each byte.
_BYTE_HASHES = mix64(np.arange(512)).reshape(2, 256)


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that also starts earlier in the corpus.

    The corpus is ordered by document id, then byte offset. Substrings may overlap, never cross documents and are
    matched against the original input. Returns each row's ``doc_id``, ``n_bytes``, maximal removed ``spans`` (byte
    offsets, end exclusive) and ``kept`` bytes. A span boundary may split a multi-byte character.

    Null text is treated as empty, and long texts are never truncated. Duplicate rows count as one document and each
    get its result. Rows with a null id, or an id shared by different texts, cannot be ordered: they are kept intact
    and cause no removals elsewhere. Other columns are ignored, and empty input gives empty output.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts_df = select_texts(docs).withColumn("text", col("text").cast("binary"))
    repeats_df = stage_and_clean_up(
        docs.sparkSession, lambda: _find_repeats_per_document(texts_df, min_bytes)
    )

    n_windows = octet_length("text") - min_bytes + 1
    bounds = when(
        col("original_id").isNotNull() & (n_windows > 0), array(lit(0), n_windows)
    )
    spans = _covered_spans(coalesce(bounds, "bounds", array()), min_bytes)
    spans_df = sparse_lookup_join(texts_df, repeats_df, "doc_id").withColumn(
        "spans", spans
    )
    return spans_df.select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        "spans",
        _text_outside_spans().alias("kept"),
    )


def _find_repeats_per_document(texts_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``doc_id`` with the ``bounds`` of its repeated windows, or ``original_id`` for an exact duplicate."""
    spark = texts_df.sparkSession
    duplicates_df = find_exact_duplicates(
        texts_df.select("doc_id", unhex(sha2("text", 256)).alias("digest"))
    )
    originals_df = sparse_lookup_join(
        texts_df.filter("doc_id IS NOT NULL"), duplicates_df, "doc_id", "left_anti"
    )
    candidates_df = stage_and_clean_up(
        spark, lambda: _find_candidate_windows(originals_df, min_bytes)
    )
    first_occurrences_df = _find_first_occurrences(
        _deduplicate_segments(texts_df, candidates_df, min_bytes), min_bytes
    )
    return union_by_name(
        _xor_bounds(union_by_name(candidates_df, first_occurrences_df)), duplicates_df
    )


def _find_candidate_windows(texts_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return the bounds of all windows whose anchor occurs more than once, without shuffling any text."""
    segments_df = stage(
        _split_into_segments(
            texts_df.withColumn("start", lit(0)), min_bytes, with_text=False
        )
    )
    anchor_counts_df = segments_df.groupBy("anchor").agg(
        F.sum(1 + col("is_periodic").cast("int")).alias("n_uses")
    )
    repeated_anchors_df = anchor_counts_df.filter("n_uses > 1").select("anchor")
    return _xor_bounds(
        _runs_to_bounds(
            sparse_lookup_join(segments_df, repeated_anchors_df, "anchor", "left_semi")
        )
    )


def _deduplicate_segments(
    texts_df: DataFrame, candidates_df: DataFrame, min_bytes: int
) -> DataFrame:
    """Keep the first occurrence of each candidate segment and assign it to a ``shard`` of its anchor."""
    starts, ends = (
        F.filter("bounds", lambda _, i: i % 2 == parity) for parity in (0, 1)
    )
    run_texts = _slice_text(starts, transform(ends, lambda end: end + min_bytes - 1))
    run = inline(arrays_zip(starts, run_texts)).alias("start", "text")
    runs_df = sparse_lookup_join(texts_df, candidates_df, "doc_id", "inner").select(
        "doc_id", run
    )
    grouped_segments = _split_into_segments(runs_df, min_bytes, with_text=True).groupBy(
        "anchor", "is_periodic", "text"
    )
    segments_df = stage(
        grouped_segments.agg(F.min(struct("doc_id", "start")).alias("first"))
    )
    shard_counts_df = segments_df.groupBy("anchor").agg(
        ceil(count("*") / _SHARD_SEGMENTS).alias("n_shards")
    )
    return lookup_join(
        segments_df, shard_counts_df.filter("n_shards > 1"), "anchor"
    ).select(
        "anchor",
        coalesce(pmod(xxhash64("first"), "n_shards"), lit(0)).alias("shard"),
        col("n_shards").isNotNull().alias("is_split"),
        "is_periodic",
        "first.*",
        "text",
    )


def _find_first_occurrences(segments_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return the bounds of the windows in ``segments_df`` that have no earlier occurrence."""
    shards_df = segments_df.repartition("anchor", "shard").sortWithinPartitions(
        "anchor", "shard", "doc_id", "start"
    )
    schema = "doc_id long, start int, n_windows int, hash_a long, hash_b long"
    first_in_shard_df = stage(
        shards_df.mapInArrow(partial(_search_shards, min_bytes=min_bytes), schema)
    )
    grouped_by_hash = first_in_shard_df.filter("hash_a IS NOT NULL").groupBy(
        "hash_a", "hash_b"
    )
    merged_df = grouped_by_hash.agg(
        F.min(struct("doc_id", "start", "n_windows")).alias("first")
    ).select("first.*")
    return _runs_to_bounds(
        union_by_name(first_in_shard_df.filter("hash_a IS NULL"), merged_df)
    )


def _runs_to_bounds(runs_df: DataFrame) -> DataFrame:
    return runs_df.selectExpr("doc_id", "array(start, start + n_windows) AS bounds")


def _xor_bounds(df: DataFrame) -> DataFrame:
    """Return the sorted offsets that occur an odd number of times across each document's ``bounds``."""
    offset_counts_df = (
        df.select("doc_id", explode("bounds").alias("place"))
        .groupBy("doc_id", "place")
        .count()
    )
    return (
        offset_counts_df.filter("count % 2 = 1")
        .groupBy("doc_id")
        .agg(sort_array(collect_list("place")).alias("bounds"))
    )


def _covered_spans(bounds: Column, min_bytes: int) -> Column:
    """Return the maximal byte spans covered by the windows within ``bounds``."""
    last_index = size(bounds) - 1
    starts = F.filter(
        bounds,
        lambda start, i: (i % 2 == 0)
        & ((i == 0) | (start - get(bounds, i - 1) >= min_bytes)),
    )
    ends = F.filter(
        bounds,
        lambda end, i: (i % 2 == 1)
        & ((i == last_index) | (get(bounds, i + 1) - end >= min_bytes)),
    )
    return zip_with(
        starts,
        ends,
        lambda start, end: struct(
            start.alias("start"), (end + min_bytes - 1).alias("end")
        ),
    )


def _text_outside_spans() -> Column:
    starts = array_prepend(col("spans.end"), 0)
    ends = array_append(col("spans.start"), octet_length("text"))
    return array_join(_slice_text(starts, ends).cast("array<string>"), "").cast(
        "binary"
    )


def _slice_text(starts: Column, ends: Column) -> Column:
    """Slice ``text``, binding it to a lambda variable first because Spark copies a binary column on every access."""

    def extract_slices(text: Column) -> Column:
        return zip_with(
            starts, ends, lambda start, end: substring(text, start + 1, end - start)
        )

    return transform(array("text"), extract_slices)[0]


def _split_into_segments(
    fragments_df: DataFrame, min_bytes: int, with_text: bool
) -> DataFrame:
    """Split ``text`` fragments, each at offset ``start`` in its document, into runs of windows sharing an anchor."""
    schema = (
        "doc_id long, start int, n_windows int, anchor long, is_periodic boolean"
        + ", text binary" * with_text
    )

    def generate_segments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            data, offsets = to_utf8_buffers(batch["text"])
            for chunk_start in range(0, len(data) - min_bytes + 1, _HASHING_BYTES):
                chunk = data[chunk_start : chunk_start + _HASHING_BYTES + min_bytes - 1]
                local_offsets = offsets - chunk_start
                starts, n_windows, anchors, is_periodic = _anchor_runs(
                    chunk, local_offsets.clip(0, len(chunk)), min_bytes
                )
                row_indices = np.searchsorted(local_offsets, starts, "right") - 1
                columns = {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "start": (
                        batch["start"].to_numpy()[row_indices]
                        + starts
                        - local_offsets[row_indices]
                    ).astype(np.int32),
                    "n_windows": n_windows.astype(np.int32),
                    "anchor": anchors.view(np.int64),
                    "is_periodic": is_periodic,
                }
                if with_text:
                    columns["text"] = _substrings(
                        chunk, starts, n_windows + min_bytes - 1
                    )
                yield pa.record_batch(columns)

    return fragments_df.mapInArrow(generate_segments, schema)


def _anchor_runs(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's start, window count and anchor, and whether it may contain duplicate windows."""
    anchor_bytes = max(min_bytes // 3, 1)
    n_candidates = min_bytes - anchor_bytes + 1
    hashes = _sliding_reduce(_BYTE_HASHES[0].take(data), anchor_bytes, chain)
    # Pack the position into the low 32 bits to break ties leftmost and to recover the anchor's position afterwards.
    sort_keys = hashes << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    anchor_positions = _sliding_reduce(sort_keys, n_candidates, np.minimum).astype(
        np.uint32
    )

    run_starts = run_offsets(anchor_positions)[:-1]
    ends = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])
    boundaries = np.sort(
        np.concatenate(
            [
                run_starts[run_offsets(hashes[anchor_positions[run_starts]])[:-1]],
                offsets,
                ends,
            ]
        )
    )
    lengths = np.diff(boundaries) * (
        boundaries[:-1]
        < ends.take(np.searchsorted(offsets, boundaries[:-1], "right") - 1, mode="clip")
    )
    # The anchor never changes in periodic text, so split long runs into several segments.
    n_segments = -(-lengths // n_candidates)
    offsets_in_run = n_candidates * concat_ranges(np.zeros_like(n_segments), n_segments)
    starts = np.repeat(boundaries[:-1], n_segments) + offsets_in_run
    n_windows = np.minimum(
        np.repeat(lengths, n_segments) - offsets_in_run, n_candidates
    )
    return (
        starts,
        n_windows,
        hashes[anchor_positions[starts]],
        anchor_positions[starts] != anchor_positions[starts + n_windows - 1],
    )


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _substrings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths).astype(np.int32)),
        pa.py_buffer(data[concat_ranges(starts, lengths)]),
    ]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _search_shards(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of first-occurrence windows per shard. Salted anchors yield one row per window, with two hashes."""
    for segments in _batch_shards_by_size(_rebatch_by_shard(batches)):
        data, offsets = to_utf8_buffers(segments["text"])
        first_positions = _find_first_windows(segments, data, offsets, min_bytes)
        byte_to_segment = offsets_to_parent_indices(offsets)
        is_split = segments["is_split"].to_numpy(zero_copy_only=False)[
            byte_to_segment[first_positions]
        ]
        unsalted_positions, salted_positions = (
            first_positions[~is_split],
            first_positions[is_split],
        )
        runs = run_offsets(
            unsalted_positions - np.arange(len(unsalted_positions)),
            byte_to_segment[unsalted_positions],
        )
        results = [
            (
                unsalted_positions[runs[:-1]],
                np.diff(runs),
                [pa.nulls(len(runs) - 1, pa.int64())] * 2,
            )
        ]
        if len(salted_positions):
            hashes = [
                _sliding_reduce(table.take(data), min_bytes, chain)[
                    salted_positions
                ].view(np.int64)
                for table in _BYTE_HASHES
            ]
            results.append((salted_positions, np.ones_like(salted_positions), hashes))
        for starts, n_windows, (hash_a, hash_b) in results:
            row_indices = byte_to_segment[starts]
            yield pa.record_batch(
                {
                    "doc_id": segments["doc_id"].take(row_indices),
                    "start": (
                        segments["start"].to_numpy()[row_indices]
                        + starts
                        - offsets[row_indices]
                    ).astype(np.int32),
                    "n_windows": n_windows.astype(np.int32),
                    "hash_a": hash_a,
                    "hash_b": hash_b,
                }
            )


def _shard_offsets(segments: pa.RecordBatch) -> np.ndarray:
    return run_offsets(segments["anchor"].to_numpy(), segments["shard"].to_numpy())


def _rebatch_by_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted segments into batches of about ``_WORKING_BYTES`` without splitting a shard."""
    buffered_batches: list[pa.RecordBatch] = []
    for batch in batches:
        buffered_batches.append(batch)
        if sum(buffered.nbytes for buffered in buffered_batches) >= _WORKING_BYTES:
            segments = pa.concat_batches(buffered_batches)
            last_shard_start = _shard_offsets(segments)[-2]
            buffered_batches = [segments[last_shard_start:]]
            yield segments[:last_shard_start]
    if buffered_batches:
        yield pa.concat_batches(buffered_batches)


def _batch_shards_by_size(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Batch shards of similar size together, since sorting a batch takes one step per byte of its largest shard."""
    for segments in batches:
        shard_offsets = _shard_offsets(segments)
        sizes = np.diff(to_utf8_buffers(segments["text"])[1][shard_offsets])
        size_order = np.argsort(sizes)
        for start, end in pairwise(
            run_offsets(np.cumsum(sizes[size_order]) // _LOCKSTEP_BYTES)
        ):
            shard_indices = size_order[start:end]
            yield segments.take(
                concat_ranges(
                    shard_offsets[shard_indices], np.diff(shard_offsets)[shard_indices]
                )
            )


def _find_first_windows(
    segments: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Return the position in ``data`` of each distinct window's first occurrence within its shard."""
    is_first = np.zeros(len(data), bool)
    is_first[concat_ranges(offsets[:-1], np.diff(offsets) - min_bytes + 1)] = True

    shard_offsets = _shard_offsets(segments)
    can_repeat = (np.diff(shard_offsets) > 1) | segments["is_periodic"].to_numpy(
        zero_copy_only=False
    )[shard_offsets[:-1]]
    sizes = np.diff(offsets[shard_offsets])[can_repeat]
    positions = concat_ranges(offsets[shard_offsets[:-1]][can_repeat], sizes)
    suffixes = positions[
        build_suffix_arrays(data[positions], lengths_to_offsets(sizes))
    ]
    window_starts = suffixes[is_first[suffixes]]

    all_windows = np.ndarray(
        len(data) - min_bytes + 1, f"S{min_bytes}", data, strides=(1,)
    )
    is_first[window_starts] = False
    is_first[
        np.minimum.reduceat(window_starts, run_offsets(all_windows[window_starts])[:-1])
    ] = True
    return np.flatnonzero(is_first)
