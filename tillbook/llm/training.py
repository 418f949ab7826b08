"""Shared utilities for the text classifiers: bounded training samples, sparse features and an optimiser."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, xxhash64

from tillbook.llm.arrays import list_sums, lengths_to_offsets, release_memory
from tillbook.llm.documents import sample_by_hash, select_texts
from tillbook.operators.ordering import deduplicate_by_key
from tillbook.sinks.scratch import stage


@dataclass(frozen=True)
class SampleLimit:
    """Row and byte limits for a training sample, which cap the data collected to the driver."""

    max_rows: int = 10_000
    max_bytes: int = 24 * 2**20

    def draw(self, docs: DataFrame, labels: DataFrame | None = None) -> pa.RecordBatch:
        """Draw a reproducible, shuffled sample of texts, restricted to labelled ones if ``labels`` is given.

        ``labels`` must have one row per ``doc_id``; its other columns are included. A text that would exceed the
        limit is skipped rather than truncated. Null ids are never sampled, and duplicate ids are sampled at most once.
        """
        texts = select_texts(docs).dropna()
        sizes = texts.groupBy("doc_id").agg(F.max(octet_length("text")).alias("size"))
        eligible = stage(sizes if labels is None else sizes.join(labels, "doc_id"))
        candidates = sample_by_hash(
            eligible, "doc_id", eligible.count(), self.max_rows
        ).toArrow()
        selected_rows = []
        remaining_bytes = self.max_bytes
        for row, size in enumerate(candidates["size"].to_pylist()):
            if size <= remaining_bytes:
                selected_rows.append(row)
                remaining_bytes -= size

        selected_docs = docs.sparkSession.createDataFrame(
            candidates.take(pa.array(selected_rows, pa.int64()))
        )
        sample = deduplicate_by_key(
            texts.join(broadcast(selected_docs), "doc_id"), ["doc_id"], ["text"]
        )
        return _collect_record_batch(
            sample.withColumn("draw", xxhash64("doc_id")), "draw"
        )


def _collect_record_batch(df: DataFrame, sort_key: str) -> pa.RecordBatch:
    batch = pa.record_batch(
        [column.combine_chunks() for column in df.toArrow().sort_by(sort_key).columns],
        df.columns,
    )
    release_memory()
    return batch


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format with one row per text; ``offsets`` splits ``columns`` and ``values`` into rows."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counted(
        cls, rows: np.ndarray, columns: np.ndarray, row_sizes: np.ndarray
    ) -> "SparseRows":
        """Build a matrix from the count of each (row, column) pair, normalised by ``row_sizes``."""
        cells, counts = np.unique(rows << 32 | columns, return_counts=True)
        row = cells >> 32
        return cls(
            row.searchsorted(np.arange(len(row_sizes) + 1)),
            cells.astype(np.int32),
            counts / row_sizes[row],
        )

    @classmethod
    def stacked(cls, matrices: Sequence["SparseRows"]) -> "SparseRows":
        """Stack the matrices vertically, in order."""
        return cls(
            lengths_to_offsets(
                np.concatenate([np.diff(matrix.offsets) for matrix in matrices])
            ),
            np.concatenate([matrix.columns for matrix in matrices]),
            np.concatenate([matrix.values for matrix in matrices]),
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one value per column."""
        return list_sums(vector.take(self.columns) * self.values, self.offsets)

    def transposed_times(self, vector: np.ndarray, n_columns: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one value per original row."""
        return np.bincount(
            self.columns,
            np.repeat(vector, np.diff(self.offsets)) * self.values,
            n_columns,
        )


def minimise_with_adam(
    grad_fn: Callable[..., Sequence[np.ndarray]],
    parameters: Sequence[np.ndarray],
    n_steps: int,
    learning_rate: float,
) -> None:
    """Update ``parameters`` in place with Adam, using ``grad_fn`` and a learning rate that decays linearly to zero."""
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    for step in range(1, n_steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / n_steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for parameter, gradient, (first_moment, second_moment) in zip(
            parameters, grad_fn(*parameters), moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
