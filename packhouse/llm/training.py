"""Shared training utilities for text classifiers: sampling, sparse features and an optimiser."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packhouse.llm.batches import sizes_to_offsets, expand_run_indices, sanitize_text
from packhouse.sources.scratch import scratch_table, short_lived_scratch

MAX_SAMPLE_ROWS = 10_000
MAX_SAMPLE_BYTES = 24 << 20


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int = MAX_SAMPLE_ROWS,
    max_bytes: int = MAX_SAMPLE_BYTES,
    extra_columns: Sequence[Column] = (),
) -> pa.Table:
    """Collect ``text``, ``label`` and ``extra_columns`` for a deterministic labelled sample.

    The inputs are joined on ``doc_id`` and sampled by its hash. The sample has at most ``max_rows``
    untruncated texts totalling at most ``max_bytes``. Labels other than 0 and 1, including null,
    are dropped. Rows are deduplicated by id, keeping the maximum label and the maximum text.
    """
    sampled_labels_df = (
        labels.select("doc_id", F.col(label_column).cast("int").alias("label"))
        .where("doc_id IS NOT NULL AND label IN (0, 1)")
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw", F.desc("label"))
        .limit(max_rows)
    )
    example = F.struct(sanitize_text("text").alias("text"), *extra_columns).alias(
        "example"
    )
    with short_lived_scratch(documents.sparkSession):
        sample_df = scratch_table(
            documents.select("doc_id", example)
            .join(F.broadcast(sampled_labels_df), "doc_id")
            .groupBy("draw")
            .agg(F.max("example").alias("example"), F.max("label").alias("label"))
            .selectExpr(
                "example.*", "label", "draw", "octet_length(example.text) AS bytes"
            )
        )
        sizes = sample_df.where(f"bytes <= {max_bytes:d}").select("draw", "bytes")
        sizes = sizes.toArrow().sort_by("draw")
        selected_hashes = sizes["draw"].to_numpy()[
            np.cumsum(sizes["bytes"].to_numpy()) <= max_bytes
        ]
        sample_filter = (
            f"bytes <= {max_bytes:d} AND draw <= {max(selected_hashes, default=0)}L"
        )
        return (
            sample_df.where(sample_filter)
            .toArrow()
            .sort_by("draw")
            .drop_columns(["draw", "bytes"])
        )


class SparseRows(NamedTuple):
    """A compressed sparse row (CSR) matrix. Row ``r`` has entries ``offsets[r]:offsets[r + 1]``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @property
    def size(self) -> int:
        return len(self.offsets) - 1

    @property
    def rows(self) -> np.ndarray:
        """The row index of each stored entry."""
        return np.repeat(np.arange(self.size), np.diff(self.offsets))

    def totals(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum ``entry_values`` by row, given one value per stored entry."""
        row_sums = np.zeros(self.size)
        nonempty_rows = np.flatnonzero(np.diff(self.offsets))
        row_sums[nonempty_rows] = np.add.reduceat(
            entry_values, self.offsets[nonempty_rows], dtype=np.float64
        )
        return row_sums

    def times(self, weights: np.ndarray) -> np.ndarray:
        return self.totals(self.values * weights[self.columns])

    def transposed_times(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        entry_weights = np.repeat(row_weights, np.diff(self.offsets))
        return np.bincount(self.columns, self.values * entry_weights, n_columns)

    def take(self, rows: np.ndarray) -> SparseRows:
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        row_idx, offset_in_row = expand_run_indices(sizes)
        entry_idx = self.offsets[rows][row_idx] + offset_in_row
        return SparseRows(
            sizes_to_offsets(sizes), self.columns[entry_idx], self.values[entry_idx]
        )

    def where(self, mask: np.ndarray) -> SparseRows:
        entry_idx = np.flatnonzero(mask)
        offsets = np.searchsorted(entry_idx, self.offsets)
        return SparseRows(offsets, self.columns[entry_idx], self.values[entry_idx])


def stack_rows(matrices: Sequence[SparseRows]) -> SparseRows:
    sizes = np.concatenate([np.diff(matrix.offsets) for matrix in matrices])
    _, columns, values = zip(*matrices)
    return SparseRows(
        sizes_to_offsets(sizes), np.concatenate(columns), np.concatenate(values)
    )


def count_hashed_features(
    rows: np.ndarray, hashes: np.ndarray, n_rows: int, hash_bits: int
) -> SparseRows:
    """Count features per row, bucketing each hash by its top ``hash_bits`` bits."""
    keys = np.sort(rows << hash_bits | (hashes >> (64 - hash_bits)).view(np.int64))
    run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    counts = np.diff(run_starts, append=len(keys))
    keys = keys[run_starts]
    offsets = np.searchsorted(keys, np.arange(n_rows + 1) << hash_bits)
    return SparseRows(
        offsets, (keys & (2**hash_bits - 1)).astype(np.int32), counts.astype(np.float32)
    )


def sqrt_frequencies(counts: SparseRows, totals: np.ndarray) -> SparseRows:
    """Return square roots of relative frequencies, so row norms don't depend on text length."""
    frequencies = counts.values / np.repeat(totals, np.diff(counts.offsets)).astype(
        np.float32
    )
    return counts._replace(values=np.sqrt(frequencies))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """Gradient descent with running estimates of the gradient's moments (Kingma and Ba, 2015)."""

    def __init__(self, parameters: np.ndarray, rate: float, floor: float):
        """``floor`` is Adam's epsilon. It damps updates for smaller gradients, e.g. rare words."""
        self._parameters = parameters
        self._rate = rate
        self._floor = floor
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient**2 - self._square)
        m_hat = self._mean / (1 - 0.9**self._steps)
        v_hat = self._square / (1 - 0.99**self._steps)
        self._parameters -= self._rate * m_hat / (np.sqrt(v_hat) + self._floor)
