"""Document quality classifier based on a factorisation machine (Rendle, 2010).

Features are hashed words, structural text statistics and metadata. Each has a linear weight and a
low-dimensional latent vector, and pairwise interactions are dot products of those vectors. This
lets the model learn, for example, that upper case is acceptable in short texts but not long ones.
The sum over all pairs is computed in linear time as (square of the sum - sum of the squares) / 2.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from packhouse.llm.batches import (
    flatten_list_array,
    expand_run_indices,
    slices,
    make_text_udf,
    to_utf8_buffers,
)
from packhouse.llm.training import (
    MAX_SAMPLE_BYTES,
    MAX_SAMPLE_ROWS,
    Adam,
    SparseRows,
    count_hashed_features,
    sample_labelled_documents,
    sqrt_frequencies,
    sigmoid,
    stack_rows,
)
from packhouse.llm.words import split_words

_PUNCTUATION = ".,;:'\"()-"
_SYMBOLS = "".join(char for char in string.punctuation if char not in _PUNCTUATION)
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _PUNCTUATION,
    _SYMBOLS,
    "\n",
    " ",
)
_NUM_STATISTICS = len(_CHARACTER_CLASSES) + 6

# Feature index layout: words, then metadata, then statistics.
_WORD_BITS, _METADATA_BITS = 15, 10
_METADATA_OFFSET = 2**_WORD_BITS
_STATISTICS_OFFSET = _METADATA_OFFSET + 2**_METADATA_BITS
_NUM_FEATURES = _STATISTICS_OFFSET + _NUM_STATISTICS

# Standardised statistics are clipped to this limit so that one outlier cannot dominate a score.
_MAX_Z_SCORE = 4
_STEPS, _BATCH_ROWS = 300, 96


@dataclass(frozen=True)
class FactorisationMachine:
    """``parameters[0]`` holds the linear weights; the remaining rows hold the latent factors."""

    bias: np.ndarray
    parameters: np.ndarray

    def logits(self, rows: SparseRows) -> np.ndarray:
        weights = self.parameters[0]
        factors = self.parameters[1:]
        square_of_sums = sum(rows.times(factor) ** 2 for factor in factors)
        sum_of_squares = _square_values(rows).times((factors**2).sum(axis=0))
        return self.bias + rows.times(weights) + (square_of_sums - sum_of_squares) / 2

    def gradient(self, rows: SparseRows, logit_grads: np.ndarray) -> np.ndarray:
        """Backpropagate per-row logit gradients to get the loss gradient for the parameters."""
        width = self.parameters.shape[1]
        self_terms = _square_values(rows).transposed_times(logit_grads, width)
        factor_grads = (
            rows.transposed_times(logit_grads * rows.times(factor), width)
            - self_terms * factor
            for factor in self.parameters[1:]
        )
        return np.stack([rows.transposed_times(logit_grads, width), *factor_grads])


@dataclass(frozen=True)
class QualityModel:
    """A trained factorisation machine and its feature preprocessing parameters."""

    machine: FactorisationMachine
    means: np.ndarray
    deviations: np.ndarray
    metadata_columns: tuple[str, ...] = ()

    def score(
        self,
        documents: DataFrame,
        text_column: str = "text",
        score_column: str = "score",
    ) -> DataFrame:
        """Add the probability that each document is high quality, given its full text and metadata.

        Null text is scored as an empty string, and null metadata is ignored. Preserves all rows and
        does not shuffle; an existing ``score_column`` is replaced.
        """
        return documents.withColumn(
            score_column, self._probability(documents, text_column)
        )

    def drop_poor(
        self, documents: DataFrame, threshold: float, text_column: str = "text"
    ) -> DataFrame:
        """Filter to rows whose ``score`` is at least ``threshold``, preserving the schema."""
        return documents.where(self._probability(documents, text_column) >= threshold)

    def probabilities(self, texts: pa.Array, metadata: pa.Array) -> pa.Array:
        words, statistics = _extract_text_features(texts)
        rows = _assemble_features(
            words, metadata, (statistics - self.means) / self.deviations
        )
        return pa.array(sigmoid(self.machine.logits(rows)))

    def _probability(self, documents: DataFrame, text_column: str) -> Column:
        metadata = _hash_metadata(documents, self.metadata_columns)
        return make_text_udf(self.probabilities, "double")(text_column, metadata)


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    metadata_columns: Sequence[str] = (),
    rank: int = 4,
    max_rows: int = MAX_SAMPLE_ROWS,
    max_bytes: int = MAX_SAMPLE_BYTES,
) -> QualityModel:
    """Train on a sample of labelled documents, capped at ``max_rows`` and ``max_bytes`` in total.

    Numeric ``metadata_columns`` are bucketed on a log scale; others are treated as categorical.
    ``rank`` is the number of latent factors. Null labels are ignored; with no labels at all, every
    score is approximately 0.5.
    """
    metadata = _hash_metadata(documents, metadata_columns).alias("metadata")
    sample = sample_labelled_documents(
        documents, labels, label_column, max_rows, max_bytes, [metadata]
    )
    return fit_quality(sample, rank, metadata_columns)


def fit_quality(
    sample: pa.Table, rank: int, metadata_columns: Sequence[str] = ()
) -> QualityModel:
    """Fit a quality model on an in-memory sample. See ``train_quality``."""
    texts = sample["text"].combine_chunks()
    words, statistics = zip(
        *(_extract_text_features(texts[batch]) for batch in slices(texts))
    )
    statistics = np.concatenate(statistics)
    scaling_data = statistics if len(statistics) else np.zeros((1, _NUM_STATISTICS))
    means = scaling_data.mean(axis=0)
    deviations = scaling_data.std(axis=0) + 0.01
    metadata = sample["metadata"].combine_chunks()
    rows = _assemble_features(
        stack_rows(words), metadata, (statistics - means) / deviations
    )
    model = fit_factorisation_machine(
        rows, sample["label"].to_numpy(), _NUM_FEATURES, rank
    )
    return QualityModel(model, means, deviations, tuple(metadata_columns))


def fit_factorisation_machine(
    rows: SparseRows, labels: np.ndarray, width: int, rank: int
) -> FactorisationMachine:
    """Minimise log loss with weight decay, using Adam on random mini-batches."""
    rng = np.random.default_rng(0)
    parameters = rng.normal(0, 0.01, (1 + rank, width)).astype(np.float32)
    parameters[0] = 0
    model = FactorisationMachine(np.zeros(1), parameters)
    optimisers = Adam(model.bias, 0.05, 1e-3), Adam(parameters, 0.02, 1e-3)
    for _ in range(_STEPS if rows.size else 0):
        batch_indices = rng.integers(rows.size, size=_BATCH_ROWS)
        batch = rows.take(batch_indices)
        logit_grads = (
            sigmoid(model.logits(batch)) - labels[batch_indices]
        ) / _BATCH_ROWS
        optimisers[0].step(logit_grads.sum())
        optimisers[1].step(model.gradient(batch, logit_grads) + parameters / rows.size)
    return model


def _square_values(rows: SparseRows) -> SparseRows:
    return rows._replace(values=rows.values**2)


def _hash_metadata(documents: DataFrame, columns: Sequence[str]) -> Column:
    def hash_column(name: str) -> Column:
        value = F.col(name)
        if isinstance(documents.schema[name].dataType, NumericType):
            value = F.signum(value) * F.rint(F.log2(F.abs(value.cast("double")) + 1))
        return F.when(value.isNotNull(), F.xxhash64(F.lit(name), value))

    return F.array_compact(F.array(*map(hash_column, columns)).cast("array<bigint>"))


def _extract_text_features(texts: pa.Array) -> tuple[SparseRows, np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    row_indices = words.owners
    hashes = words.hashes()
    word_lengths = words.ends - words.starts
    counts = count_hashed_features(row_indices, hashes, len(texts), _WORD_BITS)

    data, offsets = to_utf8_buffers(texts)
    classes = np.zeros((256, len(_CHARACTER_CLASSES)))
    for class_index, characters in enumerate(_CHARACTER_CLASSES):
        classes[list(characters.encode()), class_index] = 1
    byte_counts = [
        np.bincount(data[start:end], minlength=256) for start, end in pairwise(offsets)
    ]
    class_ratios = (
        np.reshape(byte_counts, (-1, 256)) @ classes / (np.diff(offsets)[:, None] + 20)
    )

    is_adjacent_repeat = (hashes[1:] == hashes[:-1]) & (
        row_indices[1:] == row_indices[:-1]
    )
    word_ratios = np.column_stack(
        [
            np.bincount(row_indices[1:][is_adjacent_repeat], minlength=len(texts)),
            np.bincount(row_indices[word_lengths <= 3], minlength=len(texts)),
            np.bincount(row_indices[word_lengths >= 15], minlength=len(texts)),
            counts.totals(counts.values - 1),
            np.sqrt(counts.totals(counts.values * (counts.values - 1))),
        ]
    ) / (words.counts[:, None] + 3)
    statistics = np.column_stack([class_ratios, word_ratios, np.log1p(words.counts)])
    return sqrt_frequencies(counts, words.counts), statistics


def _assemble_features(
    words: SparseRows, metadata: pa.Array, statistics: np.ndarray
) -> SparseRows:
    """Combine word, metadata and statistics features into one sparse row per document."""
    hashes, offsets = flatten_list_array(metadata)
    stat_rows, stat_columns = expand_run_indices(np.full(words.size, _NUM_STATISTICS))
    row_indices = np.concatenate([expand_run_indices(np.diff(offsets))[0], stat_rows])
    buckets = hashes.to_numpy() % 2**_METADATA_BITS
    columns = [_METADATA_OFFSET + buckets, _STATISTICS_OFFSET + stat_columns]
    values = [
        np.ones(len(hashes)),
        statistics.clip(-_MAX_Z_SCORE, _MAX_Z_SCORE).ravel(),
    ]
    order = np.argsort(row_indices, kind="stable")
    insert_positions = words.offsets[row_indices[order]]
    return SparseRows(
        words.offsets + offsets + _NUM_STATISTICS * np.arange(words.size + 1),
        np.insert(words.columns, insert_positions, np.concatenate(columns)[order]),
        np.insert(words.values, insert_positions, np.concatenate(values)[order]),
    )
