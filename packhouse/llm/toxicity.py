"""A toxicity classifier trained to be insensitive to identity terms.

Toxic texts mention some groups more often than others, so a standard classifier learns to flag the
identity terms themselves. To reduce this bias, every labelled sentence with an identity term is
paired with copies in which the term is swapped, and any change in the logit is penalised
(counterfactual logit pairing: Garg et al., 2019).

The model is a logistic regression on hashed words and word prefixes, which approximate stems.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from packhouse.llm.batches import slices, make_text_udf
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

# Each line lists interchangeable identity terms and ends with a neutral term that does not refer
# to any group.
IDENTITY_TERMS = tuple(
    tuple(line.split())
    for line in (
        "christian muslim jewish hindu buddhist sikh catholic atheist local",
        "christians muslims jews hindus buddhists sikhs catholics atheists people",
        "black white asian african european hispanic latino arab indigenous local",
        "american mexican chinese indian russian german french nigerian local",
        "americans mexicans asians africans europeans arabs immigrants refugees people",
        "gay lesbian bisexual queer straight heterosexual homosexual transgender trans local",
        "man woman boy girl person",
        "men women boys girls gays lesbians people",
        "male female nonbinary elderly disabled blind deaf autistic local",
    )
)

_HASH_BITS = 22
_STEM_BYTES = (4, 6, 8)
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_UNICODE_PUNCTUATION = "[\u00a0-\u00bf\u2000-\u206f\u3000-\u303f]"
_SENTENCE_END = re.compile(r"[.!?\n]")

# Minimum z-score of a feature's overrepresentation in toxic texts for it to be selected.
_MIN_EVIDENCE = 3.0
_SMOOTHING = 3

_SWAPS_PER_SENTENCE = 3
_STEPS, _RIDGE, _LASSO = 400, 0.02, 0.03


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model: the selected hashed features, their weights and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(
        self,
        documents: DataFrame,
        text_column: str = "text",
        score_column: str = "score",
    ) -> DataFrame:
        """Add a column with each document's toxicity probability, based only on its full text.

        Null or empty text scores the same as text with no selected features. Keeps all rows and
        does not shuffle. An existing ``score_column`` is replaced.
        """
        return documents.withColumn(score_column, self._probability(text_column))

    def drop_toxic(
        self, documents: DataFrame, threshold: float, text_column: str = "text"
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, with the schema unchanged."""
        return documents.where(self._probability(text_column) < threshold)

    def probabilities(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(self.bias + _extract_features(texts).times(self._all_weights))
        )

    def _probability(self, text_column: str) -> Column:
        return make_text_udf(replace(self).probabilities, "double")(text_column)

    @cached_property
    def _all_weights(self) -> np.ndarray:
        weights = np.zeros(2**_HASH_BITS, np.float32)
        weights[self.features] = self.weights
        return weights


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    fairness: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_rows: int = MAX_SAMPLE_ROWS,
    max_bytes: int = MAX_SAMPLE_BYTES,
) -> ToxicityModel:
    """Train on a sample of labelled documents, capped at ``max_rows`` and ``max_bytes`` in total.

    ``fairness`` weights the counterfactual penalty (the squared logit change when identity terms
    are swapped) relative to the log loss; zero disables it. Null labels are ignored. If only one
    class is present, all texts get the same score; if there are no labels, that score is 0.5.
    """
    sample = sample_labelled_documents(
        documents, labels, label_column, max_rows, max_bytes
    )
    texts = sample["text"].combine_chunks()
    is_toxic = sample["label"].to_numpy() == 1
    return fit_toxicity(texts, is_toxic, fairness, identity_terms)


def fit_toxicity(
    texts: pa.Array,
    is_toxic: np.ndarray,
    fairness: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit the model on an in-memory sample. See ``train_toxicity`` for details."""
    examples = _extract_features_in_slices(texts)
    pairs = list(zip(*generate_counterfactuals(texts, identity_terms))) or [[], []]
    original, swapped = (
        _extract_features_in_slices(pa.array(sentences, pa.string()))
        for sentences in pairs
    )
    features, scales = _select_discriminative_features(examples, is_toxic)
    examples, original, swapped = (
        _project_and_scale(matrix, features, scales)
        for matrix in (examples, original, swapped)
    )

    # Balance the class weights so that scores don't depend on the prevalence of toxic texts.
    sample_weights = 0.5 / np.bincount(is_toxic, minlength=2)[is_toxic.astype(int)]
    parameters = np.zeros(len(features) + 1)
    weights = parameters[1:]
    optimiser = Adam(parameters, rate=0.3, floor=1e-3)
    for _ in range(_STEPS):
        errors = sample_weights * (
            sigmoid(parameters[0] + examples.times(weights)) - is_toxic
        )
        logit_gaps = (
            2
            * fairness
            / max(original.size, 1)
            * (original.times(weights) - swapped.times(weights))
        )
        gradient = (
            examples.transposed_times(errors, len(features))
            + original.transposed_times(logit_gaps, len(features))
            - swapped.transposed_times(logit_gaps, len(features))
            + (_RIDGE * weights + _LASSO) / max(examples.size, 1)
        )
        optimiser.step(np.append(errors.sum(), gradient))
        # Keep weights non-negative so that benign words cannot cancel out toxic ones.
        np.maximum(weights, 0, out=weights)
    return ToxicityModel(
        features[weights > 0], (weights * scales)[weights > 0], parameters[0]
    )


def generate_counterfactuals(
    texts: pa.Array, identity_terms: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield lowercased (original, counterfactual) pairs for each sentence with identity terms.

    A sentence's first counterfactual uses neutral terms; the rest use random substitutes.
    """
    if not (
        term_to_group := {
            term: group for group in identity_terms for term in group[:-1]
        }
    ):
        return
    term_regex = re.compile(rf"\b(?:{'|'.join(map(re.escape, term_to_group))})\b")
    rng = np.random.default_rng(0)

    def sample_replacement(match: re.Match) -> str:
        return rng.choice(
            [term for term in term_to_group[match[0]] if term != match[0]]
        )

    lowercased = pc.utf8_lower(texts)
    for text in lowercased.filter(
        pc.match_substring_regex(lowercased, term_regex.pattern)
    ).to_pylist():
        for sentence in filter(term_regex.search, _SENTENCE_END.split(text)):
            yield sentence, term_regex.sub(
                lambda match: term_to_group[match[0]][-1], sentence
            )
            for _ in range(_SWAPS_PER_SENTENCE - 1):
                yield sentence, term_regex.sub(sample_replacement, sentence)


def _extract_features(texts: pa.Array) -> SparseRows:
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "
    )
    words = split_words(normalised, _SEPARATORS)
    text_indices = [words.owners]
    hashes = [words.hashes()]
    for stem_size in _STEM_BYTES:
        has_stem = words.ends - words.starts >= stem_size
        starts = words.starts[has_stem]
        text_indices.append(text_indices[0][has_stem])
        hashes.append(~words._replace(starts=starts, ends=starts + stem_size).hashes())
    counts = count_hashed_features(
        np.concatenate(text_indices), np.concatenate(hashes), len(texts), _HASH_BITS
    )
    return sqrt_frequencies(counts, words.counts)


def _extract_features_in_slices(texts: pa.Array) -> SparseRows:
    return stack_rows(
        [_extract_features(texts[text_slice]) for text_slice in slices(texts)]
    )


def _select_discriminative_features(
    examples: SparseRows, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features significantly more common in toxic texts, and their log-count ratios.

    Scaling by this ratio lets a few predictive words dominate a long text (Wang and Manning, 2012).
    """
    is_toxic_entry = np.repeat(is_toxic, np.diff(examples.offsets))
    features, n_toxic = np.unique(examples.columns[is_toxic_entry], return_counts=True)
    n_total = np.bincount(examples.columns)[features]
    prior = (is_toxic_entry.sum() + 1) / (len(is_toxic_entry) + 2)
    z_scores = (n_toxic - n_total * prior - 0.5) / np.sqrt(
        n_total * prior * (1 - prior)
    )
    log_ratios = np.log(
        (n_toxic / prior + _SMOOTHING)
        / ((n_total - n_toxic) / (1 - prior) + _SMOOTHING)
    )
    is_significant = z_scores >= _MIN_EVIDENCE
    return features[is_significant], log_ratios[is_significant]


def _project_and_scale(
    matrix: SparseRows, features: np.ndarray, scales: np.ndarray
) -> SparseRows:
    matrix = matrix.where(np.isin(matrix.columns, features))
    columns = np.searchsorted(features, matrix.columns)
    return SparseRows(matrix.offsets, columns, matrix.values * scales[columns])
