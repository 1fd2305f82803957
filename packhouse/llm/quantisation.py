"""Encode vectors as binary codes using iterative quantisation (ITQ; Gong and Lazebnik, 2011).

Vectors are centred, projected onto their principal components, and rotated to lie as close as
possible to the vertices of a hypercube. Their signs give balanced bits with low quantisation error.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from packhouse.llm.batches import to_list_array, flatten_list_array, expand_run_indices

# The sketch is a code prefix attached to each key, so that false positives can be filtered early.
SKETCH_WORDS = 2
_SKETCH_BITS = 64 * SKETCH_WORDS

# Centring on a point inside a cluster of near duplicates would give them unrelated directions.
# Capping the centre's norm keeps it far from every unit vector.
_MAX_CENTRE_NORM = 0.5

# Margin above the mean distance, in standard deviations. One true pair in millions exceeds it.
_DISTANCE_MARGIN = 5


@dataclass(frozen=True)
class Quantiser:
    """Builds codes of ``segments`` keys. Near duplicates' sketches are within ``max_distance``."""

    centre: np.ndarray
    projection: np.ndarray
    segments: int
    segment_bits: int
    max_distance: int

    def bits(self, vectors: pa.Array) -> np.ndarray:
        return (
            to_unit_vectors(vectors, len(self.centre)) - self.centre
        ) @ self.projection > 0

    def keys(self, bits: np.ndarray) -> np.ndarray:
        """Pack each segment of each code into an integer key."""
        key_bits = bits[:, : self.segments * self.segment_bits].reshape(
            len(bits), self.segments, -1
        )
        return key_bits @ (1 << np.arange(self.segment_bits))

    def codes(self, vectors: pa.Array) -> pa.Array:
        """Return a struct of ``keys`` and ``sketch`` for each vector."""
        bits = self.bits(vectors)
        fields = self.keys(bits), np.packbits(bits[:, :_SKETCH_BITS], axis=1).view(
            np.int64
        )
        row_bounds = np.arange(len(bits) + 1)
        arrays = [
            to_list_array(field.ravel(), row_bounds * field.shape[1])
            for field in fields
        ]
        return pa.StructArray.from_arrays(arrays, ["keys", "sketch"])


def fit_quantiser(
    sample: pa.Array,
    min_cosine: float,
    recall: float,
    segment_bits: int,
    iterations: int = 30,
) -> Quantiser:
    """Fit a quantiser with enough segments to reach ``recall`` for pairs at ``min_cosine``.

    Recall is higher for more similar pairs. The segment count is derived from random-hyperplane
    LSH, where each hyperplane separates a pair with probability angle / pi.
    """
    dimensions = (
        np.bincount(sample.value_lengths().to_numpy(), minlength=2)[1:].argmax() + 1
    )
    points = to_unit_vectors(sample, dimensions) if len(sample) else np.ones((1, 1))
    mean = points.mean(axis=0)
    centre = mean * (_MAX_CENTRE_NORM / max(np.linalg.norm(mean), _MAX_CENTRE_NORM))
    points -= centre

    miss_probs = (
        1
        - (1 - _bit_flip_probability(min_cosine, np.linalg.norm(points, axis=1)))
        ** segment_bits
    )
    segments = next(
        n for n in itertools.count(1) if (miss_probs**n).mean() <= 1 - recall
    )
    max_flip_prob = _bit_flip_probability(min_cosine, 1 - np.linalg.norm(centre))
    distance_std = math.sqrt(_SKETCH_BITS * max_flip_prob * (1 - max_flip_prob))
    max_distance = _SKETCH_BITS * max_flip_prob + _DISTANCE_MARGIN * distance_std

    num_bits = max(segments * segment_bits, _SKETCH_BITS)
    components = np.linalg.eigh(points.T @ points).eigenvectors[:, -num_bits:]
    rotation = learn_rotation(points @ components, num_bits, iterations)
    return Quantiser(
        centre, components @ rotation, segments, segment_bits, math.ceil(max_distance)
    )


def learn_rotation(points: np.ndarray, num_bits: int, iterations: int) -> np.ndarray:
    """Learn the ITQ rotation by alternating binarisation and orthogonal Procrustes updates.

    If ``num_bits`` exceeds the input dimension, the points are rotated within the larger space.
    """
    rotation = _orthonormalise(
        np.random.default_rng(0).standard_normal((points.shape[1], num_bits))
    )
    for _ in range(iterations):
        rotation = _orthonormalise(points.T @ np.sign(points @ rotation) + rotation)
    return rotation


def to_unit_vectors(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """L2-normalise non-zero, finite vectors to float64 rows; indices wrap modulo ``dimensions``."""
    values, offsets = flatten_list_array(vectors)
    values = values.to_numpy().astype(np.float64)
    row, column = expand_run_indices(np.diff(offsets))
    values /= np.maximum.reduceat(np.abs(values), offsets[:-1])[row]
    cells = np.bincount(
        row * dimensions + column % dimensions, values, len(vectors) * dimensions
    )
    matrix = cells.reshape(-1, dimensions)
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _bit_flip_probability(
    cosine: float, radius: np.ndarray | float
) -> np.ndarray | float:
    """Return the probability that a hyperplane through the centre separates two unit vectors.

    The vectors have similarity ``cosine`` and lie at distance ``radius`` from the centre.
    """
    half_chord = math.sqrt((1 - cosine) / 2)
    return np.minimum(2 * np.arcsin(np.minimum(half_chord / radius, 1)) / math.pi, 0.5)


def _orthonormalise(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt
