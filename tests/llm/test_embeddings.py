"""Test near-duplicate vector detection against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from packhouse.llm.embeddings import find_near_duplicate_vectors
from packhouse.llm.quantisation import fit_quantiser, learn_rotation
from tests.llm.samples import brute_force_components
from tests.support import bag

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_embeddings_df(spark, matrix, labels):
    return spark.createDataFrame(
        list(zip(range(len(matrix)), matrix.tolist(), labels)), EMBEDDING_SCHEMA
    )


def test_components_and_link_counts_match_brute_force(scattered_spark):
    rng = np.random.default_rng(0)
    centroids = l2_normalize(rng.normal(size=(150, 48)))
    # Generate one large cluster, many small clusters, and exact duplicates.
    cluster_ids = [0] * 120 + [i % 30 for i in range(90)]
    near_duplicates = l2_normalize(
        centroids[cluster_ids] + rng.normal(0, 0.02, (len(cluster_ids), 48))
    )
    matrix = np.concatenate([centroids, near_duplicates, centroids[[3] * 40]])
    labels = rng.integers(2, size=len(matrix))
    adjacency = (matrix @ matrix.T >= 0.93) & (labels[:, None] == labels)
    components = brute_force_components(
        range(len(matrix)), lambda a, b: adjacency[a, b]
    )
    expected = [
        (i, adjacency[i].sum() - 1, component, i == component)
        for i, component in enumerate(components)
    ]
    scaled = matrix * rng.choice([1, 2], size=(len(matrix), 1))
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(scattered_spark, scaled, labels.tolist()), block_size=8
    )
    assert bag(result_df) == bag(expected)


@pytest.mark.parametrize(("dimensions", "lean"), [(64, 0), (384, 1)])
def test_high_recall_and_no_false_positives_near_threshold(spark, dimensions, lean):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(lean, 1, (1200, dimensions)))
    orthogonal = rng.normal(size=base.shape)
    orthogonal = l2_normalize(
        orthogonal - base * (orthogonal * base).sum(axis=1, keepdims=True)
    )
    cosines = np.repeat([[0.9301], [0.9299]], 600, axis=0)
    matrix = np.concatenate(
        [base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal]
    )
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, matrix, [1] * 2400), sample_rows=500
    )
    link_counts = (
        result_df.toArrow().sort_by("vec_id")["n_links"].to_numpy().reshape(2, 2, 600)
    )
    assert (
        link_counts.max() == 1
        and link_counts[:, 0].mean() >= 0.98
        and not link_counts[:, 1].any()
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    unlinked_rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    unlinked_rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
    ]
    unlinked_rows += [(23, [1.0, 2.0, 0.0], 1), (24, [-1.0, -2.0], 1)]
    linked_rows = [(30, [1.0, 2.0], 1)] * 2 + [
        (31, [1e300, 2e300], 1),
        (None, [1e-300, 2e-300], 1),
    ]
    embeddings_df = spark.createDataFrame(unlinked_rows + linked_rows, EMBEDDING_SCHEMA)
    result_df = find_near_duplicate_vectors(
        embeddings_df.withColumns({"node": F.lit(1), "kept": F.lit("x")})
    )
    expected = [(row[0], 0, row[0], True) for row in unlinked_rows]
    assert bag(result_df) == bag(
        expected + [(row[0], 3, 30, row[0] == 30) for row in linked_rows]
    )


def test_empty_input_returns_no_rows(spark):
    result_df = find_near_duplicate_vectors(
        spark.createDataFrame([], EMBEDDING_SCHEMA), label_column=None
    )
    assert result_df.collect() == [] and result_df.columns == [
        "vec_id",
        "n_links",
        "component_id",
        "kept",
    ]


def test_learned_rotation_reduces_quantisation_loss_and_is_orthogonal():
    points = np.random.default_rng(0).normal(size=(500, 16)) * np.linspace(0.5, 2, 16)
    initial, learned = (
        learn_rotation(points, 16, iterations) for iterations in (0, 30)
    )
    initial_loss, final_loss = (
        ((np.abs(points @ rotation) - 1) ** 2).sum() for rotation in (initial, learned)
    )
    assert final_loss < 0.9 * initial_loss
    assert learned @ learned.T == pytest.approx(np.eye(16))


def test_bits_are_balanced_for_vectors_with_nonzero_mean():
    vectors = pa.array(list(np.random.default_rng(0).normal(0.5, 1, (2000, 32))))
    bit_means = fit_quantiser(vectors, 0.93, 0.99, 16).bits(vectors).mean(axis=0)
    assert np.abs(bit_means - 0.5).max() < 0.05
