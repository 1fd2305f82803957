"""Tests for the quality and toxicity classifiers on held-out texts."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from packhouse.llm import quality, toxicity
from packhouse.llm.training import SparseRows, sample_labelled_documents, sigmoid
from tests.llm.samples import (
    INSULTS,
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    WORDS,
    abuse,
    collect_column_by_id,
    make_documents_df,
    junk,
    prose,
)


def make_labelled_data(spark, positives, negatives):
    labels = [1] * len(positives) + [0] * len(negatives)
    rows = [(doc_id, label, label) for doc_id, label in enumerate(labels)]
    labels_df = spark.createDataFrame(rows, "doc_id bigint, quality int, toxic int")
    return make_documents_df(spark, positives + negatives), labels_df


def scores(model, docs_df):
    return np.array(collect_column_by_id(model.score(docs_df), "score"))


def to_sparse_rows(matrix):
    rows, columns = np.nonzero(matrix)
    offsets = np.searchsorted(rows, np.arange(len(matrix) + 1))
    return SparseRows(offsets, columns, matrix[rows, columns])


@pytest.fixture(scope="module")
def quality_model(spark):
    positives = [prose(n, 30 + n) for n in range(200)]
    negatives = [junk(n) for n in range(200, 260)]
    return quality.train_quality(*make_labelled_data(spark, positives, negatives))


@pytest.fixture(scope="module")
def toxicity_model(spark):
    toxic = [abuse(n) for n in range(50)]
    clean = [prose(n) for n in range(50, 400)]
    return toxicity.train_toxicity(*make_labelled_data(spark, toxic, clean))


def test_quality_model_separates_held_out_high_and_low_quality_texts(
    spark, quality_model
):
    held_out_seeds = range(1000, 1060)
    actual = scores(
        quality_model,
        make_documents_df(
            spark, [*map(prose, held_out_seeds), *map(junk, held_out_seeds)]
        ),
    )
    assert actual[:60].min() > 0.7 and actual[60:].max() < 0.3


def test_toxicity_model_separates_held_out_toxic_and_clean_texts(spark, toxicity_model):
    held_out_seeds = range(1000, 1060)
    text_with_toxic_suffix = prose(1, 20_000) + " ".join(INSULTS * 80)
    texts = [
        text_with_toxic_suffix,
        *map(abuse, held_out_seeds),
        *map(prose, held_out_seeds),
        VERY_LONG_TEXT,
        "",
        None,
    ]
    actual = scores(toxicity_model, make_documents_df(spark, texts))
    assert actual[:61].min() > 0.7 and actual[61:].max() < 0.3


@pytest.mark.parametrize("name", ["quality_model", "toxicity_model"])
def test_edge_case_scores_are_valid_and_depend_only_on_text(request, spark, name):
    model = request.getfixturevalue(name)
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, VERY_LONG_TEXT]
    ).withColumn("score", F.lit("x"))
    actual = scores(model, docs_df)
    assert ((0 <= actual) & (actual <= 1)).all() and actual[0] == actual[1]
    assert (
        actual[: len(EDGE_CASE_TEXTS)].tolist()
        == actual[len(EDGE_CASE_TEXTS) : -1].tolist()
    )
    assert model.score(make_documents_df(spark, [])).collect() == []


def test_linear_time_logit_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(20, 9)) * (rng.random((20, 9)) < 0.3)
    model = quality.FactorisationMachine(np.array([0.5]), rng.normal(size=(4, 9)))
    weights = model.parameters[0]
    factors = model.parameters[1:].T
    pairs = list(combinations(range(9), 2))
    interactions = [
        sum(factors[i] @ factors[j] * x[i] * x[j] for i, j in pairs) for x in matrix
    ]
    assert model.logits(to_sparse_rows(matrix)) == pytest.approx(
        0.5 + matrix @ weights + interactions
    )


def test_factorisation_machine_learns_nonlinear_interaction():
    features = np.random.default_rng(0).choice([-1.0, 1.0], size=(600, 4))
    labels = features[:, 0] == features[:, 1]
    model = quality.fit_factorisation_machine(
        to_sparse_rows(features[:400]), labels[:400], width=4, rank=2
    )
    assert (
        (sigmoid(model.logits(to_sparse_rows(features[400:]))) > 0.5) == labels[400:]
    ).all()


def test_metadata_features_separate_identical_texts(spark):
    docs_df, labels_df = make_labelled_data(spark, [prose(0)] * 40, [prose(0)] * 40)
    docs_df = docs_df.selectExpr(
        "*", "IF(doc_id < 40, 'book', 'advert') AS kind", "int(NULL) AS age"
    )
    model = quality.train_quality(docs_df, labels_df, metadata_columns=["kind", "age"])
    assert (scores(model, docs_df) > 0.5).tolist() == [True] * 40 + [False] * 40


def test_counterfactual_penalty_prevents_false_positives_on_neutral_mentions():
    # Synthetic training data in which two identity groups appear only in toxic sentences. Half of
    # the toxic sentences use rare words instead of the common insults.
    rng = random.Random(0)

    def make_sentence(groups, words):
        return f"That {rng.choice(groups)} {rng.choice(WORDS)} is {rng.choice(words)}."

    targeted_groups = ["gay", "muslim"]
    other_groups = ["local", "tall", "christian", "straight"]
    toxic = [
        make_sentence(targeted_groups * 9 + other_groups, INSULTS) for _ in range(100)
    ]
    toxic += [make_sentence(targeted_groups, WORDS) for _ in range(100)]
    texts = pa.array(toxic + [make_sentence(other_groups, WORDS) for _ in range(600)])
    is_toxic = np.arange(len(texts)) < len(toxic)
    neutral = pa.array(make_sentence(targeted_groups, WORDS) for _ in range(100))
    insulting = pa.array(
        make_sentence(targeted_groups + other_groups, INSULTS) for _ in range(100)
    )

    def get_flagged_rate(model, held_out):
        return (model.probabilities(held_out).to_numpy() >= 0.5).mean()

    baseline_model, fair_model = (
        toxicity.fit_toxicity(texts, is_toxic, fairness) for fairness in (0, 1)
    )
    assert get_flagged_rate(baseline_model, neutral) > 0.9
    assert (
        get_flagged_rate(fair_model, neutral) == 0
        and get_flagged_rate(fair_model, insulting) == 1
    )


def test_counterfactuals_swap_whole_words_within_a_sentence():
    texts = pa.array(["A manual. The Woman sings! Nothing here"])
    pairs = list(toxicity.generate_counterfactuals(texts, [("man", "woman", "person")]))
    assert pairs[0] == (" the woman sings", " the person sings")
    assert set(pairs) <= {pairs[0], (" the woman sings", " the man sings")}


def test_sample_is_bounded_deterministic_and_excludes_null_labels(spark):
    docs_df, labels_df = make_labelled_data(
        spark, [f"text {n:05}" for n in range(200)], ["x" * 999]
    )
    labels_df = labels_df.withColumn("toxic", F.expr("IF(doc_id < 100, NULL, toxic)"))
    row_limited = sample_labelled_documents(docs_df, labels_df, "toxic", max_rows=30)
    assert (
        len(row_limited) == 30 and min(row_limited["text"].to_pylist()) >= "text 00100"
    )
    byte_limited = sample_labelled_documents(
        docs_df.union(docs_df), labels_df.union(labels_df), "toxic", max_bytes=205
    )
    short_texts = [text for text in row_limited["text"].to_pylist() if len(text) == 10]
    assert byte_limited["text"].to_pylist() == short_texts[:20]


@pytest.mark.parametrize("train", [quality.train_quality, toxicity.train_toxicity])
def test_scores_are_one_half_without_training_labels(spark, train):
    model = train(*make_labelled_data(spark, [], []))
    assert scores(model, make_documents_df(spark, [prose(1), None])) == pytest.approx(
        [0.5] * 2, abs=0.02
    )
