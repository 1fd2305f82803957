"""Test MinHash estimates against exact Jaccard similarity."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from packhouse.llm.fingerprints import MinHash, as_hex
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    collect_column_by_id,
    make_documents_df,
    prose,
    replace_random_words,
)


def jaccard(*texts):
    left, right = (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in (text.encode().lower().split() for text in texts)
    )
    return len(left & right) / len(left | right)


def estimate_similarities(spark, pairs, minhash=MinHash()):
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    fingerprints_df = pairs_df.select(
        *(minhash.fingerprint(column).alias(column) for column in "ab")
    )
    return [
        row[0] for row in fingerprints_df.select(minhash.likeness("a", "b")).collect()
    ]


@pytest.mark.parametrize(
    "minhash", [MinHash(), MinHash(bins=1024, bits=1), MinHash(bits=16)]
)
def test_estimates_are_accurate_and_unbiased_for_short_and_long_texts(spark, minhash):
    pairs = [
        (
            text := prose(seed, num_words),
            replace_random_words(text, 1 + num_words * seed // 500, seed),
        )
        for num_words in (20, 200, 2000)
        for seed in range(60)
    ]
    errors = np.array(estimate_similarities(spark, pairs, minhash)) - [
        jaccard(*pair) for pair in pairs
    ]
    assert np.abs(errors).max() < 0.14
    assert np.abs(errors.reshape(3, -1).mean(axis=1)).max() < 0.015


def test_unrelated_texts_have_low_similarity_even_with_one_shingle(spark):
    pairs = [(f"word{n}", f"other{n}") for n in range(200)]
    pairs += [(prose(n), prose(-n - 1000)) for n in range(50)]
    similarities = estimate_similarities(spark, pairs)
    assert 0 <= min(similarities) and max(similarities) < 0.08


def test_similarity_handles_edge_case_texts(spark):
    cases = {
        (None, ""): 1,
        ("", " \n"): 1,
        ("", "word"): 0,
        ("A  b\tC", "a b c"): 1,
        (VERY_LONG_TEXT, VERY_LONG_TEXT): 1,
    }
    assert estimate_similarities(spark, list(cases)) == list(cases.values())
    null_fingerprint = F.lit(None).cast("array<bigint>")
    assert (
        spark.range(1)
        .select(MinHash().likeness(null_fingerprint, null_fingerprint))
        .first()[0]
        is None
    )


def test_very_long_text_is_not_truncated(spark):
    pair = VERY_LONG_TEXT, VERY_LONG_TEXT[: len(VERY_LONG_TEXT) // 2]
    assert estimate_similarities(spark, [pair]) == pytest.approx([0.5], abs=0.1)


def test_fingerprint_is_independent_of_adjacent_rows(spark):
    fingerprint = as_hex(MinHash().fingerprint("text")).alias("hex")
    actual = collect_column_by_id(
        make_documents_df(spark, EDGE_CASE_TEXTS * 2).select("doc_id", fingerprint),
        "hex",
    )
    assert actual[: len(EDGE_CASE_TEXTS)] == actual[len(EDGE_CASE_TEXTS) :]
    assert actual[0] == "0" * 256 and {len(hex_string) for hex_string in actual} == {
        256
    }
    assert make_documents_df(spark, []).select(fingerprint).collect() == []


@pytest.mark.parametrize("settings", [{"bits": 3}, {"bins": 10}, {"shingle_words": 0}])
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        MinHash(**settings)
