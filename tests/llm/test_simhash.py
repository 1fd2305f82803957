"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from packhouse.llm import simhash
from packhouse.llm.components import LINK_SCHEMA, with_component_id
from packhouse.llm.hamming import hamming_ball, find_candidate_block_pairs
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    make_documents_df,
    prose,
    brute_force_components,
    replace_random_words,
)
from tests.support import bag


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, min(len(words), 1)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in shingle_starts
    ]
    hashes = np.array(hashes, np.uint64)
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def expected_groups(ids, fingerprints, max_distance=4):
    def is_near_duplicate(a, b):
        return ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance

    return bag(zip(ids, fingerprints, brute_force_components(ids, is_near_duplicate)))


def test_groups_edge_cases_and_exact_and_near_duplicates(spark):
    near_duplicates = [
        replace_random_words(prose(seed % 4, 600), seed % 5, seed) for seed in range(80)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        VERY_LONG_TEXT,
        *near_duplicates,
        *[prose("copied")] * 40,
        *map(prose, range(100, 130)),
    ]
    ids = random.Random(1).sample(range(-50, 500), len(texts))
    texts = [*texts, near_duplicates[0], near_duplicates[1], "unnamed"]
    ids = [*ids, ids[13], None, None]
    documents_df = make_documents_df(spark, texts, ids).withColumns(
        {"node": F.lit(1), "fingerprint": F.lit("")}
    )
    expected = expected_groups(ids, list(map(fingerprint, texts)))
    assert bag(simhash.find_near_duplicate_groups(documents_df)) == expected
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 20


@pytest.mark.parametrize(("max_distance", "segments"), [(4, 3), (3, 2), (1, 4)])
def test_groups_match_brute_force_near_distance_threshold(
    scattered_spark, monkeypatch, max_distance, segments
):
    # Generate random walks whose steps are at or one bit above the maximum Hamming distance.
    rng, fingerprints = random.Random(0), []
    for _ in range(25):
        bits = rng.getrandbits(64)
        for _ in range(16):
            bits_to_flip = rng.sample(
                range(rng.choice([20, 64])), max_distance + (rng.random() < 0.2)
            )
            fingerprints.append(
                to_signed_int64(bits := bits ^ sum(1 << bit for bit in bits_to_flip))
            )
    monkeypatch.setattr(simhash, "simhash", lambda text, _: F.col(text).cast("bigint"))
    documents_df = make_documents_df(scattered_spark, list(map(str, fingerprints)))
    result_df = simhash.find_near_duplicate_groups(
        documents_df, max_distance, segments=segments, block_size=2
    )
    assert bag(result_df) == expected_groups(
        range(len(fingerprints)), fingerprints, max_distance
    )


@pytest.mark.parametrize("radius", [0, 1])
def test_hot_key_is_split_into_blocks_and_each_pair_is_emitted_once(spark, radius):
    keys = [0] * 60 + [1] * 25 + [3, 4, 7, 7]
    rows = [(member, [key]) for member, key in enumerate(keys)]
    items_df = spark.createDataFrame(rows, "member int, keys array<bigint>")
    pair_counts = Counter()
    for row in find_candidate_block_pairs(
        items_df, [hamming_ball(3, radius)], block_size=8
    ).collect():
        assert max(len(row.left), len(row.right)) <= 16
        pairs = (
            combinations(row.left, 2) if row.is_same else product(row.left, row.right)
        )
        pair_counts.update(tuple(sorted(pair)) for pair in pairs)
    pairs = combinations(range(len(keys)), 2)
    assert pair_counts == Counter(
        (a, b) for a, b in pairs if (keys[a] ^ keys[b]).bit_count() <= radius
    )


def test_long_chain_across_partitions_is_one_component(scattered_spark):
    nodes = random.Random(0).sample(range(1000), 400)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])]
    nodes_df = scattered_spark.range(1000).selectExpr("id", "id AS node")
    result_df = with_component_id(
        nodes_df, scattered_spark.createDataFrame(edges, LINK_SCHEMA)
    )
    expected = [(node, min(nodes) if node in nodes else node) for node in range(1000)]
    assert bag(result_df.select("id", "component_id")) == bag(expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    texts = [
        prose(1),
        prose(1).replace(" ", "  "),
        prose(1),
        prose(2),
        prose(2),
        None,
        "",
        "",
    ]
    documents_df = make_documents_df(spark, texts, ids=[5, 3, 9, 7, 7, 1, 2, None])
    documents_df = documents_df.withColumns(
        {name: F.lit(name) for name in ("id", "row", "copy")}
    )
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected_rows = [(3, texts[1]), (7, prose(2)), (1, None), (None, "")]
    assert bag(deduplicated_df) == bag(
        (*row, "id", "row", "copy") for row in expected_rows
    )


def test_hot_key_rows_are_reduced_before_shuffle(scattered_spark, capsys):
    documents_df = scattered_spark.range(900, numPartitions=3).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS doc_id",
        "string(1000 + id) AS text",
    )
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    other_rows = [
        (n if n % 3 == 1 else None, str(1000 + n)) for n in range(900) if n % 3
    ]
    assert bag(deduplicated_df) == bag([(-1, "1000"), *other_rows])
    deduplicated_df.explain()
    assert "row_number(), 1, Partial" in capsys.readouterr().out


def test_empty_input_returns_no_rows(spark):
    assert (
        simhash.find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
    )
