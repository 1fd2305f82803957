"""Test tokenization against the tokenizers library and packing against naive best-fit decreasing."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from packhouse.llm import packing, token_ids, words
from packhouse.llm.batches import slices
from packhouse.llm.jobs import PACKING_TOKENIZER
from packhouse.llm.token_ids import BatchEncoder, tokenize_into_pieces
from packhouse.llm.vocabulary import resolve_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_documents_df,
    prose,
)
from tests.support import bag


def best_fit_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        if candidate_loads := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidate_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


def contiguous_sequence_loads(placements):
    """Return the sorted token counts per sequence from (sequence_id, offset, length) tuples.

    Also assert that sequence IDs and the pieces within each sequence are contiguous from zero.
    """
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert sorted(loads) == list(range(len(loads)))
    return sorted(loads.values())


@pytest.fixture(scope="module")
def encoder():
    return BatchEncoder(resolve_tokenizer_path(PACKING_TOKENIZER).read_text())


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.integers(1, 32), st.integers(1, 25)),
    st.sampled_from([32, 33, 50]),
)
def test_histogram_packing_plan_matches_naive_best_fit(histogram, capacity):
    placements = {
        run.first_rank
        + i: (
            run.first_bin + i // run.per_bin,
            run.first_offset + i % run.per_bin * run.length,
            run.length,
        )
        for run in packing.best_fit_decreasing(histogram, capacity)
        for i in range(run.count)
    }
    lengths = sorted(Counter(histogram).elements(), reverse=True)
    assert [placements[rank + 1][2] for rank in range(len(placements))] == lengths
    assert contiguous_sequence_loads(placements.values()) == best_fit_loads(
        lengths, capacity
    )


fragments = st.sampled_from(
    [*"  \n\t'sé1.\u00a0\u2003\x85\x1c", "'ll", "word", "<|endoftext|>"]
)
strings = st.lists(fragments | st.text(max_size=2), max_size=12).map("".join)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(strings, min_size=1, max_size=6))
def test_distinct_word_encoding_matches_full_text_encoding(
    encoder, byte_library, texts
):
    expected = [
        byte_library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_encoding_handles_empty_slices_and_words_shared_across_slices(
    encoder, byte_library, monkeypatch
):
    monkeypatch.setattr(words, "slices", partial(slices, slice_bytes=4))
    texts = [*[""] * 9, prose(1), *[""] * 9, prose(2), "a", prose(1), ""]
    expected = [
        byte_library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("known_bytes", [0, 60, 10_000])
def test_token_ids_are_independent_of_word_cache_size(
    encoder, byte_library, monkeypatch, known_bytes
):
    monkeypatch.setattr(token_ids, "_KNOWN_BYTES", known_bytes)
    for texts in (
        [prose(1)],
        [prose(1)],
        [""],
        ["x" * 200, prose(2)],
        [prose(3), prose(1)],
    ):
        expected = [
            byte_library.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected
        assert len("".join(encoder._known["word"].to_pylist()).encode()) <= known_bytes


def test_pieces_preserve_doc_id_across_slices(spark):
    token_counts = [700_000, 0, 800_000, 3, 900_000]
    documents_df = make_documents_df(
        spark, [" a" * num_tokens for num_tokens in token_counts]
    ).coalesce(1)
    totals_df = (
        tokenize_into_pieces(documents_df, PACKING_TOKENIZER)
        .groupBy("doc_id")
        .sum("length")
    )
    assert bag(totals_df) == bag(
        (doc_id, num_tokens + 1) for doc_id, num_tokens in enumerate(token_counts)
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = resolve_tokenizer_path("word_bpe_49k.json").read_text()
    reference_tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
    texts = [prose(1), "", "A  b\n"]
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert BatchEncoder(tokenizer_json).encode(pa.array(texts)).to_pylist() == expected


def test_manifest_splits_only_long_documents_and_packs_by_best_fit(
    scattered_spark, byte_library
):
    boundary_texts = [" a" * num_tokens for num_tokens in (254, 255, 256, 511)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        prose(0, 30_000),
        *(prose(n, 10 * n) for n in range(40)),
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        ids = [*byte_library.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -256))):
            start = max(end - 256, 0)
            checksum = zlib.crc32(np.array(ids[start:end], "<u4"))
            expected.append((doc_id, piece_index, start, end - start, checksum))
    documents_df = make_documents_df(scattered_spark, texts).withColumn(
        "length", F.lit("in the way")
    )
    rows = packing.build_manifest(documents_df, PACKING_TOKENIZER, 256).collect()
    assert bag(row[:5] for row in rows) == bag(expected)
    loads = contiguous_sequence_loads(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert loads == best_fit_loads([row[3] for row in expected], 256)


def test_documents_round_trip_through_packed_sequences(spark, byte_library):
    texts = [prose(seed, 10 * seed) for seed in range(15)]
    packed_df = packing.pack(
        tokenize_into_pieces(
            make_documents_df(spark, texts), PACKING_TOKENIZER, 100, 7
        ),
        100,
    )
    ids_by_piece = {}
    for row in packing.assemble_sequences(packed_df).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.length <= 100
        ids_by_piece |= {
            (span.doc_id, span.piece): ids[span.offset : span.offset + span.length]
            for span in row.spans
        }
    for doc_id, text in enumerate(texts):
        *ids, eos_id = (
            token_id
            for key in sorted(ids_by_piece)
            if key[0] == doc_id
            for token_id in ids_by_piece[key]
        )
        assert (byte_library.decode(ids), eos_id) == (text, 7)


def test_packing_skewed_lengths_is_independent_of_partitioning(spark, scattered_spark):
    rng = random.Random(0)
    rows = [
        (doc_id, 0, 7 if doc_id % 3 else rng.randint(1, 64)) for doc_id in range(600)
    ]
    results = [
        packing.pack(
            session.createDataFrame(input_rows, "doc_id int, piece int, length int"), 64
        )
        for session, input_rows in ((spark, rows), (scattered_spark, rows[::-1]))
    ]
    assert collect_column_by_id(results[0], "sequence_id") == collect_column_by_id(
        results[1], "sequence_id"
    )


def test_handles_edge_case_pieces_and_column_name_collisions(spark):
    rows = [(1, 0, 5), (1, 0, 5), (None, None, 10), (2, 0, None), (3, 0, 0), (4, 0, 11)]
    pieces_df = spark.createDataFrame(rows, "doc_id int, piece int, length int")
    colliding_columns = {
        name: F.lit("x") for name in ("rank", "count", "row", "offset")
    }
    packed_df = packing.pack(pieces_df.withColumns(colliding_columns), 10)
    placements = [(1, 0), (1, 5), (0, 0), *[(None, None)] * 3]
    assert bag(packed_df) == bag(
        (*row, "x", "x", "x", *placement) for row, placement in zip(rows, placements)
    )


@pytest.mark.parametrize("broadcast_placements", [0, 1000])
def test_frequent_length_fills_remaining_capacity_across_runs(
    spark, monkeypatch, broadcast_placements
):
    monkeypatch.setattr(packing, "_BROADCAST_PLACEMENTS", broadcast_placements)
    lengths = [*[64] * 500, *range(33, 63), *range(33, 63), *[2] * 700]
    rows = [(doc_id, 0, length) for doc_id, length in enumerate([None, 65, *lengths])]
    pieces_df = spark.createDataFrame(rows, "doc_id bigint, piece int, length bigint")
    packed_df = packing.pack(pieces_df, 64).orderBy("doc_id")
    placements = packed_df.select("sequence_id", "offset", "length").collect()
    assert placements[:2] == [(None, None, None), (None, None, 65)]
    assert contiguous_sequence_loads(placements[2:]) == best_fit_loads(lengths, 64)
