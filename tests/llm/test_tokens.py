"""Test SentencePiece token IDs and counts against the sentencepiece library."""

from __future__ import annotations

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from packhouse.llm import pieces, transducer
from packhouse.llm.jobs import PIECE_MODEL
from packhouse.llm.token_counts import count_batch, count_tokens
from packhouse.llm.vocabulary import Vocabulary, resolve_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    collect_column_by_id,
    make_documents_df,
    prose,
)

SHORT_TEXTS = [text or "" for text in EDGE_CASE_TEXTS] + [
    prose(seed) for seed in range(20)
]
TEXTS = [None, *SHORT_TEXTS, *SHORT_TEXTS[:8], VERY_LONG_TEXT]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(PIECE_MODEL)


@pytest.fixture(scope="module")
def lattice(vocabulary):
    return pieces.Lattice(vocabulary)


@pytest.fixture(scope="module")
def machine(vocabulary):
    return transducer.CountingTransducer(vocabulary)


@pytest.fixture(scope="module")
def expected_ids(piece_library):
    return piece_library.encode([text or "" for text in TEXTS])


@pytest.fixture
def altered(tmp_path):
    """Provide a factory that saves a modified model and returns its path and reference tokenizer."""

    def save_modified_model(spec_name, setting, value):
        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(resolve_tokenizer_path(PIECE_MODEL).read_bytes())
        setattr(getattr(model, spec_name), setting, value)
        if model.trainer_spec.model_type == model.trainer_spec.UNIGRAM:
            # Use synthetic log probabilities coarse enough to sum exactly in single precision.
            for piece_id, piece in enumerate(model.pieces):
                piece.score = -2 - piece_id * 7919 % 640 / 64
        (path := tmp_path / "altered.model").write_bytes(model.SerializeToString())
        return path, sentencepiece.SentencePieceProcessor(model_file=str(path))

    return save_modified_model


repeated_chars = st.builds(
    str.__mul__, st.sampled_from(" -=a0.\r▁"), st.integers(1, 300)
)
text_parts = st.lists(
    st.integers(259, 31_999)
    | st.integers(259, 900)
    | repeated_chars
    | st.text(max_size=4)
)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.lists(text_parts, min_size=1, max_size=8))
def test_tokenization_matches_sentencepiece(
    lattice, machine, piece_library, parts_per_text
):
    texts = [
        "".join(
            part if isinstance(part, str) else piece_library.id_to_piece(part)
            for part in parts
        )
        for parts in parts_per_text
    ]
    expected = piece_library.encode(texts, num_threads=1)
    assert lattice.encode(pa.array(texts)).to_pylist() == expected
    assert count_batch(machine, pa.array(texts)).to_pylist() == list(map(len, expected))


@pytest.mark.parametrize("period", [" ", "a", "=", "abc", "é", " \r\n"])
def test_counts_are_exact_when_chunk_states_do_not_converge(
    machine, piece_library, period
):
    texts = [prefix + period * 20_011 for prefix in ("", "x", "xyz ")]
    expected = [len(ids) for ids in piece_library.encode(texts)]
    assert count_batch(machine, pa.array(texts)).to_pylist() == expected


def test_cache_eviction_does_not_change_results(lattice, machine, monkeypatch):
    texts = pa.array(SHORT_TEXTS)
    expected = lattice.encode(texts), count_batch(machine, texts)
    monkeypatch.setattr(transducer, "_STATES_IN_MEMORY", 0)
    monkeypatch.setattr(pieces, "_REMEMBERED_PAIRS", 0)
    assert (lattice.encode(texts), count_batch(machine, texts)) == expected


def test_dataframe_encode_decode_round_trip(spark, expected_ids):
    documents_df = make_documents_df(spark, TEXTS).withColumn(
        "ids", F.lit("in the way")
    )
    decoded = pieces.decode(pieces.encode(documents_df, PIECE_MODEL), PIECE_MODEL)
    decoded = decoded.toArrow().sort_by("doc_id")
    assert decoded.column_names == ["doc_id", "text", "ids"]
    assert decoded["ids"].to_pylist() == expected_ids
    assert decoded["text"].to_pylist() == [
        (text or "").replace("▁", " ") for text in TEXTS
    ]


def test_counts_tokens_per_document(spark, expected_ids):
    documents_df = make_documents_df(spark, TEXTS).withColumn(
        "n_tokens", F.lit("in the way")
    )
    counts = collect_column_by_id(count_tokens(documents_df, PIECE_MODEL), "n_tokens")
    assert counts == list(map(len, expected_ids))


def test_invalid_utf8_decodes_to_replacement_character(spark, piece_library):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    malformed_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    row = pieces.round_trip(malformed_df, PIECE_MODEL).select("ids", "decoded").first()
    assert row == (piece_library.encode("a\ufffdb"), "a\ufffdb")


def test_decoder_handles_special_and_invalid_ids(vocabulary, piece_library):
    word_ids = piece_library.encode("word")
    valid_id_lists = [
        [],
        [1, *word_ids, 2],
        [0, *word_ids],
        [3 + 0xE2, *word_ids],
        [3 + 0x20, *word_ids],
    ]
    id_lists = pa.array(
        [*valid_id_lists, None, [None, -1, 10**6]], pa.list_(pa.int32())
    )
    expected = [
        *map(piece_library.decode, valid_id_lists),
        "",
        piece_library.decode([0, 0, 0]),
    ]
    assert pieces.PieceDecoder(vocabulary).decode(id_lists).to_pylist() == [
        text or "" for text in expected
    ]


def test_empty_input_returns_no_rows(spark):
    counts_df = count_tokens(
        pieces.round_trip(make_documents_df(spark, []), PIECE_MODEL), PIECE_MODEL
    )
    assert counts_df.collect() == []


def test_unigram_model_selects_most_likely_segmentation(altered, piece_library):
    path, reference_tokenizer = altered("trainer_spec", "model_type", 1)
    actual = pieces.Lattice(Vocabulary(path)).encode(pa.array(SHORT_TEXTS)).to_pylist()
    assert (
        actual
        == reference_tokenizer.encode(SHORT_TEXTS)
        != piece_library.encode(SHORT_TEXTS)
    )


@pytest.mark.parametrize(
    ("setting", "value"),
    [("remove_extra_whitespaces", True), ("add_dummy_prefix", False)],
)
def test_respects_normaliser_settings(altered, setting, value):
    path, reference_tokenizer = altered("normalizer_spec", setting, value)
    actual = pieces.Lattice(Vocabulary(path)).encode(pa.array(SHORT_TEXTS))
    assert actual.to_pylist() == reference_tokenizer.encode(SHORT_TEXTS)


def test_rejects_unsupported_model(altered):
    with pytest.raises(ValueError, match="beginnings of words"):
        Vocabulary(altered("trainer_spec", "treat_whitespace_as_suffix", True)[0])
