"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from packhouse.llm.batches import (
    to_list_array,
    to_binary_array,
    flatten_list_array,
    sizes_to_offsets,
    cache_per_worker,
    expand_run_indices,
    slices,
    sanitize_text,
    to_utf8_buffers,
)
from packhouse.llm.vocabulary import resolve_tokenizer_path
from packhouse.llm.words import DistinctWords

ID_BYTES = 4

_PIECE_SCHEMA = "piece int, start bigint, length bigint, ids binary"

# Larger slices benefit more from word deduplication but need more memory.
_SLICE_BYTES = 8 << 20

# Capacity of each worker's LRU cache of word encodings, in bytes of word text.
_KNOWN_BYTES = 6 << 20
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.list_(pa.uint32())})

# The tokenizers library is fastest on medium-length strings, and its encodings use a lot of memory.
_WORDS_PER_STRING = 128
_STRINGS_PER_CALL = 64

# Non-ASCII code points classified as whitespace in at least one Unicode version.
_UNICODE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200C),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
]
_UNICODE_SPACES += [0x3000, 0xFEFF]
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code_point).encode()[-2:]) for code_point in _UNICODE_SPACES
]


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_json: str | os.PathLike,
    max_tokens: int = 2048,
    eos_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split into pieces of at most ``max_tokens``.

    Each output row has the document id, ``piece`` (zero-based index), ``start`` (token offset in
    the document), ``length``, and ``ids`` as little-endian unsigned 32-bit integers. Only a
    document's first piece can be shorter than ``max_tokens``. Null or empty text produces only
    ``eos_id``. Input rows are not deduplicated, and other columns are ignored.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    config_json = resolve_tokenizer_path(tokenizer_json).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(
        documents.sparkSession, partial(BatchEncoder, config_json)
    )

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, texts = batch.columns
            for text_slice in slices(texts, _SLICE_BYTES):
                for encoded in get_encoder().encode_in_slices(texts[text_slice]):
                    yield _split_into_pieces(doc_ids, encoded, max_tokens, eos_id)
                    doc_ids = doc_ids[len(encoded) :]
                pa.default_memory_pool().release_unused()

    input_df = documents.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    output_schema = StructType(
        [input_df.schema["id"], *StructType.fromDDL(_PIECE_SCHEMA)]
    )
    return input_df.mapInArrow(tokenize_partition, output_schema).withColumnRenamed(
        "id", id_column
    )


class BatchEncoder:
    """A ``tokenizers`` wrapper that deduplicates words before encoding when it is safe to do so."""

    def __init__(self, config_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = tokenizer = tokenizers.Tokenizer.from_str(config_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._known = pa.RecordBatch.from_pylist([], _WORD_CACHE_SCHEMA)
        self._token_bytes = None
        if _supports_per_word_encoding(json.loads(config_json)):
            token_sizes = {
                token_id: len(token)
                for token, token_id in tokenizer.get_vocab().items()
            }
            for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
                token_sizes[token_id] = len(added_token.content.encode())
            self._token_bytes = np.array(
                [
                    token_sizes.get(token_id, 0)
                    for token_id in range(max(token_sizes) + 1)
                ]
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, without adding special tokens."""
        return pa.concat_arrays(list(self.encode_in_slices(texts)))

    def encode_in_slices(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield ``encode`` results slice by slice, since token ids use more memory than text."""
        if self._token_bytes is None:
            return (
                to_list_array(*self._ask_library(texts[text_slice]))
                for text_slice in slices(texts)
            )
        distinct = DistinctWords(texts, _find_word_breaks)
        return distinct.per_text_in_slices(self._ids_of(distinct.words))

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each distinct word, encoding only cache misses."""
        match_indices = pc.index_in(self._known["word"], words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        updated_cache = pa.concat_batches(
            [
                self._known.filter(match_indices.is_valid()),
                pa.record_batch(
                    [new_words, self._encode_words(new_words)],
                    schema=_WORD_CACHE_SCHEMA,
                ),
                self._known.filter(match_indices.is_null()),
            ]
        )
        end_offsets = to_utf8_buffers(updated_cache["word"])[1][1:]
        self._known = updated_cache[: np.searchsorted(end_offsets, _KNOWN_BYTES)]
        return updated_cache["ids"].take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = to_utf8_buffers(words)
        # Batch words into longer strings, splitting wherever adjacent words would otherwise merge.
        is_boundary = ~np.isin(offsets, _find_word_breaks(data), kind="table")
        is_boundary[::_WORDS_PER_STRING] = True
        ids, _ = self._ask_library(
            to_binary_array(data, offsets[is_boundary]).cast(pa.string())
        )
        return to_list_array(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _ask_library(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_arrays = [np.empty(0, np.uint32)]
        token_counts = []
        for batch in batched(strings.to_pylist(), _STRINGS_PER_CALL):
            encodings = self._library.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            id_arrays.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
            token_counts += map(len, id_lists)
        return np.concatenate(id_arrays), sizes_to_offsets(token_counts)


def _supports_per_word_encoding(config: dict) -> bool:
    """Check for plain byte-level BPE, whose tokens cover all input bytes and never span words."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and model["vocab"].keys() >= set(tokenizers.pre_tokenizers.ByteLevel.alphabet())
        and not any(
            " " in token["content"]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in config["added_tokens"]
        )
    )


def _find_word_breaks(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of spaces that directly follow a visible character."""
    space_offsets = np.flatnonzero((data[1:] == ord(" ")) & (data[:-1] > ord(" "))) + 1
    preceding_bytes = (
        data[space_offsets - 2].astype(np.int32) << 8 | data[space_offsets - 1]
    )
    return space_offsets[~np.isin(preceding_bytes, _UNICODE_SPACE_SUFFIXES)]


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.Array, max_tokens: int, eos_id: int
) -> pa.RecordBatch:
    """Return one row per piece. The leading entries of ``doc_ids`` must align with ``encoded``."""
    ids, offsets = flatten_list_array(encoded)
    ids = np.insert(ids.to_numpy(), offsets[1:], eos_id).astype("<u4", copy=False)
    token_counts = np.diff(offsets) + 1
    piece_counts = -(-token_counts // max_tokens)
    doc_idx, piece_idx = expand_run_indices(piece_counts)
    end = token_counts[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * max_tokens
    start = np.maximum(end - max_tokens, 0)
    packed_ids = to_binary_array(ids, ID_BYTES * sizes_to_offsets(end - start))
    columns = [
        doc_ids.take(doc_idx),
        piece_idx.astype(np.int32),
        start,
        end - start,
        packed_ids,
    ]
    return pa.record_batch(columns, ["id", "piece", "start", "length", "ids"])
