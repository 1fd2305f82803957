"""SentencePiece encoding and decoding. Encoding uses Viterbi search with prefix sharing.

The distinct words in a batch, including their boundary markers, are sorted into depth-first trie
order. The forward scores of each word's prefixes are kept on a stack, so the next word only needs
to compute scores beyond their common prefix.
"""

from __future__ import annotations

import math
import os
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.llm.batches import (
    to_list_array,
    flatten_list_array,
    cache_per_worker,
    make_text_udf,
    to_utf8_buffers,
)
from packhouse.llm.vocabulary import MergeOrder, Vocabulary
from packhouse.llm.words import DistinctWords

# Larger slices allow more reuse of words and prefixes, but need more memory.
_SLICE_BYTES = 8 << 20
_REMEMBERED_PAIRS = 1_000_000

# SentencePiece scores an out-of-vocabulary character this much below the least likely piece.
_UNKNOWN_PENALTY = 10.0
_NO_PIECE = ""


def encode(
    documents: DataFrame,
    model_file: str | os.PathLike,
    text_column: str = "text",
    ids_column: str = "ids",
) -> DataFrame:
    """Add the token ids of each full text, matching the output of the sentencepiece library.

    Null or empty text produces no ids. No BOS or EOS token is added, special token strings are
    treated as plain text, and out-of-vocabulary characters use byte fallback. Preserves all rows
    and does not shuffle; an existing ``ids_column`` is replaced.
    """
    get_lattice = cache_per_worker(
        documents.sparkSession, partial(Lattice, Vocabulary(model_file))
    )
    encode_udf = make_text_udf(
        lambda texts: get_lattice().encode(texts), "array<int>", _SLICE_BYTES
    )
    return documents.withColumn(ids_column, encode_udf(text_column))


def decode(
    encoded: DataFrame,
    model_file: str | os.PathLike,
    ids_column: str = "ids",
    text_column: str = "text",
) -> DataFrame:
    """Decode each row's token ids into ``text_column``, replacing it if it exists.

    This inverts ``encode`` up to the model's normalisation, which at a minimum maps U+2581 to a
    space. Null or empty arrays decode to an empty string, and control tokens are skipped. Null or
    out-of-vocabulary ids decode to the unknown token, and invalid UTF-8 bytes to U+FFFD.
    """
    get_decoder = cache_per_worker(
        encoded.sparkSession, partial(PieceDecoder, Vocabulary(model_file))
    )
    decode_udf = F.arrow_udf(lambda ids: get_decoder().decode(ids), "string")
    return encoded.withColumn(text_column, decode_udf(ids_column))


def round_trip(
    documents: DataFrame, model_file: str | os.PathLike, text_column: str = "text"
) -> DataFrame:
    """Add ``ids`` (see ``encode``) and ``decoded`` (see ``decode``) in a single Python UDF pass."""
    vocabulary = Vocabulary(model_file)
    get_codec = cache_per_worker(
        documents.sparkSession, lambda: (Lattice(vocabulary), PieceDecoder(vocabulary))
    )

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        lattice, decoder = get_codec()
        ids = lattice.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, decoder.decode(ids)], ["ids", "decoded"]
        )

    result_type = "struct<ids: array<int>, decoded: string>"
    result = make_text_udf(encode_and_decode, result_type, _SLICE_BYTES)(text_column)
    return documents.withColumns({"ids": result.ids, "decoded": result.decoded})


class Lattice:
    """Finds the best segmentation of a word into pieces using Viterbi search.

    For a unigram model, a path's score is the sum of its pieces' log probabilities, with ties
    broken by the longer final piece. A BPE model has no probabilities, so a transition has zero
    cost if the merge rules allow its two pieces to be adjacent and is disallowed otherwise. This
    leaves exactly one valid path.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        if vocabulary.is_bpe:
            merges = MergeOrder(vocabulary)
            scores, self._can_follow = (
                dict.fromkeys(merges.heads, 0.0),
                merges.can_follow,
            )
        else:
            scores = {
                piece: vocabulary.scores[piece_id]
                for piece, piece_id in vocabulary.ids.items()
            }
            self._can_follow = lambda left, right: True
        # Each edge is (length, piece, score, cache of can_follow results by previous piece).
        edges = {
            piece: (len(piece), piece, score, {}) for piece, score in scores.items()
        }
        unknown_edge = (1, _NO_PIECE, min(scores.values()) - _UNKNOWN_PENALTY, {})
        self._known_pairs = [edge[-1] for edge in (*edges.values(), unknown_edge)]
        # Map every piece prefix to the edges that match its suffixes, longest first.
        self._steps_to = {}
        for context in {
            piece[:size] for piece in scores for size in range(len(piece) + 1)
        }:
            suffixes = (context[start:] for start in range(len(context)))
            matches = [edges[piece] for piece in suffixes if piece in edges]
            self._steps_to[context] = (
                matches if context[-1:] in edges else [*matches, unknown_edge]
            )
        # Never split a word between two bytes that are adjacent within a character or any piece.
        self._is_joined = np.zeros((256, 256), np.bool_)
        self._is_joined[:, 0x80:0xC0] = True
        for pair in {pair for piece in scores for pair in pairwise(piece.encode())}:
            self._is_joined[pair] = True

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the list of token ids for each text."""
        if sum(map(len, self._known_pairs)) > _REMEMBERED_PAIRS:
            for pair_cache in self._known_pairs:
                pair_cache.clear()
        distinct = DistinctWords(self._vocabulary.marked(texts), self._breaks)
        order = pc.sort_indices(distinct.words).to_numpy()
        encoded_words = self._traverse(
            distinct.words.take(order).to_numpy(zero_copy_only=False)
        )
        return distinct.per_text(encoded_words.take(np.argsort(order)))

    def _breaks(self, data: np.ndarray) -> np.ndarray:
        return np.flatnonzero(~self._is_joined[data[:-1], data[1:]]) + 1

    def _traverse(self, sorted_words: np.ndarray) -> pa.Array:
        edges_by_context = self._steps_to
        neg_inf = -math.inf
        ids, offsets, prev_word = [], [0], ""
        # One entry per prefix: its best score, the last piece on that path, and its longest suffix
        # that is also a prefix of some piece.
        stack = [(0.0, _NO_PIECE, "")]
        for word in sorted_words:
            common_prefix_len = 0
            for char, prev_word_char in zip(word, prev_word):
                if char != prev_word_char:
                    break
                common_prefix_len += 1
            del stack[common_prefix_len + 1 :]
            context = stack[-1][2]
            for character in word[common_prefix_len:]:
                context += character
                while (edges := edges_by_context.get(context)) is None:
                    context = context[1:]
                best_score, best_piece = neg_inf, _NO_PIECE
                for size, piece, score, pair_cache in edges:
                    prev_score, prev_piece, _ = stack[-size]
                    if prev_score + score > best_score:
                        if (allowed := pair_cache.get(prev_piece)) is None:
                            allowed = pair_cache[prev_piece] = self._can_follow(
                                prev_piece, piece
                            )
                        if allowed:
                            best_score, best_piece = prev_score + score, piece
                stack.append((best_score, best_piece, context))
            ids += self._traced_back(word, stack)
            offsets.append(len(ids))
            prev_word = word
        return to_list_array(np.array(ids, np.int32), np.array(offsets))

    def _traced_back(self, word: str, stack: list[tuple[float, str, str]]) -> list[int]:
        vocabulary, ids, end = self._vocabulary, [], len(word)
        while end:
            if piece := stack[end][1]:
                ids.append(vocabulary.ids[piece])
                end -= len(piece)
            else:
                end -= 1
                ids += (
                    vocabulary.byte_ids[byte] for byte in reversed(word[end].encode())
                )
        return ids[::-1]


class PieceDecoder:
    """Decodes lists of token ids into text."""

    def __init__(self, vocabulary: Vocabulary):
        self._surfaces = pa.array(vocabulary.surfaces, pa.binary())
        self._unknown_id = vocabulary.unknown_id
        self._is_silent = np.array([not surface for surface in vocabulary.surfaces])
        word_start_ids = {
            piece_id for piece, piece_id in vocabulary.ids.items() if piece[0] == " "
        }
        self._may_hold_added_mark = word_start_ids if vocabulary.adds_mark else set()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Return the decoded text for each list of token ids."""
        ids, offsets = flatten_list_array(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        spans = pairwise(offsets)
        return pa.array(
            (self._spell(ids[start:end]) for start, end in spans), pa.string()
        )

    def _spell(self, ids: np.ndarray) -> str:
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        ids = ids[~self._is_silent[ids]]
        text = (
            to_utf8_buffers(self._surfaces.take(ids))[0]
            .tobytes()
            .decode(errors="replace")
        )
        return text[1:] if len(ids) and ids[0] in self._may_hold_added_mark else text
