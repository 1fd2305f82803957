"""Load SentencePiece vocabularies and determine which pieces can be adjacent in BPE output."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

WORD_MARK = "▁"


def resolve_tokenizer_path(name_or_path: str | os.PathLike) -> Path:
    """Return the tokenizer file path, resolving a bare filename against ``TOKENIZER_DIR``."""
    if os.path.dirname(name_or_path):
        return Path(name_or_path)
    return Path(os.environ.get("TOKENIZER_DIR", ""), name_or_path)


class Vocabulary:
    """The vocabulary of a SentencePiece BPE or unigram model with byte fallback.

    In ``ids`` and in the output of ``marked``, a plain space represents the word boundary marker.
    """

    def __init__(self, model_file: str | os.PathLike):
        model_bytes = resolve_tokenizer_path(model_file).read_bytes()
        model = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
        trainer = model.trainer_spec
        normalizer = model.normalizer_spec
        if reason := next(_find_unsupported_features(model), None):
            raise ValueError(f"{model_file} is not supported: {reason}")
        self.is_bpe = trainer.model_type == trainer.BPE
        self.adds_mark = normalizer.add_dummy_prefix
        self.scores = [entry.score for entry in model.pieces]
        self.ids: dict[str, int] = {}
        self.byte_ids = [0] * 256
        self.surfaces = [b""] * len(model.pieces)
        for token_id, entry in enumerate(model.pieces):
            if entry.type == entry.NORMAL:
                piece = entry.piece.replace(WORD_MARK, " ")
                self.ids[piece], self.surfaces[token_id] = token_id, piece.encode()
            elif entry.type == entry.BYTE:
                byte = int(entry.piece.strip("<>"), 16)
                self.byte_ids[byte], self.surfaces[token_id] = token_id, bytes([byte])
            elif entry.type == entry.UNKNOWN:
                self.unknown_id, self.surfaces[token_id] = (
                    token_id,
                    trainer.unk_surface.encode(),
                )
        needs_normalizer = (
            normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
        )
        self._rewriting_model = model_bytes if needs_normalizer else None

    def marked(self, texts: pa.Array) -> pa.Array:
        """Apply the model's text normalisation, using a space as the marker before each word."""
        if self._rewriting_model:
            processor = sentencepiece.SentencePieceProcessor(
                model_proto=self._rewriting_model
            )
            texts = pa.array(map(processor.normalize, texts.to_pylist()), pa.string())
        elif self.adds_mark:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
            )
        return pc.replace_substring(texts, WORD_MARK, " ")


class MergeOrder:
    """The BPE merges that build each piece, which determine the pieces that can be adjacent.

    A sequence of pieces is the encoding of its text if and only if every adjacent pair, encoded on
    its own, yields the same two pieces (Berglund and van der Merwe, 2023). This reduces the global
    merge order to a local check that can be applied in a left-to-right scan.

    ``ranks`` maps each merged pair to its rank; lower ranks merge first. ``heads`` and ``tails``
    list a piece's leftmost and rightmost subtokens as it is built, each with the rank of the merge
    that consumes it. Unreachable pieces, which no text encodes to, are excluded.
    """

    def __init__(self, vocabulary: Vocabulary):
        piece_ranks = {
            piece: -vocabulary.scores[token_id]
            for piece, token_id in vocabulary.ids.items()
        }
        self.ranks: dict[tuple[str, str], float] = {}
        self.heads = {
            piece: [(piece, math.inf)] for piece in piece_ranks if len(piece) == 1
        }
        self.tails = dict(self.heads)
        for piece in sorted(piece_ranks, key=len):
            if not (pair := _find_last_merge(piece, piece_ranks)):
                continue
            (left, right), rank = pair, piece_ranks[piece]
            if any(
                part not in self.heads or part[1:] and piece_ranks[part] > rank
                for part in pair
            ):
                raise ValueError(
                    f"the piece {piece!r} is ranked before one of its parts"
                )
            self.ranks[pair] = rank
            self.heads[piece] = [
                *self.heads[left][:-1],
                (left, rank),
                (piece, math.inf),
            ]
            self.tails[piece] = [
                *self.tails[right][:-1],
                (right, rank),
                (piece, math.inf),
            ]

    def can_follow(self, left: str, right: str) -> bool:
        """Check that no merge across the two pieces has priority. Ties go to the leftmost merge."""
        for tail, tail_rank in self.tails.get(left, ()):
            for head, head_rank in self.heads.get(right, ()):
                rank = self.ranks.get((tail, head), math.inf)
                if rank < tail_rank and rank <= head_rank:
                    return False
        return True


def _find_last_merge(
    piece: str, piece_ranks: dict[str, float]
) -> tuple[str, str] | None:
    parts = list(piece)
    while len(parts) > 2:
        ranks = [
            piece_ranks.get(left + right, math.inf) for left, right in pairwise(parts)
        ]
        if (min_rank := min(ranks)) == math.inf:
            return None
        merge_idx = ranks.index(min_rank)
        parts[merge_idx : merge_idx + 2] = [parts[merge_idx] + parts[merge_idx + 1]]
    return tuple(parts) if len(parts) == 2 else None


def _find_unsupported_features(
    model: sentencepiece_model_pb2.ModelProto,
) -> Iterator[str]:
    trainer = model.trainer_spec
    if trainer.model_type not in (trainer.BPE, trainer.UNIGRAM):
        yield "it is neither a BPE nor a unigram model"
    if not trainer.byte_fallback:
        yield "it has no byte fallback"
    if (
        trainer.treat_whitespace_as_suffix
        or not model.normalizer_spec.escape_whitespaces
    ):
        yield "it doesn't mark the beginnings of words"
    for entry in model.pieces:
        if entry.type in (entry.USER_DEFINED, entry.UNUSED):
            yield f"the piece {entry.piece!r} is user-defined or disabled"
        if WORD_MARK in entry.piece.lstrip(WORD_MARK):
            yield f"the piece {entry.piece!r} spans words"
