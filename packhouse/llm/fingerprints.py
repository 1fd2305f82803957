"""Compact document fingerprints for estimating the similarity of two texts.

Implements one-permutation MinHash (Li, Owen and Zhang, 2012) with optimal densification
(Shrivastava, 2017), storing only a few low-order bits per bin (Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from packhouse.llm.batches import to_list_array, make_text_udf
from packhouse.llm.words import GOLDEN_GAMMA, mix64, split_words

_EMPTY_BIN = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class MinHash:
    """A MinHash configuration. Only fingerprints with the same configuration are comparable.

    Words are split on ASCII whitespace, and A-Z is lowercased. A default fingerprint takes 128
    bytes and estimates similarity with a standard error of at most 0.035.
    """

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self):
        if min(self.shingle_words, self.bins) < 1 or self.bits not in (
            1,
            2,
            4,
            8,
            16,
            32,
        ):
            raise ValueError("sizes must be positive, and bits a power of two up to 32")
        if self.bins * self.bits % 64:
            raise ValueError("bins times bits must be a multiple of 64")

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of the full text, bit-packed into an array of 64-bit integers.

        Identical texts have identical fingerprints. A text shorter than ``shingle_words`` is one
        shingle. A null, empty or blank text has no shingles and produces all zeros.
        """
        return make_text_udf(self._fingerprints, "array<bigint>")(text)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity of two fingerprints' shingle sets, from 0 to 1.

        The estimate is corrected for chance bin collisions, which occur once in ``2 ** bits``.
        Texts without words match only each other. Returns null if either fingerprint is null.
        """
        mismatch_counts = F.zip_with(
            left, right, lambda a, b: self._differing_bins(a.bitwiseXOR(b))
        )
        match_rate = (
            1
            - F.aggregate(mismatch_counts, F.lit(0), lambda acc, x: acc + x) / self.bins
        )
        collision_rate = 2.0**-self.bits
        similarity = (match_rate - collision_rate) / (1 - collision_rate)
        is_unrelated = (similarity < 0) | (_is_all_zero(left) != _is_all_zero(right))
        return F.when(is_unrelated, 0.0).otherwise(similarity)

    def _differing_bins(self, xor_word: Column) -> Column:
        folded = xor_word
        for shift in range(1, self.bits):
            folded = folded.bitwiseOR(F.shiftrightunsigned(xor_word, shift))
        low_bit_mask = sum(1 << offset for offset in range(0, 64, self.bits))
        return F.bit_count(folded.bitwiseAND(low_bit_mask) if self.bits > 1 else folded)

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        text_indices, hashes = _hash_shingles(texts, self.shingle_words)
        bin_indices = ((hashes >> 32) * self.bins >> 32).view(np.int64)
        min_hashes = np.full(len(texts) * self.bins, _EMPTY_BIN)
        np.minimum.at(min_hashes, text_indices * self.bins + bin_indices, hashes)
        low_bits = _densify(min_hashes.reshape(-1, self.bins)) & (2**self.bits - 1)
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        packed = (
            (low_bits.reshape(-1, len(shifts)) << shifts).sum(axis=1).view(np.int64)
        )
        return to_list_array(
            packed, np.arange(len(texts) + 1) * (self.bins // len(shifts))
        )


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    hex_words = F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0"))
    return F.lower(F.array_join(hex_words, ""))


def _is_all_zero(fingerprint: Column | str) -> Column:
    return F.forall(fingerprint, lambda word: word == 0)


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the source text index and the hash of every shingle."""
    words = split_words(pc.ascii_lower(texts))
    text_indices, start_indices, _ = words.shingles(shingle_words)
    # Zero-pad each text so that a short text's shingle cannot extend into the next text.
    padded_hashes = np.zeros(len(words.starts) + shingle_words * len(texts), np.uint64)
    padded_hashes[np.arange(len(words.starts)) + shingle_words * words.owners] = (
        words.hashes()
    )
    window_hashes = padded_hashes.copy()
    for offset in range(1, shingle_words):
        window_hashes *= GOLDEN_GAMMA
        window_hashes[:-offset] += padded_hashes[offset:]
    return text_indices, mix64(
        window_hashes[start_indices + shingle_words * text_indices]
    )


def _densify(min_hashes: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin in its own pseudorandom probe sequence.

    Copied values are rehashed with the target bin index so that chance collisions stay independent.
    """
    num_bins = min_hashes.shape[1]
    is_occupied = min_hashes != _EMPTY_BIN
    densified = np.where(is_occupied, min_hashes, 0)
    text_indices, target_bins = np.nonzero(
        ~is_occupied & is_occupied.any(axis=1, keepdims=True)
    )
    probes = (
        mix64(np.arange(num_bins * num_bins, dtype=np.uint64))
        .reshape(num_bins, num_bins)
        .argsort(axis=0)
    )
    for probe_bins in probes:
        source_bins = probe_bins[target_bins]
        is_hit = is_occupied[text_indices, source_bins]
        salted_hashes = min_hashes[
            text_indices[is_hit], source_bins[is_hit]
        ] + target_bins[is_hit].view(np.uint64)
        densified[text_indices[is_hit], target_bins[is_hit]] = mix64(salted_hashes)
        text_indices = text_indices[~is_hit]
        target_bins = target_bins[~is_hit]
    return densified
