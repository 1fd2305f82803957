"""Vectorised word splitting, hashing and counting for batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from packhouse.llm.batches import (
    to_list_array,
    to_binary_array,
    flatten_list_array,
    expand_run_indices,
    slices,
    to_utf8_buffers,
)

WHITE_SPACE = b" \t\n\v\f\r"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


class Words(NamedTuple):
    """Word spans. Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` starts at word ``offsets[t]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte blocks."""
        sizes = self.ends - self.starts
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        hash_sums = mix64(windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        long_word_idx = np.flatnonzero(sizes > 8)
        word_idx, block_idx = expand_run_indices((sizes[long_word_idx] - 1) // 8)
        word_idx = long_word_idx[word_idx]
        block_offsets = 8 * block_idx + 8
        tail_blocks = windows[self.starts[word_idx] + block_offsets]
        tail_blocks &= _LOW_BYTE_MASKS[np.minimum(sizes[word_idx] - block_offsets, 8)]
        np.add.at(
            hash_sums,
            word_idx,
            mix64(tail_blocks + GOLDEN_GAMMA * block_offsets.view(np.uint64)),
        )
        return hash_sums + GOLDEN_GAMMA * sizes.view(np.uint64)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and ``[start, end)`` word range of each shingle of ``size`` words.

        A text with fewer than ``size`` words yields one shingle; a text with no words yields none.
        """
        counts = self.counts
        text_idx, shingle_idx = expand_run_indices(
            np.maximum(counts - size + 1, np.minimum(counts, 1))
        )
        start = self.offsets[text_idx] + shingle_idx
        return text_idx, start, np.minimum(start + size, self.offsets[text_idx + 1])


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Split texts into words on any byte in ``separators``, which must include a space."""
    data, offsets = to_utf8_buffers(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    word_byte_table = bytes(byte not in separators for byte in range(256))
    is_word_byte = np.frombuffer(data.tobytes().translate(word_byte_table), np.bool_)
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer to uint64 values, so each bit affects all output bits."""
    values = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


class DistinctWords:
    """The distinct ``words`` of texts split at the byte offsets returned by ``find_breaks``.

    A tokenizer that never merges across those breaks only needs to encode each word once. All texts
    share one dictionary, but are split and reassembled in slices to keep intermediate arrays small.
    """

    def __init__(
        self, texts: pa.Array, find_breaks: Callable[[np.ndarray], np.ndarray]
    ):
        words, self._first_words = zip(
            *(
                _split_at_breaks(find_breaks, texts[text_slice])
                for text_slice in slices(texts)
            )
        )
        encoded = pa.chunked_array(words).dictionary_encode()
        dictionary = encoded.chunk(0).dictionary if len(encoded) else words[0]
        self.words = dictionary.cast(pa.string())
        self._occurrences = pa.chunked_array(
            [chunk.indices for chunk in encoded.chunks], pa.int32()
        )

    def per_text(self, word_values: pa.Array) -> pa.Array:
        """Given one list per distinct word, concatenate the lists for each text in word order."""
        return pa.concat_arrays(list(self.per_text_in_slices(word_values)))

    def per_text_in_slices(self, word_values: pa.Array) -> Iterator[pa.Array]:
        """Yield ``per_text`` results for one slice of consecutive texts at a time."""
        slice_start = 0
        for word_offsets in self._first_words:
            occurrences = self._occurrences.slice(
                slice_start, word_offsets[-1]
            ).combine_chunks()
            values, offsets = flatten_list_array(word_values.take(occurrences))
            yield to_list_array(values, offsets[word_offsets])
            slice_start += len(occurrences)


def _split_at_breaks(
    find_breaks: Callable[[np.ndarray], np.ndarray], texts: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words in order, and the offsets that delimit each text in it."""
    data, offsets = to_utf8_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, np.bool_)
    is_boundary[offsets] = is_boundary[find_breaks(data)] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
