"""Compute exact token counts without materialising tokens.

Texts are split into chunks, and a counting transducer processes all chunks of a batch in parallel.
Each chunk defines a transition map from its start state to its end state and emitted count. These
maps compose associatively, so a parallel prefix scan combines them in O(log n) steps (Ladner and
Fischer, 1980). One very long text is therefore processed as fast as many short ones.
"""

from __future__ import annotations

import os
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from packhouse.llm.batches import sizes_to_offsets, cache_per_worker, make_text_udf
from packhouse.llm.transducer import END_OF_TEXT, START_STATE, CountingTransducer
from packhouse.llm.vocabulary import Vocabulary

_CHUNK_BYTES = 128

# The transducer's state mostly depends on recent input, so this lookback nearly always predicts it.
_LOOKBACK_BYTES = 16


class _ChunkMaps(NamedTuple):
    """Transitions for all chunks. ``before`` and ``after`` are packed (chunk index, state) keys."""

    before: np.ndarray
    after: np.ndarray
    emitted: np.ndarray


def count_tokens(
    documents: DataFrame,
    model_file: str | os.PathLike,
    text_column: str = "text",
    count_column: str = "n_tokens",
) -> DataFrame:
    """Add the token count of each full text under a SentencePiece BPE model.

    Null or empty text has a count of zero. BOS and EOS tokens are not counted, and special token
    strings are treated as plain text. Preserves all rows and does not shuffle; an existing
    ``count_column`` is replaced.
    """
    vocabulary = Vocabulary(model_file)
    if not vocabulary.is_bpe:
        raise ValueError(
            f"{model_file} is a unigram model, which has no finite transducer"
        )
    get_transducer = cache_per_worker(
        documents.sparkSession, partial(CountingTransducer, vocabulary)
    )
    count_udf = make_text_udf(
        lambda texts: count_batch(get_transducer(), texts), "bigint"
    )
    return documents.withColumn(count_column, count_udf(text_column))


def count_batch(transducer: CountingTransducer, texts: pa.Array) -> pa.Array:
    """Return the token count of each text."""
    transducer.trim()
    marked = transducer.vocabulary.marked(texts).cast(pa.large_binary()).to_pylist()
    chunk_counts = [len(text) // _CHUNK_BYTES + 1 for text in marked]
    padded = (
        text.ljust(n * _CHUNK_BYTES, END_OF_TEXT)
        for text, n in zip(marked, chunk_counts)
    )
    chunks = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, _CHUNK_BYTES)
    return pa.array(
        _scan(_build_chunk_maps(transducer, chunks), sizes_to_offsets(chunk_counts))
    )


def _pack_chunk_state(chunk_index: np.ndarray, state: np.ndarray | int) -> np.ndarray:
    return chunk_index << 32 | state


def _build_chunk_maps(transducer: CountingTransducer, chunks: np.ndarray) -> _ChunkMaps:
    """Build each chunk's transition map, covering every end state of the previous chunk's map.

    Each map is seeded with one predicted start state and extended until no state is missing. In
    periodic text, such as a long run of dashes, a state missing from one chunk is also missing from
    the following ones, so it is propagated over an exponentially growing lookahead window.
    """
    predicted, _ = transducer.run(
        np.full(len(chunks), START_STATE), chunks[:, -_LOOKBACK_BYTES:]
    )
    pending = _pack_chunk_state(np.arange(len(chunks)), np.roll(predicted, 1))
    maps, lookahead = _ChunkMaps(*np.empty((3, 0), np.int64)), 1
    while len(pending):
        chunk_index = pending >> 32
        states, emitted = transducer.run(pending & 0xFFFFFFFF, chunks[chunk_index])
        new_entries = _ChunkMaps(
            pending, _pack_chunk_state(chunk_index + 1, states), emitted
        )
        maps = _ChunkMaps(*map(np.concatenate, zip(maps, new_entries)))
        missing = np.setdiff1d(
            new_entries.after[chunk_index + 1 < len(chunks)], maps.before
        )
        offsets = np.arange(min(lookahead, 1 + len(chunks) // max(len(missing), 1)))
        pending = np.setdiff1d(
            missing[:, None] + _pack_chunk_state(offsets, 0), maps.before
        )
        pending = pending[pending >> 32 < len(chunks)]
        lookahead = 4 * lookahead
    order = np.argsort(maps.before)
    return _ChunkMaps(*(column[order] for column in maps))


def _scan(maps: _ChunkMaps, chunk_offsets: np.ndarray) -> np.ndarray:
    """Compose each text's maps by pointer jumping, doubling the chunks covered at every step."""
    sentinel = len(maps.before)
    ends_text = np.isin(maps.after >> 32, chunk_offsets)
    successors = np.append(
        np.where(ends_text, sentinel, np.searchsorted(maps.before, maps.after)),
        sentinel,
    )
    totals = np.append(maps.emitted, 0)
    start_indices = np.searchsorted(
        maps.before, _pack_chunk_state(chunk_offsets[:-1], START_STATE)
    )
    while (successors[start_indices] != sentinel).any():
        totals = totals + totals[successors]
        successors = successors[successors]
    return totals[start_indices]
