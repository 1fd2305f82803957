"""Byte-pair encoding compiled to a deterministic transducer that emits token counts.

The transducer consumes bytes. Each transition emits the change in the token count of the input
consumed so far; this delta is negative when a character allows earlier tokens to merge. Summing
the deltas along a text's path therefore gives its exact token count.

A state holds the last token of the current encoding and the partial matches of vocabulary pieces.
Pieces have a bounded length, so the number of states is finite. A corpus visits only a small
fraction of them, so transitions are compiled lazily on first use.
"""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from packhouse.llm.vocabulary import MergeOrder, Vocabulary

# Terminator that never occurs in valid UTF-8. It resets any state to START_STATE and emits zero.
END_OF_TEXT = b"\xff"

# Two-level lookup: a byte's high nibble indexes the state's row, which points to a row indexed by
# the low nibble. Row zero stays empty as a sentinel for uncompiled transitions. A state's ID is
# its row offset.
_ROW_STRIDE = 16
START_STATE = _ROW_STRIDE

_STATES_IN_MEMORY = 250_000
_MASK_CACHE_SIZE = 1 << 17


class _State(NamedTuple):
    last_token: str = ""
    # Partial matches. Each entry holds the matched prefix, a bitmask of candidate pieces, and the
    # token count at the start of the match minus the current count.
    growing: tuple[tuple[str, int, int], ...] = ()
    unfinished_character: bytes = b""


class CountingTransducer:
    """Transition table for a BPE vocabulary, vectorized over a batch of inputs."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._merges = merges = MergeOrder(vocabulary)
        # Pieces sharing a prefix are adjacent when sorted, so they map to a contiguous bit range.
        self._spans: dict[str, tuple[int, int]] = {}
        self._headed_by = defaultdict(list)
        for index, piece in enumerate(sorted(merges.heads)):
            for prefix_len in range(1, len(piece) + 1):
                start, count = self._spans.get(piece[:prefix_len], (index, 0))
                self._spans[piece[:prefix_len]] = start, count + 1
            for head, rank_limit in merges.heads[piece]:
                self._headed_by[head].append((index, rank_limit))
        self._merges_after = defaultdict(list)
        for (left, right), rank in merges.ranks.items():
            self._merges_after[left, right[0]].append((right, rank))
        self._followers = lru_cache(_MASK_CACHE_SIZE)(self._find_followers)
        self._losers = lru_cache(_MASK_CACHE_SIZE)(self._find_losers)
        self._clear()

    def run(
        self, states: np.ndarray, inputs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row of ``inputs`` from its state and return final states and token counts."""
        counts = np.zeros(len(states), np.int32)
        for column in np.ascontiguousarray(inputs.T):
            slots = self._slots(states, column)
            targets = self._targets.take(slots)
            if not targets.all():
                uncompiled = np.flatnonzero(targets == 0)
                for state, byte in set(
                    zip(states[uncompiled].tolist(), column[uncompiled].tolist())
                ):
                    self._compile(state, byte)
                slots[uncompiled] = self._slots(states[uncompiled], column[uncompiled])
                targets[uncompiled] = self._targets.take(slots[uncompiled])
            counts += self._emitted.take(slots)
            states = targets
        return states, counts

    def trim(self) -> None:
        """Reset the table if it exceeds the state limit, invalidating all IDs but START_STATE."""
        if len(self._states) > _STATES_IN_MEMORY:
            self._clear()

    def _clear(self) -> None:
        self._targets = np.zeros(1024 * _ROW_STRIDE, np.int32)
        self._emitted = np.zeros(1024 * _ROW_STRIDE, np.int16)
        self._used = START_STATE + _ROW_STRIDE
        self._states, self._names = {START_STATE: _State()}, {_State(): START_STATE}

    def _slots(self, states: np.ndarray, column: np.ndarray) -> np.ndarray:
        return self._targets.take(states + (column >> 4)) + (column & 15)

    def _new_row(self) -> int:
        if self._used == len(self._targets):
            self._targets = np.pad(self._targets, (0, self._used))
            self._emitted = np.pad(self._emitted, (0, self._used))
        self._used += _ROW_STRIDE
        return self._used - _ROW_STRIDE

    def _compile(self, name: int, byte: int) -> None:
        target, delta = self._after_byte(self._states[name], byte)
        if (target_id := self._names.get(target)) is None:
            target_id = self._names[target] = self._new_row()
            self._states[target_id] = target
        row = int(self._targets[name + (byte >> 4)]) or self._new_row()
        self._targets[name + (byte >> 4)] = row
        self._targets[row + (byte & 15)], self._emitted[row + (byte & 15)] = (
            target_id,
            delta,
        )

    def _after_byte(self, state: _State, byte: int) -> tuple[_State, int]:
        encoded = state.unfinished_character + bytes([byte])
        try:
            character = encoded.decode()
        except UnicodeDecodeError as error:
            is_incomplete = error.end == len(encoded) and 0xC2 <= encoded[0] <= 0xF4
            return (
                state._replace(unfinished_character=encoded)
                if is_incomplete
                else _State()
            ), 0
        if character not in self._spans:
            return _State(), len(encoded)
        return self._after_character(state, character)

    def _after_character(self, state: _State, character: str) -> tuple[_State, int]:
        """Extend the partial matches and start a new one. Exactly one match completes a piece."""
        candidates = []
        for prefix, mask, count in state.growing:
            if span := self._spans.get(prefix + character):
                mask = mask >> (span[0] - self._spans[prefix][0]) & ((1 << span[1]) - 1)
                candidates.append((prefix + character, mask, count))
        candidates.append((character, self._followers(state.last_token, character), 0))
        partial_matches = []
        for prefix, mask, count in candidates:
            if mask & 1 and prefix in self._merges.heads:
                last_token, delta, mask = prefix, count + 1, mask - 1
            if mask:
                partial_matches.append((prefix, mask, count))
        rebased = tuple(
            (prefix, mask, count - delta) for prefix, mask, count in partial_matches
        )
        return _State(last_token, rebased), delta

    def _find_followers(self, token: str, character: str) -> int:
        """Return a ``MergeOrder.can_follow`` bitmask for all pieces starting with ``character``."""
        mask = (1 << self._spans[character][1]) - 1
        for tail, rank_limit in self._merges.tails.get(token, ()):
            for head, rank in self._merges_after.get((tail, character), ()):
                if rank < rank_limit:
                    mask &= ~self._losers(head, rank)
        return mask

    def _find_losers(self, head: str, rank: float) -> int:
        """Return a bitmask of pieces ruled out when a merge at ``rank`` consumes ``head`` first."""
        start = self._spans[head[0]][0]
        return sum(
            1 << (index - start)
            for index, rank_limit in self._headed_by[head]
            if rank <= rank_limit
        )
