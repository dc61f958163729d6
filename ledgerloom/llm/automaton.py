"""A word-level Aho-Corasick automaton over the n-grams of a set of texts, using about 32 bytes per word.

A state is an n-gram of at most ``window`` words, encoded as ``length * size + position``, where ``position`` is
its first occurrence. This makes nearly all of the trie implicit: the word after that occurrence transitions to
``(length + 1, position)``, and the failure link points to ``(length - 1, position + 1)``.
Only the exceptions are stored: about one edge and one failure link per word, regardless of the window size.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from ledgerloom.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges

ROOT = 0

# The id for out-of-vocabulary words, also used as the separator between texts.
UNKNOWN = -1

_LANE_WORDS = 64


class _SortedLookup(NamedTuple):
    """A key-value lookup that uses binary search over sorted keys."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, parts: list[tuple[np.ndarray, np.ndarray]]) -> _SortedLookup:
        return cls(
            *(
                np.concatenate(
                    [np.empty(0, np.int32), *(part[field] for part in parts)]
                )
                for field in (0, 1)
            )
        )

    def get(self, keys: np.ndarray, default: np.ndarray | int) -> np.ndarray:
        if not len(self.keys):
            return np.broadcast_to(default, keys.shape)
        indices = self.keys.searchsorted(keys.astype(self.keys.dtype)).clip(
            max=len(self.keys) - 1
        )
        return np.where(self.keys[indices] == keys, self.values[indices], default)


class Automaton:
    """Matches every ``window``-word n-gram of the source texts. Shorter texts are matched in full.

    The source texts are passed as the 64-bit ``hashes`` of all their words and their ``lengths`` in words.
    """

    def __init__(self, hashes: np.ndarray, lengths: np.ndarray, window: int):
        starts = lengths_to_offsets(lengths + 1)
        self._window = window
        self._size = int(starts[-1]) + 1
        if (window + 1) * self._size >= 2**31:
            raise ValueError("These are too many words for one automaton.")
        self._shortest = int(lengths[lengths > 0].min(initial=window))
        positions = concat_ranges(starts[:-1], lengths).astype(np.int32)
        vocabulary, first_indices, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        # A word's id is the position of its first occurrence.
        self._ids = _SortedLookup(vocabulary, positions[first_indices])
        self._text = np.full(self._size, UNKNOWN, np.int32)
        self._text[positions] = self._ids.values[inverse]

        first_positions = self._text.copy()
        edges = []
        failures = []
        outputs = []
        for length in range(1, window + 1):
            if length > 1:
                positions = positions[self._text[positions + length - 1] != UNKNOWN]
                new_edges, new_failures = self._lengthen(
                    first_positions, positions, length
                )
                edges.append(new_edges)
                failures.append(new_failures)
            pattern_starts = (
                positions if length == window else starts[:-1][lengths == length]
            )
            order = first_positions[pattern_starts].argsort()
            text_indices = (
                starts.searchsorted(pattern_starts, "right").astype(np.int32) - 1
            )
            outputs.append(
                (
                    length * self._size + first_positions[pattern_starts][order],
                    text_indices[order],
                )
            )
        self._edges, self._failures, self._outputs = map(
            _SortedLookup.of, (edges, failures, outputs)
        )

    def _lengthen(
        self, first_positions: np.ndarray, positions: np.ndarray, length: int
    ) -> tuple[tuple, tuple]:
        """Update ``first_positions`` in place for n-grams of ``length``; return their explicit edges and failure links."""
        parent_offset = (length - 1) * self._size
        edge_keys = (
            parent_offset + first_positions[positions].astype(np.int64)
        ) * self._size + self._text[positions + length - 1]
        edge_keys, first_indices, inverse = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        new_positions = positions[first_indices]
        is_branch = first_positions[new_positions] != new_positions
        failure_positions = np.sort(
            new_positions[first_positions[new_positions + 1] != new_positions + 1]
        )
        failures = (
            length * self._size + failure_positions,
            parent_offset + first_positions[failure_positions + 1],
        )
        first_positions[positions] = new_positions[inverse]
        return (
            edge_keys[is_branch],
            length * self._size + new_positions[is_branch],
        ), failures

    def arrays(self) -> dict:
        """Serialize the automaton to plain numbers and arrays, which a worker can unpickle without this package."""
        return {
            name: tuple(value) if isinstance(value, _SortedLookup) else value
            for name, value in vars(self).items()
        }

    @classmethod
    def from_arrays(cls, arrays: dict) -> Automaton:
        automaton = cls.__new__(cls)
        vars(automaton).update(
            {
                name: _SortedLookup(*value) if isinstance(value, tuple) else value
                for name, value in arrays.items()
            }
        )
        return automaton

    def ids_of(self, hashes: np.ndarray) -> np.ndarray:
        return self._ids.get(hashes, UNKNOWN)

    def _fall_back(self, states: np.ndarray) -> np.ndarray:
        """Follow the failure link of each state. States must be at least two words long."""
        return self._failures.get(states, states - self._size + 1)

    def _step(self, states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Advance each lane by one word and return the next states."""
        next_states = np.where(word_ids == UNKNOWN, ROOT, self._size + word_ids)
        active_lanes = np.flatnonzero((word_ids != UNKNOWN) & (states != ROOT))
        states = states[active_lanes]
        while len(active_lanes):
            word_id, (length, position) = word_ids[active_lanes], np.divmod(
                states, self._size
            )
            has_implicit_edge = (length < self._window) & (
                self._text[position + length] == word_id
            )
            targets = self._edges.get(
                states * self._size + word_id,
                np.where(has_implicit_edge, states + self._size, ROOT),
            )
            next_states[active_lanes[targets != ROOT]] = targets[targets != ROOT]
            needs_fallback = (targets == ROOT) & (length > 1)
            active_lanes = active_lanes[needs_fallback]
            states = self._fall_back(states[needs_fallback])
        return next_states

    def _states(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the state after each word. A state depends on only one window, so chunks run in parallel lanes."""
        overlap = self._window - 1
        num_lanes = len(word_ids) // _LANE_WORDS + 1
        padded = np.full(overlap + num_lanes * _LANE_WORDS, UNKNOWN)
        padded[overlap : overlap + len(word_ids)] = word_ids
        states = [np.full(num_lanes, ROOT)]
        for step in range(overlap + _LANE_WORDS):
            states.append(self._step(states[-1], padded[step::_LANE_WORDS][:num_lanes]))
        return np.column_stack(states[-_LANE_WORDS:]).ravel()[: len(word_ids)]

    def matches(
        self, word_ids: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start word index, exclusive end and state of every match. Matches never cross text boundaries."""
        positions = np.arange(len(word_ids)) + segment_ids(text_offsets)
        delimited_ids = np.full(len(word_ids) + len(text_offsets), UNKNOWN)
        delimited_ids[positions] = word_ids
        states = self._states(delimited_ids)[positions]
        results = []
        for length in range(self._window, self._shortest - 1, -1):
            ends = np.flatnonzero(states >= length * self._size)
            accepted = ends[self._outputs.get(states[ends], -1) >= 0]
            results.append((accepted + 1 - length, accepted + 1, states[accepted]))
            if length > 1:
                states[ends] = self._fall_back(states[ends])
        return tuple(map(np.concatenate, zip(*results)))

    def sources(self, states: np.ndarray) -> np.ndarray:
        """Return the indices of the source texts that contributed a pattern for any of the accepting ``states``."""
        states = np.unique(states).astype(np.int32)
        starts, ends = (
            self._outputs.keys.searchsorted(states, side) for side in ("left", "right")
        )
        return np.unique(self._outputs.values[concat_ranges(starts, ends - starts)])
