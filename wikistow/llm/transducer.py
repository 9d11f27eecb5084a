"""A vocabulary as a minimal acyclic transducer that numbers its keys.

Keys with a common beginning share states, and so do all equal endings.  Each
step adds to the key's number, so reading a key gives its place in the sorted
vocabulary.  The automaton is built from the sorted keys, one depth at a time, and
reads many words at once.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from wikistow.llm import hashing

_FINAL = np.uint64(0x9E3779B97F4A7C15)


class Transducer:
    """The places of sorted, distinct, non-empty byte strings."""

    def __init__(self, keys: Sequence[bytes]):
        sizes = np.fromiter(map(len, keys), dtype=np.int64, count=len(keys))
        data, starts = np.frombuffer(b"".join(keys), dtype=np.uint8), np.cumsum(sizes) - sizes
        levels = self._tree(data, starts, sizes)
        self._merge(levels)

    @staticmethod
    def _tree(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per depth the beginnings of that length: the one they go on from, their last byte, and whether they are keys."""
        levels, node, alive = [], np.zeros(len(sizes), dtype=np.int64), np.arange(len(sizes))
        depth = 0
        while True:
            going = sizes[alive] > depth
            alive, node = alive[going], node[going]
            if not len(alive):
                return levels
            last = data[starts[alive] + depth]
            new = np.append(True, (node[1:] != node[:-1]) | (last[1:] != last[:-1]))
            first, depth = np.flatnonzero(new), depth + 1
            # Of all keys with one beginning, the shortest comes first.
            levels.append((node[first], last[first], sizes[alive[first]] == depth))
            node = np.cumsum(new) - 1

    def _merge(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        """Join beginnings with equal endings to one state, from the longest to the shortest."""
        names, steps = [], []
        below = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        for depth in range(len(levels), -1, -1):
            final = levels[depth - 1][2] if depth else np.zeros(1, dtype=bool)
            name, count = np.where(final, _FINAL, np.uint64(1)), final.astype(np.int64)
            if depth < len(levels):
                parent, byte, _ = levels[depth]
                np.add.at(name, parent, hashing.mix(below[0] + byte.astype(np.uint64) * _FINAL))
                # A step skips the keys that end here and those behind smaller bytes.
                before = np.cumsum(below[1]) - below[1]
                first = np.flatnonzero(np.append(True, parent[1:] != parent[:-1]))
                skipped = before - np.repeat(before[first], np.diff(np.append(first, len(parent)))) + final[parent]
                np.add.at(count, parent, below[1])
            name = hashing.mix(name)
            if depth < len(levels):
                steps.append((name[parent], byte, below[0], skipped))
            names.append((name, final))
            below = name, count
        self.size = int(below[1][0])
        states, first = np.unique(np.concatenate([n for n, _ in names]), return_index=True)
        self.final = np.concatenate([f for _, f in names])[first]
        self.start = int(np.searchsorted(states, below[0][0]))
        if steps:
            source, byte, target, skipped = (np.concatenate(x) for x in zip(*steps))
            self.steps, first = np.unique(np.searchsorted(states, source) * 256 + byte, return_index=True)
            self.target, self.skipped = np.searchsorted(states, target[first]), skipped[first]
        else:
            self.steps, self.target, self.skipped = (np.zeros(0, dtype=np.int64) for _ in range(3))

    def read(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
             state: np.ndarray | None = None, place: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Read slices of ``data``, all one byte further at a time, from the start or from given states and places.

        Returns the state and the place after each slice; the state is -1 where no key goes on like that.
        """
        state = np.full(len(starts), self.start) if state is None else state.copy()
        place = np.zeros(len(starts), dtype=np.int64) if place is None else place.copy()
        row, at = np.flatnonzero((ends > starts) & (state >= 0)), 0
        while len(row):
            if not len(self.steps):
                state[row] = -1
                break
            key = state[row] * 256 + data[starts[row] + at]
            found = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
            known = self.steps[found] == key
            state[row] = np.where(known, self.target[found], -1)
            place[row] += self.skipped[found]
            at += 1
            row = row[known & (ends[row] - starts[row] > at)]
        return state, place
