"""Compute something once per distinct byte string of a stream of texts.

Words repeat far more often than they are new.  Work per word (a tokenizer, a
language score) is done the first time a worker meets the word; afterwards its
result is gathered by number.  The table empties itself at ``limit`` entries,
so a worker's memory is bounded however long the stream is.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


class DistinctRows:
    """Variable-length integer rows, one per distinct string, made by ``compute(list[bytes]) -> list of rows``."""

    def __init__(self, compute: Callable[[list[bytes]], list], dtype=np.int32, limit: int = 1_500_000):
        self.compute, self.dtype, self.limit = compute, dtype, limit
        self.clear()

    def clear(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.slots = np.empty(0, np.int64)
        self.starts = np.zeros(1, np.int64)
        self.values = np.empty(0, self.dtype)

    def slots_of(self, raw: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The row number of each span, after computing the rows of spans not met before."""
        if len(self.keys) > self.limit:
            self.clear()
        found, at, which = np.unique(hashes, return_index=True, return_inverse=True)
        place = np.searchsorted(self.keys, found)
        known = np.zeros(len(found), bool)
        inside = place < len(self.keys)
        known[inside] = self.keys[place[inside]] == found[inside]
        slots = np.empty(len(found), np.int64)
        slots[known] = self.slots[place[known]]
        fresh = np.flatnonzero(~known)
        if len(fresh):
            data = raw.tobytes()
            rows = self.compute([data[a:b] for a, b in zip(starts[at[fresh]].tolist(), ends[at[fresh]].tolist(), strict=True)])
            sizes = np.fromiter(map(len, rows), np.int64, len(rows))
            new = np.arange(len(fresh)) + len(self.starts) - 1
            slots[fresh] = new
            self.values = np.concatenate([self.values, np.concatenate([np.asarray(r, self.dtype) for r in rows])
                                          if sizes.sum() else self.values[:0]])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
            self.keys = np.insert(self.keys, place[fresh], found[fresh])
            self.slots = np.insert(self.slots, place[fresh], new)
        return slots[which]

    def gather(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows of these slots one after another, and where each begins (one more entry than slots)."""
        sizes = self.starts[slots + 1] - self.starts[slots]
        begins = np.concatenate(([0], np.cumsum(sizes)))
        return self.values[np.repeat(self.starts[slots] - begins[:-1], sizes) + np.arange(begins[-1])], begins
