"""Simple-8b coding of non-negative integers into 64-bit words.

The top four bits of a word select how many values of how many bits fill the
other sixty.  A value too large for sixty bits goes to a list of escapes, and a
word of its own holds its place in that list.  Numbers are coded in blocks of
``BLOCK``; each block starts a new word, and the word at which it starts is
kept, so any block can be decoded alone.
"""

from __future__ import annotations

import numpy as np

# Values per word and bits per value, by selector; selector 15 is an escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1], np.int64)
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.int64)
ESCAPE = 15
BLOCK = 1024


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, first word of each block, escapes) of an array of unsigned 64-bit integers."""
    values = values.astype(np.uint64)
    n = len(values)
    if not n:
        return np.empty(0, np.uint64), np.empty(0, np.int32), np.empty(0, np.uint64)
    large = values >> np.uint64(60) != 0
    escapes = values[large]
    payload = values.copy()
    payload[large] = np.arange(len(escapes), dtype=np.uint64)
    ends = np.minimum((np.arange(n) // BLOCK + 1) * BLOCK, n)
    best = np.full(n, len(COUNTS) - 1)
    for k in range(len(COUNTS) - 2, -1, -1):
        # The last word of a block may be filled up with zeros.
        over = np.concatenate(([0], np.cumsum((values >> np.uint64(WIDTHS[k])) != 0)))
        stop = np.minimum(np.arange(n) + COUNTS[k], ends)
        best[over[stop] == over[:-1]] = k
    best[large] = ESCAPE
    step = np.append(COUNTS, [1, 1])[best]
    # All blocks advance together, one word at a time.
    at, heads = np.arange(0, n, BLOCK), []
    limit = ends[at]
    while len(at):
        heads.append(at)
        at = at + step[at]
        more = at < limit
        at, limit = at[more], limit[more]
    heads = np.sort(np.concatenate(heads))
    chosen = best[heads]
    coded = chosen.astype(np.uint64) << np.uint64(60)
    padded = np.concatenate([payload, np.zeros(COUNTS[0], np.uint64)])
    for k in np.unique(chosen):
        own = np.flatnonzero(chosen == k)
        count, width = (1, 60) if k == ESCAPE else (COUNTS[k], WIDTHS[k])
        for i in range(count):
            place = heads[own] + i
            value = np.where(place < ends[heads[own]], padded[place], 0).astype(np.uint64)
            coded[own] |= value << np.uint64(i * width)
    return coded, np.searchsorted(heads, np.arange(0, n, BLOCK)).astype(np.int32), escapes


def decode(coded: np.ndarray, offsets: np.ndarray, escapes: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values of whole blocks; ``offsets`` are the first words of these blocks."""
    if not n:
        return np.empty(0, np.uint64)
    chosen = (coded >> np.uint64(60)).astype(np.int64)
    counts = np.append(COUNTS, [1, 1])[chosen]
    # Fill-up zeros end a block early: each block's words start again at a multiple of BLOCK.
    before = np.concatenate(([0], np.cumsum(counts)))[:-1]
    block = np.searchsorted(offsets, np.arange(len(coded)), side="right") - 1
    place = before - before[offsets][block] + block * BLOCK
    out = np.zeros(len(offsets) * BLOCK + COUNTS[0], np.uint64)
    for k in np.unique(chosen):
        own = np.flatnonzero(chosen == k)
        if k == ESCAPE:
            out[place[own]] = escapes[(coded[own] & np.uint64((1 << 60) - 1)).astype(np.int64)]
            continue
        mask = np.uint64((1 << int(WIDTHS[k])) - 1)
        for i in range(COUNTS[k]):
            at = place[own] + i
            inside = at < (block[own] + 1) * BLOCK
            out[at[inside]] = (coded[own][inside] >> np.uint64(i * WIDTHS[k])) & mask
    return out[:n]
