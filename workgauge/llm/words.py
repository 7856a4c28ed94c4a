"""Vectorised word scanning and rolling hashes over Arrow text columns.

A word is a maximal run of characters other than the ASCII white space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
Everything here works on the UTF-8 bytes of a whole Arrow batch at once, so the
cost per word is a few array operations instead of Python calls.

Hashes are polynomials modulo 2**64 followed by a bit mixer.  A prefix sum of
``value * B**i`` gives the hash of any span as ``(S[end] - S[start]) * B**-start``:
the Rabin-Karp rolling hash in closed form.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTE_BASE = 0x9E3779B97F4A7C15 | 1
WORD_BASE = 0xC2B2AE3D27D4EB4F | 1
CHUNK_BYTES = 2 << 20

FILLED = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
PLAIN = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of an odd base and of its inverse modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have[0]) < n:
        size = max(n, 1 << 16)
        made = []
        for b in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, b, dtype=np.uint64)
            steps[0] = 1
            made.append(np.cumprod(steps, dtype=np.uint64))
        have = (made[0], made[1])
        if size <= 2 * CHUNK_BYTES:
            _powers[base] = have
    return have


def mix(h: np.ndarray) -> np.ndarray:
    """Bijective finaliser that spreads every input bit over the 64 output bits."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Words(NamedTuple):
    """Words of consecutive texts: text ``k`` holds words ``first[k]:first[k + 1]``."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, slice) pieces of about ``size`` bytes; a longer text stands alone."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    start, total = 0, 0
    for i, n in enumerate(lengths.tolist()):
        if total and total + n > size:
            yield start, texts.slice(start, i - start)
            start, total = i, 0
        total += n
    if start < len(lengths):
        yield start, texts.slice(start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and the byte offset of each; null is empty."""
    filled = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(filled, pa.ChunkedArray):
        filled = filled.combine_chunks()
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[filled.offset : filled.offset + len(filled) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    if not len(offsets):
        return raw[:0], np.zeros(1, np.int64)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_edges(raw: np.ndarray, offsets: np.ndarray, plain: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where words start and end (exclusive); a text's end also ends its last word.

    ``plain`` words consist of ASCII letters, digits and all characters outside
    ASCII, so punctuation separates them too.
    """
    if not len(raw):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    inside = (PLAIN if plain else FILLED)[raw]
    edge = np.zeros(len(raw) + 1, dtype=bool)
    edge[offsets] = True
    before = np.empty(len(raw), dtype=bool)
    before[0], before[1:] = False, inside[:-1]
    after = np.empty(len(raw), dtype=bool)
    after[-1], after[:-1] = False, inside[1:]
    return np.flatnonzero(inside & (~before | edge[:-1])), np.flatnonzero(inside & (~after | edge[1:])) + 1


def fold(raw: np.ndarray) -> np.ndarray:
    """The bytes with A to Z in lower case."""
    return np.where((raw >= 65) & (raw <= 90), raw | 32, raw)


def prefix(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums and inverse powers from which the hash of any span of the bytes follows."""
    power, inverse = powers(BYTE_BASE, len(raw) + 1)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * power[: len(raw)], out=sums[1:])
    return sums, inverse


def hash_bytes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes."""
    sums, inverse = prefix(raw)
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def scan(texts: pa.Array, fold_case: bool = False, plain: bool = False) -> Words:
    """Hash every word of every text; ``fold_case`` lower-cases A to Z first."""
    raw, offsets = text_bytes(texts)
    starts, ends = word_edges(raw, offsets, plain)
    if fold_case:
        raw = fold(raw)
    return Words(hash_bytes(raw, starts, ends), np.searchsorted(starts, offsets))


def spans(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Start (word index) and hash of every window of ``width`` words inside one text."""
    n = len(words.hashes)
    if n < width:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    power, inverse = powers(WORD_BASE, n)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(words.hashes * power[:n], out=sums[1:])
    fits = np.zeros(n + 1, dtype=np.int32)
    counts = words.counts
    long = counts >= width
    np.add.at(fits, words.first[:-1][long], 1)
    np.add.at(fits, words.first[1:][long] - width + 1, -1)
    starts = np.flatnonzero(np.cumsum(fits[:n]) > 0)
    return starts, mix((sums[starts + width] - sums[starts]) * inverse[starts])
