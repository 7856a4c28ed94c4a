"""Find which 64-bit hashes of a document part also occur in other parts.

Documents are dealt into parts of bounded size by a hash of their id and text,
so a part has the same members however often it is computed.  Every part sends
the set of its distinct hashes, cut into ranges of the hash space, and gets one
bit per hash back: whether another part has it too.  A hash that a third of all
documents carry therefore travels once per part, never once per document, and
nothing but the bits comes back.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workgauge.llm.tables import PART_BYTES, part_count

RANGES = "range int, part int, hashes binary"
FLAGS = "part int, range int, n int, shared binary"


def deal_parts(docs: DataFrame, id_col: str, text_col: str, columns: list[str],
               part_bytes: int = PART_BYTES) -> tuple[DataFrame, int]:
    """``columns`` of every row with its ``part``, and the number of parts."""
    parts = part_count(docs, text_col, part_bytes)
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    return docs.select(*columns, F.pmod(key, F.lit(parts)).cast("int").alias("part")), parts


def cuts(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Bounds that cut sorted hashes into equal ranges of the hash space."""
    width = (1 << 64) // ranges + 1
    limits = np.array([min(i * width, (1 << 64) - 1) for i in range(1, ranges)], dtype=np.uint64)
    return np.concatenate(([0], np.searchsorted(hashes, limits), [len(hashes)])).astype(np.int64)


def flag_shared(parted: DataFrame, ranges: int, distinct_hashes: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """One row per part and hash range: bits telling which of its hashes other parts have too.

    ``distinct_hashes`` returns the sorted distinct hashes of one part's rows.
    Bits follow the order of the hashes (``numpy.packbits``).
    """

    def send(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        hashes = distinct_hashes(table)
        at = cuts(hashes, ranges)
        full = np.flatnonzero(np.diff(at))
        return pa.table({
            "range": pa.array(full, pa.int32()),
            "part": pa.array(np.full(len(full), part), pa.int32()),
            "hashes": pa.array([hashes[at[i]:at[i + 1]].tobytes() for i in full], pa.binary()),
        })

    def compare(table: pa.Table) -> pa.Table:
        blobs = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in table.column("hashes")]
        sizes = [len(x) for x in blobs]
        together = np.concatenate(blobs)
        order = np.argsort(together, kind="stable")
        ordered = together[order]
        same = ordered[1:] == ordered[:-1]
        twice = np.zeros(len(ordered), dtype=bool)
        twice[1:] |= same
        twice[:-1] |= same
        shared = np.empty(len(ordered), dtype=bool)
        shared[order] = twice
        pieces = np.split(shared, np.cumsum(sizes)[:-1])
        return pa.table({
            "part": table.column("part").cast(pa.int32()),
            "range": table.column("range").cast(pa.int32()),
            "n": pa.array(sizes, pa.int32()),
            "shared": pa.array([np.packbits(x).tobytes() for x in pieces], pa.binary()),
        })

    sent = parted.groupBy("part").applyInArrow(send, RANGES)
    return sent.groupBy("range").applyInArrow(compare, FLAGS)


def read_flags(table: pa.Table, n: int) -> np.ndarray:
    """The bits of one part, in the order of its ``n`` sorted hashes."""
    rows = sorted(zip(table.column("range").to_pylist(), table.column("n").to_pylist(),
                      table.column("shared").to_pylist(), strict=True))
    found = [np.unpackbits(np.frombuffer(bits, np.uint8), count=size).astype(bool) for _, size, bits in rows]
    flags = np.concatenate(found) if found else np.zeros(0, bool)
    if len(flags) != n:
        raise ValueError(f"flags of {len(flags)} hashes came back for a part with {n}")
    return flags
