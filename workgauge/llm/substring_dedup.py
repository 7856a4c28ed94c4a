"""Remove passages that occur more than once in a corpus.

Every window of ``width`` consecutive words of a document gets a Rabin-Karp
hash.  Windows whose hash starts anywhere else in the corpus, the same document
included, are repeated; overlapping repeated windows merge into maximal
intervals, and the words they cover are removed from every place they occur.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workgauge.llm import shared_hashes, words
from workgauge.llm.tables import PART_BYTES, table

SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start:int,end:int>>, kept_text string"


def window_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and starts (word number over all texts) of all windows, and each text's first word number."""
    starts, hashes, first, total = [], [], [np.zeros(1, np.int64)], 0
    for _, piece in words.chunks(texts):
        found = words.scan(piece)
        at, window = words.spans(found, width)
        starts.append(at + total)
        hashes.append(window)
        first.append(found.first[1:] + total)
        total += len(found.hashes)
    join = lambda x, kind: np.concatenate(x) if x else np.empty(0, kind)
    return join(hashes, np.uint64), join(starts, np.int64), np.concatenate(first)


def remove_repeated_passages(docs: DataFrame, width: int = 35, id_col: str = "doc_id",
                             text_col: str = "text", part_bytes: int = PART_BYTES) -> DataFrame:
    """One row per input row: ``doc_id, n_words, n_removed, removed, kept_text``.

    ``removed`` lists the removal intervals as word numbers (end exclusive) and
    ``kept_text`` joins the other words by one space.  Windows are judged on the
    input, so removing one passage never saves another.

    Null text counts as a text without words.  Texts shorter than a window lose
    nothing.  Repeated rows repeat their passages, so both copies lose them.
    Rows with a null id are kept and treated like the others.  Other columns of
    ``docs`` are ignored, whatever their names.  ``part_bytes`` bounds the text
    that one task holds; it never changes the result.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    parted, parts = shared_hashes.deal_parts(source, "doc_id", "text", ["doc_id", "text"], part_bytes)

    def distinct(table: pa.Table) -> np.ndarray:
        return np.unique(window_hashes(table.column("text").combine_chunks(), width)[0])

    def cut(table: pa.Table, flags: pa.Table) -> pa.Table:
        texts = table.column("text").combine_chunks()
        hashes, starts, first = window_hashes(texts, width)
        known, which, times = np.unique(hashes, return_inverse=True, return_counts=True)
        repeated = (shared_hashes.read_flags(flags, len(known)) | (times > 1))[which]
        change = np.zeros(first[-1] + 1, dtype=np.int32)
        change[starts[repeated]] += 1
        np.subtract.at(change, starts[repeated] + width, 1)
        gone = np.cumsum(change[:-1]) > 0
        removed_before = np.concatenate(([0], np.cumsum(gone)))
        n_removed = np.diff(removed_before[first])
        kept, intervals = [], []
        for i, n in enumerate(n_removed.tolist()):
            own = (texts[i].as_py() or "").encode().split()
            if n:
                mask = gone[first[i]:first[i + 1]]
                edges = np.flatnonzero(np.diff(np.concatenate(([0], mask.view(np.int8), [0]))))
                intervals.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
                own = compress(own, (~mask).tolist())
            else:
                intervals.append([])
            kept.append(b" ".join(own).decode())
        return pa.table({
            "doc_id": table.column("doc_id"),
            "n_words": pa.array(np.diff(first), pa.int64()),
            "n_removed": pa.array(n_removed, pa.int64()),
            "removed": pa.array(intervals, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
            "kept_text": pa.array(kept, pa.string()),
        })

    flags = shared_hashes.flag_shared(parted, parts, distinct)
    return parted.groupBy("part").cogroup(flags.groupBy("part")).applyInArrow(cut, SCHEMA)


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages of 35 or more words that occur more than once in ``documents``.

    Per document: its word count, the words removed and the SHA-256 of what is kept.
    """
    found = remove_repeated_passages(table(spark, tables_dir, "documents"), width=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "removed")
