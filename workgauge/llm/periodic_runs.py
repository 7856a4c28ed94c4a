"""Find stretches of text that repeat themselves back to back, such as a sentence said forty times.

A run is a stretch of words with a smallest period ``q``: words ``q`` apart are
equal, and no neighbouring word continues the pattern.  Runs are found with a
suffix automaton.  Its suffix links form a tree, in which the path from a
prefix of the text to the root holds all endings of that prefix.  Every
appended word colours its path with its own place.  A piece of the path that
had the colour ``e`` before holds endings that also stood at ``e``, so the
words since ``e`` are repeated; where that piece is long enough the repeats
touch, and they make a run.  Paths are kept as coloured pieces over heavy
paths of the tree, so a word meets few pieces.

Only stretches in which every word lies in a repeated window of the same
stretch go through the automaton: a run cannot stand anywhere else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workgauge.llm import words

SCHEMA = ("doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed_text string")


def link_tree(values: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix links and longest lengths of the automaton's states, and the state of every prefix."""
    following, link, length, prefixes = [{}], [-1], [0], []
    last = 0
    for value in values:
        state = len(link)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and value not in following[at]:
            following[at][value] = state
            at = link[at]
        if at >= 0:
            known = following[at][value]
            if length[known] == length[at] + 1:
                link[state] = known
            else:
                split = state + 1
                following.append(following[known].copy())
                length.append(length[at] + 1)
                link.append(link[known])
                link[known] = link[state] = split
                while at >= 0 and following[at].get(value) == known:
                    following[at][value] = split
                    at = link[at]
        prefixes.append(state)
        last = state
    return link, length, prefixes


def heavy_paths(link: list[int], length: list[int]) -> list[int]:
    """The top state of the heavy path that each state lies on."""
    order = np.argsort(np.array(length), kind="stable").tolist()
    size, heavy = [1] * len(link), [0] * len(link)
    for state in reversed(order[1:]):
        size[link[state]] += size[state]
    for state in order[1:]:
        above = link[state]
        if not heavy[above] or size[state] > size[heavy[above]]:
            heavy[above] = state
    top = list(range(len(link)))
    for state in order[1:]:
        if heavy[link[state]] == state and link[state]:
            top[state] = top[link[state]]
    return top


def runs_of(values: list[int], min_length: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run that is long enough, in the order of their ends."""
    link, length, prefixes = link_tree(values)
    top = heavy_paths(link, length)
    # Per heavy path: coloured pieces as (longest ending, place), the one nearest to the root last.
    pieces: list[list[tuple[int, int]] | None] = [None] * len(link)
    found, n = [], len(values)
    for place, state in enumerate(prefixes):
        # The colour of the piece below, which may go on in the next heavy path: its longest ending counts.
        below = -1
        while state > 0:
            head, reach = top[state], length[state]
            path = pieces[head]
            if path is None:
                path = pieces[head] = []
            nearest = path[-1][1] if path else -1
            while path:
                longest, seen = path[-1]
                if longest <= reach:
                    path.pop()
                period = place - seen
                common = min(longest, reach)
                if seen != below and common >= (min_repeats - 1) * period and common + period >= min_length \
                        and (place + 1 == n or values[place + 1] != values[seen + 1]):
                    found.append((place + 1 - common - period, common + period, period))
                if longest >= reach:
                    break
            below = nearest
            path.append((reach, place))
            state = link[head]
    return found


def repeating_stretches(found: words.Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of maximal stretches of words covered by windows that their own stretch repeats."""
    starts, hashes = words.spans(found, width)
    owner = np.searchsorted(found.first, starts, side="right")
    total = len(found.hashes)
    while True:
        keys = words.mix(hashes + owner.astype(np.uint64) * np.uint64(words.WORD_BASE))
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        twice = np.zeros(len(keys), bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        change = np.zeros(total + 1, np.int64)
        np.add.at(change, starts[twice], 1)
        np.subtract.at(change, starts[twice] + width, 1)
        covered = np.cumsum(change[:-1]) > 0
        # A text's first word never continues the stretch of the text before.
        opens = covered & ~np.concatenate(([False], covered[:-1]))
        firsts = found.first[:-1][found.counts > 0]
        opens[firsts] = covered[firsts]
        if twice.all():
            begin = np.flatnonzero(opens)
            closes = np.concatenate((~covered[1:] | opens[1:], [True])) & covered if total else covered
            return begin, np.flatnonzero(closes) + 1
        starts, hashes = starts[twice], hashes[twice]
        owner = np.cumsum(opens)[starts]


def runs_in_texts(texts: pa.Array, min_length: int, min_repeats: int) -> tuple[np.ndarray, list[list[tuple[int, int, int]]]]:
    """Word counts and the runs (by start, then period) of every text."""
    counts, runs = [np.zeros(0, np.int64)], []
    # A run of this length repeats at least so many words one period later.
    width = min_length - min_length // min_repeats
    for _, piece in words.chunks(texts):
        found = words.scan(piece)
        counts.append(found.counts)
        own: list[list[tuple[int, int, int]]] = [[] for _ in range(len(piece))]
        for begin, end in zip(*(x.tolist() for x in repeating_stretches(found, width)), strict=True):
            text = int(np.searchsorted(found.first, begin, side="right")) - 1
            offset = begin - int(found.first[text])
            own[text] += [(start + offset, length, period) for start, length, period
                          in runs_of(found.hashes[begin:end].tolist(), min_length, min_repeats)]
        runs += [sorted(x, key=lambda r: (r[0], r[2])) for x in own]
    return np.concatenate(counts), runs


def collapse(text: str | None, runs: list[tuple[int, int, int]]) -> str:
    """The words of a text joined by one space, every run cut to its first period."""
    kept = (text or "").encode().split()
    if runs:
        gone = np.zeros(len(kept), bool)
        for start, length, period in runs:
            gone[start + period:start + length] = True
        kept = [word for word, drop in zip(kept, gone.tolist(), strict=True) if not drop]
    return b" ".join(kept).decode()


def periodic_runs(docs: DataFrame, min_length: int = 24, min_repeats: int = 3, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, n_words, runs, collapsed_text``.

    ``runs`` lists ``start`` (word number from 0), ``length`` and smallest
    ``period`` of every run of at least ``min_length`` words and ``min_repeats``
    periods, by start and period.  ``collapsed_text`` keeps the first period
    of each run and all words outside runs, joined by one space.

    Null text counts as a text without words.  Rows are judged one by one, so
    repeated rows and missing ids make no difference, and other columns are
    ignored.  A text is handled whole by one task, in time close to
    proportional to its length.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        for batch in batches:
            texts = batch.column("text")
            counts, runs = runs_in_texts(texts, min_length, min_repeats)
            flat = np.array([run for own in runs for run in own], np.int64).reshape(-1, 3)
            offsets = np.concatenate(([0], np.cumsum([len(own) for own in runs]))).astype(np.int32)
            structs = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], fields=list(item))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), structs),
                 pa.array([collapse(text.as_py(), own) for text, own in zip(texts, runs, strict=True)], pa.string())],
                names=["doc_id", "n_words", "runs", "collapsed_text"])

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(find, SCHEMA)


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs of every document, the one with most periods, and SHA-256 sums of all runs and of the collapsed text.

    Of runs with equally many periods the first counts.  A document without runs has nulls for it.
    """
    found = periodic_runs(docs)
    none = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    more = lambda run, best: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    strongest = F.aggregate("runs", none, lambda best, run: F.when(more(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", strongest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
