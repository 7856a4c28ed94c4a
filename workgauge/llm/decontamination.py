"""Find benchmark items inside training texts.

The benchmark is the index, every training passage a query.  Each word of an
item has a BM25 impact, scaled so that an item's impacts add up to 1: a
passage's score for an item is then the share of the item's BM25 mass that it
contains, and one threshold serves short and long items alike.  Items are found
with block-max WAND; those above the threshold are kept only if enough of both
the item's question and its answer stands in the passage word for word.

Passages overlap by half and are at least twice as long as the items looked for
in them, so that an item stands whole in one of them wherever it begins.  Items
of different lengths therefore have indexes of their own.
"""

from __future__ import annotations

from bisect import bisect_left
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workgauge.llm import words
from workgauge.llm.tables import table

# Words from one passage to the next for the shortest items; it doubles from one group of longer items to the next.
STRIDE = 64
POSTING_BLOCK = 16
# Items per range in the first bound on a passage's scores, and the most ranges there may be.
RANGE_ITEMS, MOST_RANGES = 8, 256
# A word as ``words.scan`` finds it with ``plain``.
WORD = r"[A-Za-z0-9[^\x00-\x7F]]+"
# Text of the items of one index; a larger benchmark is searched with several.
INDEX_BYTES = 32 << 20
FOUND = "array<struct<item_id: long, score: double, question: double, answer: double, word: int>>"


class Part(NamedTuple):
    """Distinct runs of ``size`` words of a question or an answer: three, or all words where there are fewer."""

    size: int
    runs: np.ndarray


class Item(NamedTuple):
    id: int
    question: Part
    answer: Part


def word_runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """Distinct hashes of ``n`` words in a row."""
    if len(hashes) < n or not n:
        return hashes[:0]
    rolled = hashes[:len(hashes) - n + 1].copy()
    for i in range(1, n):
        rolled = words.mix(rolled) + hashes[i:len(hashes) - n + 1 + i]
    return np.unique(rolled)


def part_of(hashes: np.ndarray) -> Part:
    size = min(3, len(hashes))
    return Part(size, word_runs(hashes, size))


class Postings(NamedTuple):
    items: list[int]
    impacts: list[float]
    most: float
    block_most: list[float]


class Index:
    """BM25 postings of the items, with the largest impact of every block of postings."""

    def __init__(self, ids: list[int], questions: pa.Array, answers: pa.Array, k1: float = 1.2, b: float = 0.75,
                 stride: int = STRIDE):
        self.stride = stride
        parts = [words.scan(x, fold_case=True, plain=True) for x in (questions, answers)]
        own = [[p.hashes[p.first[i]:p.first[i + 1]] for p in parts] for i in range(len(ids))]
        self.items = [Item(i, part_of(q), part_of(a)) for i, (q, a) in zip(ids, own, strict=True)]
        counted = [np.unique(np.concatenate(x), return_counts=True) for x in own]
        self.terms, held_by = np.unique(np.concatenate([t for t, _ in counted]), return_counts=True)
        idf = np.log(1 + (len(ids) - held_by + 0.5) / (held_by + 0.5))
        mean = max(1.0, float(np.mean([n.sum() for _, n in counted])))
        rows: list[list[tuple[int, float]]] = [[] for _ in self.terms]
        for item, (terms, times) in enumerate(counted):
            at = np.searchsorted(self.terms, terms)
            impact = idf[at] * times * (k1 + 1) / (times + k1 * (1 - b + b * times.sum() / mean))
            for t, x in zip(at.tolist(), (impact / impact.sum()).tolist(), strict=True):
                rows[t].append((item, x))
        self.postings = []
        for row in rows:
            items, impacts = [i for i, _ in row], [x for _, x in row]
            blocks = [max(impacts[i:i + POSTING_BLOCK]) for i in range(0, len(row), POSTING_BLOCK)]
            self.postings.append(Postings(items, impacts, max(impacts), blocks))
        # The largest impact of each term within ranges of items, term by term.
        self.span = span = max(RANGE_ITEMS, -(-len(ids) // MOST_RANGES))
        self.ranges = -(-len(ids) // span)
        tops: list[dict[int, float]] = [{} for _ in self.postings]
        for top, p in zip(tops, self.postings, strict=True):
            for i, x in zip(p.items, p.impacts, strict=True):
                top[i // span] = max(x, top.get(i // span, 0))
        self.range_first = np.concatenate(([0], np.cumsum([len(t) for t in tops])))
        self.range_number = np.array([r for t in tops for r in t], np.int64)
        self.range_most = np.array([x for t in tops for x in t.values()])

    def bounds(self, terms: np.ndarray, heads: np.ndarray) -> np.ndarray:
        """For each query, given as a run of terms from ``heads`` on, the most that an item of each range can score.

        Adding up a term's largest impact range by range keeps common words of
        many different items from adding up to one promising query.
        """
        query = np.cumsum(np.bincount(heads, minlength=len(terms))) - 1
        sizes = self.range_first[terms + 1] - self.range_first[terms]
        begins = np.cumsum(sizes) - sizes
        at = np.repeat(self.range_first[terms] - begins, sizes) + np.arange(sizes.sum())
        cell = np.repeat(query, sizes) * self.ranges + self.range_number[at]
        total = np.bincount(cell, self.range_most[at], minlength=len(heads) * self.ranges)
        return total.reshape(-1, self.ranges)

    def search(self, terms: list[int], threshold: float, part: int | None = None) -> list[tuple[int, float]]:
        """All (item number, score) of at least ``threshold`` for distinct query terms, by block-max WAND.

        With ``part``, only items of that range are looked for.
        """
        lists = [self.postings[t] for t in terms]
        first, last = (0, len(self.items)) if part is None else (part * self.span, (part + 1) * self.span)
        at, found = [bisect_left(p.items, first) for p in lists], []
        live = [k for k in range(len(lists)) if at[k] < len(lists[k].items) and lists[k].items[at[k]] < last]
        while live:
            live.sort(key=lambda k: lists[k].items[at[k]])
            bound, pivot = 0.0, None
            for n, k in enumerate(live):
                bound += lists[k].most
                if bound >= threshold:
                    pivot = n
                    break
            if pivot is None:
                return found
            item = lists[live[pivot]].items[at[live[pivot]]]
            while pivot + 1 < len(live) and lists[live[pivot + 1]].items[at[live[pivot + 1]]] == item:
                pivot += 1
            ahead, goal = live[:pivot + 1], item + 1
            places = [bisect_left(lists[k].items, item, at[k]) for k in ahead]
            blocks = [p // POSTING_BLOCK for p in places]
            if sum(lists[k].block_most[c] for k, c in zip(ahead, blocks, strict=True) if c < len(lists[k].block_most)) >= threshold:
                score = sum(lists[k].impacts[p] for k, p in zip(ahead, places, strict=True)
                            if p < len(lists[k].items) and lists[k].items[p] == item)
                if score >= threshold:
                    found.append((item, score))
            else:
                # No item before the first of these blocks ends, or the next list begins, can reach the threshold.
                ends = [lists[k].items[min((c + 1) * POSTING_BLOCK, len(lists[k].items)) - 1] + 1
                        for k, c in zip(ahead, blocks, strict=True) if c < len(lists[k].block_most)]
                if pivot + 1 < len(live):
                    ends.append(lists[live[pivot + 1]].items[at[live[pivot + 1]]])
                goal = max(goal, min(ends, default=goal))
            for k in ahead:
                at[k] = bisect_left(lists[k].items, goal, at[k])
            live = [k for k in live if at[k] < len(lists[k].items) and lists[k].items[at[k]] < last]
        return found


class Rules(NamedTuple):
    threshold: float
    question: float
    answer: float


def find(index: Index, texts: pa.Array, rules: Rules) -> list[list[dict]]:
    """The items of each text, each with its best passage."""
    out: list[list[dict]] = []
    for _, piece in words.chunks(texts):
        scanned = words.scan(piece, fold_case=True, plain=True)
        place = np.minimum(np.searchsorted(index.terms, scanned.hashes), len(index.terms) - 1)
        known = np.flatnonzero(index.terms[place] == scanned.hashes)
        owner = np.searchsorted(scanned.first, known, side="right") - 1
        # A passage starts every ``stride`` words and is twice as long; a word is in two of them.
        step = (known - scanned.first[owner]) // index.stride
        longest = int(scanned.counts.max(initial=0)) // index.stride + 2
        keys = np.concatenate([owner * longest + step, (owner * longest + step - 1)[step > 0]])
        terms = np.concatenate([place[known], place[known][step > 0]])
        pairs = np.unique(keys * len(index.terms) + terms)
        passage, term = pairs // len(index.terms), pairs % len(index.terms)
        heads = np.flatnonzero(np.diff(passage, prepend=-1))
        found: list[dict[int, dict]] = [{} for _ in range(len(piece))]
        if len(heads):
            # Passages whose words could not reach the threshold even together are never queried.
            able = np.argwhere(index.bounds(term, heads) >= rules.threshold - 1e-9)
            stops = np.append(heads[1:], len(pairs))
            for h, part in able.tolist():
                hits = index.search(term[heads[h]:stops[h]].tolist(), rules.threshold, part)
                if not hits:
                    continue
                text, number = divmod(int(passage[heads[h]]), longest)
                start = int(scanned.first[text]) + number * index.stride
                own = scanned.hashes[start:min(start + 2 * index.stride, int(scanned.first[text + 1]))]
                held = {n: word_runs(own, n) for n in {part.size for item, _ in hits for part in index.items[item][1:]}}
                for item, score in hits:
                    question, answer = (float(np.isin(part.runs, held[part.size]).mean()) if part.size else 1.0
                                        for part in index.items[item][1:])
                    if question < rules.question or answer < rules.answer:
                        continue
                    best = found[text].get(item)
                    if best is None or score > best["score"]:
                        found[text][item] = {"item_id": index.items[item].id, "score": score, "question": question,
                                             "answer": answer, "word": number * index.stride}
        out += [[x[k] for k in sorted(x)] for x in found]
    return out


def build_indexes(items: DataFrame, id_col: str = "item_id", question_col: str = "question",
                  answer_col: str = "answer", index_bytes: int = INDEX_BYTES) -> list:
    """Broadcast indexes over all items, each of items of similar length and at most about ``index_bytes`` of text.

    Items without an id or without a word are left out; repeated items count once.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    n_words = F.regexp_count("q", F.lit(WORD)) + F.regexp_count("a", F.lit(WORD))
    source = (items.select(F.col(id_col).cast("long").alias("id"), text(question_col).alias("q"), text(answer_col).alias("a"))
              .filter("id is not null").distinct().withColumn("n_words", n_words).filter("n_words > 0")
              .withColumn("doublings", F.greatest(F.ceil(F.log2(F.col("n_words") / STRIDE)), F.lit(0))))
    sizes = source.groupBy("doublings").agg(F.sum(F.octet_length("q") + F.octet_length("a")).alias("size")).collect()
    made = []
    for doublings, size in sorted(sizes):
        slices = size // index_bytes + 1
        for k in range(slices):
            part = (F.col("doublings") == doublings) & (F.pmod(F.xxhash64("id", "q"), F.lit(slices)) == k)
            rows = source.filter(part).select("id", "q", "a").toArrow().combine_chunks().sort_by(
                [("id", "ascending"), ("q", "ascending"), ("a", "ascending")])
            if not len(rows):
                continue
            index = Index(rows.column("id").to_pylist(), rows.column("q").combine_chunks(), rows.column("a").combine_chunks(),
                          stride=STRIDE << doublings)
            made.append(items.sparkSession.sparkContext.broadcast(index))
    return made


def search_one(text: Column, shared, rules: Rules) -> Column:
    @F.arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("question", pa.float64()),
                                   ("answer", pa.float64()), ("word", pa.int32())]))
        return pa.array(find(shared.value, texts, rules), kind)

    return search(text)


def benchmark_items(text: Column, indexes: list, threshold: float = 0.6, question: float = 0.6,
                    answer: float = 0.6) -> Column:
    """The benchmark items a text contains, as an array of structs; empty where there are none.

    ``score`` is the share of the item's BM25 mass in its best passage, which
    begins at ``word``; ``question`` and ``answer`` are the shares of their word
    trigrams found there; a part of one or two words must stand there whole.  Null and empty texts contain nothing.
    """
    rules = Rules(threshold, question, answer)
    found = [search_one(text.cast("string"), shared, rules) for shared in indexes]
    return F.concat(*found) if found else F.array().cast(FOUND)


def split_items(benchmark: DataFrame, answer_share: float = 0.25) -> DataFrame:
    """``item_id, question, answer`` of items stored as one text: the last quarter of the words is the answer."""
    parts = F.split(F.trim(F.regexp_replace("text", r"\s+", " ")), " ")
    cut = F.ceil(F.size(parts) * (1 - answer_share)).cast("int")
    return benchmark.select("item_id", F.array_join(F.slice(parts, 1, cut), " ").alias("question"),
                            F.array_join(F.slice(parts, cut + 1, F.size(parts)), " ").alias("answer"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a training document and a ``benchmark`` item that it contains."""
    indexes = build_indexes(split_items(table(spark, tables_dir, "benchmark")))
    docs = table(spark, tables_dir, "documents")
    return docs.select("doc_id", F.explode(benchmark_items(F.col("text"), indexes)).alias("found")).select("doc_id", "found.*")
