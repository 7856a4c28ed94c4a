"""The best documents for each of a set of queries, by a BM25-like score in whole numbers.

A document is a vector of term impacts, a query a vector of term weights, and
the score their inner product.  Impacts are taken for terms of the queries
only, as no other term can add to a score.  Every task orders its vectors by
length and cuts them into buckets.  A bucket whose longest vector times the
length of the query cannot reach the query's tenth score ends the search, by
the Cauchy-Schwarz inequality.  Inside a bucket the query's heaviest terms are
added up first, and the rest is bounded by what is left of both lengths and by
the largest impact of each term.  Only documents that can still get in are
scored in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workgauge.llm import words
from workgauge.llm.tables import table
from workgauge.operators.common import top_k_per_group

# Text of the queries that are searched in one pass over the documents.
BLOCK_BYTES = 8 << 20
# The first bucket is small, as nothing is known yet that could rule out its vectors.
FIRST_BUCKET_ROWS, BUCKET_ROWS = 128, 2048
# Terms are added up until the others hold less than this share of the query's length.
LIGHT_SHARE = 0.1
# Stands for a missing document id inside tasks.
NO_ID = -(1 << 63)
DOCUMENTS, WORDS = -1, -2
HITS = "query long, doc_id long, score long"


class Query(NamedTuple):
    """Terms by falling weight (repeats of a term add up)."""

    number: int
    terms: np.ndarray
    weights: np.ndarray


class Vectors(NamedTuple):
    """Sparse rows: row ``i`` holds ``terms[first[i]:first[i + 1]]`` and as many ``values``."""

    first: np.ndarray
    terms: np.ndarray
    values: np.ndarray


def vocabulary_of(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sorted hashes of all terms, and the term numbers of every text."""
    found = words.scan(texts, fold_case=True, plain=True)
    known, which = np.unique(found.hashes, return_inverse=True)
    return known, np.split(which, found.first[1:-1]) if len(texts) else []


def term_counts(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, Vectors]:
    """All words of every text counted, and how often each holds the terms of the vocabulary."""
    lengths, rows, terms, times = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for start, piece in words.chunks(texts):
        found = words.scan(piece, fold_case=True, plain=True)
        lengths.append(found.counts)
        at = np.minimum(np.searchsorted(vocabulary, found.hashes), len(vocabulary) - 1)
        hit = np.flatnonzero(vocabulary[at] == found.hashes)
        row = np.searchsorted(found.first, hit, side="right") - 1
        pairs, counts = np.unique(row * len(vocabulary) + at[hit], return_counts=True)
        rows.append(pairs // len(vocabulary) + start)
        terms.append(pairs % len(vocabulary))
        times.append(counts)
    first = np.searchsorted(np.concatenate(rows), np.arange(len(texts) + 1))
    return np.concatenate(lengths), Vectors(first, np.concatenate(terms), np.concatenate(times))


def impacts(lengths: np.ndarray, counts: Vectors, n_docs: int, n_words: int) -> Vectors:
    """Term impacts: they grow with a term's occurrences and fall with the length of the text."""
    distinct, which = np.unique(lengths, return_inverse=True)
    # Python's whole numbers, as this product outgrows 64 bits in a large corpus.
    spread = np.array([25 + 75 * int(n) * n_docs // max(n_words, 1) for n in distinct.tolist()], np.int64)[which]
    row_spread = np.repeat(spread, np.diff(counts.first))
    return counts._replace(values=1_000_000_000 * counts.values // (1000 * counts.values + 8 * row_spread))


def take_rows(vectors: Vectors, rows: np.ndarray) -> Vectors:
    sizes = np.diff(vectors.first)[rows]
    first = np.concatenate(([0], np.cumsum(sizes)))
    places = np.repeat(vectors.first[rows] - first[:-1], sizes) + np.arange(first[-1])
    return Vectors(first, vectors.terms[places], vectors.values[places])


class Best:
    """The ``k`` highest scores of one query so far; of equal ones, those with the smallest ids."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids, self.least = k, np.zeros(0, np.int64), np.zeros(0, np.int64), 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate((self.scores, scores)), np.concatenate((self.ids, ids))
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.k:
            self.least = int(self.scores[-1])


def search_buckets(vectors: Vectors, ids: np.ndarray, queries: list[Query], best: list[Best], n_terms: int,
                   bucket_rows: int = BUCKET_ROWS) -> int:
    """Add the best rows of some vectors to ``best``; returns how many rows were scored in full."""
    square = vectors.values.astype(np.float64) ** 2
    length = np.sqrt(np.bincount(np.repeat(np.arange(len(ids)), np.diff(vectors.first)), square, len(ids)))
    order = np.argsort(-length, kind="stable")
    order = order[length[order] > 0]
    open_queries, scored = list(range(len(queries))), 0
    dense = np.zeros(n_terms, np.int64)
    begin, size = 0, min(FIRST_BUCKET_ROWS, bucket_rows)
    while begin < len(order):
        rows = order[begin:begin + size]
        begin, size = begin + size, min(2 * size, bucket_rows)
        bucket, norm = take_rows(vectors, rows), length[rows]
        by_term = np.argsort(bucket.terms, kind="stable")
        holder = np.repeat(np.arange(len(rows)), np.diff(bucket.first))[by_term]
        value = bucket.values[by_term]
        edges = np.searchsorted(bucket.terms[by_term], np.arange(n_terms + 1))
        highest = np.zeros(n_terms, np.int64)
        np.maximum.at(highest, bucket.terms, bucket.values)
        still_open = []
        for q in open_queries:
            query, top = queries[q], best[q]
            weights = query.weights.astype(np.float64)
            # What the terms from each place on hold of the query's length.
            rest = np.sqrt(np.cumsum((weights ** 2)[::-1])[::-1])
            if rest[0] * norm[0] * (1 + 1e-9) < top.least:
                continue
            still_open.append(q)
            if float(query.weights @ highest[query.terms]) < top.least:
                continue
            heavy = int(np.searchsorted(-rest, -LIGHT_SHARE * rest[0])) or 1
            partial, seen = np.zeros(len(rows), np.int64), np.zeros(len(rows))
            for term, weight in zip(query.terms[:heavy].tolist(), query.weights[:heavy].tolist(), strict=True):
                span = slice(edges[term], edges[term + 1])
                partial[holder[span]] += weight * value[span]
                seen[holder[span]] += value[span].astype(np.float64) ** 2
            if heavy < len(weights):
                left = rest[heavy] * np.sqrt(np.maximum(norm ** 2 * (1 + 1e-9) - seen, 0))
                left = np.minimum(left * (1 + 1e-9), float(query.weights[heavy:] @ highest[query.terms[heavy:]]))
                able = np.flatnonzero(partial + left + 1 >= top.least)
            else:
                able = np.flatnonzero(partial >= top.least)
            if len(able):
                scored += len(able)
                chosen = take_rows(bucket, able)
                dense[query.terms] = query.weights
                sums = np.concatenate(([0], np.cumsum(dense[chosen.terms] * chosen.values)))[chosen.first]
                dense[query.terms] = 0
                exact = np.diff(sums)
                enough = exact >= top.least
                top.add(exact[enough], ids[rows[able[enough]]])
        open_queries = still_open
    return scored


def search_block(docs: DataFrame, texts: list[str], numbers: list[int], k: int, bucket_rows: int) -> DataFrame:
    """``query, doc_id, score``: the best ``k`` documents of every task for a bounded set of queries."""
    vocabulary, term_lists = vocabulary_of(pa.array(texts, pa.string()))
    if not len(vocabulary):
        return docs.sparkSession.createDataFrame([], HITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, n_docs, n_words = np.zeros(len(vocabulary), np.int64), 0, 0
        for batch in batches:
            lengths, counts = term_counts(batch.column("text"), vocabulary)
            holders += np.bincount(counts.terms, minlength=len(vocabulary))
            n_docs, n_words = n_docs + int((lengths > 0).sum()), n_words + int(lengths.sum())
        met = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate((met, [DOCUMENTS, WORDS])), pa.int64()),
                                          pa.array(np.concatenate((holders[met], [n_docs, n_words])), pa.int64())], ["term", "n"])

    counted = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    frequency = {r.term: r.n for r in counted.collect()}  # at most the terms of the queries
    n_docs, n_words = frequency.get(DOCUMENTS, 0), frequency.get(WORDS, 0)
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency.get(t, 0) + 1)))
                       for t in range(len(vocabulary))], np.int64)
    queries = []
    for number, own in zip(numbers, term_lists, strict=True):
        terms, times = np.unique(own, return_counts=True)
        total = weight[terms] * times
        order = np.argsort(-total, kind="stable")
        order = order[total[order] > 0]
        if len(order):
            queries.append(Query(number, terms[order], total[order]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries]
        for batch in batches:
            lengths, counts = term_counts(batch.column("text"), vocabulary)
            ids = batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
            search_buckets(impacts(lengths, counts, n_docs, n_words), ids, queries, best, len(vocabulary), bucket_rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat([q.number for q in queries], [len(b.ids) for b in best]), pa.int64()),
             pa.array(np.concatenate([b.ids for b in best] + [np.zeros(0, np.int64)])),
             pa.array(np.concatenate([b.scores for b in best] + [np.zeros(0, np.int64)]))], ["query", "doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(find, HITS)


def best_documents(queries: DataFrame, docs: DataFrame, k: int = 10, query_id_col: str = "item_id", query_col: str = "text",
                   id_col: str = "doc_id", text_col: str = "text", bucket_rows: int = BUCKET_ROWS,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents with the highest scores above 0 for every query.

    Terms are runs of ASCII letters and digits and of all characters outside
    ASCII, with A to Z in lower case.  Equal scores rank by id, missing ids
    first.  Every document counts, repeated rows too, and null texts hold no
    terms.  Queries with equal id and text count once; two texts under one id
    are two queries.  Queries without a known term get no rows.

    Queries are searched in blocks of ``block_bytes`` of text, each in two
    passes over the documents: one counts terms, one searches.  Only a block's
    queries and the document counts of their terms go through the driver.
    """
    asked = queries.select(F.col(query_id_col).alias("item_id"), F.col(query_col).cast("string").alias("text"))
    asked = asked.filter("text is not null").distinct()
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    found = None
    for block in range(blocks):
        own = asked.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        ids = docs.sparkSession.createDataFrame([(i, r.item_id) for i, r in enumerate(own)],
                                                f"query long, item_id {asked.schema['item_id'].dataType.simpleString()}")
        rows = search_block(source, [r.text for r in own], list(range(len(own))), k, bucket_rows)
        top = top_k_per_group(rows, ["query"], [-F.col("score"), F.col("doc_id")], [F.col("score")], F.xxhash64("doc_id"), k, "best")
        ranked = top.join(F.broadcast(ids), "query").select("item_id", F.posexplode("best").alias("at", "hit"))
        found = ranked if found is None else found.union(ranked)
    doc_id = F.when(F.col("hit._s1") != NO_ID, F.col("hit._s1"))
    return found.select("item_id", (F.col("at") + 1).alias("rank"), doc_id.alias("doc_id"), F.col("hit._p0").alias("score"))


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each item of ``benchmark`` best."""
    return best_documents(table(spark, tables_dir, "benchmark"), table(spark, tables_dir, "documents"))
