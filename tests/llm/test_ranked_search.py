"""Ranked search against a score of every query with every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from workgauge.llm import ranked_search as S

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(queries, docs, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_words = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in sorted(set(queries), key=str):
        scores = []
        for doc_id, c in counts:
            m = 100 - 75 + (75 * c.total() * n_docs) // n_words if c else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) *
                        (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t])
            if score > 0:
                scores.append((-score, doc_id is not None, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def corpus(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice(["w", "W", "é", "n-", "_x"]) + str(int(rng.paretovariate(0.7)) % 300)
    text = lambda longest: rng.choice([" ", "\n", ", "]).join(word() for _ in range(int(longest ** rng.random())))
    docs = [(i - 50, text(600)) for i in range(700)] + [(i, "w1 w2 copy") for i in range(2000, 2060)]
    docs += [(5000, None), (5001, ""), (5002, "... !"), (None, "w7 w8 w9"), (None, "w7 w8 w9"), (5003, "w3 " * 60_000)]
    queries = [(i, text(40)) for i in range(60)] + [(90, "copy"), (91, None), (92, ""), (93, "unknown"), (94, "w7 w8 w9 w9")]
    return queries + queries[:5], docs


@pytest.mark.parametrize("bucket_rows,block_bytes", [(32, 1 << 20), (4096, 2000)])
def test_ranks_like_full_scores(spark, bucket_rows, block_bytes):
    queries, docs = corpus(bucket_rows)
    asked = spark.createDataFrame([(i, t, 0) for i, t in queries], "item_id long, text string, doc_id int")
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(3)
    got = S.best_documents(asked, table, bucket_rows=bucket_rows, block_bytes=block_bytes).collect()
    assert sorted(map(tuple, got), key=str) == by_hand([q for q in queries if q[1] is not None], docs, 10)


def test_buckets_are_skipped():
    """Few vectors are scored in full, as the bounds rule out the rest."""
    rng = np.random.default_rng(1)
    n, n_terms = 20_000, 500
    per_row = np.where(np.arange(n) < 300, 60, 5)
    first = np.concatenate(([0], np.cumsum(per_row)))
    picked = np.concatenate([rng.choice(n_terms, c, replace=False) for c in per_row])
    vectors = S.Vectors(first, picked, rng.integers(1, 1_000_000, first[-1]))
    query = S.Query(0, np.arange(40), np.sort(rng.integers(1, 9000, 40))[::-1])
    best = [S.Best(10)]
    assert S.search_buckets(vectors, np.arange(n), [query], best, n_terms) < n // 5
    dense = np.zeros(n_terms, np.int64)
    dense[query.terms] = query.weights
    scores = np.add.reduceat(dense[picked] * vectors.values, first[:-1])
    assert best[0].scores.tolist() == np.sort(scores)[::-1][:10].tolist()


def test_empty_tables(spark):
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert S.best_documents(asked.limit(0), docs).count() == 0
    assert S.best_documents(asked, docs.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in S.best_documents(asked, docs).collect()] == [(1, 1, 1)]
