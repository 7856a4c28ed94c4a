"""The WAND search against scoring every item, and planted benchmark passages."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from workgauge.llm import decontamination as D

WORDS = [f"w{i}" for i in range(60)] + ["the", "of"] * 20


def made_up_items(rng, n):
    return [" ".join(rng.choice(WORDS) for _ in range(rng.randrange(1, 40))) for _ in range(n)]


def test_search_returns_every_item_above_the_threshold():
    rng = random.Random(2)
    items = made_up_items(rng, 150)
    index = D.Index(list(range(150)), pa.array(items), pa.array([""] * 150))
    for _ in range(150):
        terms = sorted(rng.sample(range(len(index.terms)), rng.randrange(1, len(index.terms))))
        exact = {}
        for t in terms:
            for item, impact in zip(index.postings[t].items, index.postings[t].impacts, strict=True):
                exact[item] = exact.get(item, 0) + impact
        for threshold in (0.2, 0.5, 0.8):
            got = dict(index.search(terms, threshold))
            assert got == pytest.approx({i: x for i, x in exact.items() if x >= threshold})
            parts = [x for part in range(index.ranges) for x in index.search(terms, threshold, part)]
            assert dict(parts) == pytest.approx(got)
        bounds = index.bounds(np.array(terms), np.array([0]))[0]
        assert all(bounds[i // index.span] >= x - 1e-9 for i, x in exact.items())


def test_finds_planted_items_only(spark):
    rng = random.Random(6)
    items = [" ".join(f"{rng.choice('abcdef')}{rng.randrange(300)}" for _ in range(rng.randrange(12, 60))) for _ in range(40)]
    fill = lambda n: " ".join(f"{rng.choice('abcdef')}{rng.randrange(300)}" for _ in range(n))
    benchmark = spark.createDataFrame([*enumerate(items), (None, "a b"), (77, None), (78, " \n"), (3, items[3])], "item_id long, text string")
    rows, planted = [(-1, None), (-2, ""), (-3, fill(60_000))], set()
    for i in range(120):
        text = fill(rng.randrange(300))
        if i % 3 == 0:
            k = rng.randrange(40)
            planted.add((i, k))
            text += " " + items[k].upper() + ".\n" + fill(rng.randrange(200))
        rows.append((i, text))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, item_id string")
    for size in (D.INDEX_BYTES, 3000):
        indexes = D.build_indexes(D.split_items(benchmark), index_bytes=size)
        found = docs.select("doc_id", F.explode(D.benchmark_items(F.col("text"), indexes)).alias("f")).collect()
        assert sorted((r.doc_id, r.f.item_id) for r in found) == sorted(planted)
    question_only = items[0].rsplit(" ", len(items[0].split()) // 3)[0]
    alone = spark.createDataFrame([(question_only,)], "text string")
    assert alone.select(F.size(D.benchmark_items(F.col("text"), indexes))).first()[0] == 0


def test_empty_benchmark(spark):
    indexes = D.build_indexes(spark.createDataFrame([], "item_id long, question string, answer string"))
    assert spark.range(1).select(F.size(D.benchmark_items(F.lit("a b"), indexes))).first()[0] == 0


def test_finds_long_items_wherever_they_begin(spark):
    rng = random.Random(9)
    fill = lambda n: " ".join(f"{rng.choice('abcdef')}{rng.randrange(3000)}" for _ in range(n))
    items = [(n, fill(n)) for n in (30, 64, 65, 120, 160, 213, 700)]
    indexes = D.build_indexes(D.split_items(spark.createDataFrame(items, "item_id long, text string")))
    rows = [(n, f"{fill(before)} {text} {fill(100)}") for n, text in items for before in range(0, 700, 37)]
    found = spark.createDataFrame(rows, "n long, text string").select("n", D.benchmark_items(F.col("text"), indexes).alias("f"))
    assert all([x.item_id for x in r.f] == [r.n] for r in found.collect())


def test_finds_short_answers_and_short_items(spark):
    # Made-up questions whose answers have one to three words.
    asked = [(1, "which city on the river hosted the first lantern fair", "Paris"), (2, "who flew the paper glider over the dunes", "Wright brothers"),
             (3, "what did the miller carry up the tower", "three old bells"), (4, "name the green harbour town", ""), (5, "blue comet", "Zeno")]
    indexes = D.build_indexes(spark.createDataFrame(asked, "item_id long, question string, answer string"))
    whole = [(10 + n, " ".join(f"q{n}x{i}" for i in range(n))) for n in range(4, 12)]
    indexes += D.build_indexes(D.split_items(spark.createDataFrame(whole, "item_id long, text string")))
    fill = lambda n: " ".join(f"f{i}" for i in range(n))
    rows = [(i, f"{fill(before)} {q}? {a}. {fill(80)}") for i, q, a in asked for before in (0, 50, 61, 130)]
    rows += [(i, f"{fill(before)} {text} {fill(80)}") for i, text in whole for before in (0, 60, 127)]
    rows += [(-i, f"{fill(20)} {q} {fill(9)}") for i, q, a in asked if a] + [(-9, fill(500)), (-10, "Paris"), (-11, "old bells in Paris")]
    found = spark.createDataFrame(rows, "n long, text string").select("n", D.benchmark_items(F.col("text"), indexes).alias("f"))
    assert all([x.item_id for x in r.f] == ([r.n] if r.n > 0 else []) for r in found.collect())
