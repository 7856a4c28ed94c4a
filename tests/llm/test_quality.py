"""Base counts against plain Python, and the verdict on texts the test builds."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from workgauge.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_base_counts(spark):
    rng = random.Random(9)
    texts = [None, "", "\n \n", "é x\n\né x\n é x", "a b c d e", "a b c d e a b c d e", "a " * 40_000, "#*$ %&|\r<>\x0b|",
             "x y\xa0z 😀 x"]
    texts += ["".join(rng.choice(["a", "b", "c ", "d ", " ", "\n", "#"]) for _ in range(rng.randrange(400))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, score string, n_words int")
    got = quality.base_counts(docs, "text", ["doc_id"]).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == [by_hand(t) for t in texts]


def test_verdict_follows_the_trusted_texts(spark):
    rng = random.Random(1)
    fine = lambda: " ".join(rng.choice(["river", "stone", "walks", "under", "green"]) + rng.choice("abcdefgh") for _ in range(60))
    junk = lambda: " ".join(rng.choice(["xx", "qq", "zz"]) + rng.choice(["***", "%%%"]) + str(rng.randrange(99)) for _ in range(60))
    rows = [(i, junk() if i % 4 == 0 else fine()) for i in range(400)] + [(None, "one two"), (1000, None), (1001, "same words here again ok " * 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    trusted = docs.filter("doc_id % 4 != 0 and doc_id < 200").select("doc_id")
    judged = quality.judge(docs, quality.log_ratios(docs, trusted)).collect()
    assert len(judged) == len(rows)
    assert all(r.kept == (r.doc_id % 4 != 0) for r in judged if r.doc_id is not None and r.doc_id < 1000)
    assert all(r.base_failed and not r.kept for r in judged if r.doc_id is None or r.doc_id >= 1000)


def test_runs_without_python_and_on_empty_tables(spark, capsys):
    docs = spark.createDataFrame([], "doc_id long, text string")
    judged = quality.judge(docs, quality.log_ratios(docs, docs.select("doc_id")))
    assert judged.filter(F.col("kept")).count() == 0
    judged.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
