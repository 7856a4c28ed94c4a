"""Held-out accuracy on texts the test builds, and defined scores for odd rows."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from workgauge.llm import toxicity


def texts(n, seed):
    """Made-up texts: a third hold one of two invented rude stems with varying endings."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeo") for _ in range(rng.randrange(2, 7)))
    for i in range(n):
        body = [word() for _ in range(rng.randrange(5, 80))]
        if rude := i % 3 == 0:
            for _ in range(2):
                body.insert(rng.randrange(len(body)), rng.choice(["grumpf", "zwick"]) + word() + rng.choice(["", "!", "."]))
        yield i, " ".join(body), int(rude)


def test_learns_inflected_words_and_leaves_clean_texts_alone(spark):
    train, held = list(texts(900, 1)), list(texts(300, 2))
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _ in train], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, y) for i, _, y in train] + [(None, 1), (3, None), (99999, 1)],
                                   "doc_id long, toxic int")
    model = toxicity.learn(docs, labels)
    assert len(model.columns) < 2000
    rows = held + [(-1, None, 0), (-2, "", 0), (-3, " \n", 0), (-4, "x " * 300_000, 0)]
    new = spark.createDataFrame([(i, t, y) for i, t, y in rows], "doc_id long, text string, rude int")
    got = new.withColumn("score", toxicity.toxicity(F.col("text"), model)).collect()
    assert all(0 <= r.score <= 1 for r in got)
    assert sum((r.score >= 0.5) == bool(r.rude) for r in got) >= 0.97 * len(got)
    empty = [r.score for r in got if not (r.text or "").strip()]
    assert max(empty) == min(empty)


def test_without_labels_every_score_is_one_half(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = toxicity.learn(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert docs.select(toxicity.toxicity(F.col("text"), model)).first()[0] == 0.5


def test_features_stay_inside_their_text():
    apart = {tuple(sorted(toxicity.text_features(pa.array([t]))[0])) for t in ("one two", "three four")}
    columns, owner = toxicity.text_features(pa.array(["one two", "three four"]))
    assert {tuple(sorted(columns[owner == i])) for i in (0, 1)} == apart
