"""Segment sums against every segmentation by hand, held-out accuracy and odd rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from workgauge.llm import language


def all_segmentations(word, chance):
    if not word:
        return 1.0
    total = language.STRAY_BYTE * all_segmentations(word[1:], chance)
    for piece, p in chance.items():
        if word.startswith(piece):
            total += p * all_segmentations(word[len(piece):], chance)
    return total


def test_forward_sums_every_segmentation():
    chance = {b" a": 0.2, b"a": 0.1, b"b": 0.15, b"ab": 0.3, b"ba": 0.05, b" ab": 0.01, b"bab": 0.07}
    pieces = language.Pieces(list(chance))
    probabilities = np.array([[*chance.values(), language.STRAY_BYTE]]).T
    many = [b" abab", b" a", b" babba", b" zab", b"b"]
    paths = pieces.lattice(many)
    forward = paths.sweep(probabilities)[paths.last][:, 0]
    assert forward == pytest.approx([all_segmentations(w, chance) for w in many])
    assert paths.sweep(probabilities, backward=True)[paths.first][:, 0] == pytest.approx(forward)


def made_up(lang, rng, n):
    """Words of an invented language: its own endings on shared stems."""
    ends = {"aa": ["ing", "tion", "ed"], "bb": ["keit", "ung", "lich"]}[lang]
    return " ".join(rng.choice(["ma", "lo", "ter", "sin"]) + rng.choice(ends) for _ in range(n))


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(4)
    rows = [(i, made_up(lang, rng, 12), lang) for i in range(200) for lang in ("aa", "bb")]
    docs = spark.createDataFrame(rows + [(None, None, "aa"), (1, "x", None)], "doc_id long, text string, lang string")
    model = language.learn(docs, language.vocabulary())
    assert model.languages == ["aa", "bb"]
    shared = spark.sparkContext.broadcast(model)
    held = [(made_up(lang, rng, 8), lang) for _ in range(50) for lang in ("aa", "bb")]
    held += [(None, "und"), ("", "und"), ("12 + 3 \n !", "und"), ("mating " * 200_000, "aa"), ("lokeit" * 5000, "bb")]
    got = (spark.createDataFrame(held, "text string, lang string")
           .select("lang", language.language(F.col("text"), shared).alias("found")).collect())
    assert [r.found.lang for r in got] == [r.lang for r in got]
    assert all(0 <= r.found.score <= 1 for r in got)
    empty = language.learn(docs.limit(0), language.vocabulary())
    alone = docs.select(language.language(F.col("text"), spark.sparkContext.broadcast(empty)).alias("f")).distinct()
    assert [r.f.lang for r in alone.collect()] == ["und"]
