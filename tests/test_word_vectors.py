"""Learned word vectors against the exact table of shared adverts."""

import numpy as np
import pytest

from workgauge.operators import word_vectors as W
from workgauge.plans import queries as Q

TEXTS = ["sql python etl team", "sql python dashboard team", "care patients ward team", "care ward nights", "python etl, care", "team nights 42"]


def adverts(spark, texts):
    return spark.createDataFrame([(f"j{i}", t) for i, t in enumerate(texts)], "job_id string, full_text string")


def directions(rows):
    found = {r.word: np.array(r.vector) for r in rows}
    return {w: v / np.linalg.norm(v) for w, v in found.items()}


@pytest.mark.parametrize("broadcast", [True, False])
def test_few_adverts_are_told_apart_exactly(spark, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(W, "is_small", lambda *args, **kw: False)
        monkeypatch.setattr(W, "hot_keys", lambda *args: [("team", 3)])
    rows = W.learn_word_vectors(adverts(spark, TEXTS + [None, ""]), size=8, min_adverts=2).collect()
    sets = [set(t.replace(",", "").replace("42", "").split()) for t in TEXTS]
    words = sorted(w for w in set().union(*sets) if sum(w in s for s in sets) >= 2)
    n = np.array([sum(w in s for s in sets) for w in words])
    assert {r.word: r.adverts for r in rows} == dict(zip(words, n))
    table = np.array([[w in s for w in words] for s in sets]) * np.log1p(len(sets) / n)
    exact = table.T @ table  # with at least as many dimensions as adverts, no direction is lost
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    got = np.array([directions(rows)[w] for w in words])
    assert np.allclose(got @ got.T, exact @ exact.T, atol=1e-4)


def test_one_text_and_none(spark):
    same = W.learn_word_vectors(adverts(spark, ["data entry"] * 5)).collect()
    assert {r.word for r in same} == {"data", "entry"}
    assert all(len(r.vector) == 32 and np.isfinite(r.vector).all() and np.any(r.vector) for r in same)
    assert W.learn_word_vectors(adverts(spark, [])).collect() == []


def test_vectors_of_the_tables(spark, sf001):
    rows = Q.learn_word_vectors(spark, sf001).collect()
    assert len(rows) > 100 and all(r.adverts >= 5 and len(r.vector) == 32 and np.isfinite(r.vector).all() and np.any(r.vector) for r in rows)


def test_no_vector_is_sent_per_use_of_a_word(spark, monkeypatch):
    def refuse(*args):
        raise AssertionError("a vocabulary that fits every task needs no join with its uses")
    monkeypatch.setattr(W, "summed", refuse)
    monkeypatch.setattr(W, "MAX_USES", 4)  # sums go on across pieces
    rows = W.learn_word_vectors(adverts(spark, TEXTS), size=4, min_adverts=2).collect()
    assert {r.word: r.adverts for r in rows}["team"] == 4
