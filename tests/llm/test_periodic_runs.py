"""Runs against all periods of all stretches, tried one by one."""

import random

import pytest

from workgauge.llm import periodic_runs as R


def by_hand(values, min_length, min_repeats):
    """Every maximal stretch whose smallest period fits ``min_repeats`` times."""
    n, runs = len(values), {}
    for period in range(1, n // min_repeats + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and values[end] == values[end - period]:
                end += 1
            if end - start >= max(min_length, min_repeats * period):
                runs.setdefault((start, end - start), period)  # smaller periods come first
            start = end - period + 1
    return sorted((s, n, p) for (s, n), p in runs.items())


@pytest.mark.parametrize("min_length,min_repeats", [(2, 2), (3, 3), (6, 2), (8, 3)])
def test_automaton_finds_all_runs(min_length, min_repeats):
    rng = random.Random(min_length)
    for _ in range(400):
        values = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randrange(40))]
        if rng.random() < 0.5:
            values += values[-rng.randrange(1, 9):] * rng.randrange(5)
        assert sorted(R.runs_of(values, min_length, min_repeats)) == by_hand(values, min_length, min_repeats)


def texts():
    rng = random.Random(3)
    for _ in range(150):
        own = [rng.choice("abcdefgh") * rng.randrange(1, 4) for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(3)):
            at, period = rng.randrange(len(own) + 1), rng.randrange(1, 20)
            own[at:at] = (own[at:at + period] or ["x"]) * rng.randrange(2, 9)
        yield rng.choice([" ", "\n", " \t "]).join(own)
    yield from ["", None, "one", "go " * 24, "go " * 23, "é è " * 30_000, "\x0b".join(["a b c d e f g h i"] * 3)]


def test_documents(spark):
    rows = list(enumerate(texts())) + [(None, "again " * 30), (7, "again " * 30), (7, "again " * 30)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, runs string, n_words int")
    got = R.periodic_runs(docs.coalesce(1)).collect()
    assert len(got) == len(rows) and sum(bool(r.runs) for r in got) > 30
    for (doc_id, text), row in zip(rows, got, strict=True):
        own = (text or "").encode().split()
        runs = by_hand(own, 24, 3) if len(own) < 5000 else [(0, len(own), 1)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = b" ".join(w for i, w in enumerate(own) if i not in dropped).decode()
        assert (row.doc_id, row.n_words, [tuple(r) for r in row.runs], row.collapsed_text) == (doc_id, len(own), runs, kept)


def test_strongest_run(spark):
    long = " ".join(f"w{i}" for i in range(20))
    text = " ".join(["a b"] * 15 + ["x"] + ["c d"] * 15 + [long] * 4)
    row = R.run_report(spark.createDataFrame([(1, text), (2, "none")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(row[0])[:6] == (1, 3, 0, 30, 2, 15000) and tuple(row[1])[:6] == (2, 0, None, None, None, None)
    assert R.run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
