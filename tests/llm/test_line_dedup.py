"""Deleted lines against a plain dictionary of line runs."""

import random

import pytest

from workgauge.llm import line_dedup
from workgauge.llm.line_dedup import drop_repeated_runs
from workgauge.operators.common import hot_keys


def by_hand(rows, k):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        if text is None:
            out[doc_id] = (None, 0)
            continue
        lines, gone = text.split("\n"), set()
        for i in range(len(lines) - k + 1):
            run = tuple(lines[i:i + k])
            if run in seen:
                gone.update(range(i, i + k))
            seen.add(run)
        out[doc_id] = ("\n".join(x for i, x in enumerate(lines) if i not in gone), len(gone))
    return out


@pytest.mark.parametrize("k", [1, 2, 3, 5, 8])
def test_matches_plain_runs(spark, k):
    rng = random.Random(k)
    rows = [(i, "\n".join(rng.choice("aabcdé ") for _ in range(rng.randrange(1, 25)))) for i in range(-20, 60)]
    rows += [(100, None), (101, ""), (102, "\n\n\n"), (103, "z\n" * 3000), (104, "a b" * 50_000)]
    docs = spark.createDataFrame([(i, t, "kept", i) for i, t in rows], "doc_id long, text string, name string, hash long")
    got = drop_repeated_runs(docs.repartition(5), k).collect()
    assert {r.doc_id: (r.text, r.lines_removed) for r in got} == by_hand(rows, k)
    assert all(r.name == "kept" and r.hash == r.doc_id for r in got)


def test_repeated_rows_missing_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(2, "a\nb"), (2, "a\nb"), (None, "c\nd"), (1, "c\nd\ne")], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.text) for r in drop_repeated_runs(docs).collect())
    assert got == [("1", "e"), ("2", "a\nb"), ("2", "a\nb"), ("None", "c\nd")]
    assert drop_repeated_runs(docs.limit(0)).count() == 0


def test_long_line_is_a_run_of_its_own(spark):
    long, short = " ".join(f"w{i}" for i in range(50)), " ".join(f"w{i}" for i in range(49))
    unspaced = "".join(chr(0x4E00 + i) for i in range(100))
    rows = [(1, f"{long}\n{short}\n{unspaced}"), (2, long), (3, f"a\n{long}\nb\n{unspaced}\nc"), (4, f"d\n{short}\ne"),
            (5, f"x\n{long}\ny\n{long}"), (6, unspaced[:99])]
    got = drop_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.lines_removed) for r in got} == {
        1: (rows[0][1], 0), 2: ("", 1), 3: ("a\nb\nc", 2), 4: (rows[3][1], 0), 5: ("x\ny", 2), 6: (unspaced[:99], 0)}


def test_brackets_and_paragraph_breaks_survive(spark):
    # Made-up code and prose with lines that any text repeats.
    code = "int {}(int x) {{\n  if (x) {{\n    return x + {};\n  }}\n}}\n"
    passage = "this made up notice stands in\nmany files of the test corpus and\n\nhas three lines"
    rows = [(1, code.format("one", 1) + "\n" + code.format("two", 2)), (2, code.format("six", 6)), (3, "a\n\n\nb"), (4, "c\n\n\nd"),
            (5, f"x\n{passage}\ny"), (6, f"first\n\n{passage}\n\nlast"), (7, f"{passage}")]
    got = drop_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string"), min_words=10).collect()
    want = dict(rows) | {6: "first\n\n\nlast", 7: ""}
    assert {r.doc_id: r.text for r in got} == want


def test_near_copies_stay_whole(spark):
    lines = [f"line {i} of a made up text with ten words" for i in range(12)]
    changed = [x if i != 5 else "another line" for i, x in enumerate(lines)]
    half = lines[:6] + [f"new words {i} in the second half of this text" for i in range(6)]
    rows = [(1, "\n".join(lines)), (2, "\n".join(changed)), (3, "\n".join(half)), (4, "\n".join(lines))]
    got = drop_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string"), most_removed=2 / 3).collect()
    assert {r.doc_id: (r.text, r.lines_removed) for r in got} == {
        1: (rows[0][1], 0), 2: (rows[1][1], 0), 3: ("\n".join(half[6:]), 6), 4: ("", 12)}


def test_common_runs_are_dealt_over_tasks(spark, monkeypatch):
    found = []
    monkeypatch.setattr(line_dedup, "hot_keys", lambda counts, key: found.extend(
        hot_keys(counts, key, partitions=8, min_hot_rows=20)) or found)
    rng = random.Random(1)
    rows = [(i, "\n".join([rng.choice("ab"), "x", "y", rng.choice("cd")])) for i in range(200)]
    got = drop_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.lines_removed) for r in got} == by_hand(rows, 2)
    assert found
