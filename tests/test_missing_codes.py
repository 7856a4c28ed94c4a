"""Codes given to adverts without one, on hand-made and on held-out postings."""

import pytest
from pyspark.sql import functions as F

from workgauge.operators import missing_codes as M
from workgauge.operators.missing_codes import code_missing_occupations
from workgauge.plans import queries as Q

SCHEMA = "posting_id string, job_id string, soc_2020 string, job_title string, full_text string"
LEARNED = [(f"n{i}", "1", "2231", "Night nurse", "On the ward") for i in range(6)] + [
    (f"w{i}", "1", "SOC 5215", "Welder" if i else None, "Welder (nights)") for i in range(3)] + [("x", "1", "5215", "Night nurse", None)]
USABLE = ["2231", "5215", None]


def coded(spark, rows, usable=USABLE):
    codes = spark.createDataFrame([(c,) for c in usable], "soc4 string")
    found = code_missing_occupations(spark.createDataFrame(rows, SCHEMA), codes, F.col("job_id").endswith("7"))
    return {r.posting_id: tuple(r)[1:] for r in found.collect()}


def test_surest_witness_decides(spark):
    asked = [("a", "1", None, "Senior WELDER", None), ("b", "1", "9999", None, "we seek a welder"), ("c", "1", "n/a", "Night nurse", ""),
             ("d", "1", None, None, None), ("e", "17", "2231", "Welder", None), ("f", "17", "9999", "Pilot", "seen nowhere")]
    got = coded(spark, LEARNED + asked + asked[:2] + LEARNED[:3])
    # Two titles and three texts name a welder; six of seven night nurses are 2231, which six of ten postings are.
    assert got == {
        "a": (None, "5215", pytest.approx(2 / 3)), "b": (None, "5215", pytest.approx(3 / 4)), "c": (None, "2231", pytest.approx(6 / 8)),
        "d": (None, "2231", pytest.approx(6 / 11)), "e": ("2231", "5215", pytest.approx(2 / 3)), "f": (None, "2231", pytest.approx(6 / 11))}


def test_nothing_to_learn_from(spark):
    assert coded(spark, [("a", "7", "2231", "Nurse", "x"), ("b", "1", None, "Nurse", "x")]) == {"a": ("2231", None, None), "b": (None, None, None)}
    assert coded(spark, LEARNED, []) == {r[0]: (None, None, None) for r in LEARNED}
    assert coded(spark, []) == {}


def test_runs_are_found_without_a_shuffle(spark, monkeypatch):
    monkeypatch.setattr(M, "TEXTS_AT_A_TIME", 2)
    rows = spark.createDataFrame([(i, t, x) for i, (t, x) in enumerate([
        ("Night nurse, night nurse on call", "a nurse on call"), ("Été 2 on", None), ("on", "call night nurse\non call on"), (None, ""), ("", "été 3")])],
        "id int, job_title string, full_text string")
    known = M.word_runs(rows, "job_title").distinct()
    named = M.evidence(rows, known, None, "id")
    numbered = M.evidence(rows, known, M.run_finder(known), "id")
    per_run = lambda df: sorted(tuple(sorted(r[1])) for r in df.groupBy("run").agg(F.collect_list(F.struct("id", "field"))).collect())
    assert per_run(numbered) == per_run(named)
    assert "Exchange" not in numbered._jdf.queryExecution().executedPlan().toString()
    assert M.run_finder(known, max_runs=3) is None


def test_held_out_postings(spark, sf01):
    held = [r for r in Q.code_missing_occupations(spark, sf01).collect() if r.known_soc4]
    right = sum(r.soc4 == r.known_soc4 for r in held) / len(held)
    assert len(held) > 100 and right > 0.6
    assert all(0 <= r.confidence <= 1 for r in held)
