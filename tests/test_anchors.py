"""Leaving out anchors in one pass against learning with each set of anchors by itself."""

import pytest
from pyspark.sql import functions as F

from workgauge.operators import anchors as A
from workgauge.operators import classify as K
from workgauge.operators import valuation as V
from workgauge.operators import vocabulary as W
from workgauge.plans import queries as Q
from workgauge.plans.pipeline import Run


def test_statistics_equal_those_learned_apart(spark, sf001):
    packed = Run(spark, sf001, "final").packed
    packed = packed.union(packed.filter("month = 3"))
    got = {}
    for r in A.statistics_without_each(packed).collect():
        got.setdefault(r.left_out, {})[r.phrase] = r
    assert set(got) == {"none", "4152", "2134", "3133", "3544", "2433"}
    for left_out, groups in A.without_each().items():
        want = W.term_statistics(packed, anchors=groups).collect()
        assert {r.phrase for r in want} == set(got[left_out])
        for r in want:
            assert [got[left_out][r.phrase][c] for c in r.__fields__] == pytest.approx(list(r)), (left_out, r.phrase)


def test_summaries_equal_one_run_per_vocabulary(spark, sf001):
    run = Run(spark, sf001, "final")
    phrases = [r.phrase for r in run.exploded.filter("sim >= 0.35").groupBy("phrase").count().orderBy(F.desc("count"), "phrase").limit(40).collect()]
    held = {"none": phrases[:30], "4152": phrases[10:], "2134": phrases[:30]}
    vocabularies = spark.createDataFrame([(v, p) for v, ps in held.items() for p in ps], "left_out string, phrase string")
    occupations = A.occupations_by_vocabulary(run.packed, vocabularies, 0.35, 3)
    totals = {}
    for left_out in A.without_each():
        vocabulary = vocabularies.filter(F.col("left_out") == left_out).select("phrase")
        want = K.occupation_summary(K.classify_by_terms(run.packed, vocabulary, 0.35, 3, run.preset.anchors))
        got = occupations.filter(F.col("left_out") == left_out).select(*want.columns)
        assert sorted(got.collect()) == sorted(want.collect())
        alone = Run(spark, sf001, "final")
        alone.occupations = want
        for r in V.economy_totals(V.value_total(alone.with_alpha)).collect():
            totals[left_out, r.year] = (len(held.get(left_out, [])), len(set(held.get(left_out, [])) & set(phrases[:30])), r.econ_share_gva_sector)
    rows = A.anchor_sensitivity(vocabularies, occupations, run.weights, run.accounts).collect()
    assert {(r.left_out, r.year): tuple(r)[2:] for r in rows} == {k: pytest.approx(v) for k, v in totals.items()}
    assert any(r.share_gva > 0 for r in rows if r.left_out == "none")


def test_all_anchors_give_the_usual_result(spark, sf001):
    rows = [r for r in Q.anchor_sensitivity(spark, sf001).collect() if r.left_out == "none"]
    usual = V.economy_totals(Run(spark, sf001, "final", min_count=Q.LOW_COUNT).valuation).collect()
    assert {r.year: r.share_gva for r in rows} == pytest.approx({r.year: r.econ_share_gva_sector for r in usual})
    assert all(r.terms == r.terms_shared for r in rows)
