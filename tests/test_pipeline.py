"""End-to-end laws of the method on the small tables and on the odd copy."""

import os

import pytest
from pyspark.sql import functions as F

from workgauge.plans.pipeline import Run


@pytest.fixture(scope="module")
def final_run(spark, sf01):
    return Run(spark, sf01, "final", min_count=5)


def test_vocabulary_learned_and_polished(final_run):
    learned = {r.phrase for r in final_run.learned.collect()}
    polished = {r.phrase for r in final_run.polished.collect()}
    assert learned and polished <= learned
    assert all(r.relative_share >= 10 and r.global_count >= 5 for r in final_run.learned.collect())


def test_summary_laws(final_run):
    uni = final_run.flagged
    occ = final_run.occupations
    per_year_uni = {r.year: r["count"] for r in uni.groupBy("year").count().collect()}
    per_year_occ = {r.year: r.t for r in occ.groupBy("year").agg(F.sum("total_jobs").alias("t")).collect()}
    assert per_year_uni == per_year_occ
    bad = occ.filter(F.col("data_entry_jobs") + F.col("database_jobs") + F.col("data_analytics_jobs")
                     > F.col("any_data_intensive_jobs")).count()
    assert bad == 0
    assert occ.filter(F.col("any_data_intensive_jobs") > 0).count() > 0


def test_allocation_conserves_matched_adverts(final_run):
    attached = final_run.attached
    matched = attached.filter(F.col("sector").isNotNull()).select("year", "soc4", "total_jobs").distinct()
    want = {r.year: r.t for r in matched.groupBy("year").agg(F.sum("total_jobs").alias("t")).collect()}
    got = {r.year: r.t for r in final_run.sectors.groupBy("year").agg(F.sum("total_jobs").alias("t")).collect()}
    assert set(got) == set(want)
    for y in want:
        assert got[y] == pytest.approx(want[y])


def test_valuation_rows(final_run):
    val = final_run.valuation
    assert val.filter(F.col("sector").isin("U", "TOTAL")).count() == 0
    assert val.groupBy("year", "sector").count().filter(F.col("count") > 1).count() == 0
    for r in val.filter("comp_emp is not null").collect():
        assert r.total_investment_sector == pytest.approx(r.alpha_sector * r.comp_emp * r.total_data_share / 100)
        assert r.inv_low_tot == pytest.approx(1.58 * r.comp_emp * r.total_data_share / 100)
        assert r.inv_entry + r.inv_db + r.inv_ana <= r.total_investment_sector * (1 + 1e-9)


def test_every_preset_runs_on_odd_tables(spark, data_root):
    odd = os.path.join(data_root, "odd")
    for name in ("final", "census", "threshold", "dictionary_v1", "dictionary_v2", "features"):
        run = Run(spark, odd, name, min_count=1)
        rows = run.valuation.collect()
        keys = [(r.year, r.sector) for r in rows]
        assert rows and len(set(keys)) == len(keys)
        assert all(0 <= r.total_data_share <= 100 for r in rows)
