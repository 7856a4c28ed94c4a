"""Plan shape: filters reach the scan and the native route never leaves the JVM."""

from workgauge.operators import phrases as P
from workgauge.plans.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_range_reaches_scan(spark, sf001):
    plan = _plan(Tables(spark, sf001).adverts([2023]))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(date,2023-01-01)" in plan
    assert "LessThanOrEqual(date,2023-12-31)" in plan


def test_packing_shuffles_no_occurrences(spark, sf001):
    t = Tables(spark, sf001)
    plan = _plan(P.pack_phrases(t.adverts().repartition(8), t.vectors()))
    assert "Generate" not in plan and "Join" not in plan and plan.count("Exchange") == 1
    assert plan.count("ArrowEvalPython") == 1 and plan.count("split(") == 1


def test_packing_by_join_has_no_python(spark, sf001):
    t = Tables(spark, sf001)
    plan = _plan(P.pack_phrases_by_join(t.adverts(), t.vectors()))
    for op in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF"):
        assert op not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    t = Tables(spark, sf001)
    plan = _plan(P.extract_phrases(t.adverts()))
    assert "collected_at" not in plan and "posting_id" not in plan and "Python" not in plan
