import math

from pyspark.sql import functions as F

from workgauge.operators import sampling as SM
from workgauge.plans.tables import Tables


def test_uniform_sample_bound(spark, sf01):
    adv = Tables(spark, sf01).adverts()
    n = adv.count()
    f = 0.2
    k = SM.sample_uniform(adv, f, 42).count()
    assert abs(k - n * f) <= 5 * math.sqrt(n * f * (1 - f)) + 1
    assert SM.sample_uniform(adv, 1.0).count() == n


def test_stratified_drops_null_codes(spark, sf01):
    adv = Tables(spark, sf01).adverts()
    s = SM.sample_stratified(adv, "soc_2020", 0.5, 7)
    assert s.filter(F.col("soc_2020").isNull()).count() == 0


def test_balanced_deal(spark, sf001):
    pool = ["2133", "2134", "4112"]
    raw = spark.read.parquet(f"{sf001}/adverts.parquet").select("job_id", "date", "full_text", "soc_2020")
    out = SM.assign_balanced(raw, pool, 42)
    counts = {r.soc_2020: r["count"] for r in out.groupBy("soc_2020").count().collect()}
    assert set(counts) <= set(pool)
    assert sum(counts.values()) == raw.count()
    assert max(counts.values()) - min(counts.values()) <= 1
    again = {(r.job_id, r.soc_2020) for r in SM.assign_balanced(raw, pool, 42).collect()}
    assert again == {(r.job_id, r.soc_2020) for r in out.collect()}
