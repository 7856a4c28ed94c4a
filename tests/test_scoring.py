import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from workgauge.operators import phrases as P
from workgauge.operators.common import hot_keys, salted_lookup_join
from workgauge.plans.tables import Tables

from .reference_impl import phrases as brute_phrases
from .reference_impl import score as brute_score

# Small made-up vector table with integer components (exact sums).
VECTORS = [
    ("data", [10.0, 0.0, 0.0, 0.0]), ("database", [8.0, 5.0, 0.0, 0.0]), ("sql", [6.0, 8.0, 0.0, 0.0]),
    ("schema", [6.0, 6.0, 0.0, 1.0]), ("analytics", [8.0, 3.0, 2.0, 0.0]), ("team", [0.0, 0.0, 5.0, 8.0]),
    ("pension", [4.0, 0.0, 0.0, 9.0]), ("zero", [0.0, 0.0, 0.0, 0.0]), ("short", [1.0, 2.0]),
    ("nothing", None), ("Data", [0.0, 1.0, 0.0, 0.0]),
]


def _vectors(spark, rows=VECTORS):
    return spark.createDataFrame(rows, "word string, vector array<double>")


def _adverts(spark, texts):
    rows = [(str(i), "2134", None, 2024, 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "job_id string, soc_2020 string, date date, year int, month int, "
                                       "full_text string")


TEXTS = ["SQL database and data, data", "team data", "zero", "short, nothing", "unknown words here",
         None, "", "Data analytics, schema; pension team", "sql sql data"]


def test_score_matches_brute_force(spark):
    vec = _vectors(spark)
    table = dict(VECTORS)
    occ = P.extract_phrases(_adverts(spark, TEXTS))
    got = {r.phrase: r.sim for r in P.score_phrases(occ.select("phrase"), vec).collect()}
    distinct = {p for t in TEXTS for p in brute_phrases(t)}
    want = {p: brute_score(p, table) for p in distinct}
    want = {p: s for p, s in want.items() if s is not None}
    assert set(got) == set(want)
    for p, s in want.items():
        assert got[p] == pytest.approx(s, abs=1e-12)
    assert got["data"] == pytest.approx(1.0)


def test_missing_target_gives_no_scores(spark):
    vec = _vectors(spark, [r for r in VECTORS if r[0] != "data"])
    occ = P.extract_phrases(_adverts(spark, TEXTS))
    assert P.score_phrases(occ.select("phrase"), vec).count() == 0


def test_pack_then_explode_is_lossless(spark):
    vec = _vectors(spark)
    adv = _adverts(spark, TEXTS + TEXTS[:2])
    packed = P.pack_phrases(adv, vec)
    assert packed.count() == len(TEXTS) + 2
    assert packed.filter(F.col("phrases").isNull()).count() == 0
    exploded = P.explode_phrases(packed).select("job_id", "pos", "phrase", "sim")
    occ = P.extract_phrases(adv)
    scores = P.score_phrases(occ.select("phrase"), vec)
    joined = occ.join(scores, "phrase").select("job_id", "pos", "phrase", "sim")
    assert sorted(exploded.collect()) == sorted(joined.collect())
    # n_phrases counts every occurrence, scored or not
    by_id = {r.job_id: r.n_phrases for r in packed.collect()}
    assert by_id["4"] == 1 and by_id["5"] == 0


def test_salted_join_equals_plain_join(spark):
    left = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string")))
        .alias("key"), F.col("id").alias("rid"))
    right = left.select("key").distinct().withColumn("val", F.length("key"))
    counts = left.groupBy("key").agg(F.count("*").alias("n"))
    hot = hot_keys(counts, "key", partitions=8, min_hot_rows=10)
    assert [h[0] for h in hot] == ["hot"] and hot[0][1] == 3
    salted = salted_lookup_join(left, right, "key", hot, F.xxhash64("rid"), how="left")
    plain = left.join(right, "key", "left")
    assert sorted(salted.collect()) == sorted(plain.select(*salted.columns).collect())


def test_packing_with_hot_phrases_equals_plain(spark):
    vec = _vectors(spark)
    adv = _adverts(spark, ["data, data, sql database, data"] * 30 + TEXTS)
    plain = P.pack_phrases(adv, vec)
    salted = P.pack_phrases_by_join(adv, vec, partitions=4, min_hot_rows=5)
    assert salted.hot_phrases
    cols = ["job_id", "n_phrases", "phrases"]
    assert sorted(plain.select(*cols).collect()) == sorted(salted.select(*cols).collect())


def test_scoring_in_the_scan_equals_the_join(spark, sf01):
    """Both routes give the same rows, scores to the last bit."""
    t = Tables(spark, sf01)
    adv = t.adverts(extra_columns=P.POSTING)
    one, other = P.pack_phrases(adv, t.vectors()).drop(P.ROW_ID), P.pack_phrases_by_join(adv, t.vectors()).drop(P.ROW_ID)
    assert one.columns == other.columns
    key = lambda df: df.groupBy(F.xxhash64(*df.columns).alias("h")).count().collect()
    assert sorted(key(one)) == sorted(key(other))
    occ = P.extract_phrases(adv)
    scores = lambda f: sorted(f(occ, t.vectors()).collect())
    assert scores(P.score_phrases) == scores(P.score_phrases_by_join)


def test_job_features_top_list(spark):
    vec = _vectors(spark)
    packed = P.pack_phrases(_adverts(spark, ["sql sql data, data, team, sql sql data"]), vec)
    f = P.job_features(packed, 0.45, top_k=3).collect()[0]
    assert f.n_chunks_total == 4
    assert f.n_chunks_data == 3
    assert f.top_chunks == ["data", "sql sql data", "sql sql data"]
    assert f.top_sims[0] == pytest.approx(1.0)


def test_real_tables_scores_in_range(spark, sf001):
    t = Tables(spark, sf001)
    occ = P.extract_phrases(t.adverts())
    s = P.score_phrases(occ.select("phrase"), t.vectors())
    bad = s.filter((F.col("sim") < -1.0000001) | (F.col("sim") > 1.0000001)).count()
    assert s.count() > 0 and bad == 0


def test_reduced_features_match_plain_python(spark):
    rng = random.Random(4)
    rows = []
    for i in range(300):
        scored = [(pos, rng.choice("abcdef"), rng.choice([0.1, 0.44, 0.45, 0.5, 0.9])) for pos in range(rng.choice([0, 1, 3, 30]))]
        rows.append((dt.date(2024, rng.randrange(1, 4), 1), f"j{rng.randrange(25)}", rng.choice(["2134", None]), scored))
    rows += rows[:40]
    groups = {}
    for date, job, soc, scored in rows:
        groups.setdefault((date, job, soc), []).extend((-sim, phrase) for _, phrase, sim in scored)
    packed = spark.createDataFrame(rows, "date date, job_id string, soc_2020 string, phrases array<struct<pos:int,phrase:string,sim:double>>")
    got = {tuple(r)[:3]: r for r in P.reduce_job_features(packed, 0.45).collect()}
    want = {k: sorted(x for x in v if -x[0] >= 0.45) for k, v in groups.items()}
    assert set(got) == {k for k, v in want.items() if v}
    for key, row in got.items():
        ok = want[key]
        assert (row.year, row.month, row.n_chunks_total, row.n_chunks_data) == (2024, key[0].month, len(groups[key]), len(ok))
        assert row.avg_sim_data == pytest.approx(-sum(x for x, _ in ok) / len(ok))
        assert (row.top_chunks, row.top_sims) == ([p for _, p in ok[:10]], [-x for x, _ in ok[:10]])
    plan = P.reduce_job_features(packed, 0.45)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_phrases_are_scored_piece_by_piece(spark, monkeypatch):
    # Made-up phrases and vectors.
    vectors = spark.createDataFrame([("data", [1.0, 0.0]), ("sql", [3.0, 4.0]), ("team", [0.0, 1.0])], "word string, vector array<double>")
    texts = spark.createDataFrame([(p,) for p in ("data", "sql", "team", "data sql", "none", "sql team", "data team")], "phrase string")
    whole = sorted(P.score_phrases(texts.coalesce(1), vectors).collect())
    monkeypatch.setattr(P, "MAX_PHRASES", 2)
    assert sorted(P.score_phrases(texts.coalesce(1), vectors).collect()) == whole and len(whole) == 6


def test_each_phrase_is_scored_once(spark):
    scored = P.score_phrases(P.extract_phrases(_adverts(spark, TEXTS)), _vectors(spark))
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and plan.index("ArrowEvalPython") < plan.index("Exchange")
