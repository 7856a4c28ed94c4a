import pytest
from pyspark.sql import functions as F

from workgauge.operators import vocabulary as W

PHRASE = "struct<pos:int,phrase:string,sim:double>"


def _packed(spark, rows):
    """rows: (job_id, soc_2020, [(phrase, sim), ...])."""
    data = [(j, s, None, 2024, 1, len(p), [(i, ph, sim) for i, (ph, sim) in enumerate(p)]) for j, s, p in rows]
    return spark.createDataFrame(
        data, f"job_id string, soc_2020 string, date date, year int, month int, n_phrases int, phrases array<{PHRASE}>")


def _lift_case(spark):
    # N = 100 valid adverts, N_entry = 5; phrase p used by 8 adverts, 4 of them in the entry group.
    rows = []
    for i in range(100):
        soc = "4152" if i < 5 else "9000"
        phrases = [("filler", 0.9)]
        if i < 4 or 50 <= i < 54:
            phrases.append(("p", 0.6))
        rows.append((f"j{i}", soc, phrases))
    return _packed(spark, rows)


def test_lift_exactly_on_threshold_passes(spark):
    stats = W.term_statistics(_lift_case(spark), 0.35)
    row = stats.filter(F.col("phrase") == "p").collect()[0]
    assert row.global_count == 8 and row.count_entry == 4
    assert row.relative_share == pytest.approx(10.0)
    vocab = W.learn_vocabulary(stats, 0.35, 10.0, 5)
    assert [r.phrase for r in vocab.collect()] == ["p"]
    assert W.learn_vocabulary(stats, 0.35, 10.0000001, 5).count() == 0


def test_raising_thresholds_never_adds_terms(spark):
    stats = W.term_statistics(_lift_case(spark), 0.35)
    prev = None
    for lift in (0.5, 1, 2, 10, 20):
        terms = {r.phrase for r in W.learn_vocabulary(stats, 0.35, lift, 1).collect()}
        if prev is not None:
            assert terms <= prev
        prev = terms


def test_coverage_and_universe(spark):
    rows = [("a", "4152", [("x", 0.9)]), ("a", "2134.0", [("x", 0.9)]), ("b", "n/a", [("x", 0.9)]),
            ("c", None, []), ("d", "SOC 3133", [("y", 0.1)]), ("e", "3544", [("x", 0.5)])]
    rep = W.coverage_report(_packed(spark, rows), 0.35).collect()[0]
    assert rep.total_rows == 6 and rep.missing_soc4 == 2
    # V holds a (two codes), e; d's only phrase is below the floor
    assert rep.valid_universe == 2
    assert rep.valid_entry == 1 and rep.valid_database == 1 and rep.valid_analytics == 1
    assert rep.valid_anchor_jobs == 2
    assert rep.coverage_pct == pytest.approx(round(100 * 2 / 6, 2))


def test_gold_similarity_and_polish(spark):
    vectors = spark.createDataFrame(
        [("data", [10.0, 0.0, 0.0, 0.0]), ("sql", [6.0, 8.0, 0.0, 0.0]), ("pension", [4.0, 0.0, 0.0, 9.0]),
         ("team", [0.0, 0.0, 5.0, 8.0])], "word string, vector array<double>")
    vocab = spark.createDataFrame(
        [("sql", 10, 0.6, 12.0), ("pension", 10, 0.4, 11.0), ("unknown", 10, 0.5, 11.0)],
        "phrase string, global_count long, avg_sim double, relative_share double")
    gold = {r.phrase: r.gold_sim_score for r in W.gold_similarity(vocab, vectors).collect()}
    assert gold["sql"] == pytest.approx(1.0)
    assert gold["unknown"] == 0.0
    assert gold["pension"] == pytest.approx(40 / (10 * (16 + 81) ** 0.5))
    kept = {r.phrase for r in W.polish_vocabulary(vocab, W.gold_similarity(vocab, vectors), 0.45).collect()}
    assert kept == {"sql"}


def test_term_usage_by_year(spark):
    rows = [("a", "4152", [("x", 0.9), ("x", 0.9)]), ("b", "2134", [("x", 0.9), ("y", 0.9)]),
            ("c", "n/a", [("x", 0.9)]), ("d", "9000", [("y", 0.1)])]
    packed = _packed(spark, rows)
    vocab = spark.createDataFrame([("x",)], "phrase string")
    got = {(r.year, r.phrase): (r.adverts, r.year_universe) for r in W.term_usage_by_year(packed, vocab).collect()}
    assert got == {(2024, "x"): (2, 2)}


def _yearly(spark, rows):
    """rows: (year, job_id, soc_2020, phrases)."""
    packed = _packed(spark, [(f"{y}/{j}", s, [(p, 0.6) for p in ps]) for y, j, s, ps in rows])
    return packed.withColumn("year", F.split("job_id", "/")[0].cast("int")).withColumn("job_id", F.split("job_id", "/")[1])


def test_stability_equals_vocabularies_learned_apart(spark):
    rows = []
    for year, uses in ((2020, {"old": 4, "both": 3}), (2021, {"both": 4, "new": 2}), (2022, {})):
        for i in range(60):
            own = ["filler"] + [p for p, n in uses.items() if i < n]
            rows.append((year, f"{i}" if i > 40 else f"{year}-{i}", "4152" if i < 4 else "9000", own))
    packed = _yearly(spark, rows)
    learn = lambda df: {r.phrase for r in W.learn_vocabulary(W.term_statistics(df), 0.35, 10.0, 3).collect()}
    lifts = lambda df: {r.phrase: r.relative_share for r in W.term_statistics(df).collect()}
    pooled, pooled_lift = learn(packed), lifts(packed)
    assert pooled == {"old", "both"}
    want = {}
    for year in (2020, 2021, 2022):
        of_year = packed.filter(F.col("year") == year)
        own, own_lift = learn(of_year), lifts(of_year)
        for p in pooled | own:
            change = own_lift[p] - pooled_lift[p] if p in own_lift else None
            want[year, p] = (p in pooled, p in own, pooled_lift[p], own_lift.get(p), change, len(pooled & own) / len(pooled | own))
    for df in (packed, packed.union(packed.filter("year = 2020"))):
        got = {(r.year, r.phrase): tuple(r)[2:] for r in W.vocabulary_stability(df, min_count=3).collect()}
        assert got == want
    assert W.vocabulary_stability(packed.limit(0)).count() == 0
