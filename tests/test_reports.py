"""Report operators on small hand-made tables with expected figures."""

import json

import pytest

from workgauge.operators import phrases as P
from workgauge.operators import reports as R
from workgauge.operators import sectors as S
from workgauge.sources import adverts as A


def rows(df, *columns):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


@pytest.fixture(scope="module")
def occupations(spark):
    counts = "total_jobs long, any_data_intensive_jobs long, data_entry_jobs long, database_jobs long, data_analytics_jobs long"
    shares = "total_data_share double, data_entry_share double, database_share double, data_analytics_share double"
    return spark.createDataFrame([
        (2023, "1111", 10, 5, 1, 2, 2, 50.0, 10.0, 20.0, 20.0), (2023, "2222", 2, 1, 0, 0, 1, 50.0, 0.0, 0.0, 50.0),
        (2023, "3333", 100, 9, 3, 3, 3, 9.0, 3.0, 3.0, 3.0), (2024, "3333", 4, 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0),
    ], f"year int, soc4 string, {counts}, {shares}")


def test_top_occupations_and_their_categories(occupations):
    share, volume = R.top_occupations_by_share(occupations, 2), R.top_occupations_by_volume(occupations, 2)
    assert sorted(rows(share, "year", "rank", "soc4")) == [(2023, 1, "1111"), (2023, 2, "2222"), (2024, 1, "3333")]
    assert sorted(rows(volume, "year", "rank", "soc4")) == [(2023, 1, "3333"), (2023, 2, "1111"), (2024, 1, "3333")]
    melted = rows(R.melt_categories(share, volume).filter("year = 2023 and rank = 1"), "measure", "soc4", "category", "value")
    assert sorted(melted) == [
        ("jobs", "3333", "Data analytics", 3.0), ("jobs", "3333", "Data entry", 3.0), ("jobs", "3333", "Database", 3.0),
        ("share", "1111", "Data analytics", 20.0), ("share", "1111", "Data entry", 10.0), ("share", "1111", "Database", 20.0)]


def test_intensity_trend(occupations):
    got = sorted(rows(R.intensity_trend(occupations, occupations.filter("soc4 = '1111'")), "source", "year", "intensity_pct"))
    assert got == [("occupations", 2023, pytest.approx(1500 / 112)), ("occupations", 2024, 0.0), ("sectors", 2023, 50.0)]


def test_term_rankings_and_funnel(spark):
    learned = spark.createDataFrame([("b", 9, 11.0), ("a", 9, 12.0), ("c\nd", 3, 30.0)], "phrase string, global_count long, relative_share double")
    polished = learned.filter("phrase <> 'b'").selectExpr("*", "0.5D gold_sim_score")
    volume = rows(R.top_terms_by_volume(learned, polished, 2), "stage", "rank", "phrase", "gold_sim_score")
    assert sorted(volume) == [("learned", 1, "a", None), ("learned", 2, "b", None), ("polished", 1, "a", 0.5), ("polished", 2, "c\nd", 0.5)]
    assert rows(R.top_terms_by_lift(polished, 1)) == [(1, "c\nd", "c d", 30.0, 3)]
    assert rows(R.vocabulary_funnel(spark.range(7), learned, polished)) == [(7, 3, 2)]


def test_phrase_features_and_profile(spark):
    packed = spark.createDataFrame([
        (1, "j1", "1111", "2024-01-02", 4, [(0, "x", 0.9), (1, "y", 0.2), (2, "z", 0.9)]),
        (2, "j1", "1111", "2024-01-02", 1, [(0, "w", 0.5)]),
        (3, "j2", None, "2024-02-02", 2, [(0, "q", 0.45)]), (4, "j3", "1111", "2024-02-02", 0, []),
    ], "row_id long, job_id string, soc_2020 string, date string, n_phrases int, phrases array<struct<pos:int,phrase:string,sim:double>>")
    packed = packed.selectExpr("row_id", "job_id", "soc_2020", "to_date(date) date", "year(date) year", "month(date) month", "n_phrases", "phrases")
    reduced = sorted(rows(P.reduce_job_features(packed, 0.45, 2), "job_id", "n_chunks_total", "n_chunks_data", "avg_sim_data", "top_chunks"))
    assert reduced == [("j1", 4, 3, pytest.approx(2.3 / 3), ["x", "z"]), ("j2", 1, 1, 0.45, ["q"])]
    exploded = P.explode_phrases(packed)
    assert sorted(rows(P.count_data_phrases(exploded, 0.5))) == [(2024, "j1", "1111", 3)]
    assert sorted(rows(P.filter_similarity(exploded, 0.5), "phrase")) == [("w",), ("x",), ("z",)]
    assert rows(R.stage_profile(packed, packed)) == [(2024, 4, 3, 7, 5, 2, 1.75)]
    features = P.job_features(packed, 0.45)
    assert rows(R.top_jobs_by_similarity(features, 2024, 2), "rank", "job_id", "avg_sim_data") == [(1, "j1", 0.9), (2, "j1", 0.5)]


def test_sections_by_first_digit(spark):
    features = spark.createDataFrame([(2024, "2136", 1), (2024, "2136", 0), (2024, "4111", 1), (2024, "x", 5), (2024, None, 5)],
                                     "year int, soc_2020 string, n_chunks_data int")
    summary = S.sector_summary_rule(features)
    assert sorted(rows(summary, "section", "total_jobs", "any_data_intensive_jobs", "database_jobs")) == [("M", 2, 1, 1), ("N", 1, 1, 0)]
    assert rows(S.reaggregate_shares(summary), "sector", "total_jobs", "total_data_share") == [("M-N", 3, pytest.approx(200 / 3))]


def test_scenario_and_sector_shapes(spark):
    totals = spark.createDataFrame([(2023, 10.0, 5.0, 1.0, 0.5, 1000.0)], "year int, econ_investment_sector double, "
                                   "econ_investment_low double, econ_share_gva_sector double, econ_share_gva_low double, econ_gva double")
    assert sorted(rows(R.melt_scenarios(totals), "scenario", "measure", "value")) == [
        ("all", "gva", 1000.0), ("low", "investment", 5.0), ("low", "share_gva", 0.5), ("sector", "investment", 10.0), ("sector", "share_gva", 1.0)]
    bands = spark.createDataFrame([(2023, "Low", 7.0, 1.0), (2023, "High", 9.0, 3.0), (2023, "Central", 8.0, 2.0), (2024, "Low", 1.0, 1.0)],
                                  "year int, alpha_scenario string, total_data_investment double, data_investment_share_of_gva double")
    assert rows(R.pivot_scenario_band(bands)) == [(2023, 1.0, 2.0, 3.0)]
    valued = spark.createDataFrame([(2024, "J", 4.0, 2.0, 7.0), (2023, "K", 5.0, 3.0, 8.0)],
                                   "year int, sector string, total_investment_sector double, inv_share_gva_sector double, total_data_share double")
    report = rows(R.ordered_report(valued, bands.filter("year = 2023")), "report", "ord", "label")
    assert report == [("sensitivity", 1, "Low"), ("sensitivity", 2, "Central"), ("sensitivity", 3, "High"), ("valuation", 1, "K"), ("valuation", 2, "J")]
    assert sorted(rows(R.pivot_sector_year(valued, ("total_data_share",), (2023, 2024)))) == [
        ("total_data_share", "J", None, 7.0), ("total_data_share", "K", 8.0, None)]
    check = spark.createDataFrame([("1", 1.0), ("2", 0.5), ("3", 1.0)], "soc4 string, weight_sum double")
    assert sorted(rows(R.weight_sum_extremes(check, 1))) == [("highest", 1, "1", 1.0), ("lowest", 1, "2", 0.5)]


def test_audit_snapshot(spark, occupations):
    vocabulary = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "phrase string, relative_share double")
    weights = spark.createDataFrame([("1", "J", 1.0)], "soc4 string, sector string, weight double")
    valued = spark.createDataFrame([(2023, "J"), (2023, "A"), (2024, "K")], "year int, sector string")
    got = {(r.dataset, r.rank): json.loads(r.row_json) for r in R.audit_snapshot(vocabulary, weights, occupations, valued, 2023, 1).collect()}
    assert got["vocabulary", 1]["phrase"] == "b" and got["occupation_summary", 1]["soc4"] == "1111"
    assert {k for k in got if k[0] == "valuation"} == {("valuation", 1), ("valuation", 2)} and got["valuation", 1]["sector"] == "A"


def test_conform_schema(spark):
    source = spark.createDataFrame([("7", "2023-02-30", "x"), ("8", "2023-02-03", "2.5")], "job_id string, date string, score string")
    got = A.conform_schema(source)
    assert got.columns == [name for name, _ in A.CONFORMED_SCHEMA]
    assert [(r.job_id, str(r.date), r.score, r.region) for r in got.collect()] == [("7", "None", None, None), ("8", "2023-02-03", 2.5, None)]
