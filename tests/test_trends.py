"""Yearly changes and thresholds on hand-made tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from workgauge.operators import classify as K
from workgauge.operators import trends as TR
from workgauge.plans import queries as Q
from workgauge.plans.pipeline import Run

SECTORS = "year int, sector string, total_jobs double, total_data_share double"
ACCOUNTS = "year int, sector string, gva double, comp_emp double"


def test_series_uses_own_accounts_and_splits_changes(spark):
    sectors = spark.createDataFrame(
        [(2021, "J", 9.0, 10.0), (2022, "J", 9.0, 20.0), (2024, "J", 9.0, 30.0), (2021, "K", 9.0, 50.0), (2022, "K", 9.0, 50.0),
         (2022, "L", 7.0, 10.0), (2022, "A", 3.0, 10.0)], SECTORS)
    accounts = spark.createDataFrame(
        [(2021, "J", 1000.0, 100.0), (2021, "J", 1000.0, 100.0), (2022, "J", 0.0, 200.0), (2024, "J", 500.0, 100.0),
         (2021, "K", 100.0, None), (2022, "K", 100.0, 40.0), (2022, "L", 10.0, 1.0), (2022, "L", 10.0, 2.0),
         (2022, None, 1.0, 1.0), (2022, "TOTAL", 1.0, 1.0)], ACCOUNTS)
    got = {(r.year, r.sector): r for r in TR.investment_series(sectors, accounts).collect()}
    assert set(got) == {(2021, "J"), (2022, "J"), (2024, "J"), (2021, "K"), (2022, "K")}
    first, second = got[2021, "J"], got[2022, "J"]
    assert first.investment == pytest.approx(2.97 * 10) and first.share_gva == pytest.approx(2.97) and first.change is None
    assert second.investment == pytest.approx(2.97 * 40) and second.share_gva == 0.0
    assert second.pay_effect == pytest.approx(2.97 * 100 * 0.15) and second.intensity_effect == pytest.approx(2.97 * 0.1 * 150)
    assert second.pay_effect + second.intensity_effect == pytest.approx(second.change)
    # The row before is not the year before, and unknown pay leaves the change unknown.
    assert got[2024, "J"].change is None and got[2024, "J"].pay_effect is None
    assert got[2021, "K"].investment is None and got[2022, "K"].change is None and got[2022, "K"].intensity_effect is None
    lost = sorted(tuple(r) for r in TR.without_accounts(sectors, accounts).collect())
    assert lost == [(2022, "A", 3.0), (2022, "L", 7.0)]


def test_drivers_sum_to_the_change(spark):
    rows = [(2020, "2134", 50, 10.0), (2020, "9000", 50, 0.0), (2021, "2134", 30, 20.0), (2021, "1111", 70, 1.0), (2023, "2134", 5, 1.0)]
    got = {(r.year, r.soc4): r for r in TR.intensity_change_drivers(
        spark.createDataFrame(rows, "year int, soc4 string, total_jobs long, total_data_share double")).collect()}
    assert {k: r.anchor for k, r in got.items()} == {(2021, "2134"): True, (2021, "9000"): False, (2021, "1111"): False}
    assert got[2021, "2134"].within_effect == pytest.approx(0.4 * 10) and got[2021, "2134"].mix_effect == pytest.approx(-0.2 * 15)
    assert got[2021, "1111"].within_effect == 0 and got[2021, "1111"].mix_effect == pytest.approx(0.7)
    assert got[2021, "9000"].within_effect == 0 and got[2021, "9000"].mix_effect == 0
    assert sum(r.within_effect + r.mix_effect for r in got.values()) == pytest.approx(6.7 - 5.0)


def test_calibration_counts_hits_of_whole_adverts(spark):
    scored = lambda *sims: [(i, f"p{i}", s) for i, s in enumerate(sims)]
    rows = [(2020, "1", "2134", scored(0.35, 0.6)), (2020, "1", "2134", scored(0.34)), (2021, "2", "9000", scored(0.5, 0.5, 0.5)),
            (2021, "3", "9000", []), (2021, "4", "n/a", scored(0.9))]
    packed = spark.createDataFrame(rows, "year int, job_id string, soc_2020 string, phrases array<struct<pos:int,phrase:string,sim:double>>")
    got = {(str(r.min_sim), r.min_hits): tuple(r)[2:] for r in K.threshold_calibration(packed).collect()}
    assert len(got) == 35
    assert got["0.30", 3] == (3, 2, pytest.approx(200 / 3), 100.0, 50.0)
    assert got["0.35", 2] == (3, 2, pytest.approx(200 / 3), 100.0, 50.0)
    assert got["0.35", 3] == (3, 1, pytest.approx(100 / 3), 0.0, 50.0)
    assert got["0.60", 1] == (3, 1, pytest.approx(100 / 3), 100.0, 0.0)
    empty = K.threshold_calibration(packed.limit(0)).collect()
    assert len(empty) == 35 and all(tuple(r)[2:] == (0, 0, None, None, None) for r in empty)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_laws_on_tables(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    run = Run(spark, tables, "final", min_count=5)
    economy = {r.year: 100 * r.hits / r.n for r in run.occupations.groupBy("year").agg(
        F.sum("any_data_intensive_jobs").alias("hits"), F.sum("total_jobs").alias("n")).collect()}
    drivers = Q.intensity_change_drivers(spark, tables).groupBy("year").agg(F.sum(F.expr("within_effect + mix_effect")).alias("d"))
    changes = {r.year: r.d for r in drivers.collect()}
    assert set(changes) == {y for y in economy if y - 1 in economy}
    for year, change in changes.items():
        assert change == pytest.approx(economy[year] - economy[year - 1])
    grid = {(r.min_sim, r.min_hits): r for r in Q.threshold_calibration(spark, tables).collect()}
    assert {r.adverts for r in grid.values()} == {run.flagged.count()}
    hits = [[grid[s, n].intensive for n in range(1, 6)] for s in sorted({s for s, _ in grid})]
    assert all(a >= b for row in hits for a, b in zip(row, row[1:])) and hits[0][0] > hits[-1][-1]
    assert all(a >= b for low, high in zip(hits, hits[1:]) for a, b in zip(low, high))
    series = Q.data_investment_series(spark, tables).collect()
    assert series and all(r.pay_effect + r.intensity_effect == pytest.approx(r.change) for r in series if r.change is not None)


def test_revisions_count_first_arrivals(spark):
    at = lambda text: dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    # Made-up postings: an advert known from the start, a repost, one late by a month and one that arrives too early.
    rows = [(2021, 1, "a", "2134", at("2021-01-31 23:59:59")), (2021, 1, "a", "2134", at("2021-04-01 00:00:00")),
            (2021, 1, "b", "2134", at("2021-02-01 00:00:00")), (2021, 1, "c", "9000", at("2020-12-05 00:00:00")),
            (2021, 1, "d", "9000", at("2022-01-05 00:00:00")), (2021, 2, "a", "2134", at("2021-02-03 00:00:00")), (2021, 1, "e", "n/a", at("2021-01-03 00:00:00"))]
    packed = spark.createDataFrame(rows + rows[:2], "year int, month int, job_id string, soc_2020 string, collected_at timestamp")
    universe = spark.createDataFrame([(2021, "a", "2134", 1), (2021, "b", "2134", 0), (2021, "c", "9000", 0), (2021, "d", "9000", 1)],
                                     "year int, job_id string, soc_2020 string, any_data_intensive int")
    got = sorted(tuple(r) for r in TR.arrival_revisions(packed, universe).collect())
    assert got == [(2021, 1, 0, 2, 1, 50.0, 50.0), (2021, 1, 1, 3, 1, pytest.approx(100 / 3), 75.0), (2021, 1, 12, 4, 2, 50.0, 100.0),
                   (2021, 2, 0, 1, 1, 100.0, 100.0)]
