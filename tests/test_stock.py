"""The daily stock against a count of every job on every day."""

import datetime as dt
import random

import pytest

from workgauge.operators.stock import open_vacancies
from workgauge.plans import queries as Q

WEIGHTS = [("2134", "J", 0.75), ("2134", "K", 0.25), ("4152", "K", 1.0)]


def test_matches_a_count_of_every_day(spark):
    rng, day = random.Random(8), lambda n: dt.date(2021, 12, 1) + dt.timedelta(days=n)
    rows = []
    for _ in range(120):
        start = rng.randrange(60)
        stop = rng.choice([None, day(start - 3), day(start), day(start + rng.randrange(40))])
        rows.append((day(start).year, f"j{rng.randrange(30)}", rng.choice(["2134", "SOC 2134", "4152", "9999", "n/a", None]), day(start), stop))
    rows += rows[:20] + [(2022, "late", "4152", dt.date(2022, 12, 20), None)]
    flags = {r[:3]: rng.randrange(2) for r in rows if r[2] not in ("n/a", None)}
    adverts = spark.createDataFrame(rows, "year int, job_id string, soc_2020 string, date date, imputed_expiration_date date")
    universe = spark.createDataFrame([(*k, v) for k, v in flags.items()], "year int, job_id string, soc_2020 string, any_data_intensive int")
    weights = spark.createDataFrame(WEIGHTS, "soc4 string, sector string, weight double")
    got = {(r.day, r.sector): tuple(r)[2:] for r in open_vacancies(adverts, universe, weights, years=(2021, 2022)).collect()}
    want = {}
    for n in range(-400, 400):
        now = day(n)
        if now.year not in (2021, 2022):
            continue
        jobs = {}
        for year, job, soc, start, stop in rows:
            stop = stop if stop and stop >= start else start + dt.timedelta(days=30)
            if (year, job, soc) in flags and start <= now <= stop:
                jobs[job, soc] = max(jobs.get((job, soc), 0), flags[year, job, soc])
        for code, sector, weight in WEIGHTS:
            for (_, soc), hit in jobs.items():
                if soc[-4:] == code:
                    jobs_open, hits = want.get((now, sector), (0, 0))
                    want[now, sector] = (jobs_open + weight, hits + weight * hit)
    assert set(got) == set(want)
    for key, (jobs_open, hits) in want.items():
        assert got[key] == pytest.approx((jobs_open, hits, 100 * hits / jobs_open))


def test_stock_of_the_tables(spark, sf001):
    rows = Q.open_vacancies(spark, sf001).collect()
    assert rows and all(0 <= r.open_intensive <= r.open_jobs * (1 + 1e-9) and 2020 <= r.day.year <= 2025 for r in rows)
