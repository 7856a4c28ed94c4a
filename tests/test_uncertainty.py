"""The sampling error against resampling advert by advert."""

import numpy as np
import pytest

from workgauge.operators import uncertainty as U
from workgauge.plans import queries as Q

# Adverts and data-intensive adverts per occupation; 9999 is in no census.
JOBS = {"2134": (60, 30), "4152": (40, 4), "9999": (20, 20), "5555": (3, 0)}
WEIGHTS = [("2134", "J", 0.75), ("2134", "K", 0.25), ("4152", "K", 1.0), ("5555", "L", 1.0)]
ACCOUNTS = [("J", 500.0, 100.0), ("K", 300.0, 50.0), ("L", 10.0, None)]
ALPHA = {"J": 2.97, "K": 3.91, "L": 3.62}


@pytest.fixture
def tables(spark):
    occupations = spark.createDataFrame([(2020, c, *n) for c, n in JOBS.items()] + [(2021, "4152", 50, 0)],
                                        "year int, soc4 string, total_jobs long, any_data_intensive_jobs long")
    weights = spark.createDataFrame(WEIGHTS, "soc4 string, sector string, weight double")
    return occupations, weights, spark.createDataFrame(ACCOUNTS, "sector string, gva double, comp_emp double")


def advert_by_advert(rng):
    adverts = [(c, i < hits) for c, (n, hits) in JOBS.items() for i in range(n)]
    drawn = [adverts[i] for i in rng.integers(0, len(adverts), len(adverts))]
    total = 0.0
    for sector, _, pay in ACCOUNTS:
        share = {c: w for c, s, w in WEIGHTS if s == sector}
        n = sum(share.get(c, 0) for c, _ in drawn)
        total += ALPHA[sector] * (pay or 0) * (sum(share.get(c, 0) for c, hit in drawn if hit) / n if n else 0)
    return total


def test_spread_equals_resampled_adverts(tables):
    got = np.array([r.investment for r in U.resampled_investment(*tables, resamples=4000).filter("year = 2020").collect()])
    rng = np.random.default_rng(1)
    want = np.array([advert_by_advert(rng) for _ in range(4000)])
    assert len(got) == 4000
    assert got.mean() == pytest.approx(want.mean(), abs=4 * want.std() / 4000 ** 0.5 * 2 ** 0.5)
    assert got.std() == pytest.approx(want.std(), rel=0.07)
    assert np.quantile(got, [0.025, 0.975]) == pytest.approx(np.quantile(want, [0.025, 0.975]), abs=want.std() / 5)


def test_equal_seeds_give_equal_rows(tables):
    rows = lambda seed, frames=tables: sorted(U.resampled_investment(*frames, resamples=60, seed=seed).collect())
    assert rows(1) == rows(1, [t.repartition(3) for t in tables]) != rows(2)
    assert len(rows(1)) == 120 and all(r.investment == 0 for r in rows(1) if r.year == 2021)


def test_headline_lies_in_its_interval(spark, sf01):
    rows = Q.investment_uncertainty(spark, sf01).collect()
    assert rows and any(r.share_gva > 0 for r in rows)
    for r in rows:
        assert r.lower <= r.upper and r.adverts > 0
        assert r.lower <= r.share_gva <= r.upper
        assert (r.std_error > 0) == (r.share_gva > 0)
