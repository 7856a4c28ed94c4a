"""The feed screening on hand-made rows and against SQL over the tables."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from workgauge.operators.screening import screen_adverts, screening_report
from workgauge.plans import queries as Q

# Made-up deliveries: posting, run, date, code, text and the faults to find.
ROWS = [
    ("p1", "r1", "2021-02-03", "2134", "text", []), ("p2", "r1", "2023-02-30", "2134", "", ["bad_date", "no_text"]),
    ("p3", "r1", "2019-12-31", "n/a", None, ["other_year", "no_code", "no_text"]), ("p4", "r2", None, None, " ", ["bad_date", "no_code"]),
    ("p5", None, "2025-12-31", "SOC 2134", "x", []),
]


def test_faults_and_copies(spark):
    schema = "posting_id string, run_id string, date string, soc_2020 string, full_text string"
    sent = [r[:5] for r in ROWS] + [ROWS[0][:5]] * 3 + [ROWS[1][:5]]
    screened = screen_adverts(spark.createDataFrame(sent, schema).repartition(3))
    got = sorted((r.posting_id, r.faults) for r in screened.collect())
    want = [(r[0], r[5]) for r in ROWS] + [("p1", ["repeated"])] * 3 + [("p2", ["repeated", *ROWS[1][5]])]
    assert got == sorted(want)
    report = {r.run_id: tuple(r)[1:] for r in screening_report(screened).collect()}
    assert report == {"r1": (7, 1, 4, 2, 1, 1, 3), "r2": (1, 0, 0, 1, 0, 1, 0), None: (1, 1, 0, 0, 0, 0, 0)}
    assert screen_adverts(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW adverts AS SELECT * FROM read_parquet('{tables}/adverts.parquet')")
    report = Q.screen_feed(spark, tables)
    assert sorted(map(tuple, report.collect()), key=str) == sorted(con.execute(Q.FEED_SCREENING_SQL).fetchall(), key=str)
    assert report.agg(F.sum("delivered")).first()[0] == con.execute("SELECT count(*) FROM adverts").fetchone()[0]
