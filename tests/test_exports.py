"""A run on CSV exports gives the rows of a run on the tables."""

import csv
import os

import pytest

from workgauge.plans import queries as Q
from workgauge.plans.tables import Tables


def write(path, rows, columns, mark=""):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(mark)
        lines = csv.writer(out, quoting=csv.QUOTE_ALL, lineterminator="\n")
        lines.writerow(columns)
        lines.writerows([["" if r[c] is None else r[c] for c in columns] for r in rows])


def test_exported_tables(spark, sf001, scratch):
    tables = Tables(spark, sf001)
    adverts = tables.adverts(extra_columns=["posting_id", "collected_at", "region"]).collect()
    columns = ["date", "region", "job_id", "posting_id", "collected_at", "full_text", "soc_2020", "job_title"]
    for year in range(2020, 2026):
        order = columns[::-1] if year == 2021 else columns
        write(f"{scratch}/adverts/{year}/part.csv", [r for r in adverts if r.year == year], order)
    census = spark.read.parquet(tables.path("census_matrix"))
    write(f"{scratch}/census_matrix.csv", census.collect(), ["total", *[c for c in census.columns if c != "total"]])
    accounts = tables.raw_accounts()
    write(f"{scratch}/supply_use.csv", accounts.collect(), accounts.columns[::-1], mark="\ufeff")
    got = Q.data_investment_from_exports(spark, scratch, tables.path("word_vectors")).collect()
    want = Q.data_investment_census(spark, sf001).collect()
    assert len(got) == len(want) > 0
    for a, b in zip(sorted(got), sorted(want), strict=True):
        assert a[:2] == b[:2] and a[2:] == pytest.approx(b[2:], nan_ok=True)
