"""Stored stages follow their inputs: changed adverts are extracted again, and only those."""

import shutil

import pytest
from pyspark.sql import functions as F

from workgauge.plans.pipeline import Run, Workspace, extract_phrases_by_year, packed_dataset
from workgauge.plans.tables import Tables
from workgauge.sources import storage


@pytest.fixture
def tables(spark, sf001, scratch):
    """A copy of the tables with one advert file per year."""
    root = f"{scratch}/tables"
    for name in ("word_vectors", "census_matrix", "supply_use"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    raw = spark.read.parquet(f"{sf001}/adverts.parquet")
    for year in (2021, 2022):
        raw.filter(F.col("date").startswith(str(year))).coalesce(1).write.mode("append").parquet(f"{root}/adverts.parquet")
    return Tables(spark, root)


def test_only_the_changed_year_is_extracted_again(spark, tables, scratch):
    years = [2021, 2022]
    first = Workspace(spark, tables, f"{scratch}/work")
    before = extract_phrases_by_year(spark, tables, first, years).groupBy("year").count().collect()
    held = packed_dataset(spark, first).current()
    more = spark.read.parquet(tables.path("adverts")).filter("date like '2022%'").withColumn("date", F.lit("2022-05-01"))
    spark.createDataFrame(more.limit(4).collect(), more.schema).coalesce(1).write.mode("append").parquet(tables.path("adverts"))
    again = Workspace(spark, tables, f"{scratch}/work")
    after = extract_phrases_by_year(spark, tables, again, years).groupBy("year").count().collect()
    now = packed_dataset(spark, again).current()
    assert held[2021]["version"] == now[2021]["version"] and held[2022]["version"] != now[2022]["version"]
    assert dict(after)[2022] == dict(before)[2022] + 4 and dict(after)[2021] == dict(before)[2021]


def test_a_year_is_replaced_whole_and_a_lost_folder_is_noticed(spark, scratch):
    data = storage.YearlyDataset(spark, f"{scratch}/d")
    rows = spark.createDataFrame([(2020, 1, "a"), (2020, 2, "b"), (2021, 3, "c")], "year int, month int, x string")
    data.write_years(rows, [2020, 2021], {2020: "p", 2021: "q"})
    data.write_years(rows.filter("month = 1"), [2020], {2020: "r"})
    assert sorted(r.x for r in data.read([2020, 2021]).collect()) == ["a", "c"]
    assert data.completed_years({2020: "p", 2021: "q"}) == {2021}
    shutil.move(data._folder(data.current()[2021]), f"{scratch}/elsewhere")
    assert data.completed_years() == {2020}
    with pytest.raises(RuntimeError, match="2021"):
        data.read([2020, 2021])


def test_a_failed_run_publishes_nothing(spark, tables, scratch):
    work = Workspace(spark, tables, f"{scratch}/work")
    good = Run(spark, tables.root, "threshold", publish=True, workspace=work)
    assert good.valuation.count() > 0
    path = storage.latest_version(spark, work.path(good.key, "valuation"))
    bad = Run(spark, tables.root, "threshold", publish=True, workspace=work)
    bad.accounts = spark.createDataFrame([], good.accounts.schema)
    with pytest.raises(RuntimeError, match="no sector rows"):
        bad.valuation.count()
    assert storage.latest_version(spark, work.path(good.key, "valuation")) == path
