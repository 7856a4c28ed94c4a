from pyspark.sql import functions as F

from workgauge.operators import phrases as P
from workgauge.plans.pipeline import Workspace, extract_phrases_by_year, packed_dataset, store_phrase_rows
from workgauge.plans.tables import Tables
from workgauge.sources import storage


def test_publish_twice_reads_only_latest(spark, scratch):
    base = f"{scratch}/summary"
    storage.publish_version(spark.range(3).withColumn("v", F.lit(1)), base)
    storage.publish_version(spark.range(5).withColumn("v", F.lit(2)), base)
    latest = storage.read_latest(spark, base)
    assert latest.columns == ["id", "v"]
    assert sorted(r.v for r in latest.collect()) == [2] * 5


def test_yearly_dataset_resume(spark, scratch):
    ds = storage.YearlyDataset(spark, f"{scratch}/packed")
    assert ds.completed_years() == set()
    df = spark.createDataFrame([(2020, 1, "a"), (2020, 2, "b"), (2021, 3, "c")], "year int, month int, x string")
    ds.write_years(df, [2020])
    assert ds.completed_years() == {2020}
    ds.write_years(df, [2020, 2021])
    rows = sorted((r.year, r.month, r.x) for r in ds.read([2020, 2021]).collect())
    assert rows == [(2020, 1, "a"), (2020, 2, "b"), (2021, 3, "c")]


def test_adverts_are_gathered_by_month_before_their_phrases_are_cut(spark, sf001, scratch, monkeypatch):
    columns, plain = [], storage.YearlyDataset.gathered
    monkeypatch.setattr(storage.YearlyDataset, "gathered", lambda self, df: columns.append(df.columns) or plain(self, df))
    tables = Tables(spark, sf001)
    workspace = Workspace(spark, tables, scratch)
    packed = extract_phrases_by_year(spark, tables, workspace, [2023, 2024], years_per_job=2)
    store_phrase_rows(spark, workspace, packed, [2023, 2024])
    assert len(columns) == 1 and "full_text" in columns[0] and "phrases" not in columns[0]
    rows = spark.read.parquet(packed_dataset(spark, workspace).base + "_rows_by_day/data")
    assert packed.count() == tables.adverts([2023, 2024]).count()
    assert rows.count() == packed.selectExpr("sum(size(phrases))").first()[0] > 0


def test_daily_phrase_rows_are_written_without_a_sort(spark, sf001, scratch):
    workspace = Workspace(spark, Tables(spark, sf001), scratch)
    source = packed_dataset(spark, workspace)
    days = spark.range(731).select(F.date_add(F.lit("2023-01-01").cast("date"), F.col("id").cast("int")).alias("date"), F.col("id").cast("string").alias("job_id"))
    packed = days.select("job_id", "date", F.lit("2136").alias("soc_2020"), F.year("date").alias("year"), F.month("date").alias("month"),
                         F.expr("array(named_struct('pos', 0, 'phrase', 'data', 'sim', 1.0D))").alias("phrases"))
    source.write_years(packed, [2023, 2024])
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    store_phrase_rows(spark, workspace, P.with_row_ids(source.read([2023, 2024])), [2023, 2024])
    rows = spark.read.parquet(source.base + "_rows_by_day/data")
    task = F.regexp_extract(F.input_file_name(), r"/part-(\d+)", 1)
    assert rows.select("date").distinct().count() == rows.count() == 731
    # A task that writes to more folders sorts the rest of its rows first.
    assert rows.groupBy(task).agg(F.count_distinct("date").alias("n")).agg(F.max("n")).first()[0] <= storage.MAX_OPEN_FILES
    assert spark.conf.get("spark.sql.files.openCostInBytes") == before
