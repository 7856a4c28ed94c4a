"""The streaming summary equals the batch summary, across a stop and a restart."""

import datetime as dt

from workgauge.config import REVISED_ANCHORS
from workgauge.operators import classify as K
from workgauge.operators import phrases as P
from workgauge.sources.adverts import ADVERT_SOURCE_SCHEMA, advert_universe
from workgauge.streaming.occupation_stream import latest_summary, start_occupation_summary_stream

VECTORS = [("data", [10.0, 0.0]), ("sql", [8.0, 1.0]), ("etl", [9.0, 1.0]), ("team", [0.0, 5.0])]


def _row(i, date, soc, text, arrived):
    # Made-up adverts: ids, codes and texts are invented for the test.
    return (f"j{i}", f"p{i}", date, None, soc, None, None, text, None, None, None, None, "run-1",
            dt.datetime(2025, 1, 1) + dt.timedelta(days=arrived))


SLICES = [
    [_row(1, "2024-03-01", "2134", "sql, etl, data", 0), _row(2, "2024-03-02", "2134", "team", 0),
     _row(3, "2023-05-01", "4152", "data, sql", 1)],
    [_row(1, "2024-03-01", "2134", "sql, etl, data", 2), _row(4, "2024-06-01", "9999", "etl, sql, data", 3),
     _row(5, "bad date", "2134", "sql", 3)],
    # arrives late: dated in an earlier year than the rows before it
    [_row(6, "2023-01-15", "2134", "data, etl, sql", 30), _row(7, "2023-01-16", None, "sql", 31)],
]


def test_stream_matches_batch_after_restart(spark, scratch):
    vectors = spark.createDataFrame(VECTORS, "word string, vector array<double>")
    vocab = spark.createDataFrame([("sql",), ("etl",), ("data",)], "phrase string")
    source, base = f"{scratch}/arrivals", f"{scratch}/stream"
    for i, rows in enumerate(SLICES[:2]):
        spark.createDataFrame(rows, ADVERT_SOURCE_SCHEMA).write.parquet(f"{source}/slice_{i}")
    start_occupation_summary_stream(spark, f"{source}/*", vocab, vectors, base).awaitTermination()
    spark.createDataFrame(SLICES[2], ADVERT_SOURCE_SCHEMA).write.parquet(f"{source}/slice_2")
    start_occupation_summary_stream(spark, f"{source}/*", vocab, vectors, base).awaitTermination()
    streamed = sorted(latest_summary(spark, base).collect())

    raw = spark.createDataFrame([r for s in SLICES for r in s], ADVERT_SOURCE_SCHEMA)
    packed = P.pack_phrases(advert_universe(raw), vectors)
    batch = K.occupation_summary(K.classify_by_terms(packed, vocab, 0.35, 3, REVISED_ANCHORS))
    assert streamed == sorted(batch.collect())
    years = {(r.year, r.soc4): r.total_jobs for r in streamed}
    assert years[(2023, "2134")] == 1 and years[(2024, "2134")] == 2


def test_a_batch_writes_its_summary_as_one_file(spark, scratch):
    vectors = spark.createDataFrame(VECTORS, "word string, vector array<double>")
    vocab = spark.createDataFrame([("sql",)], "phrase string")
    rows = [_row(i, "2024-03-01", str(2000 + i), "sql", 0) for i in range(40)]
    spark.createDataFrame(rows, ADVERT_SOURCE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/arrivals")
    start_occupation_summary_stream(spark, f"{scratch}/arrivals", vocab, vectors, f"{scratch}/stream").awaitTermination()
    summary = latest_summary(spark, f"{scratch}/stream")
    assert summary.count() == 40 and len(summary.inputFiles()) == 1
