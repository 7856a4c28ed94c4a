"""The effect of reposted adverts on hand-made postings."""

import datetime as dt

from workgauge.operators.reposts import repost_effect

SCHEMA = ("year int, job_id string, soc_2020 string, posting_id string, date date, collected_at timestamp, "
          "phrases array<struct<pos:int,phrase:string,sim:double>>")


def posting(job, number, day, soc, *phrases, arrived=1, year=2021):
    # Made-up postings: ids and phrases are invented for the test.
    scored = [(i, p, 0.2 if p == "weak" else 0.9) for i, p in enumerate(phrases)]
    return (year, job, soc, f"{job}-{number}", dt.date(year, 1, day), dt.datetime(2022, 1, arrived), scored)


def test_treatments(spark):
    full = ("sql", "etl", "data")
    rows = [
        posting("a", 1, 5, "2134", "sql", "other"), posting("a", 2, 9, "2134", "etl", "data"),  # three terms only together
        posting("b", 1, 3, "9000", *full), posting("b", 1, 3, "9000", *full),                    # copies of one posting
        posting("c", 1, 2, "4152", arrived=9), posting("c", 2, 2, "4152", *full, arrived=3),     # the earlier arrival comes first
        posting("d", 1, 1, "4152", "weak", "sql", "etl"), posting("e", 1, 1, "n/a", *full),
        posting("f", 1, 1, "4152", *full, year=2022), posting("f", 2, 1, "3544", *full, year=2023),
    ]
    vocab = spark.createDataFrame([("sql",), ("etl",), ("data",), ("weak",)], "phrase string")
    got = {(r.year, r.treatment): tuple(r)[2:] for r in repost_effect(spark.createDataFrame(rows, SCHEMA), vocab).collect()}
    assert got == {
        (2021, "all"): (4, 75.0, 25.0, 25.0, 0.0, 0.0),
        (2021, "first_posting"): (4, 50.0, 25.0, 0.0, 0.0, -25.0),
        (2021, "without_reposted"): (2, 50.0, 0.0, 0.0, 0.0, -25.0),
        (2022, "all"): (1, 100.0, 100.0, 0.0, 0.0, 0.0), (2022, "first_posting"): (1, 100.0, 100.0, 0.0, 0.0, 0.0),
        (2023, "all"): (1, 100.0, 0.0, 0.0, 100.0, 0.0)}
    assert repost_effect(spark.createDataFrame([], SCHEMA), vocab).count() == 0
