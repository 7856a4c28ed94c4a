from pyspark.sql import functions as F

from workgauge.functions import text as T
from workgauge.operators import phrases as P
from workgauge.plans.tables import Tables

from .reference_impl import phrases as brute_phrases

# Made-up advert snippets covering odd characters.
ODD_TEXTS = [
    "SQL database and data, data",
    "Python3 and SQL",
    None,
    "",
    "   \n\r\n  ",
    "Data entry clerk; the records, of a team",
    "ＳＱＬ ｄａｔａ and ２０２３ reports",
    "Python³ skills • Excel²",
    "2023 2024, 12",
    "a a the and of data a1 in1",
    "<b>HTML</b> remnants &amp; “quotes” — dashes",
    "Café résumé naïve; ÉTUDE",
    "word\twith\ttabs and em space",
    "x" * 150 + " tail",
]


def _spark_phrases(spark, texts, mode="digits"):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", T.phrases(F.col("t"), mode).alias("p")).collect()
    return {r["i"]: list(r["p"]) for r in rows}


def test_documented_examples(spark):
    got = _spark_phrases(spark, ["SQL database and data, data"])
    assert got[0] == ["sql database", "data", "data"]
    got = _spark_phrases(spark, ["Python3 and SQL"], "truncate")
    assert got[0] == ["python3", "sql"]


def test_odd_texts_match_brute_force(spark):
    for mode in ("digits", "truncate"):
        got = _spark_phrases(spark, ODD_TEXTS, mode)
        for i, text in enumerate(ODD_TEXTS):
            assert got[i] == brute_phrases(text, mode), (mode, text)


def test_whole_advert_table_matches_brute_force(spark, sf001):
    adv = Tables(spark, sf001).adverts()
    rows = adv.select("full_text", T.phrases(F.col("full_text")).alias("p")).collect()
    assert rows
    for r in rows:
        assert list(r["p"]) == brute_phrases(r["full_text"]), r["full_text"][:80] if r["full_text"] else None


def test_extract_phrases_positions_and_repeats(spark):
    df = spark.createDataFrame(
        [("1", "2134", 2024, 1, "data, data and SQL"), ("1", "2134", 2024, 1, "data, data and SQL"),
         ("2", None, 2023, 5, None)],
        "job_id string, soc_2020 string, year int, month int, full_text string",
    )
    out = P.extract_phrases(df).orderBy("job_id", "pos").collect()
    assert [(r.pos, r.phrase) for r in out] == [(0, "data"), (0, "data"), (1, "data"), (1, "data"),
                                                (2, "sql"), (2, "sql")]
