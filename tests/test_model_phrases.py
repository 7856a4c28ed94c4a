"""The route for a supplied language model, with a made-up model that splits at commas."""

from workgauge.operators.model_phrases import extract_phrases_model


def test_chunks_are_cleaned_and_numbered(spark):
    load = lambda: lambda texts: [text.split(",") for text in texts]
    rows = [("1", "2134", 2021, 3, "SQL 2 Server,, 42 ,Data"), ("2", None, 2021, 3, None), ("3", None, 2021, 3, "one")]
    adverts = spark.createDataFrame(rows, "job_id string, soc_2020 string, year int, month int, full_text string")
    got = sorted((r.job_id, r.pos, r.phrase) for r in extract_phrases_model(adverts, load, batch_size=2).collect())
    assert got == [("1", 0, "sql server"), ("1", 1, "data"), ("3", 0, "one")]
