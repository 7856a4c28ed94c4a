"""Property tests: generated text against the brute-force chunker; partitioning-free results."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from workgauge.functions import text as T
from workgauge.operators import phrases as P
from workgauge.plans.tables import Tables

from .reference_impl import phrases as brute_phrases

# Pieces of made-up advert text: words, stop words, digits, punctuation and odd white space.
PIECES = st.sampled_from([
    "data", "SQL", "and", "the", "of", "a", "in", "is", "for", "with", "to", "Python3", "2024", "x1",
    "ＳＱＬ", "é", "Ñandú", "³", "²", "•", ",", ".", ";", "-", "'", '"', "/", "(", ")", "&amp;", "<br>",
    " ", "  ", "\n", "\r\n", "\t", " ", " ", "　", "", "İ", "ß", "Σ",
])
TEXTS = st.lists(st.lists(PIECES, max_size=25).map("".join) | st.none(), min_size=20, max_size=40)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=TEXTS)
def test_generated_text_matches_brute_force(spark, texts):
    for mode in ("digits", "truncate"):
        df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
        got = {r["i"]: list(r["p"]) for r in df.select("i", T.phrases(F.col("t"), mode).alias("p")).collect()}
        for i, t in enumerate(texts):
            assert got[i] == brute_phrases(t, mode), (mode, t)


def test_packing_ignores_partitioning(spark, sf001):
    t = Tables(spark, sf001)
    adv = t.adverts()
    cols = ["job_id", "soc_2020", "year", "month", "n_phrases", "phrases"]
    one = P.pack_phrases(adv.coalesce(1), t.vectors())
    many = P.pack_phrases(adv.repartition(7), t.vectors())
    a = sorted(one.select(*cols).collect())
    b = sorted(many.select(*cols).collect())
    one.release()
    many.release()
    assert a == b
