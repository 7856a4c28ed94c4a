"""Screening the advert feed: which delivered rows the yearly jobs can use, and why the others are set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ADVERT_YEARS
from ..functions import codes as C
from ..session import broadcast_if_small, materialize

FAULTS = ["repeated", "bad_date", "other_year", "no_code", "no_text"]


def screen_adverts(raw: DataFrame, years=ADVERT_YEARS) -> DataFrame:
    """Every delivered row with the array ``faults``, empty for a row that can be used.

    Rows with one posting id are copies: all but one are ``repeated``.  Only
    postings delivered more than once are regrouped, and they combine before
    the shuffle, so neither the bulk of the texts nor a posting with very many
    copies is gathered anywhere.
    """
    repeated = materialize(raw.groupBy("posting_id").count().filter("count > 1").select("posting_id"))
    known = broadcast_if_small(repeated)
    once = raw.join(known, "posting_id", "left_anti").select(*raw.columns, F.lit(1).alias("_copy"))
    copies = (raw.join(known, "posting_id", "left_semi").groupBy("posting_id")
              .agg(F.any_value(F.struct(*raw.columns)).alias("_row"), F.count("*").cast("int").alias("_n"))
              .select("_row.*", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_copy")))
    day = C.parse_iso_date(F.col("date"))
    found = {
        "repeated": F.col("_copy") > 1,
        "bad_date": day.isNull(),
        "other_year": ~F.year(day).isin(list(years)),
        "no_code": C.soc4_regex(F.col("soc_2020")).isNull(),
        "no_text": F.coalesce(F.length("full_text"), F.lit(0)) == 0,
    }
    faults = F.array_compact(F.array(*[F.when(found[name], F.lit(name)) for name in FAULTS]))
    return once.unionByName(copies).select(*raw.columns, faults.alias("faults"))


def screening_report(screened: DataFrame) -> DataFrame:
    """Rows delivered, accepted and found faulty per collection run; a row counts under each of its faults."""
    return screened.groupBy("run_id").agg(
        F.count("*").alias("delivered"), F.count_if(F.size("faults") == 0).alias("accepted"),
        *[F.count_if(F.array_contains("faults", name)).alias(name) for name in FAULTS])
