"""The stock of open adverts on every day, the measure that official vacancy statistics report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import ADVERT_YEARS
from ..functions import codes as C
from ..session import broadcast_if_small

# Days that an advert without a usable closing date stays open after its first.
USUAL_DAYS = 30


def open_spells(listed: DataFrame) -> DataFrame:
    """``job_id, soc_2020, start, stop``: the spells in which a job has an open row, without overlap."""
    earlier = Window.partitionBy("job_id", "soc_2020").orderBy("start", "stop")
    until = F.max("stop").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    opens = (until.isNull() | (F.col("start") > F.date_add(until, 1))).cast("int")
    spells = listed.select("job_id", "soc_2020", "start", "stop").distinct().withColumn("_opens", opens)
    spells = spells.withColumn("_spell", F.sum("_opens").over(earlier))
    return spells.groupBy("job_id", "soc_2020", "_spell").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))


def daily_counts(spells: DataFrame, name: str, soc_mode: str) -> DataFrame:
    """How much the number of open jobs of each occupation changes on each day with a change."""
    ends = F.array(F.struct(F.col("start").alias("day"), F.lit(1).alias("n")),
                   F.struct(F.date_add("stop", 1).alias("day"), F.lit(-1).alias("n")))
    return spells.select(C.soc4(F.col("soc_2020"), soc_mode).alias("soc4"), F.inline(ends)).groupBy("soc4", "day").agg(F.sum("n").alias(name))


def open_vacancies(adverts: DataFrame, universe: DataFrame, weights: DataFrame, years=ADVERT_YEARS, soc_mode: str = "regex") -> DataFrame:
    """Per day and sector: open jobs, data-intensive ones and their percentage.

    A row is open from its date to imputed_expiration_date, or for 30 more days
    where that is missing or earlier.  A job (job_id, soc_2020) counts once on
    each day, however many of its rows are open, and is data-intensive while one
    of its data-intensive rows is.  Only the first and the last day of a spell
    are counted; sums over time give the days between.
    """
    closing = F.col("imputed_expiration_date")
    rows = adverts.filter(C.soc4(F.col("soc_2020"), soc_mode).isNotNull()).select(
        "year", "job_id", "soc_2020", F.col("date").alias("start"),
        F.when(closing >= F.col("date"), closing).otherwise(F.date_add("date", USUAL_DAYS)).alias("stop"))
    intensive = rows.join(universe.filter("any_data_intensive = 1").select("year", "job_id", "soc_2020"), ["year", "job_id", "soc_2020"], "left_semi")
    changes = daily_counts(open_spells(rows), "jobs", soc_mode).join(
        daily_counts(open_spells(intensive), "hits", soc_mode), ["soc4", "day"], "full_outer")
    first, last = F.lit(dt.date(min(years), 1, 1)), F.lit(dt.date(max(years), 12, 31))
    # Occupations times days: a table of fixed size, whatever the number of adverts.
    days = changes.select("soc4").distinct().select("soc4", F.explode(F.sequence(first, last)).alias("day"))
    so_far = Window.partitionBy("soc4").orderBy("day")
    stock = days.join(changes, ["soc4", "day"], "left").select(
        "soc4", "day", F.sum(F.coalesce("jobs", F.lit(0))).over(so_far).alias("jobs"), F.sum(F.coalesce("hits", F.lit(0))).over(so_far).alias("hits"))
    shared = stock.filter("jobs > 0").join(broadcast_if_small(weights.select("soc4", "sector", "weight")), "soc4")
    return shared.groupBy("day", "sector").agg(
        F.sum(F.col("jobs") * F.col("weight")).alias("open_jobs"), F.sum(F.col("hits") * F.col("weight")).alias("open_intensive"),
    ).withColumn("intensive_share", 100.0 * F.col("open_intensive") / F.col("open_jobs"))
