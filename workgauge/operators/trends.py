"""What moves data intensity and data investment from one calendar year to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import CATEGORIES, REVISED_ANCHORS
from ..functions import codes as C
from ..session import broadcast_if_small
from .valuation import attach_alpha


def usable_accounts(accounts: DataFrame) -> DataFrame:
    """One row per year and sector: repeated rows count once, sectors with conflicting rows are left out."""
    told = accounts.filter("sector is not null").select("year", "sector", "gva", "comp_emp").distinct()
    one = told.groupBy("year", "sector").agg(F.count("*").alias("_n"), F.any_value("gva").alias("gva"),
                                             F.any_value("comp_emp").alias("comp_emp"))
    return one.filter("_n = 1").drop("_n")


def without_accounts(sectors: DataFrame, accounts: DataFrame) -> DataFrame:
    """Years and sectors that have adverts but no usable accounts, with the adverts they lose."""
    return sectors.join(usable_accounts(accounts), ["year", "sector"], "left_anti").select("year", "sector", "total_jobs")


def investment_series(sectors: DataFrame, accounts: DataFrame) -> DataFrame:
    """Investment per year and sector, valued with the accounts of the same year, and what changed it.

    The change against the preceding calendar year splits into a pay effect
    (more or less pay at the mean intensity of both years) and an intensity
    effect (more or less data work at the mean pay).  They sum to the change.
    All three are null where the preceding year is missing or pay is unknown.
    """
    told = broadcast_if_small(usable_accounts(accounts), 100_000)
    t = F.col("total_data_share") / 100.0
    now = attach_alpha(sectors.select("year", "sector", "total_data_share").join(told, ["year", "sector"]))
    now = now.withColumn("investment", F.col("alpha_sector") * F.col("comp_emp") * t)
    before = Window.partitionBy("sector").orderBy("year")
    was = F.lag(F.struct("year", "comp_emp", "total_data_share", "investment")).over(before)
    both = now.withColumn("_was", was).withColumn("_was", F.when(F.col("_was.year") == F.col("year") - 1, F.col("_was")))
    pay0, t0 = F.col("_was.comp_emp"), F.col("_was.total_data_share") / 100.0
    return both.select(
        "year", "sector", "total_data_share", "gva", "comp_emp", "investment",
        C.safe_pct(F.col("investment"), F.col("gva")).alias("share_gva"),
        (F.col("investment") - F.col("_was.investment")).alias("change"),
        (F.col("alpha_sector") * (F.col("comp_emp") - pay0) * (t + t0) / 2).alias("pay_effect"),
        (F.col("alpha_sector") * (t - t0) * (F.col("comp_emp") + pay0) / 2).alias("intensity_effect"))


def intensity_change_drivers(occupations: DataFrame, anchors=REVISED_ANCHORS) -> DataFrame:
    """Per year and occupation: how it moved the economy's share of data-intensive adverts, in percentage points.

    The within effect is a change of the occupation's own intensity, the mix
    effect a change of its share of adverts.  Over all occupations of a year
    they sum to the whole change.  An occupation missing in one year has no
    adverts then and the intensity of the other.  Only years whose preceding
    calendar year has adverts are compared.
    """
    of_year = F.sum("total_jobs").over(Window.partitionBy("year"))
    now = occupations.select("year", "soc4", (F.col("total_jobs") / of_year).alias("w"), F.col("total_data_share").alias("s"))
    past = now.select((F.col("year") + 1).alias("year"), "soc4", F.col("w").alias("w0"), F.col("s").alias("s0"))
    years = now.select("year").intersect(past.select("year"))
    pairs = now.join(past, ["year", "soc4"], "full_outer").join(F.broadcast(years), "year", "left_semi")
    w, w0 = F.coalesce("w", F.lit(0.0)), F.coalesce("w0", F.lit(0.0))
    s, s0 = F.coalesce("s", "s0"), F.coalesce("s0", "s")
    return pairs.select(
        "year", "soc4", C.in_group(F.col("soc4"), [c for g in CATEGORIES for c in anchors[g]]).alias("anchor"),
        ((w + w0) / 2 * (s - s0)).alias("within_effect"), ((w - w0) * (s + s0) / 2).alias("mix_effect"))


def arrival_revisions(packed: DataFrame, universe: DataFrame) -> DataFrame:
    """Per advert month and delay in months: what was known by then of its adverts and their data intensity.

    An advert arrives with the first of its postings.  ``completeness`` tells
    how much of the month's final count had arrived, so readers see when a
    figure can be published.  ``universe`` holds the flags of every counted advert.
    """
    adverts = packed.groupBy("year", "month", "job_id", "soc_2020").agg(F.min("collected_at").alias("arrived"))
    flagged = adverts.join(universe.select("year", "job_id", "soc_2020", "any_data_intensive"), ["year", "job_id", "soc_2020"])
    # Days since 1970 in UTC, whatever the session's time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("arrived") / 86400).cast("int"))
    months = (F.year(day) - F.col("year")) * 12 + F.month(day) - F.col("month")
    by_delay = flagged.groupBy("year", "month", F.greatest(months, F.lit(0)).alias("delay")).agg(
        F.count("*").alias("_n"), F.sum("any_data_intensive").alias("_hits"))
    month = Window.partitionBy("year", "month")
    so_far = month.orderBy("delay").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = by_delay.select("year", "month", "delay", F.sum("_n").over(so_far).alias("adverts"),
                            F.sum("_hits").over(so_far).alias("intensive"), F.sum("_n").over(month).alias("_all"))
    return known.select("year", "month", "delay", "adverts", "intensive", (100.0 * F.col("intensive") / F.col("adverts")).alias("intensive_share"),
                        (100.0 * F.col("adverts") / F.col("_all")).alias("completeness"))
