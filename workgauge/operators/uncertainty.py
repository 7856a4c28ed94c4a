"""Sampling error of data investment, by resampling the adverts it rests on.

Adverts of one year, occupation and flag are interchangeable: they fall on the
same sectors with the same weights.  A resample is therefore one multinomial
draw over these cells and never touches a single advert, so its cost does not
depend on how many there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import codes as C
from .valuation import attach_alpha, economy_totals

# Resamples that one task draws.
DRAWS_PER_TASK = 25


def resampled_investment(occupations: DataFrame, weights: DataFrame, accounts: DataFrame, resamples: int = 500,
                         seed: int = 42, draws_per_task: int = DRAWS_PER_TASK) -> DataFrame:
    """``year, resample, investment``: economy-wide investment at the sector markup on resampled adverts.

    Each resample draws as many adverts as the year has, with replacement.
    Occupations that the census lacks take part in the draw but fall on no
    sector.  A sector left without adverts invests nothing, and so does one
    without known pay.  Equal inputs and seeds give equal rows, however many
    tasks share the work.
    """
    pay = attach_alpha(accounts.filter("sector is not null")).groupBy("sector").agg(
        F.coalesce(F.sum(F.col("alpha_sector") * F.col("comp_emp")), F.lit(0.0)).alias("pay"))
    spread = weights.join(pay, "sector").select("soc4", "sector", "weight", "pay")
    cells = occupations.select("year", "soc4", "total_jobs", "any_data_intensive_jobs").join(spread, "soc4", "left")
    tasks = -(-resamples // draws_per_task)
    dealt = cells.withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))))

    def draw(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        year, task = int(key[0]), int(key[1])
        first = task * draws_per_task
        n = min(draws_per_task, resamples - first)
        occupation = rows.drop_duplicates("soc4").sort_values("soc4")
        valued = rows.dropna(subset="sector").sort_values(["soc4", "sector"])
        sectors = valued.drop_duplicates("sector").sort_values("sector")
        share = np.zeros((len(occupation), len(sectors)))
        share[np.searchsorted(occupation.soc4, valued.soc4), np.searchsorted(sectors.sector, valued.sector)] = valued.weight
        hits = occupation.any_data_intensive_jobs.to_numpy()
        sizes = np.concatenate((hits, occupation.total_jobs.to_numpy() - hits))
        drawn = np.random.default_rng([seed, year, task]).multinomial(sizes.sum(), sizes / sizes.sum(), n)
        intensive, others = drawn[:, :len(hits)], drawn[:, len(hits):]
        adverts = (intensive + others) @ share
        part = np.divide(intensive @ share, adverts, out=np.zeros(adverts.shape), where=adverts > 0)
        return pd.DataFrame({"year": year, "resample": np.arange(first, first + n), "investment": part @ sectors.pay.to_numpy()})

    return dealt.groupBy("year", "task").applyInPandas(draw, "year int, resample int, investment double")


def investment_uncertainty(valued: DataFrame, occupations: DataFrame, weights: DataFrame, accounts: DataFrame,
                           resamples: int = 500, seed: int = 42) -> DataFrame:
    """Per valued year: investment as a share of GVA, its standard error and a 95 % interval.

    The vocabulary, the census weights and the accounts are held fixed, so the
    interval covers only which adverts happened to be collected.
    """
    totals = economy_totals(valued).select("year", "econ_gva", F.col("econ_share_gva_sector").alias("share_gva"))
    adverts = occupations.groupBy("year").agg(F.sum("total_jobs").cast("long").alias("adverts"))
    drawn = resampled_investment(occupations, weights, accounts, resamples, seed).join(totals, "year")
    spread = drawn.withColumn("share", C.safe_pct(F.col("investment"), F.col("econ_gva"))).groupBy("year").agg(
        F.stddev_pop("share").alias("std_error"), F.percentile("share", [0.025, 0.975]).alias("_ends"))
    return totals.join(adverts, "year").join(spread, "year").select(
        "year", "adverts", "share_gva", "std_error", F.col("_ends")[0].alias("lower"), F.col("_ends")[1].alias("upper"))
