"""Flagging adverts as data-intensive and summarising them per occupation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import CATEGORIES, REVISED_ANCHORS
from ..functions import codes as C
from ..session import broadcast_if_small
from .phrases import explode_phrases, passing

FLAG = {"entry": "data_entry", "database": "database", "analytics": "data_analytics"}
FLAGS = [FLAG[g] for g in CATEGORIES] + ["any_data_intensive"]
JOBS = ["data_entry_jobs", "database_jobs", "data_analytics_jobs", "any_data_intensive_jobs"]
SHARE_OF = {
    "total_data_share": "any_data_intensive_jobs",
    "data_entry_share": "data_entry_jobs",
    "database_share": "database_jobs",
    "data_analytics_share": "data_analytics_jobs",
}
TRIPLE = ["year", "job_id", "soc_2020"]


def match_vocabulary(packed: DataFrame, vocab: DataFrame, min_sim: float = 0.35) -> DataFrame:
    """Scored occurrences with sim >= min_sim whose phrase is a vocabulary term.

    The vocabulary is broadcast when its size is proven small, otherwise the
    semi-join shuffles.
    """
    terms = broadcast_if_small(vocab.select("phrase").distinct())
    occ = explode_phrases(packed).filter(F.col("sim") >= F.lit(min_sim))
    return occ.join(terms, "phrase", "left_semi").select(
        "job_id", "soc_2020", "year", "month", "pos", "phrase", "sim"
    )


def count_distinct_terms(matched: DataFrame) -> DataFrame:
    """Distinct vocabulary terms per (year, job_id, soc_2020)."""
    pairs = matched.select(*TRIPLE, "phrase").distinct()
    return pairs.groupBy(*TRIPLE).agg(F.count("*").alias("unique_data_terms"))


def add_flags(df: DataFrame, count_col: str, threshold: int, anchors, soc4_col: str = "soc4") -> DataFrame:
    """0/1 flags: intensive when count >= threshold; a category also needs the code in its group."""
    intensive = F.coalesce(F.col(count_col), F.lit(0)) >= F.lit(threshold)
    out = df
    for g in CATEGORIES:
        out = out.withColumn(FLAG[g], (intensive & C.in_group(F.col(soc4_col), anchors[g])).cast("int"))
    return out.withColumn("any_data_intensive", intensive.cast("int"))


def flag_jobs(counts: DataFrame, threshold: int = 3, anchors=REVISED_ANCHORS, soc_mode: str = "regex") -> DataFrame:
    """Rows of count_distinct_terms with a valid code, flagged."""
    coded = counts.withColumn("soc4", C.soc4(F.col("soc_2020"), soc_mode)).filter(F.col("soc4").isNotNull())
    flagged = add_flags(coded, "unique_data_terms", threshold, anchors)
    return flagged.select(*TRIPLE, "soc4", "unique_data_terms", *FLAGS)


def restore_universe(packed: DataFrame, flags: DataFrame, soc_mode: str = "regex") -> DataFrame:
    """Every distinct (year, job_id, soc_2020) with a valid code, flags 0 when absent.

    Both sides are grouped on the same three keys, so the left join reuses
    their partitioning.
    """
    code = C.soc4(F.col("soc_2020"), soc_mode)
    # soc4 is a function of soc_2020, so it is derived after the distinct and the
    # universe stays hash-partitioned on the three join keys.
    universe = packed.select(*TRIPLE).filter(code.isNotNull()).distinct().withColumn("soc4", code)
    joined = universe.join(flags.drop("soc4"), TRIPLE, "left")
    return joined.select(
        *TRIPLE, "soc4",
        F.coalesce(F.col("unique_data_terms"), F.lit(0)).cast("long").alias("unique_data_terms"),
        *[F.coalesce(F.col(f), F.lit(0)).cast("int").alias(f) for f in FLAGS],
    )


def summarise(flagged: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: rows, flag sums and their percentages of the rows."""
    agg = flagged.groupBy(*keys).agg(
        F.count("*").alias("total_jobs"),
        *[F.sum(F.col(f)).cast("long").alias(f"{f}_jobs") for f in FLAGS],
    )
    return with_shares(agg, keys)


def with_shares(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Counted adverts with their percentages."""
    return counts.select(
        *keys, "total_jobs", *JOBS,
        *[(F.lit(100.0) * F.col(j) / F.col("total_jobs")).alias(s) for s, j in SHARE_OF.items()],
    )


def occupation_summary(universe: DataFrame) -> DataFrame:
    return summarise(universe, ["year", "soc4"]).select(
        "year", "soc4", "total_jobs", *JOBS,
        "total_data_share", "data_entry_share", "database_share", "data_analytics_share",
    )


def classify_by_terms(packed: DataFrame, vocab: DataFrame, min_sim: float, threshold: int,
                      anchors, soc_mode: str = "regex") -> DataFrame:
    """Dictionary route: restore_universe from a vocabulary, in one pass over packed phrases."""
    counts = count_distinct_terms(match_vocabulary(packed, vocab, min_sim))
    return restore_universe(packed, flag_jobs(counts, threshold, anchors, soc_mode), soc_mode)


def flag_occurrence_counts(df: DataFrame, count_col: str, threshold: int, anchors,
                           soc_mode: str = "prefix") -> DataFrame:
    """Occurrence route: rows with a count of passing phrases, flagged on that count."""
    coded = df.withColumn("soc4", C.soc4(F.col("soc_2020"), soc_mode)).filter(F.col("soc4").isNotNull())
    return add_flags(coded, count_col, threshold, anchors)


def occupation_summary_by_region(adverts: DataFrame, universe: DataFrame) -> DataFrame:
    """The occupation summary split by the region in which an advert is listed.

    An advert listed in two regions counts once in each; a missing region is a
    region of its own.  ``universe`` holds the flags of every counted advert.
    """
    listed = adverts.select(*TRIPLE, "region").distinct()
    return summarise(listed.join(universe, TRIPLE), ["year", "soc4", "region"]).select(
        "year", "soc4", "region", "total_jobs", *JOBS,
        "total_data_share", "data_entry_share", "database_share", "data_analytics_share",
    )


def threshold_calibration(packed: DataFrame, floors=("0.30", "0.35", "0.40", "0.45", "0.50", "0.55", "0.60"),
                          most_hits: int = 5, anchors=REVISED_ANCHORS, soc_mode: str = "regex") -> DataFrame:
    """Data-intensive adverts for every pair of a score floor and a number of phrases that reach it.

    Adverts are those of :func:`restore_universe`.  Hits at all floors are
    counted inside each packed row, so adverts are shuffled once and without
    their phrases.  A share of no adverts is null.
    """
    code = C.soc4(F.col("soc_2020"), soc_mode)
    hits = [F.size(passing("phrases", float(floor))).cast("long").alias(f"hits_{i}") for i, floor in enumerate(floors)]
    adverts = packed.filter(code.isNotNull()).select(*TRIPLE, *hits).groupBy(*TRIPLE).agg(
        *[F.sum(f"hits_{i}").alias(f"hits_{i}") for i in range(len(floors))])
    adverts = adverts.withColumn("anchor", C.in_group(code, [c for g in CATEGORIES for c in anchors[g]]))
    pairs = [(i, n) for i in range(len(floors)) for n in range(1, most_hits + 1)]
    counted = adverts.agg(
        F.count("*").alias("adverts"), F.count_if("anchor").alias("anchors"),
        *[F.count_if(F.col(f"hits_{i}") >= n).alias(f"all_{i}_{n}") for i, n in pairs],
        *[F.count_if(F.col("anchor") & (F.col(f"hits_{i}") >= n)).alias(f"anchor_{i}_{n}") for i, n in pairs])
    rows = counted.select("adverts", "anchors", F.inline(F.array(*[
        F.struct(F.lit(floors[i]).cast("decimal(3,2)").alias("min_sim"), F.lit(n).alias("min_hits"),
                 F.col(f"all_{i}_{n}").alias("intensive"), F.col(f"anchor_{i}_{n}").alias("_anchor")) for i, n in pairs])))
    share = lambda part, whole: C.safe_pct(part, whole, "null")
    return rows.select(
        "min_sim", "min_hits", "adverts", "intensive", share(F.col("intensive"), F.col("adverts")).alias("intensive_share"),
        share(F.col("_anchor"), F.col("anchors")).alias("anchor_share"),
        share(F.col("intensive") - F.col("_anchor"), F.col("adverts") - F.col("anchors")).alias("other_share"))
