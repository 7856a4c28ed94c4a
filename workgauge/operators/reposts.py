"""How much repeated postings of the same advert weigh on data intensity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import REVISED_ANCHORS
from ..functions import codes as C
from ..session import broadcast_if_small
from . import classify as K
from .phrases import passing


def mark_treatments(postings: DataFrame) -> DataFrame:
    """Each posting with the treatments that keep it.

    ``all`` keeps every posting, ``first_posting`` the earliest of each job id
    (by date, then arrival, then posting id) and ``without_reposted`` those of
    job ids posted once.
    """
    jobs = postings.groupBy("job_id").agg(
        F.min(F.struct("date", "collected_at", "posting_id")).alias("_first"),
        (F.min("posting_id") == F.max("posting_id")).alias("_once"))
    kept = F.array(F.lit("all"), F.when(F.col("posting_id") == F.col("_first.posting_id"), "first_posting"),
                   F.when(F.col("_once"), "without_reposted"))
    return postings.join(jobs, "job_id").select(*K.TRIPLE, "posting_id", F.array_compact(kept).alias("treatments"))


def repost_effect(packed: DataFrame, vocab: DataFrame, min_sim: float = 0.35, threshold: int = 3,
                  anchors=REVISED_ANCHORS, soc_mode: str = "regex") -> DataFrame:
    """Per year and treatment of reposts: adverts, their data-intensity shares and the change against ``all``.

    ``packed`` needs posting_id and collected_at.  Rows with one posting id are
    copies of one delivery and count once.  Every treatment flags adverts from
    the postings it keeps alone, all with the same vocabulary.
    """
    rows = packed.filter(C.soc4(F.col("soc_2020"), soc_mode).isNotNull())
    marked = mark_treatments(rows.select(*K.TRIPLE, "posting_id", "date", "collected_at").distinct())
    terms = broadcast_if_small(vocab.select("phrase").distinct())
    strong = F.array_distinct(F.transform(passing("phrases", min_sim), lambda p: p["phrase"]))
    uses = rows.select("posting_id", F.explode(strong).alias("phrase")).join(terms, "phrase", "left_semi").distinct()
    adverts = (marked.join(uses, "posting_id", "left").select(*K.TRIPLE, "phrase", F.explode("treatments").alias("treatment"))
               .groupBy("treatment", *K.TRIPLE).agg(F.count_distinct("phrase").alias("unique_data_terms")))
    coded = adverts.withColumn("soc4", C.soc4(F.col("soc_2020"), soc_mode))
    summary = K.summarise(K.add_flags(coded, "unique_data_terms", threshold, anchors), ["year", "treatment"])
    of_all = F.max(F.when(F.col("treatment") == "all", F.col("total_data_share"))).over(Window.partitionBy("year"))
    return summary.select("year", "treatment", "total_jobs", "total_data_share", "data_entry_share", "database_share",
                          "data_analytics_share", (F.col("total_data_share") - of_all).alias("share_change"))
