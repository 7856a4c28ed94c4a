"""Keeping the occupation summary current while adverts arrive.

Adverts are read with Structured Streaming and matched with a fixed vocabulary.
The stream's state holds, per distinct advert (year, job_id, soc_2020), the
terms met so far.  A batch touches only the adverts that it brings: each tells
how many terms it had before and has now, the differences are added to the
summary of the batch before, and the sum is published as a new version.  Late
adverts update the years they belong to.  A batch that is replayed after a
failure starts from the same state and the same earlier summary, so nothing
counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ADVERT_YEARS, REVISED_ANCHORS
from ..functions import codes as C
from ..functions import text as T
from ..operators import classify as K
from ..operators import phrases as P
from ..session import broadcast_if_small, materialize
from ..sources import storage
from ..sources.adverts import ADVERT_SOURCE_SCHEMA, advert_universe


def matched_terms(adverts: DataFrame, terms: DataFrame) -> DataFrame:
    """(year, job_id, soc_2020, phrase): each vocabulary term of an advert, and one row without a term."""
    found = F.array_append(F.array_distinct(T.phrases(F.col("full_text"))), F.lit(None))
    rows = adverts.select(*K.TRIPLE, F.explode(found).alias("phrase"))
    known = terms.select("phrase", F.lit(True).alias("_known"))
    return rows.join(known, "phrase", "left").filter("phrase is null or _known").select(*K.TRIPLE, "phrase")


def advert_changes(matched: DataFrame) -> DataFrame:
    """Terms of every advert in a batch before and after it; ``terms_before`` is null for a new advert.

    The state keeps each term with the time of the batches that brought it.  A
    batch has one time, also when it is replayed, which tells its own terms
    from earlier ones.
    """
    timed = matched.withColumn("at", F.current_timestamp())
    seen = timed.groupBy(*K.TRIPLE).agg(F.collect_set(F.struct("phrase", "at")).alias("now"))
    seen = seen.withColumn("at", F.current_timestamp()).withColumn("before", F.filter("now", lambda t: t["at"] != F.col("at")))
    terms = lambda met: F.size(F.array_distinct(F.array_compact(F.transform(met, lambda t: t["phrase"]))))
    return seen.select(*K.TRIPLE, F.when(F.size("before") > 0, terms("before")).alias("terms_before"),
                       terms("now").alias("terms_now"))


def summary_changes(changes: DataFrame, threshold: int, anchors, soc_mode: str) -> DataFrame:
    """What a batch adds to the counts of each year and occupation."""
    counted = changes.select(
        *K.TRIPLE, C.soc4(F.col("soc_2020"), soc_mode).alias("soc4"),
        F.inline(F.array(F.struct(F.lit(1).alias("sign"), F.col("terms_now").alias("terms")),
                         F.struct(F.lit(-1).alias("sign"), F.col("terms_before").alias("terms")))))
    flagged = K.add_flags(counted.filter("terms is not null"), "terms", threshold, anchors)
    return flagged.groupBy("year", "soc4").agg(
        F.sum("sign").alias("total_jobs"), *[F.sum(F.col("sign") * F.col(f)).alias(f"{f}_jobs") for f in K.FLAGS])


def start_occupation_summary_stream(
    spark: SparkSession,
    source: str,
    vocabulary: DataFrame,
    vectors: DataFrame,
    base: str,
    min_sim: float = 0.35,
    threshold: int = 3,
    anchors=REVISED_ANCHORS,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
    soc_mode: str = "regex",
):
    """Start the streaming job over Parquet advert files arriving in ``source``.

    ``base`` holds the checkpoint (progress and state) and the published summary
    versions.  A phrase always has the same score, so the vocabulary is scored
    once and the stream itself needs no word vectors.  Returns the StreamingQuery.
    """
    base = base.rstrip("/")
    scored = P.score_phrases(vocabulary.select("phrase"), vectors).filter(F.col("sim") >= F.lit(min_sim))
    terms = broadcast_if_small(materialize(scored.select("phrase")))
    reader = spark.readStream.schema(ADVERT_SOURCE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    adverts = advert_universe(reader.parquet(source), ADVERT_YEARS)
    adverts = adverts.filter(C.soc4(F.col("soc_2020"), soc_mode).isNotNull())
    batch_of = F.get_json_object("config", "$.batch").cast("long")

    def handle(changes: DataFrame, batch_id: int) -> None:
        counts = summary_changes(changes, threshold, anchors, soc_mode)
        before = storage.latest_version(spark, f"{base}/summary", batch_of < batch_id)
        if before is not None:
            counts = counts.unionByName(spark.read.parquet(before).select(*counts.columns))
        totals = counts.groupBy("year", "soc4").agg(*[F.sum(c).cast("long").alias(c) for c in ("total_jobs", *K.JOBS)])
        # A row per year and occupation: one file holds them, whatever the number of state partitions.
        summary = K.with_shares(totals, ["year", "soc4"]).coalesce(1)
        storage.publish_version(summary, f"{base}/summary", {"batch": batch_id})

    writer = (advert_changes(matched_terms(adverts, terms)).writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", f"{base}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def latest_summary(spark: SparkSession, base: str) -> DataFrame:
    return storage.read_latest(spark, f"{base.rstrip('/')}/summary")
