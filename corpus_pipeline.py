"""Prepares training text: filters and deduplicates documents, then encodes them.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage
before it kept.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workgauge.llm import byte_bpe, decontamination, line_dedup, similar_documents, toxicity
from workgauge.llm.tables import table
from workgauge.session import work_dir

log = logging.getLogger(__name__)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model learned from ``labels`` gives a toxicity below one half.

    Where the labels do not show both toxic and harmless documents, nothing can
    be told apart and all documents stay.
    """
    model = toxicity.learn(docs, table(spark, tables_dir, "labels"))
    if not model.both_kinds:
        log.warning("no document is judged for toxicity: the labels do not show both kinds")
        return docs
    return docs.filter(toxicity.toxicity(F.col("text"), model) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the line runs that stand in an earlier document, too.

    ``n_chars`` follows the shorter text.  A document of which nothing is left
    was a copy of earlier ones and goes.  One that would lose more than two
    thirds stays whole for the next stage, which compares whole documents.
    """
    cut = line_dedup.drop_repeated_runs(docs, count_col="_lines_removed", min_words=line_dedup.MIN_WORDS, most_removed=2 / 3)
    left = cut.filter((F.col("_lines_removed") == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        changed = F.when(F.col("_lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
        left = left.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return left.select(*(F.col(f"`{c}`") for c in docs.columns))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, and all documents without any.

    Near copies share 0.8 or more of their five-word shingles.  Documents
    without an id cannot be named as copies and stay.
    """
    groups = similar_documents.similar_documents(docs, width=5, percent=80)
    copies = groups.filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no item of ``benchmark``."""
    indexes = decontamination.build_indexes(decontamination.split_items(table(spark, tables_dir, "benchmark")))
    return docs.filter(F.size(decontamination.benchmark_items(F.col("text"), indexes)) == 0)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document; ``exact`` tells whether they decode to the same text."""
    coded = docs.select("doc_id", "text", byte_bpe.round_trip(F.col("text"), byte_bpe.vocabulary(spark)).alias("coded"))
    return coded.select("doc_id", F.size("coded.ids").cast("long").alias("n_tokens"), F.col("coded.ids").alias("ids"),
                        (F.col("coded.decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("similar_documents", keep_one_of_similar),
    ("decontamination", drop_benchmark_items),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared work folder and read again by the next."""
    docs = table(spark, tables_dir, "documents")
    base = f"{work_dir(spark)}/corpus-pipeline/{uuid.uuid4().hex}"
    for number, (name, stage) in enumerate(STAGES):
        path = f"{base}/{number}-{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
