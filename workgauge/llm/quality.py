"""Quality rules: simple counts, then a likelihood ratio against a trusted target.

The ratio compares two multinomials over hashed word pieces and pairs of them:
one of trusted texts, one of the whole corpus.  A text's score is the mean log
ratio of its n-grams, so long and short texts share one threshold.  Everything
is built from DataFrame functions and runs inside the JVM.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workgauge.llm.tables import table

BUCKETS = 10_000
WORD = r"[^\x20\x09-\x0D]+"
# Runs of letters and digits, and runs of other visible characters.
TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"


def after(values, n: int) -> Column:
    """An array without its first ``n`` elements."""
    return F.slice(values, n + 1, F.size(values))


def joined(left, right) -> Column:
    """Hashes of the elements of two arrays at the same place."""
    return F.zip_with(left, right, lambda x, y: F.xxhash64(x, y))


def base_counts(docs: DataFrame, text_col: str, columns: list[str]) -> DataFrame:
    """``columns`` and the counts of each text: words, word characters, symbols, repeated lines and words.

    ``n_dup_lines`` counts lines with a word that equal an earlier line of the
    text; ``n_repeat_words`` the words inside five-word windows that the text
    holds at least twice.  Null text has no words.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    words = F.regexp_extract_all(F.col("_text"), F.lit(WORD), 0)
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(*columns, text.alias("_text")).select(
        *columns, "_text", F.transform(words, lambda w: F.xxhash64(w)).alias("_words"), lines.alias("_lines"))
    pairs = joined("_words", after("_words", 1))
    fours = joined(pairs, after(pairs, 2))
    windows = F.slice(joined(fours, after("_words", 4)), 1, F.greatest(F.size("_words") - 4, F.lit(0)))
    windowed = split.select("*", windows.alias("_windows"))
    # Most texts repeat no window; only the others sort theirs.
    repeated = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.array_sort(F.transform("_windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    nothing = F.array().cast("array<struct<w: bigint, i: int>>")
    ordered = windowed.select("*", F.when(repeated, placed).otherwise(nothing).alias("_placed"))
    equal = F.zip_with("_placed", after("_placed", 1), lambda x, y: F.when(x["w"] == y["w"], F.array(x["i"], y["i"])))
    starts = F.array_sort(F.array_distinct(F.flatten(F.filter(equal, lambda x: x.isNotNull()))))
    found = ordered.select("*", starts.alias("_starts"))
    covered = F.zip_with("_starts", after("_starts", 1), lambda s, t: F.least(F.lit(5), F.coalesce(t - s, F.lit(5))))
    return found.select(
        *columns,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("_text", r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_repeat_words"),
    )


def ngrams(docs: DataFrame, text_col: str, columns: list[str]) -> DataFrame:
    """``columns`` and the hash buckets (``_grams``) of each text's tokens and token pairs."""
    tokens = F.regexp_extract_all(F.coalesce(F.col(text_col).cast("string"), F.lit("")), F.lit(TOKEN), 0)
    bucket = lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int")
    hashed = docs.select(*columns, F.transform(tokens, lambda t: F.xxhash64(t)).alias("_tokens"))
    pairs = joined("_tokens", after("_tokens", 1))
    return hashed.select(*columns, F.transform(F.concat("_tokens", pairs), bucket).alias("_grams"))


def log_ratios(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               max_trusted: int = 20_000, prior: float = 1.0) -> Column:
    """A constant array of ``BUCKETS`` log ratios, trusted texts over the whole corpus.

    All documents count towards the corpus; the trusted side is learned from at
    most ``max_trusted`` of the given ids, the first by a hash of the id.
    """
    trusted = (trusted_ids.select(F.col(id_col).alias("_id")).dropna().distinct()
               .orderBy(F.xxhash64("_id"), "_id").limit(max_trusted).withColumn("_trusted", F.lit(1)))
    marked = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(trusted), "_id", "left")
    counts = (ngrams(marked, "_text", ["_trusted"]).select("_trusted", F.explode_outer("_grams").alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("raw"), F.count("_trusted").alias("target")))
    seen = (docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
            .join(counts, "bucket", "left").fillna(0, ["raw", "target"]))
    table_row = seen.agg(F.array_sort(F.collect_list(F.struct("bucket", "raw", "target"))).alias("rows"),
                         F.sum("raw").alias("n_raw"), F.sum("target").alias("n_target"))
    share = lambda n, total: F.log((n + prior) / (total + prior * BUCKETS))
    ratio = lambda x: share(x["target"], F.col("n_target")) - share(x["raw"], F.col("n_raw"))
    ratios = table_row.select(F.transform("rows", ratio)).first()[0]
    return F.lit(np.array(ratios))


def judge(docs: DataFrame, ratios: Column, least: float = -0.3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The base counts of every document with ``base_failed``, ``score`` and ``kept``.

    The base fails with fewer than ten words, or with more than a fifth of the
    words in repeated windows.  Other documents are kept when their score is
    ``least`` or more.  A text without any token scores 0.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("_source"))
    scored = ngrams(source, "_source", ["doc_id", "_source"])
    total = F.aggregate("_grams", F.lit(0.0), lambda s, g: s + F.get(ratios, g))
    score = F.when(F.size("_grams") > 0, total / F.size("_grams")).otherwise(0.0)
    counted = base_counts(scored.select("doc_id", "_source", score.alias("score")), "_source", ["doc_id", "score"])
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= least))


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every text of ``documents``, with those labelled as good quality as the trusted target."""
    docs = table(spark, tables_dir, "documents")
    good = table(spark, tables_dir, "labels").filter("quality = 1")
    return judge(docs, log_ratios(docs, good)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
