"""Occupations whose adverts ask for similar things."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import codes as C
from ..functions import text as T
from ..session import spread_rows, stored

# Weights that a task holds at a time as a dense phrases x occupations table.
MAX_CELLS = 4_000_000
# Occupations whose products with all others are summed at a time.
ROWS_AT_A_TIME = 500


def phrase_weights(adverts: DataFrame) -> DataFrame:
    """``weights``: for each phrase, how typical it is of the adverts of every occupation that uses it, as array<struct<code, weight>>.

    The weight is the share of the occupation's job ids that use the phrase,
    times the logarithm of all occupations over those that use it.  Phrases
    that every occupation uses weigh nothing and are left out.
    """
    found = spread_rows(adverts).select(
        C.soc4_regex(F.col("soc_2020")).alias("soc4"), "job_id", F.array_distinct(T.phrases(F.col("full_text"))).alias("phrases"))
    # No phrase is empty, so an empty one can stand for the advert itself.
    found = found.filter("soc4 is not null and size(phrases) > 0").select(
        F.col("soc4").cast("int").alias("code"), "job_id", F.explode(F.array_append("phrases", F.lit(""))).alias("phrase"))
    # Few rows of a task are equal, so they are compared after the shuffle only; before it, that would fill the memory.
    found = found.repartition("code", "phrase", "job_id").distinct()
    uses = stored(found.groupBy("code", "phrase").agg(F.count("*").alias("n")))
    jobs = uses.filter("phrase = ''").select("code", F.col("n").alias("jobs"))  # at most 10,000 four-digit codes
    occupations = jobs.agg(F.count("*")).scalar()
    shares = uses.filter("phrase <> ''").join(F.broadcast(jobs), "code").select("phrase", "code", (F.col("n") / F.col("jobs")).alias("share"))
    phrases = shares.groupBy("phrase").agg(F.collect_list(F.struct("code", "share")).alias("shares"))  # one entry per occupation
    phrases = phrases.withColumn("rarity", F.log(occupations / F.size("shares"))).filter("rarity > 0")
    return phrases.select(F.transform("shares", lambda s: F.struct(s["code"], (s["share"] * F.col("rarity")).alias("weight"))).alias("weights"))


def summed_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``a, b, product`` for pairs a < b of codes, summed over the phrases of a batch.

    Each phrase comes as its list of codes and weights.  Codes are whole numbers.
    """
    for batch in batches:
        lists = batch.column("weights")
        phrase = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
        entries = lists.flatten()
        codes, column = np.unique(entries.field("code").to_numpy(), return_inverse=True)
        weight = entries.field("weight").to_numpy()
        step = max(1, MAX_CELLS // max(1, len(codes)))
        for start in range(0, len(lists), step):
            part = slice(*np.searchsorted(phrase, (start, start + step)))
            table = np.zeros((min(step, len(lists) - start), len(codes)))
            table[phrase[part] - start, column[part]] = weight[part]
            for first in range(0, len(codes), ROWS_AT_A_TIME):
                products = np.triu(table[:, first:first + ROWS_AT_A_TIME].T @ table[:, first:], 1)
                a, b = np.nonzero(products)
                yield pa.RecordBatch.from_arrays([pa.array(codes[first + a]), pa.array(codes[first + b]), pa.array(products[a, b])],
                                                 names=["a", "b", "product"])


def similar_occupations(adverts: DataFrame, most: int = 10) -> DataFrame:
    """Per occupation, the ``most`` others with the highest cosine similarity of their phrase weights.

    Equal similarities (to nine decimals) go by code.  Occupations without a
    typical phrase in common aren't similar, so some have fewer rows or none.
    """
    phrases = stored(phrase_weights(adverts))
    norms = phrases.select(F.inline("weights")).groupBy("code").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    products = phrases.filter("size(weights) > 1").mapInArrow(summed_products, "a int, b int, product double")
    pairs = products.groupBy("a", "b").agg(F.sum("product").alias("product"))
    code = lambda c: F.lpad(F.col(c).cast("string"), 4, "0")
    pairs = pairs.select(code("a").alias("a"), code("b").alias("b"), "product")
    norm_of = lambda c: F.broadcast(norms.select(code("code").alias(c), F.col("norm").alias(f"norm_{c}")))
    cosine = F.round(F.col("product") / (F.col("norm_a") * F.col("norm_b")), 9)
    pairs = pairs.join(norm_of("a"), "a").join(norm_of("b"), "b").withColumn("similarity", cosine).filter("similarity > 0")
    both = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("soc4"), F.col("b").alias("similar_soc4")),
                                          F.struct(F.col("b").alias("soc4"), F.col("a").alias("similar_soc4")))).alias("p"), "similarity")
    order = Window.partitionBy("soc4").orderBy(F.desc("similarity"), "similar_soc4")
    ranked = both.select("p.*", "similarity").withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= most).select("soc4", "rank", "similar_soc4", "similarity")
