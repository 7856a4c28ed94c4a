"""Sampling and code-assignment operators for development runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Hash buckets for the balanced deal; each bucket is ranked in its own task.
DEAL_BUCKETS = 1 << 20


def sample_uniform(df: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """Bernoulli sample without replacement; every row when fraction >= 1."""
    if fraction >= 1:
        return df
    return df.sample(withReplacement=False, fraction=float(fraction), seed=seed)


def sample_stratified(df: DataFrame, by: str, fraction: float, seed: int = 42) -> DataFrame:
    """The same fraction within every non-null stratum of ``by``.

    With one fraction for all strata, independent Bernoulli draws per row are
    already stratified, so no list of strata is gathered on the driver and the
    number of strata is unbounded.
    """
    return sample_uniform(df.filter(F.col(by).isNotNull()), fraction, seed)


def assign_balanced(df: DataFrame, pool, seed: int = 42, buckets: int = DEAL_BUCKETS) -> DataFrame:
    """Replace soc_2020 by codes of ``pool`` dealt round-robin in a seeded shuffled order.

    The shuffled order is (hash bucket, hash within bucket).  Each bucket is
    ranked by its own task and the bucket offsets come from a table of at most
    ``buckets`` rows, so the global position of every row is known without a
    single-partition sort.  Code counts then differ by at most one.
    """
    pool = list(pool)
    # A seeded hash of the row's content orders the deal; every evaluation of
    # the input reproduces it, so bucket sizes and ranks always agree.  Rows of
    # equal content are interchangeable, so their order among themselves is free.
    keyed = df.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]))
    keyed = keyed.withColumn("_b", F.pmod(F.col("_h"), F.lit(buckets)))
    ranked = keyed.withColumn("_r", F.row_number().over(Window.partitionBy("_b").orderBy("_h")) - 1)
    sizes = keyed.groupBy("_b").agg(F.count("*").alias("_n"))
    offsets = sizes.select("_b", (F.sum("_n").over(Window.orderBy("_b")) - F.col("_n")).alias("_off"))
    dealt = ranked.join(F.broadcast(offsets), "_b")
    codes = F.array(*[F.lit(c) for c in pool])
    idx = F.pmod(F.col("_off") + F.col("_r"), F.lit(len(pool))).cast("int")
    cols = [c for c in df.columns if c != "soc_2020"]
    return dealt.select(*cols, F.element_at(codes, idx + 1).alias("soc_2020"))
