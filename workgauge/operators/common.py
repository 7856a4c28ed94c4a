"""Shared building blocks: skew-safe joins and bounded top-k lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Keys holding more than this share of all rows are split across salt buckets.
DEFAULT_FAIR_SHARE_PARTITIONS = 512
# Keys below this many rows are never salted, whatever the share.
MIN_HOT_ROWS = 50_000


def hot_keys(key_counts: DataFrame, key: str, partitions: int = DEFAULT_FAIR_SHARE_PARTITIONS,
             min_hot_rows: int = MIN_HOT_ROWS) -> list[tuple]:
    """Keys holding more than 1/``partitions`` of all rows (and at least ``min_hot_rows``).

    ``key_counts`` has one row per key with its row count ``n``.  By
    construction there are at most ``partitions`` hot keys, so the result is a
    short list: (key, number of salt buckets) pairs.
    """
    total = key_counts.agg(F.sum("n")).first()[0] or 0
    fair_share = max(-(-total // partitions), min_hot_rows)
    hot = key_counts.filter(F.col("n") > fair_share).select(
        key, F.ceil(F.col("n") / F.lit(fair_share)).cast("int").alias("_buckets"))
    return [tuple(r) for r in hot.limit(partitions + 1).collect()]


def salted_lookup_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    hot: list[tuple],
    spread: Column,
    how: str = "inner",
) -> DataFrame:
    """Join a large, skewed ``left`` to a ``right`` table unique on ``key``.

    ``hot`` lists the hot keys with their bucket counts (see :func:`hot_keys`).
    Without hot keys this is a plain join.  Otherwise left rows of a hot key are
    dealt over its buckets by ``spread`` (a deterministic hash of row identity)
    and the matching right row is replicated once per bucket, so no single task
    receives a hot key whole.  The hot table is tiny and broadcast.
    """
    if not hot:
        return left.join(right, key, how)
    key_type = left.schema[key].dataType.simpleString()
    hot_b = F.broadcast(left.sparkSession.createDataFrame(hot, f"{key} {key_type}, _buckets int"))
    salted_left = (
        left.join(hot_b, key, "left")
        .withColumn("_salt", F.when(F.col("_buckets").isNull(), F.lit(0))
                    .otherwise(F.pmod(spread, F.col("_buckets"))))
        .drop("_buckets")
    )
    salted_right = (
        right.join(hot_b, key, "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_buckets"), F.lit(1)) - 1)))
        .drop("_buckets")
    )
    return salted_left.join(salted_right, [key, "_salt"], how).drop("_salt")


def top_k_per_group(
    df: DataFrame,
    keys: list[str],
    sort_fields: list[Column],
    payload: list[Column],
    spread: Column,
    k: int,
    out: str,
    buckets: int = 16,
) -> DataFrame:
    """Per group, the first ``k`` rows in ascending ``sort_fields`` order, as an array.

    A group may be arbitrarily large, so the ranking runs in two levels: first
    within (group, salt bucket), keeping k rows per bucket, then over the at most
    k x ``buckets`` survivors of the group.  The result column ``out`` is an array
    of structs with fields s0.. (sort fields) followed by the payload fields.
    """
    sort_names = [f"_s{i}" for i in range(len(sort_fields))]
    pay_names = [f"_p{i}" for i in range(len(payload))]
    base = df.select(
        *keys,
        *[c.alias(n) for c, n in zip(sort_fields, sort_names)],
        *[c.alias(n) for c, n in zip(payload, pay_names)],
        F.pmod(spread, F.lit(buckets)).alias("_bucket"),
    )
    w = Window.partitionBy(*keys, "_bucket").orderBy(*[F.col(n).asc() for n in sort_names + pay_names])
    survivors = base.withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") <= k)
    packed = F.struct(*[F.col(n) for n in sort_names + pay_names])
    return survivors.groupBy(*keys).agg(
        F.slice(F.array_sort(F.collect_list(packed)), 1, k).alias(out)
    )
