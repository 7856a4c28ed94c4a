"""Reading the input tables and telling documents apart by a hash of their id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Text that one task holds at most, on average, and at least where the session wants more tasks.
PART_BYTES = 16 << 20
LEAST_BYTES = 64 << 10


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def remainder(column: str, divisor: int) -> Column:
    """CRC-32 of an id's text modulo a divisor; a missing id gives -1."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % divisor, F.lit(-1))


def part_count(docs: DataFrame, text_col: str, part_bytes: int = PART_BYTES) -> int:
    """Parts of at most ``part_bytes`` of text each, on average.

    A smaller input still fills the session's shuffle partitions, as long as
    each has ``LEAST_BYTES``.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    wanted = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return int(1 + max(size // part_bytes, min(wanted - 1, size // LEAST_BYTES)))
