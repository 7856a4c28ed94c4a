"""Reading job adverts from Parquet or per-year CSV folders."""

from __future__ import annotations

import logging
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, FloatType, StringType, StructField, StructType, TimestampType,
)
from pyspark.errors import PySparkException

from ..config import ADVERT_YEARS
from ..functions.codes import parse_iso_date

log = logging.getLogger(__name__)

# Schema of the advert feed as delivered.
ADVERT_SOURCE_SCHEMA = StructType([
    StructField("job_id", StringType()),
    StructField("posting_id", StringType()),
    StructField("date", StringType()),
    StructField("imputed_expiration_date", DateType()),
    StructField("soc_2020", StringType()),
    StructField("soc2020_unit_group_title", StringType()),
    StructField("job_title", StringType()),
    StructField("full_text", StringType()),
    StructField("score", FloatType()),
    StructField("location_name", StringType()),
    StructField("region", StringType()),
    StructField("profession_group", StringType()),
    StructField("run_id", StringType()),
    StructField("collected_at", TimestampType()),
])

ADVERT_COLUMNS = ["job_id", "date", "year", "month", "soc_2020", "job_title", "full_text"]

# Target schema of conformed feeds, in order.
CONFORMED_SCHEMA = [
    ("job_id", "string"), ("date", "date"), ("soc_2020", "string"), ("job_title", "string"),
    ("full_text", "string"), ("score", "double"), ("imputed_expiration_date", "date"),
    ("region", "string"), ("posting_id", "string"), ("guid_ons", "string"),
]


def year_range_filter(date_text, years):
    """Pushable string bounds implied by a parsed year in ``years``."""
    lo, hi = min(years), max(years)
    return (date_text >= F.lit(f"{lo:04d}-01-01")) & (date_text <= F.lit(f"{hi:04d}-12-31"))


def read_adverts_parquet(spark: SparkSession, path: str, years=ADVERT_YEARS,
                         extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """The advert universe: rows whose exact yyyy-MM-dd date falls in ``years``.

    Reads with an explicit schema; the string bounds of the year range reach the
    Parquet scan as pushed filters, and the strict parse drops everything else.
    """
    raw = spark.read.schema(ADVERT_SOURCE_SCHEMA).parquet(path)
    return advert_universe(raw, years, extra_columns)


def advert_universe(raw: DataFrame, years=ADVERT_YEARS, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Parse and filter raw advert rows (batch or streaming) into the advert universe."""
    years = tuple(years)
    raw = raw.filter(year_range_filter(F.col("date"), years))
    parsed = raw.withColumn("date", parse_iso_date(F.col("date")))
    parsed = parsed.filter(F.col("date").isNotNull() & F.year("date").isin(list(years)))
    return parsed.select(
        "job_id", "date", F.year("date").alias("year"), F.month("date").alias("month"),
        "soc_2020", "job_title", "full_text", *extra_columns,
    )


def drop_empty_text(adverts: DataFrame) -> DataFrame:
    """Rows whose text is not null and has at least one character."""
    return adverts.filter(F.col("full_text").isNotNull() & (F.length("full_text") > 0))


def read_adverts_csv(spark: SparkSession, root: str, years=ADVERT_YEARS,
                     drop_empty: bool = True, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Adverts from ``root/<year>/`` folders of multi-line CSV files with a header.

    Fields may span lines and contain doubled quotes; the date is parsed as
    yyyy-MM-dd.  The five method columns, and extra ones in their usual types,
    are selected by name within each year, so years may order their columns
    differently.
    """
    reader = (
        spark.read.option("header", True).option("multiLine", True)
        .option("quote", '"').option("escape", '"').option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    )
    more = [F.col(c).try_cast(ADVERT_SOURCE_SCHEMA[c].dataType).alias(c) for c in extra_columns]
    frames = [reader.csv(f"{root.rstrip('/')}/{y}").select(
        parse_iso_date(F.col("date")).alias("date"), "job_id", "soc_2020", "job_title", "full_text", *more) for y in years]
    out = reduce(DataFrame.unionByName, frames)
    return drop_empty_text(out) if drop_empty else out


def conform_schema(df: DataFrame, schema=CONFORMED_SCHEMA) -> DataFrame:
    """Fixed target schema: missing columns as null, tolerant casts, fixed order."""
    cols = []
    present = {f.name: f.dataType for f in df.schema.fields}
    for name, typ in schema:
        if name not in present:
            cols.append(F.lit(None).cast(typ).alias(name))
        elif typ == "date" and isinstance(present[name], StringType):
            cols.append(parse_iso_date(F.col(name)).alias(name))
        else:
            cols.append(F.col(name).try_cast(typ).alias(name))
    return df.select(*cols)


def append_keywords(df: DataFrame, codes, text: str) -> DataFrame:
    """Append ``text`` to the adverts of the given codes, null text read as empty."""
    hit = F.coalesce(F.col("soc_2020").isin(list(codes)), F.lit(False))
    return df.select(
        "job_id", "soc_2020",
        F.when(hit, F.concat(F.coalesce(F.col("full_text"), F.lit("")), F.lit(text)))
        .otherwise(F.col("full_text")).alias("full_text"),
    )


class UnionResult:
    """Stacked per-year outputs with the years that were skipped."""

    def __init__(self, df: DataFrame | None, missing: list, unreadable: list):
        self.df = df
        self.missing = missing
        self.unreadable = unreadable


def union_years(spark: SparkSession, paths_by_year: dict, skip_unreadable: bool = False) -> UnionResult:
    """Stack per-year Parquet outputs by column name, null-filling absent columns.

    A year whose folder does not exist is skipped and reported, in the result
    and in the log; a folder that exists but cannot be read, such as one with a
    damaged file, raises unless ``skip_unreadable``, in which case it is counted.
    """
    frames, missing, unreadable = [], [], []
    for year, path in sorted(paths_by_year.items()):
        try:
            frames.append(spark.read.parquet(path))
        except (PySparkException, Py4JJavaError) as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                missing.append(year)
                continue
            if not skip_unreadable:
                raise
            unreadable.append(year)
    if missing or unreadable:
        log.warning("years skipped: %s without output, %s unreadable", missing, unreadable)
    if not frames:
        return UnionResult(None, missing, unreadable)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return UnionResult(out, missing, unreadable)
