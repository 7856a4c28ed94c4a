"""Readers for the census matrix, the national accounts and the word vectors."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ACCOUNTS_YEAR, MILLIONS
from ..functions.codes import plain_number

# ``div_01``, or a number followed by the division's title.
DIVISION_COLUMN = re.compile(r"^(?:div_)?([0-9]{2})(?![0-9])")
SOC_AT_START = r"^([0-9]{4})"
EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A reference table from Parquet, or from CSV with a header where the path ends in ``.csv``."""
    if path.rstrip("/").lower().endswith(".csv"):
        return spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    return spark.read.parquet(path)


def census_description_column(df: DataFrame, desc_col: str | None = None) -> str:
    """The column holding code and title: the named one, ``occupation_description`` or else the first."""
    return desc_col or ("occupation_description" if "occupation_description" in df.columns else df.columns[0])


def read_census(spark: SparkSession, path: str, desc_col: str | None = None) -> DataFrame:
    """(description, soc4, title) per census row; soc4 null without four leading digits."""
    df = read_table(spark, path)
    d = F.col(f"`{census_description_column(df, desc_col)}`")
    code = F.regexp_extract(d, SOC_AT_START, 1)
    soc4 = F.when(code != "", code)
    rest = F.when(soc4.isNotNull(), F.substring(d, 5, 1 << 30)).otherwise(d)
    title = F.regexp_replace(rest, EDGE_SPACE, "")
    return df.select(d.alias("description"), soc4.alias("soc4"), title.alias("title"))


def census_cells(spark: SparkSession, path: str, desc_col: str | None = None) -> DataFrame:
    """Long census: (soc4, sic2, n) for every positive whole-number division cell.

    Division columns are those named div_NN or headed by their number; the others
    (such as the row total) are ignored.  Thousands commas are removed; suppressed or blank cells and
    zeros give no row.
    """
    df = read_table(spark, path)
    desc = census_description_column(df, desc_col)
    divisions = {c: m[1] for c in df.columns if (m := DIVISION_COLUMN.match(c)) and c != desc}
    code = F.regexp_extract(F.col(f"`{desc}`"), SOC_AT_START, 1)
    cells = [F.col(f"`{c}`").cast("string").alias(number) for c, number in divisions.items()]
    base = df.select(F.when(code != "", code).alias("soc4"), *cells)
    base = base.filter(F.col("soc4").isNotNull())
    long = base.unpivot(["soc4"], [F.col(f"`{n}`") for n in divisions.values()], "division", "cell")
    digits = F.regexp_replace(F.col("cell"), ",", "")
    n = F.when(digits.rlike(r"^[0-9]+$"), digits.try_cast("long"))
    return long.select(
        "soc4",
        F.col("division").cast("int").alias("sic2"),
        n.alias("n"),
    ).filter(F.col("n") > 0)


def read_accounts(spark: SparkSession, path: str, year: int | None = ACCOUNTS_YEAR,
                  scale: float = MILLIONS) -> DataFrame:
    """Accounts of one year, or of all when it is None: (year, sector, gva, comp_emp), money times ``scale``."""
    df = read_table(spark, path)
    text = F.trim(F.col("year"))
    df = df.filter(text.rlike(r"^[0-9]{4}\z") if year is None else text == F.lit(str(year)))
    return df.select(
        text.cast("int").alias("year"),
        F.upper(F.trim(F.col("SIC_Code"))).alias("sector"),
        (plain_number(F.col("GVA_basic_prices")) * F.lit(float(scale))).alias("gva"),
        (plain_number(F.col("COMP_EMP")) * F.lit(float(scale))).alias("comp_emp"),
    )


def read_word_vectors(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("word", "vector")
