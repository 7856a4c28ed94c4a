"""From occupations to industry sectors: census weights or a first-digit rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..config import DIVISION_RANGES, LEGACY_ANCHORS
from ..functions import codes as C
from ..session import broadcast_if_small
from .classify import JOBS, SHARE_OF, add_flags, summarise

COUNTS = ["total_jobs", *JOBS]
SHARES = ["total_data_share", "data_entry_share", "database_share", "data_analytics_share"]


def group_divisions(cells: DataFrame, ranges=DIVISION_RANGES) -> DataFrame:
    """Census cells (soc4, sic2, n) with their sector; unmapped divisions dropped."""
    return cells.withColumn("sector", C.sector_of_division(F.col("sic2"), ranges)).filter(
        F.col("sector").isNotNull()
    ).select("soc4", "sic2", "sector", "n")


def census_weights(grouped: DataFrame) -> DataFrame:
    """Share of each occupation's workers per sector, over mapped sectors only."""
    per_sector = grouped.groupBy("soc4", "sector").agg(F.sum("n").cast("long").alias("n_sector"))
    total = F.sum("n_sector").over(Window.partitionBy("soc4"))
    return per_sector.select(
        "soc4", "sector", "n_sector", total.cast("long").alias("total_soc"),
    ).filter(F.col("total_soc") > 0).withColumn("weight", F.col("n_sector") / F.col("total_soc"))


def weight_sum_check(weights: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    agg = weights.groupBy("soc4").agg(
        F.sum("weight").alias("weight_sum"), F.count("*").cast("int").alias("n_sectors")
    )
    return agg.withColumn("ok", F.abs(F.col("weight_sum") - F.lit(1.0)) <= F.lit(tolerance))


def attach_weights(occupations: DataFrame, weights: DataFrame) -> DataFrame:
    """Fan occupation counts out to census sectors; a missing occupation keeps weight 0.0.

    The weight table is bounded by occupations x sectors and broadcast after a
    size check.
    """
    w = broadcast_if_small(weights.select("soc4", "sector", "weight"))
    joined = occupations.join(w, "soc4", "left")
    return joined.select(
        "year", "soc4", "sector",
        F.coalesce(F.col("weight"), F.lit(0.0)).alias("weight"),
        *COUNTS,
    )


def allocate_to_sectors(attached: DataFrame, keep_null_sector: bool = False) -> DataFrame:
    """Weighted counts and recomputed shares per (year, sector)."""
    src = attached if keep_null_sector else attached.filter(F.col("sector").isNotNull())
    agg = src.groupBy("year", "sector").agg(
        *[F.sum(F.col(c) * F.col("weight")).alias(c) for c in COUNTS]
    )
    return agg.select(
        "year", "sector", *COUNTS,
        *[F.when(F.col("total_jobs") == 0, F.lit(0.0))
          .otherwise(F.lit(100.0) * F.col(j) / F.col("total_jobs")).alias(s)
          for s, j in SHARE_OF.items()],
    )


def missing_occupation_adverts(attached: DataFrame) -> DataFrame:
    """Per year: adverts of occupations the census lacks (lost by the allocation)."""
    return attached.filter(F.col("sector").isNull()).groupBy("year").agg(
        F.count("*").alias("occupations_missing"),
        F.sum("total_jobs").cast("long").alias("adverts_missing"),
    )


def validate_sector_summary(df: DataFrame) -> DataFrame:
    """Required columns present, numbers cast, sectors normalised, null sectors dropped.

    Raises ValueError naming a missing column, or when nothing is left.
    """
    required = ["year", "sector", "total_jobs", *SHARES]
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"sector summary lacks required column(s): {', '.join(missing)}")
    sector = F.upper(F.trim(F.col("sector")))
    out = df.select(
        F.col("year").cast("int").alias("year"),
        sector.alias("sector"),
        F.col("total_jobs").cast("double").alias("total_jobs"),
        *[F.col(s).cast("double").alias(s) for s in SHARES],
    ).filter(F.col("sector").isNotNull() & (F.col("sector") != ""))
    if out.isEmpty():
        raise ValueError("sector summary is empty after validation")
    return out


def map_soc_to_section(adverts: DataFrame) -> DataFrame:
    """Distinct codes with the demonstration first-digit section."""
    codes = adverts.select("soc_2020").distinct()
    return codes.select("soc_2020", C.section_of_soc(F.col("soc_2020")).alias("section"))


def group_sections(values: DataFrame) -> DataFrame:
    """(value, sector) for distinct section or sector codes."""
    return values.select("value").distinct().select("value", C.fold_section(F.col("value")).alias("sector"))


def sector_summary_rule(features: DataFrame, anchors=LEGACY_ANCHORS, threshold: int = 1) -> DataFrame:
    """Per (year, section): advert rows and data-intensive rows by the first-digit rule."""
    rows = features.withColumn("soc4", C.soc4_prefix(F.col("soc_2020"))).withColumn(
        "section", C.section_of_soc(F.col("soc_2020"))
    ).filter(F.col("section").isNotNull())
    flagged = add_flags(rows, "n_chunks_data", threshold, anchors)
    return summarise(flagged, ["year", "section"]).select(
        "year", "section", "total_jobs", *JOBS, *SHARES,
    )


def section_summary_from_occupations(occupations: DataFrame) -> DataFrame:
    """Per (year, section): occupation counts mapped by the first-digit rule and summed."""
    rows = occupations.withColumn("section", C.section_of_soc(F.col("soc4"))).filter(F.col("section").isNotNull())
    agg = rows.groupBy("year", "section").agg(*[F.sum(c).cast("long").alias(c) for c in COUNTS])
    return agg.select(
        "year", "section", *COUNTS,
        *[(F.lit(100.0) * F.col(j) / F.col("total_jobs")).alias(s) for s, j in SHARE_OF.items()],
    )


def reaggregate_shares(section_summary: DataFrame) -> DataFrame:
    """Fold sections into accounting sectors with advert-weighted mean shares."""
    src = section_summary.withColumn("sector", C.fold_section(F.col("section")))
    agg = src.groupBy("year", "sector").agg(
        F.sum("total_jobs").cast("long").alias("total_jobs"),
        *[F.sum(F.col(s) * F.col("total_jobs")).alias(f"_w_{s}") for s in SHARES],
    )
    den = F.when(F.col("total_jobs") == 0, F.lit(1)).otherwise(F.col("total_jobs"))
    return agg.select("year", "sector", "total_jobs", *[(F.col(f"_w_{s}") / den).alias(s) for s in SHARES])
