"""Valuing data work against the national accounts.

Notation: C is employee compensation of the sector; e, d, a are the entry,
database and analytics shares / 100; t is the total data-intensive share / 100.
Categories cover anchor occupations only, so e + d + a <= t.  The four formulas
are not interchangeable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import (
    ALPHA_FALLBACK, ALPHA_LOW, CAPITALISATION_RATES, MARKUP_SENSITIVITY_CENTRAL,
    MARKUP_SENSITIVITY_LOW, SECTOR_ALPHA,
)
from ..functions import codes as C
from ..session import broadcast_if_small



def _share(name: str):
    return F.col(name) / 100.0


def E():
    return _share("data_entry_share")


def D():
    return _share("database_share")


def A():
    return _share("data_analytics_share")


def T():
    return _share("total_data_share")


def COMP():
    return F.col("comp_emp")


def GVA():
    return F.col("gva")


def attach_accounts(sectors: DataFrame, accounts: DataFrame) -> DataFrame:
    """Inner join on sector only: every advert year uses the benchmark-year accounts."""
    acc = broadcast_if_small(accounts.select("sector", "gva", "comp_emp"), 100_000)
    return sectors.join(acc, "sector")


def unmatched_sectors(sectors: DataFrame, accounts: DataFrame) -> DataFrame:
    """Sectors present on exactly one side of the accounts join."""
    alloc = sectors.groupBy("sector").agg(F.sum("total_jobs").alias("jobs_lost"))
    acc = accounts.select("sector").distinct()
    alloc_only = alloc.join(acc, "sector", "left_anti").select(
        F.lit("allocation_only").alias("side"), "sector", "jobs_lost")
    acc_only = acc.join(alloc.select("sector"), "sector", "left_anti").select(
        F.lit("accounts_only").alias("side"), "sector", F.lit(None).cast("double").alias("jobs_lost"))
    return alloc_only.unionByName(acc_only)


def attach_alpha(df: DataFrame, alpha_table=SECTOR_ALPHA, low: float = ALPHA_LOW,
                 fallback: float = ALPHA_FALLBACK) -> DataFrame:
    return df.withColumn("alpha_low", F.lit(float(low))).withColumn(
        "alpha_sector", C.sector_alpha(F.col("sector"), alpha_table, fallback)
    )


def value_capitalisation(df: DataFrame, rates=CAPITALISATION_RATES["Central"],
                         on_zero: str = "null") -> DataFrame:
    """Labour value C x share per category, times a capitalisation rate, summed."""
    re_, rd, ra = (F.lit(float(r)) for r in rates)
    out = df.withColumns({
        "data_entry_labour_value": COMP() * E(),
        "database_labour_value": COMP() * D(),
        "data_analytics_labour_value": COMP() * A(),
    }).withColumns({
        "data_entry_investment": re_ * F.col("data_entry_labour_value"),
        "database_investment": rd * F.col("database_labour_value"),
        "data_analytics_investment": ra * F.col("data_analytics_labour_value"),
    })
    total = F.col("data_entry_investment") + F.col("database_investment") + F.col("data_analytics_investment")
    out = out.withColumn("total_data_investment", total)
    return out.withColumn("data_investment_share_of_gva",
                          C.safe_pct(F.col("total_data_investment"), GVA(), on_zero))


def value_components(df: DataFrame) -> DataFrame:
    """alpha x C x share per category, summed, under both markups."""
    cols = {}
    for tag, alpha in (("low", F.col("alpha_low")), ("sector", F.col("alpha_sector"))):
        cols[f"inv_entry_{tag}"] = alpha * COMP() * E()
        cols[f"inv_database_{tag}"] = alpha * COMP() * D()
        cols[f"inv_analytics_{tag}"] = alpha * COMP() * A()
    out = df.withColumns(cols)
    for tag in ("low", "sector"):
        out = out.withColumn(
            f"total_investment_{tag}",
            F.col(f"inv_entry_{tag}") + F.col(f"inv_database_{tag}") + F.col(f"inv_analytics_{tag}"),
        )
        out = out.withColumn(f"investment_share_gva_{tag}", C.safe_pct(F.col(f"total_investment_{tag}"), GVA()))
    return out


def value_mixed(df: DataFrame) -> DataFrame:
    """Sector markup on the anchor categories; low markup on all intensive adverts."""
    out = df.withColumns({
        "total_investment_sector": F.col("alpha_sector") * COMP() * (E() + D() + A()),
        "total_investment_low": F.col("alpha_low") * COMP() * T(),
    })
    return out.withColumns({
        "share_gva_sector": C.safe_pct(F.col("total_investment_sector"), GVA()),
        "share_gva_low": C.safe_pct(F.col("total_investment_low"), GVA()),
    })


def value_total(df: DataFrame) -> DataFrame:
    """Both markups on C x t; category amounts kept but not summed into the total."""
    return df.withColumns({
        "inv_entry": F.col("alpha_sector") * COMP() * E(),
        "inv_db": F.col("alpha_sector") * COMP() * D(),
        "inv_ana": F.col("alpha_sector") * COMP() * A(),
        "total_investment_sector": F.col("alpha_sector") * COMP() * T(),
        "inv_low_tot": F.col("alpha_low") * COMP() * T(),
    })


def share_of_gva(df: DataFrame, on_zero: str = "zero") -> DataFrame:
    return df.withColumns({
        "inv_share_gva_sector": C.safe_pct(F.col("total_investment_sector"), GVA(), on_zero),
        "inv_share_gva_low": C.safe_pct(F.col("inv_low_tot"), GVA(), on_zero),
    })


def capitalisation_sensitivity(sector_rows: DataFrame, scenarios=CAPITALISATION_RATES) -> DataFrame:
    """Economy-wide capitalised investment per (year, scenario).

    The scenario rates are expanded in-row with ``stack``, so every sector row
    yields one row per scenario without a join.
    """
    names = list(scenarios)
    stack_args = ", ".join(
        f"'{n}', {r[0]}D, {r[1]}D, {r[2]}D" for n, r in scenarios.items()
    )
    expanded = sector_rows.select(
        "year", "gva",
        (COMP() * E()).alias("le"), (COMP() * D()).alias("ld"), (COMP() * A()).alias("la"),
        F.expr(f"stack({len(names)}, {stack_args}) as (alpha_scenario, re, rd, ra)"),
    )
    agg = expanded.groupBy("year", "alpha_scenario").agg(
        F.sum(F.col("re") * F.col("le") + F.col("rd") * F.col("ld") + F.col("ra") * F.col("la"))
        .alias("total_data_investment"),
        F.sum("gva").alias("total_gva"),
    )
    return agg.withColumn("data_investment_share_of_gva",
                          C.safe_pct(F.col("total_data_investment"), F.col("total_gva"), "null"))


def markup_sensitivity(sector_rows: DataFrame, low: float = MARKUP_SENSITIVITY_LOW,
                       central: float = MARKUP_SENSITIVITY_CENTRAL) -> DataFrame:
    """alpha x C x t under a low, a central and the sector markup; per sector and 'ALL'."""
    base = sector_rows.select(
        "year", "sector", "gva",
        (F.lit(low) * COMP() * T()).alias("inv_low"),
        (F.lit(central) * COMP() * T()).alias("inv_central"),
        (C.sector_alpha(F.col("sector")) * COMP() * T()).alias("inv_sector"),
    )
    economy = base.groupBy("year").agg(
        F.sum("gva").alias("gva"), F.sum("inv_low").alias("inv_low"),
        F.sum("inv_central").alias("inv_central"), F.sum("inv_sector").alias("inv_sector"),
    ).select("year", F.lit("ALL").alias("sector"), "gva", "inv_low", "inv_central", "inv_sector")
    both = base.unionByName(economy)
    return both.select(
        "year", "sector", "gva", "inv_low", "inv_central", "inv_sector",
        *[C.safe_pct(F.col(f"inv_{s}"), GVA(), "null").alias(f"share_{s}") for s in ("low", "central", "sector")],
    )


def alpha_bounds(sectors: DataFrame, low: float = ALPHA_LOW, average: float = ALPHA_FALLBACK) -> DataFrame:
    """Upper (sector), lower and economy-average markup per distinct sector."""
    s = sectors.select("sector").distinct()
    return s.select(
        "sector",
        F.inline(F.array(
            F.struct(F.lit("upper").alias("bound"), C.sector_alpha(F.col("sector")).alias("alpha")),
            F.struct(F.lit("lower").alias("bound"), F.lit(float(low)).alias("alpha")),
            F.struct(F.lit("economy_average").alias("bound"), F.lit(float(average)).alias("alpha")),
        )),
    )


def economy_totals(valued: DataFrame) -> DataFrame:
    """Per year: summed investment under both markups, summed GVA(), ratio of the sums."""
    agg = valued.groupBy("year").agg(
        F.sum("total_investment_sector").alias("econ_investment_sector"),
        F.sum("inv_low_tot").alias("econ_investment_low"),
        F.sum("gva").alias("econ_gva"),
    )
    return agg.withColumns({
        "econ_share_gva_sector": C.safe_pct(F.col("econ_investment_sector"), F.col("econ_gva")),
        "econ_share_gva_low": C.safe_pct(F.col("econ_investment_low"), F.col("econ_gva")),
    })
