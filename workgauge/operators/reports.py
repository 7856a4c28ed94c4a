"""Report tables: rankings, trends, long and wide reshapes, audit snapshots.

Reports stay DataFrames; nothing is collected to the driver.  Rankings use a
unique tie-break so that they are reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import ADVERT_YEARS, CAPITALISATION_RATES
from ..functions import codes as C
from . import valuation as V


def stage_profile(adverts: DataFrame, packed: DataFrame) -> DataFrame:
    """Per year: advert rows, distinct ids, phrase rows, scored rows, ids with a phrase."""
    per_year = packed.groupBy("year").agg(
        F.count("*").alias("adverts"),
        F.count_distinct("job_id").alias("distinct_job_ids"),
        F.sum("n_phrases").cast("long").alias("phrase_rows"),
        F.sum(F.size("phrases")).cast("long").alias("scored_rows"),
        F.count_distinct(F.when(F.size("phrases") > 0, F.col("job_id"))).alias("adverts_with_phrase"),
    )
    return per_year.withColumn("mean_phrases_per_advert", F.col("phrase_rows") / F.col("adverts"))


def vocabulary_funnel(candidates: DataFrame, learned: DataFrame, polished: DataFrame) -> DataFrame:
    return candidates.agg(F.count("*").alias("candidates")).select(
        "candidates",
        learned.select(F.count("*")).scalar().alias("terms_learned"),
        polished.select(F.count("*")).scalar().alias("terms_polished"),
    )


def _ranked(df: DataFrame, order, n: int, partition=None) -> DataFrame:
    """Ranks 1..n by ``order`` (within ``partition`` when given).

    Without a partition the table is first cut to its top n by a distributed
    sort with a limit, so the numbering window only sees n rows.
    """
    if partition:
        w = Window.partitionBy(*partition).orderBy(*order)
        return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_terms_by_volume(learned: DataFrame, polished: DataFrame, n: int = 30) -> DataFrame:
    order = [F.col("global_count").desc(), F.col("phrase").asc()]
    a = _ranked(learned.select("phrase", "global_count",
                               F.lit(None).cast("double").alias("gold_sim_score")), order, n)
    b = _ranked(polished.select("phrase", "global_count", "gold_sim_score"), order, n)
    cols = ["stage", "rank", "phrase", "global_count", "gold_sim_score"]
    return a.withColumn("stage", F.lit("learned")).select(*cols).unionByName(
        b.withColumn("stage", F.lit("polished")).select(*cols))


def top_terms_by_lift(polished: DataFrame, n: int = 100) -> DataFrame:
    ranked = _ranked(polished, [F.col("relative_share").desc(), F.col("phrase").asc()], n)
    return ranked.select(
        "rank", "phrase", F.regexp_replace("phrase", r"[\r\n]", " ").alias("label"),
        F.col("relative_share").alias("weight"), "global_count",
    )


def top_occupations_by_share(occ: DataFrame, n: int = 20) -> DataFrame:
    frac = F.col("any_data_intensive_jobs").cast("double") / F.col("total_jobs")
    ranked = _ranked(occ, [frac.desc(), F.col("soc4").asc()], n, ["year"])
    return ranked.select("year", "rank", "soc4", "total_jobs", "any_data_intensive_jobs", "total_data_share",
                         "data_entry_share", "database_share", "data_analytics_share")


def top_occupations_by_volume(occ: DataFrame, n: int = 20) -> DataFrame:
    ranked = _ranked(occ, [F.col("any_data_intensive_jobs").desc(), F.col("soc4").asc()], n, ["year"])
    return ranked.select("year", "rank", "soc4", "total_jobs", "any_data_intensive_jobs", "data_entry_jobs",
                         "database_jobs", "data_analytics_jobs", "total_data_share")


def top_jobs_by_similarity(features: DataFrame, year: int = 2024, n: int = 10) -> DataFrame:
    order = [F.col("avg_sim_data").desc(), F.col("job_id").asc(), F.col("soc_2020").asc_nulls_first(),
             F.col("n_chunks_data").desc()]
    top = features.filter((F.col("year") == year) & F.col("avg_sim_data").isNotNull()).orderBy(*order).limit(n)
    return _ranked(top, order, n).select("rank", "job_id", "soc_2020", "avg_sim_data", "n_chunks_data",
                                         "top_chunks")


def intensity_trend(occupations: DataFrame, valued: DataFrame) -> DataFrame:
    def per_year(df, source):
        agg = df.groupBy("year").agg(
            F.sum("any_data_intensive_jobs").cast("double").alias("intensive"),
            F.sum("total_jobs").cast("double").alias("total"),
        )
        return agg.select(F.lit(source).alias("source"), "year", "intensive", "total",
                          F.when(F.col("total") != 0, F.lit(100.0) * F.col("intensive") / F.col("total"))
                          .alias("intensity_pct"))
    return per_year(occupations, "occupations").unionByName(per_year(valued, "sectors"))


CATEGORY_LABELS = (("Data entry", "data_entry"), ("Database", "database"), ("Data analytics", "data_analytics"))


def melt_categories(top_share: DataFrame, top_volume: DataFrame) -> DataFrame:
    def melt(df, measure, suffix):
        items = [F.struct(F.lit(label).alias("category"), F.col(f"{c}_{suffix}").cast("double").alias("value"))
                 for label, c in CATEGORY_LABELS]
        return df.select(F.lit(measure).alias("measure"), "year", "rank", "soc4", F.inline(F.array(*items)))
    return melt(top_share, "share", "share").unionByName(melt(top_volume, "jobs", "jobs"))


def weight_sum_extremes(check: DataFrame, n: int = 20) -> DataFrame:
    rounded = check.select("soc4", F.round("weight_sum", 9).alias("weight_sum"))
    hi = _ranked(rounded, [F.col("weight_sum").desc(), F.col("soc4").asc()], n).withColumn("end", F.lit("highest"))
    lo = _ranked(rounded, [F.col("weight_sum").asc(), F.col("soc4").asc()], n).withColumn("end", F.lit("lowest"))
    cols = ["end", "rank", "soc4", "weight_sum"]
    return hi.select(*cols).unionByName(lo.select(*cols))


def valuation_formula_comparison(with_alpha: DataFrame) -> DataFrame:
    """Share of GVA under each valuation formula, side by side, in one row-wise pass."""
    gva = F.col("gva")
    out = V.value_capitalisation(with_alpha, CAPITALISATION_RATES["Central"]).withColumnRenamed(
        "total_data_investment", "_capital")
    out = V.value_components(out).withColumnsRenamed(
        {"total_investment_low": "_components_low", "total_investment_sector": "_components_sector"})
    out = V.value_mixed(out).withColumnsRenamed(
        {"total_investment_sector": "_mixed_sector", "total_investment_low": "_mixed_low"})
    out = V.value_total(out)
    return out.select(
        "year", "sector",
        C.safe_pct(F.col("_capital"), gva).alias("capital_central"),
        C.safe_pct(F.col("_components_low"), gva).alias("components_low"),
        C.safe_pct(F.col("_components_sector"), gva).alias("components_sector"),
        C.safe_pct(F.col("_mixed_sector"), gva).alias("mixed_sector"),
        C.safe_pct(F.col("_mixed_low"), gva).alias("mixed_low"),
        C.safe_pct(F.col("total_investment_sector"), gva).alias("total_sector"),
        C.safe_pct(F.col("inv_low_tot"), gva).alias("total_low"),
    )


PRESET_MAIN = {"features": "total_data_investment"}
PRESET_UNIT = {"final": "pounds", "dictionary_v1": "pounds", "dictionary_v2": "pounds"}


def preset_comparison(frames) -> DataFrame:
    out = None
    for name, df in frames:
        main = PRESET_MAIN.get(name, "total_investment_sector")
        agg = df.groupBy("year").agg(F.sum(main).alias("investment"), F.sum("gva").alias("gva")).select(
            F.lit(name).alias("preset"), "year", "investment", "gva",
            C.safe_pct(F.col("investment"), F.col("gva")).alias("share_gva"),
            F.lit(PRESET_UNIT.get(name, "millions")).alias("money_unit"),
        )
        out = agg if out is None else out.unionByName(agg)
    return out


def ordered_report(valued: DataFrame, sensitivity: DataFrame) -> DataFrame:
    val = valued.select(F.lit("valuation").alias("report"), "year", F.col("sector").alias("label"),
                        F.col("total_investment_sector").alias("investment"),
                        F.col("inv_share_gva_sector").alias("share_gva"),
                        F.col("sector").alias("_k"))
    order_of = F.array_position(F.array(*[F.lit(s) for s in CAPITALISATION_RATES]), F.col("alpha_scenario"))
    sens = sensitivity.select(F.lit("sensitivity").alias("report"), "year", F.col("alpha_scenario").alias("label"),
                              F.col("total_data_investment").alias("investment"),
                              F.col("data_investment_share_of_gva").alias("share_gva"),
                              F.format_string("%03d", order_of).alias("_k"))
    both = val.unionByName(sens)
    w = Window.partitionBy("report").orderBy("year", "_k")
    return both.withColumn("ord", F.row_number().over(w)).select(
        "report", "ord", "year", "label", "investment", "share_gva").orderBy("report", "ord")


def melt_scenarios(totals: DataFrame) -> DataFrame:
    items = [
        ("sector", "investment", "econ_investment_sector"), ("low", "investment", "econ_investment_low"),
        ("sector", "share_gva", "econ_share_gva_sector"), ("low", "share_gva", "econ_share_gva_low"),
        ("all", "gva", "econ_gva"),
    ]
    arr = F.array(*[F.struct(F.lit(s).alias("scenario"), F.lit(m).alias("measure"),
                             F.col(c).cast("double").alias("value")) for s, m, c in items])
    return totals.select("year", F.inline(arr))


PIVOT_MEASURES = ("total_data_share", "any_data_intensive_jobs", "inv_share_gva_sector")


def pivot_sector_year(valued: DataFrame, measures=PIVOT_MEASURES, years=ADVERT_YEARS) -> DataFrame:
    out = None
    for m in measures:
        p = valued.groupBy("sector").pivot("year", list(years)).agg(F.first(F.col(m).cast("double")))
        p = p.select(F.lit(m).alias("measure"), "sector", *[F.col(str(y)).cast("double") for y in years])
        out = p if out is None else out.unionByName(p)
    return out


def pivot_scenario_band(sensitivity: DataFrame, names=tuple(CAPITALISATION_RATES)) -> DataFrame:
    p = sensitivity.groupBy("year").pivot("alpha_scenario", list(names)).agg(
        F.first("data_investment_share_of_gva"))
    have = sensitivity.groupBy("year").agg(F.count_distinct("alpha_scenario").alias("_n"))
    return p.join(have, "year").filter(F.col("_n") == len(names)).select("year", *names)


def _snapshot(df: DataFrame, dataset: str, order, n: int | None) -> DataFrame:
    cols = df.columns
    ranked = df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    if n is not None:
        ranked = ranked.filter(F.col("rank") <= n)
    return ranked.select(F.lit(dataset).alias("dataset"), F.col("rank").cast("int"),
                         F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("row_json"))


def audit_snapshot(vocab: DataFrame, weights: DataFrame, occupations: DataFrame, valued: DataFrame,
                   year: int = 2024, n: int = 50) -> DataFrame:
    """Leading rows of the main tables as JSON, one row per (dataset, rank).

    Each part is first cut to its top ``n`` by a sort with a limit, so the
    global ranking window only ever sees ``n`` rows.
    """
    def head(df, order):
        return df.orderBy(*order).limit(n) if n is not None else df
    v_order = [F.col("relative_share").desc(), F.col("phrase").asc()]
    w_order = [F.col("soc4").asc(), F.col("sector").asc()]
    o_order = [F.col("total_data_share").desc(), F.col("soc4").asc()]
    occ = occupations.filter(F.col("year") == year)
    val = valued.filter(F.col("year") == year)
    parts = [
        _snapshot(head(vocab, v_order), "vocabulary", v_order, n),
        _snapshot(head(weights, w_order), "weights", w_order, n),
        _snapshot(head(occ, o_order), "occupation_summary", o_order, n),
        _snapshot(val, "valuation", [F.col("sector").asc()], None),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
