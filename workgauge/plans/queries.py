"""Named jobs over a folder of input tables.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame.  They are
the entry points a scheduler calls; each composes the operators of the
package for one question about data work in the economy.  Jobs that publish
stage outputs use the shared work folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import (
    ALPHA_FALLBACK, ALPHA_LOW, CAPITALISATION_RATES, LEGACY_ANCHORS, POUNDS, PRESETS,
    REVISED_ANCHORS,
)
from ..functions import codes as C
from ..functions import text as T
from ..operators import anchors as AN
from ..operators import classify as K
from ..operators import phrases as P
from ..operators import reports as R
from ..operators import reposts as RP
from ..operators import sampling as SM
from ..operators import screening as SC
from ..operators import sectors as S
from ..operators import stock as ST
from ..operators import trends as TR
from ..operators import uncertainty as U
from ..operators import valuation as V
from ..operators import vocabulary as W
from ..operators.missing_codes import code_missing_occupations as likeliest_occupations
from ..operators.similar_occupations import similar_occupations as most_similar_occupations
from ..operators.vacancies import link_vacancies as link_postings
from ..operators.word_vectors import learn_word_vectors as learn_vectors
from ..session import materialize
from ..sources import adverts as A
from ..sources import storage
from .pipeline import Run, Workspace, extract_phrases_by_year
from .tables import ExportedTables, Tables

EXPLODED = ["job_id", "soc_2020", "year", "month", "pos", "phrase", "sim"]
PACKED = ["job_id", "soc_2020", "year", "month", "phrases"]


def _final(spark, tables_dir, publish: bool = False) -> Run:
    return Run(spark, tables_dir, "final", publish=publish)


# Fewest adverts that must use a term where a table of any size should yield a vocabulary.
LOW_COUNT = 5


def _sensitive(spark, tables_dir) -> Run:
    """The final preset with a vocabulary that small tables can fill, too."""
    return Run(spark, tables_dir, "final", min_count=LOW_COUNT)


# --- sources ------------------------------------------------------------------

def read_adverts_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The advert universe for 2020-2025 with parsed dates."""
    return Tables(spark, tables_dir).adverts()


def drop_empty_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.drop_empty_text(Tables(spark, tables_dir).adverts())


def normalize_soc4(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both occupation-code modes side by side: unchecked prefix and first four-digit run."""
    adv = Tables(spark, tables_dir).adverts()
    code = F.col("soc_2020")
    return adv.select(
        "job_id", "soc_2020", C.soc4_prefix(code).alias("soc4_prefix"), C.soc4_regex(code).alias("soc4"),
        C.soc4_regex(code).isNotNull().alias("valid"),
    )


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.conform_schema(Tables(spark, tables_dir).raw_adverts())


def screen_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the usable rows of the feed and those set aside with their faults; report both per collection run."""
    tables = Tables(spark, tables_dir)
    ws = Workspace(spark, tables)
    screened = SC.screen_adverts(tables.raw_adverts())
    storage.publish_version(screened.filter(F.size("faults") == 0), ws.path("feed", "accepted"))
    storage.publish_version(screened.filter(F.size("faults") > 0), ws.path("feed", "set_aside"))
    parts = [storage.read_latest(spark, ws.path("feed", name)).select("run_id", "faults") for name in ("accepted", "set_aside")]
    return SC.screening_report(parts[0].union(parts[1]))


KEYWORD_CODES = ("2133", "2134", "2135", "2136", "2421", "2424")
# Sentence appended to adverts of data occupations when planting a signal (leading space kept).
KEYWORD_TEXT = (" Keywords: data analytics, python programming, sql database management, "
                "machine learning, statistical modeling, dashboard visualization.")


def append_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.append_keywords(Tables(spark, tables_dir).raw_adverts(), KEYWORD_CODES, KEYWORD_TEXT)


def read_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).census()


def read_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark-year (2023) accounts in millions."""
    return Tables(spark, tables_dir).accounts()


# --- adverts, vacancies and occupations ---------------------------------------

def link_vacancies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vacancy behind every posting of the feed, whatever its date or code."""
    return link_postings(Tables(spark, tables_dir).raw_adverts())


def similar_occupations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten occupations whose adverts use the most similar phrases, for each occupation."""
    return most_similar_occupations(Tables(spark, tables_dir).adverts())


def code_missing_occupations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The likeliest code for every posting without one that the census knows.

    Coded postings whose job id ends in 7 are coded again, unseen, to tell how
    far the codes can be trusted.
    """
    tables = Tables(spark, tables_dir)
    code = F.regexp_extract(F.regexp_replace("description", "^" + T.WHITE_SPACE + "+", ""), "^([0-9]{4})", 1)
    usable = tables.census().select(F.when(code != "", code).alias("soc4"))
    return likeliest_occupations(tables.raw_adverts(), usable, F.col("job_id").endswith("7"))


# --- text ---------------------------------------------------------------------

def learn_word_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn vectors for the adverts' own words and publish them in the form of the supplied ones."""
    tables = Tables(spark, tables_dir)
    path = Workspace(spark, tables).path("learned_word_vectors")
    learned = materialize(learn_vectors(tables.adverts()))
    storage.publish_version(learned.select("word", "vector"), path)
    return learned.select("word", "adverts").join(storage.read_latest(spark, path), "word")


def extract_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.extract_phrases(Tables(spark, tables_dir).adverts())


def clean_phrases_truncate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.extract_phrases(Tables(spark, tables_dir).adverts(), mode="truncate")


def score_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    occ = P.extract_phrases(t.adverts())
    return P.score_phrases(occ.select("phrase"), t.vectors())


def pack_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _final(spark, tables_dir).packed.select(*PACKED)


def explode_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _final(spark, tables_dir).exploded.select(*EXPLODED)


def filter_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.filter_similarity(_final(spark, tables_dir).exploded, 0.35).select(*EXPLODED)


def job_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.job_features(_final(spark, tables_dir).packed, 0.45)


def reduce_job_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.reduce_job_features(_final(spark, tables_dir).packed, 0.45)


def count_data_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.count_data_phrases(_final(spark, tables_dir).exploded, 0.50)


def debug_phrases(spark: SparkSession, tables_dir: str, fraction: float = 0.0001, seed: int = 42) -> DataFrame:
    """All scored phrase rows of a tiny Bernoulli sample of advert rows."""
    t = Tables(spark, tables_dir)
    sample = SM.sample_uniform(t.adverts(), fraction, seed)
    packed = P.pack_phrases(sample, t.vectors())
    return P.explode_phrases(packed).select(*EXPLODED)


def stage_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _final(spark, tables_dir)
    return R.stage_profile(run.adverts, run.packed)


def extract_phrases_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restartable extraction: stored packed phrases of 2020-2025, skipping finished years."""
    t = Tables(spark, tables_dir)
    return extract_phrases_by_year(spark, t, Workspace(spark, t)).select(*PACKED)


# --- vocabulary ---------------------------------------------------------------

def coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.coverage_report(_final(spark, tables_dir).packed, 0.35, REVISED_ANCHORS)


def term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.term_frequency(_final(spark, tables_dir).stats)


def group_term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.group_term_frequency(_final(spark, tables_dir).stats)


def term_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.term_lift(_final(spark, tables_dir).stats)


def learn_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The learned vocabulary (final preset), published as a version and read back."""
    run = _final(spark, tables_dir, publish=True)
    return storage.read_latest(spark, _publish_path(run, "learned_vocabulary", run.learned))


def _publish_path(run: Run, name: str, df: DataFrame) -> str:
    base = run.ws.path(run.preset.name, name)
    storage.publish_version(df, base)
    return base


def term_usage_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly use of each polished vocabulary term (final preset)."""
    run = _final(spark, tables_dir)
    return W.term_usage_by_year(run.packed, run.polished, 0.35)


def occupation_intensity_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The occupation summary per region, with one vocabulary learned on all regions together."""
    run = _sensitive(spark, tables_dir)
    adverts = run.tables.adverts(run.preset.years, extra_columns=["region"])
    return K.occupation_summary_by_region(adverts, run.flagged)


def vocabulary_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vocabulary of each single year against the one learned on all years."""
    return W.vocabulary_stability(_sensitive(spark, tables_dir).packed, 0.35, 10.0, LOW_COUNT)


def gold_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _final(spark, tables_dir).gold


def polish_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _final(spark, tables_dir).polished


def vocabulary_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _final(spark, tables_dir)
    return R.vocabulary_funnel(run.stats, run.learned, run.polished)


def top_terms_by_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _final(spark, tables_dir)
    return R.top_terms_by_volume(run.learned, run.polished, 30)


def top_terms_by_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_terms_by_lift(_final(spark, tables_dir).polished, 100)


# --- classification -----------------------------------------------------------

def match_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _final(spark, tables_dir)
    return K.match_vocabulary(run.packed, run.polished, 0.35)


def count_distinct_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _final(spark, tables_dir)
    return K.count_distinct_terms(K.match_vocabulary(run.packed, run.polished, 0.35))


def flag_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _final(spark, tables_dir)
    counts = K.count_distinct_terms(K.match_vocabulary(run.packed, run.polished, 0.35))
    return K.flag_jobs(counts, 3, REVISED_ANCHORS)


def restore_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _final(spark, tables_dir).flagged


def occupation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (year, soc4) summary of the final preset, published as a version and read back."""
    return _final(spark, tables_dir, publish=True).occupations


def top_occupations_by_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_occupations_by_share(_final(spark, tables_dir).occupations, 20)


def top_occupations_by_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_occupations_by_volume(_final(spark, tables_dir).occupations, 20)


def top_jobs_by_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    feats = P.job_features(_final(spark, tables_dir).packed, 0.45)
    return R.top_jobs_by_similarity(feats, 2024, 10)


def melt_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    occ = _final(spark, tables_dir).occupations
    return R.melt_categories(R.top_occupations_by_share(occ, 20), R.top_occupations_by_volume(occ, 20))


def threshold_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many adverts count as data-intensive at each score floor and phrase count."""
    return K.threshold_calibration(_final(spark, tables_dir).packed)


def intensity_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which occupations moved data intensity from year to year, by spread or by mix."""
    return TR.intensity_change_drivers(_sensitive(spark, tables_dir).occupations)


def repost_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly data intensity with every posting, with first postings only and without reposted adverts."""
    run = _sensitive(spark, tables_dir)
    return RP.repost_effect(run.packed, run.polished)


def arrival_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each month's adverts and data intensity are revised as late adverts arrive."""
    run = _sensitive(spark, tables_dir)
    return TR.arrival_revisions(run.packed, run.flagged)


def publish_versioned_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the final occupation summary as a new version; return the latest version."""
    run = _final(spark, tables_dir)
    ws = Workspace(spark, run.tables)
    base = ws.path("final", "published_occupation_summary")
    storage.publish_version(run.occupations, base)
    return storage.read_latest(spark, base)


# --- sectors ------------------------------------------------------------------

def unpivot_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).census_cells()


def group_divisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.group_divisions(Tables(spark, tables_dir).census_cells())


def census_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.census_weights(S.group_divisions(Tables(spark, tables_dir).census_cells()))


def weight_sum_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.weight_sum_check(census_weights(spark, tables_dir))


def weight_sum_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.weight_sum_extremes(weight_sum_check(spark, tables_dir), 20)


def attach_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _final(spark, tables_dir).attached


def allocate_to_sectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _final(spark, tables_dir)
    run.report_missing_occupations()
    return run.sectors


def missing_occupation_adverts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year: adverts of occupations the census lacks, lost by the allocation (final preset)."""
    return S.missing_occupation_adverts(_final(spark, tables_dir).attached)


def open_vacancies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily stock of open and of data-intensive adverts per sector."""
    run = _sensitive(spark, tables_dir)
    adverts = run.tables.adverts(run.preset.years, extra_columns=["imputed_expiration_date"])
    return ST.open_vacancies(adverts, run.flagged, run.weights)


def validate_sector_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.validate_sector_summary(S.allocate_to_sectors(_final(spark, tables_dir).attached, keep_null_sector=True))


def map_soc_to_section(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.map_soc_to_section(Tables(spark, tables_dir).raw_adverts())


def group_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    sections = S.map_soc_to_section(t.raw_adverts()).filter(F.col("section").isNotNull()).select(
        F.col("section").alias("value"))
    codes = t.raw_accounts().select(F.col("SIC_Code").alias("value"))
    return S.group_sections(sections.unionByName(codes))


def _features_run(spark, tables_dir, publish: bool = False) -> Run:
    return Run(spark, tables_dir, "features", publish=publish)


def sector_summary_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _features_run(spark, tables_dir)
    return S.sector_summary_rule(run.job_features, LEGACY_ANCHORS, 1)


def reaggregate_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.reaggregate_shares(sector_summary_rule(spark, tables_dir))


def unmatched_sectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _final(spark, tables_dir)
    return V.unmatched_sectors(run.sectors, run.tables.accounts(2023, POUNDS))


# --- valuation ----------------------------------------------------------------

ACCOUNTS_JOINED = ["year", "sector", "total_jobs", "any_data_intensive_jobs", "total_data_share",
                   "data_entry_share", "database_share", "data_analytics_share", "gva", "comp_emp"]
WITH_ALPHA = ["year", "sector", "gva", "comp_emp", "total_data_share", "data_entry_share", "database_share",
              "data_analytics_share", "alpha_low", "alpha_sector"]


def attach_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _final(spark, tables_dir)
    return V.attach_accounts(run.sectors, run.accounts).select(*ACCOUNTS_JOINED)


def attach_alpha(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _final(spark, tables_dir).with_alpha.select(*WITH_ALPHA)


def value_capitalisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = V.value_capitalisation(_final(spark, tables_dir).with_alpha, CAPITALISATION_RATES["Central"], "null")
    return out.select("year", "sector", "data_entry_labour_value", "database_labour_value",
                      "data_analytics_labour_value", "data_entry_investment", "database_investment",
                      "data_analytics_investment", "total_data_investment", "data_investment_share_of_gva")


def value_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = V.value_components(_final(spark, tables_dir).with_alpha)
    return out.select("year", "sector", "inv_entry_low", "inv_database_low", "inv_analytics_low",
                      "total_investment_low", "inv_entry_sector", "inv_database_sector",
                      "inv_analytics_sector", "total_investment_sector", "investment_share_gva_low",
                      "investment_share_gva_sector")


def value_mixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = V.value_mixed(_final(spark, tables_dir).with_alpha)
    return out.select("year", "sector", "total_investment_sector", "total_investment_low",
                      "share_gva_sector", "share_gva_low")


def value_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = V.value_total(_final(spark, tables_dir).with_alpha)
    return out.select("year", "sector", "inv_entry", "inv_db", "inv_ana", "total_investment_sector", "inv_low_tot")


def share_of_gva(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = V.share_of_gva(V.value_total(_final(spark, tables_dir).with_alpha), "zero")
    return out.select("year", "sector", "gva", "inv_share_gva_sector", "inv_share_gva_low")


def valuation_formula_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.valuation_formula_comparison(_final(spark, tables_dir).with_alpha)


# --- presets ------------------------------------------------------------------

def _preset_job(name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return Run(spark, tables_dir, name, publish=True).valuation
    job.__name__ = f"data_investment_{name}"
    job.__doc__ = f"The {name} preset end to end, with stored stages; one row per (year, sector)."
    return job


data_investment_final = _preset_job("final")
data_investment_census = _preset_job("census")
data_investment_threshold = _preset_job("threshold")
data_investment_dictionary_v1 = _preset_job("dictionary_v1")
data_investment_dictionary_v2 = _preset_job("dictionary_v2")
data_investment_features = _preset_job("features")


def data_investment_from_exports(spark: SparkSession, exports_dir: str, vectors_path: str) -> DataFrame:
    """The census preset end to end on CSV exports of adverts, census matrix and accounts."""
    return Run(spark, ExportedTables(spark, exports_dir, vectors_path), "census", publish=True).valuation


def preset_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = Workspace(spark, Tables(spark, tables_dir))
    frames = []
    for name in PRESETS:
        frames.append((name, Run(spark, tables_dir, name, reuse=True, workspace=ws).valuation))
    return R.preset_comparison(frames)


def _final_valuation(spark, tables_dir) -> DataFrame:
    """The latest published final valuation for these inputs, built when absent."""
    return Run(spark, tables_dir, "final", reuse=True).valuation


def economy_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.economy_totals(_final_valuation(spark, tables_dir))


def investment_uncertainty(spark: SparkSession, tables_dir: str, resamples: int = 500, seed: int = 42) -> DataFrame:
    """Yearly data investment as a share of GVA with its sampling error."""
    run = _sensitive(spark, tables_dir)
    return U.investment_uncertainty(run.valuation, run.occupations, run.weights, run.accounts, resamples, seed)


def anchor_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Investment with the vocabulary learned without each anchor occupation in turn."""
    run = _sensitive(spark, tables_dir)
    p = run.preset
    vocabularies = materialize(AN.vocabularies_without_each(run.packed, run.vectors, p.min_sim, p.min_lift, p.min_count, p.min_gold, p.anchors))
    occupations = AN.occupations_by_vocabulary(run.packed, vocabularies, p.min_sim, p.intensive_at, p.anchors)
    return AN.anchor_sensitivity(vocabularies, occupations, run.weights, run.accounts, p.anchors)


def data_investment_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Investment valued with each year's own accounts, and what changed it.

    Years and sectors that have adverts but no usable accounts are published
    as ``years_without_accounts``.
    """
    run = _sensitive(spark, tables_dir)
    accounts = run.tables.accounts(None, POUNDS)
    storage.publish_version(TR.without_accounts(run.sectors, accounts), run.ws.path(run.key, "years_without_accounts"))
    return TR.investment_series(run.sectors, accounts)


def intensity_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir, "final", reuse=True)
    return R.intensity_trend(run.occupations, run.valuation)


def alpha_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.alpha_bounds(_final_valuation(spark, tables_dir), ALPHA_LOW, ALPHA_FALLBACK)


def capitalisation_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = Run(spark, tables_dir, "features", reuse=True).valuation
    return V.capitalisation_sensitivity(rows).select(
        "year", "alpha_scenario", "total_data_investment", "total_gva", "data_investment_share_of_gva")


def markup_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.markup_sensitivity(Run(spark, tables_dir, "census", reuse=True).valuation)


def ordered_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    valued = _final_valuation(spark, tables_dir)
    sens = capitalisation_sensitivity(spark, tables_dir)
    return R.ordered_report(valued, sens)


def melt_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.melt_scenarios(economy_totals(spark, tables_dir))


def pivot_sector_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.pivot_sector_year(_final_valuation(spark, tables_dir))


def pivot_scenario_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.pivot_scenario_band(capitalisation_sensitivity(spark, tables_dir))


def audit_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leading rows of the final run's tables as JSON, also written as one text file."""
    run = Run(spark, tables_dir, "final", reuse=True)
    snap = R.audit_snapshot(run.vocabulary, run.weights, run.occupations, run.valuation, 2024, 50)
    path = run.ws.path("final", "audit", storage.new_version_id())
    snap.coalesce(1).select(F.to_json(F.struct("dataset", "rank", "row_json")).alias("value")) \
        .write.mode("errorifexists").text(path)
    return spark.read.text(path).select(F.from_json("value", "dataset string, rank int, row_json string")
                                        .alias("r")).select("r.*")


# --- sampling and preparation -------------------------------------------------

def sample_uniform(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    return SM.sample_uniform(Tables(spark, tables_dir).adverts(), fraction, seed)


def sample_stratified(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    return SM.sample_stratified(Tables(spark, tables_dir).adverts(), "soc_2020", fraction, seed)


BALANCED_POOL = ("2133", "2134", "2135", "2136", "2421", "2424", "4112", "4121", "5245", "5243", "1137", "1254")


def assign_balanced(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = Tables(spark, tables_dir).raw_adverts().select("job_id", "date", "full_text")
    return SM.assign_balanced(raw, BALANCED_POOL, 42)


# --- reference SQL (DuckDB, tables registered as views under their names) -----

ADVERT_UNIVERSE_SQL = """
SELECT job_id, CAST(date AS DATE) AS date, CAST(year(CAST(date AS DATE)) AS INTEGER) AS year,
       CAST(month(CAST(date AS DATE)) AS INTEGER) AS month, soc_2020, job_title, full_text
FROM adverts
WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_cast(date AS DATE) IS NOT NULL
  AND year(try_cast(date AS DATE)) BETWEEN 2020 AND 2025
"""

NONEMPTY_TEXT_SQL = f"""
SELECT * FROM ({ADVERT_UNIVERSE_SQL}) WHERE full_text IS NOT NULL AND length(full_text) > 0
"""

SOC4_MODES_SQL = f"""
SELECT job_id, soc_2020, substr(soc_2020, 1, 4) AS soc4_prefix,
       nullif(regexp_extract(soc_2020, '([0-9]{{4}})', 1), '') AS soc4,
       nullif(regexp_extract(soc_2020, '([0-9]{{4}})', 1), '') IS NOT NULL AS valid
FROM ({ADVERT_UNIVERSE_SQL})
"""

CENSUS_CODES_SQL = """
SELECT occupation_description AS description,
       nullif(regexp_extract(occupation_description, '^([0-9]{4})', 1), '') AS soc4,
       regexp_replace(
         CASE WHEN regexp_matches(occupation_description, '^[0-9]{4}') THEN substr(occupation_description, 5)
              ELSE occupation_description END,
         '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') AS title
FROM census_matrix
"""

BENCHMARK_ACCOUNTS_SQL = """
SELECT CAST(trim(year) AS INTEGER) AS year, upper(trim(SIC_Code)) AS sector,
       CASE WHEN regexp_full_match(trim(GVA_basic_prices), '[+-]?[0-9]+(\\.[0-9]+)?')
            THEN CAST(trim(GVA_basic_prices) AS DOUBLE) END AS gva,
       CASE WHEN regexp_full_match(trim(COMP_EMP), '[+-]?[0-9]+(\\.[0-9]+)?')
            THEN CAST(trim(COMP_EMP) AS DOUBLE) END AS comp_emp
FROM supply_use WHERE trim(year) = '2023'
"""

FEED_SCREENING_SQL = """
WITH found AS (
  SELECT run_id, row_number() OVER (PARTITION BY posting_id) > 1 AS repeated,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END AS day,
         coalesce(regexp_matches(soc_2020, '[0-9]{4}'), false) AS coded, coalesce(length(full_text), 0) = 0 AS no_text
  FROM adverts
), faults AS (
  SELECT run_id, repeated, day IS NULL AS bad_date, coalesce(year(day) NOT BETWEEN 2020 AND 2025, false) AS other_year,
         NOT coded AS no_code, no_text
  FROM found
)
SELECT run_id, count(*) AS delivered,
       count(*) FILTER (NOT (repeated OR bad_date OR other_year OR no_code OR no_text)) AS accepted,
       count(*) FILTER (repeated) AS repeated, count(*) FILTER (bad_date) AS bad_date, count(*) FILTER (other_year) AS other_year,
       count(*) FILTER (no_code) AS no_code, count(*) FILTER (no_text) AS no_text
FROM faults GROUP BY run_id
"""

SECTION_RULE_SQL = """
SELECT soc_2020, CASE substr(trim(soc_2020), 1, 1)
    WHEN '1' THEN 'M' WHEN '2' THEN 'M' WHEN '3' THEN 'J' WHEN '4' THEN 'N' WHEN '5' THEN 'F'
    WHEN '6' THEN 'Q' WHEN '7' THEN 'G' WHEN '8' THEN 'C' WHEN '9' THEN 'N' END AS section
FROM (SELECT DISTINCT soc_2020 FROM adverts)
"""

KEYWORD_APPEND_SQL = f"""
SELECT job_id, soc_2020,
       CASE WHEN soc_2020 IN ('2133', '2134', '2135', '2136', '2421', '2424')
            THEN coalesce(full_text, '') || '{KEYWORD_TEXT}' ELSE full_text END AS full_text
FROM adverts
"""

CENSUS_CELLS_SQL = """
SELECT soc4, CAST(substr(division, 5, 2) AS INTEGER) AS sic2,
       CAST(replace(cell, ',', '') AS BIGINT) AS n
FROM (
  UNPIVOT (SELECT nullif(regexp_extract(occupation_description, '^([0-9]{4})', 1), '') AS soc4,
                  COLUMNS('^div_[0-9][0-9]$') FROM census_matrix)
  ON COLUMNS('^div_[0-9][0-9]$') INTO NAME division VALUE cell
)
WHERE soc4 IS NOT NULL AND regexp_full_match(replace(cell, ',', ''), '[0-9]+')
  AND CAST(replace(cell, ',', '') AS BIGINT) > 0
"""
