"""End-to-end runs of the method, one preset at a time.

A :class:`Run` chains the operators of one preset.  The expensive shared
stage, packed phrases, is stored in a :class:`Workspace` per year and month
(restartable, and reused by every later run over the same inputs).  Published
runs also store the vocabulary, summaries and valuation as immutable versions
behind a latest pointer; otherwise small shared stages are checkpointed.  Both
cut the lineage, so no stage is recomputed by the stages that reuse it.
"""

from __future__ import annotations

from dataclasses import asdict
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ADVERT_YEARS, PRESETS, STOP_WORDS, TARGET_WORD, Preset
from ..functions import text as T
from ..operators import classify as K
from ..operators import phrases as P
from ..operators import sectors as S
from ..operators import valuation as V
from ..operators import vocabulary as W
from ..session import materialize, work_dir
from ..sources import storage
from .tables import Tables

FINAL_COLUMNS = [
    "year", "sector", "total_jobs", "any_data_intensive_jobs", "data_entry_share", "database_share",
    "data_analytics_share", "total_data_share", "gva", "comp_emp", "alpha_low", "alpha_sector",
    "inv_entry", "inv_db", "inv_ana", "inv_low_tot", "total_investment_sector",
    "inv_share_gva_sector", "inv_share_gva_low",
]
CENSUS_COLUMNS = [
    "year", "sector", "gva", "comp_emp", "total_jobs", "data_entry_share", "database_share",
    "data_analytics_share", "total_data_share", "alpha_low", "alpha_sector", "total_investment_low",
    "investment_share_gva_low", "total_investment_sector", "investment_share_gva_sector",
]
MIXED_COLUMNS = [
    "year", "sector", "gva", "comp_emp", "total_jobs", "any_data_intensive_jobs", "data_entry_share",
    "database_share", "data_analytics_share", "total_data_share", "alpha_sector",
    "total_investment_sector", "total_investment_low", "share_gva_sector", "share_gva_low",
]
FEATURE_COLUMNS = [
    "year", "sector", "total_jobs", "data_entry_share", "database_share", "data_analytics_share",
    "total_data_share", "gva", "comp_emp", "data_entry_investment", "database_investment",
    "data_analytics_investment", "total_data_investment", "data_investment_share_of_gva",
]


# Part of the key of every stored stage; raise it when a formula changes.
METHOD_VERSION = 3
DAYS_OF_MONTH = 31


class Workspace:
    """Where a run stores its stages, under ``<work folder>/workgauge``.

    Stored stages are keyed by the files they were made from (path, size and
    modification time), so changed inputs never meet old results.  Packed
    phrases depend on the adverts and word vectors only.
    """

    def __init__(self, spark: SparkSession, tables: Tables, root: str | None = None):
        self.spark = spark
        self.tables = tables
        self.root = (root or f"{work_dir(spark)}/workgauge").rstrip("/")

    def table_id(self, name: str) -> int | None:
        row = storage.files_id(self.tables.files(name)).first()
        return row["id"] if row else None

    @cached_property
    def vectors_id(self) -> int | None:
        return self.table_id("word_vectors")

    @cached_property
    def inputs_id(self) -> str:
        names = ("adverts", "census_matrix", "supply_use")
        return storage.config_hash({"root": self.tables.root, "method": METHOD_VERSION, "vectors": self.vectors_id,
                                    "tables": {n: self.table_id(n) for n in names}})

    def advert_years(self) -> dict[int, str]:
        """An id of the advert files that hold each year."""
        return {r["year"]: str(r["id"]) for r in storage.files_id(self.tables.advert_files(), "year").collect()}

    def path(self, *parts: str) -> str:
        return "/".join([self.root, self.inputs_id, *parts])


PACKED_SCHEMA = ("job_id string, date date, soc_2020 string, posting_id string, collected_at timestamp, n_phrases int, "
                 "phrases array<struct<pos:int,phrase:string,sim:double>>, year int, month int")


def packed_dataset(spark: SparkSession, workspace: Workspace, mode: str = "digits",
                   target: str = TARGET_WORD) -> storage.YearlyDataset:
    """The stored packed phrases for one chunker configuration."""
    cfg = {"step": "packed_phrases", "mode": mode, "target": target, "stop_words": STOP_WORDS,
           "cut": T.CUT_CHARS, "stop": T.stop_word_pattern(), "method": METHOD_VERSION,
           "vectors": workspace.vectors_id, "root": workspace.tables.root}
    return storage.YearlyDataset(spark, f"{workspace.root}/packed_phrases/{storage.config_hash(cfg)}")


def store_phrase_rows(spark: SparkSession, workspace: Workspace, packed: DataFrame, years) -> None:
    """Store scored phrase rows by year and day (one folder per posting date), for readers of single days.

    Packed phrases lie together by month, so the tasks that read them write few
    files per day and no phrase row is shuffled or sorted.  A year is written again when
    its packed phrases have been replaced.
    """
    source = packed_dataset(spark, workspace)
    ds = storage.YearlyDataset(spark, source.base + "_rows_by_day", partition_by=("year", "date"))
    years = sorted(set(years))
    versions = {y: m["version"] for y, m in source.current().items()}
    done = ds.completed_years(versions)
    pending = [y for y in years if y not in done]
    if pending:
        rows = packed.filter(F.col("year").isin(pending)).select(
            "year", "date", "job_id", "soc_2020", P.ROW_ID, F.inline("phrases"))
        ds.write_years(rows, pending, versions, is_gathered=True, folders_per_file=DAYS_OF_MONTH)


def extract_phrases_by_year(spark: SparkSession, tables: Tables, workspace: Workspace,
                            years=ADVERT_YEARS, force: bool = False, mode: str = "digits",
                            target: str = TARGET_WORD, years_per_job: int = 1) -> DataFrame:
    """Score and pack every advert's phrases, stored by year and month.

    A year whose output is complete for the same parameters and advert files is
    skipped unless ``force``.  Pending years are extracted ``years_per_job`` at a
    time; more years in a job score phrases they share once, but are lost
    together when it fails.  A failing job raises and leaves what was stored
    before in place.  Returns the stored rows of ``years``.
    """
    ds = packed_dataset(spark, workspace, mode, target)
    years = sorted(set(years))
    inputs = workspace.advert_years()
    done = set() if force else ds.completed_years(inputs)
    pending = [y for y in years if y not in done]
    vectors = tables.vectors()
    for i in range(0, len(pending), years_per_job):
        chunk = pending[i:i + years_per_job]
        # Scored phrases take several times the room of the text, so adverts are gathered before.
        adverts = ds.gathered(tables.adverts(chunk, P.POSTING).drop("job_title"))
        packed = P.pack_phrases(adverts, vectors, mode, target, is_spread=True)
        try:
            ds.write_years(packed.drop(P.ROW_ID), chunk, inputs, is_gathered=packed.in_place)
        finally:
            packed.release()
    stored = ds.read(years)
    if stored is None:
        stored = spark.createDataFrame([], PACKED_SCHEMA)
    stored = stored.select(*P.META, *P.POSTING, "n_phrases", "phrases")
    return P.with_row_ids(stored)


def _publish(ws: Workspace, df: DataFrame, publish: bool, *parts: str) -> DataFrame:
    """Publish a stage as a version and read it back, or checkpoint it when not publishing.

    Either way the stage is materialised once and its lineage cut, so later
    stages that use it several times (scalar subqueries, size checks, joins)
    do not recompute it.
    """
    if not publish:
        return materialize(df)
    storage.publish_version(df, ws.path(*parts))
    return storage.read_latest(ws.spark, ws.path(*parts))


class Run:
    """One preset over one set of tables; stages are built on first use.

    Packed phrases are always stored in the workspace (and reused by later
    runs over the same inputs).  With ``publish`` the vocabulary, job
    features, summaries and valuation are published as versions under a key
    that hashes the preset's parameters; otherwise they are checkpointed.
    With ``reuse`` a stage whose latest published version exists is read
    through the pointer instead of being built again.
    """

    def __init__(self, spark: SparkSession, tables_dir: str | Tables, preset: str | Preset = "final",
                 publish: bool = False, workspace: Workspace | None = None, force: bool = False,
                 reuse: bool = False, **overrides):
        self.spark = spark
        self.tables = tables_dir if isinstance(tables_dir, Tables) else Tables(spark, tables_dir)
        p = PRESETS[preset] if isinstance(preset, str) else preset
        self.preset = p.with_(**overrides) if overrides else p
        self.ws = workspace or Workspace(spark, self.tables)
        self.publish = publish or reuse
        self.reuse = reuse
        self.force = force
        self.key = f"{self.preset.name}-{storage.config_hash(asdict(self.preset))}"

    def _stage(self, name: str, build) -> DataFrame:
        """A published stage: the latest version when reusing and one exists, else built now."""
        if self.reuse:
            path = storage.latest_version(self.spark, self.ws.path(self.key, name))
            if path is not None:
                return self.spark.read.parquet(path)
        return _publish(self.ws, build(), self.publish, self.key, name)

    # --- text -----------------------------------------------------------------
    @cached_property
    def adverts(self) -> DataFrame:
        return self.tables.adverts(self.preset.years)

    @cached_property
    def vectors(self) -> DataFrame:
        return self.tables.vectors()

    @cached_property
    def packed(self) -> DataFrame:
        years = self.preset.years
        return extract_phrases_by_year(self.spark, self.tables, self.ws, years, self.force, years_per_job=len(years))

    @cached_property
    def exploded(self) -> DataFrame:
        return P.explode_phrases(self.packed)

    # --- vocabulary -----------------------------------------------------------
    @cached_property
    def stats(self) -> DataFrame:
        return W.term_statistics(self.packed, self.preset.min_sim, self.preset.anchors)

    @cached_property
    def learned(self) -> DataFrame:
        p = self.preset
        return materialize(W.learn_vocabulary(self.stats, p.min_sim, p.min_lift, p.min_count))

    @cached_property
    def gold(self) -> DataFrame:
        return W.gold_similarity(self.learned, self.vectors)

    @cached_property
    def polished(self) -> DataFrame:
        return materialize(W.polish_vocabulary(self.learned, self.gold, self.preset.min_gold))

    @cached_property
    def vocabulary(self) -> DataFrame:
        """The vocabulary used for flags: polished when the preset polishes."""
        build = lambda: self.polished if self.preset.min_gold is not None else self.learned
        return self._stage("vocabulary", build) if self.publish else build()

    # --- classification -------------------------------------------------------
    @cached_property
    def job_features(self) -> DataFrame:
        return self._stage("job_features", lambda: P.job_features(self.packed, self.preset.min_sim))

    @cached_property
    def reduced(self) -> DataFrame:
        """Features per dated advert; the phrase rows behind them are stored by day."""
        store_phrase_rows(self.spark, self.ws, self.packed, self.preset.years)
        return self._stage("job_features", lambda: P.reduce_job_features(self.packed, self.preset.min_sim))

    @cached_property
    def flagged(self) -> DataFrame:
        """One row per counted advert with soc4 and the four 0/1 flags."""
        p = self.preset
        if p.flag_mode == "distinct_terms":
            return K.classify_by_terms(self.packed, self.vocabulary, p.min_sim, p.intensive_at,
                                       p.anchors, p.soc_mode)
        if p.daily_phrase_rows:
            return K.flag_occurrence_counts(self.reduced, "n_chunks_data", p.intensive_at, p.anchors, p.soc_mode)
        if p.industry == "rule":
            return K.flag_occurrence_counts(self.job_features, "n_chunks_data", p.intensive_at, p.anchors,
                                            p.soc_mode)
        counts = P.count_data_phrases(self.exploded, p.min_sim)
        return K.flag_occurrence_counts(counts, "n_data_phrases", p.intensive_at, p.anchors, p.soc_mode)

    @cached_property
    def occupations(self) -> DataFrame:
        return self._stage("occupation_summary", lambda: K.occupation_summary(self.flagged))

    # --- sectors --------------------------------------------------------------
    @cached_property
    def weights(self) -> DataFrame:
        return S.census_weights(S.group_divisions(self.tables.census_cells()))

    @cached_property
    def attached(self) -> DataFrame:
        return S.attach_weights(self.occupations, self.weights)

    @cached_property
    def sectors(self) -> DataFrame:
        if self.preset.industry == "rule":
            return S.reaggregate_shares(S.section_summary_from_occupations(self.occupations))
        if self.publish:
            self.report_missing_occupations()
        allocated = S.allocate_to_sectors(self.attached)
        if self.preset.reaverage:
            allocated = _reaverage(allocated)
        return self._stage("sector_summary", lambda: allocated) if self.publish else allocated

    def report_missing_occupations(self) -> DataFrame:
        """Publish, per year, the adverts of occupations that the census lacks."""
        return _publish(self.ws, S.missing_occupation_adverts(self.attached), True, self.key, "missing_occupations")

    @cached_property
    def accounts(self) -> DataFrame:
        return self.tables.accounts(self.preset.accounts_year, self.preset.money_scale)

    @cached_property
    def with_alpha(self) -> DataFrame:
        return V.attach_alpha(V.attach_accounts(self.sectors, self.accounts))

    # --- valuation ------------------------------------------------------------
    @cached_property
    def valuation(self) -> DataFrame:
        p = self.preset
        if self.reuse:
            path = storage.latest_version(self.spark, self.ws.path(self.key, "valuation"))
            if path is not None:
                return self.spark.read.parquet(path)
        base = self.with_alpha
        if p.valuation == "total":
            out = V.share_of_gva(V.value_total(base)).select(*FINAL_COLUMNS)
        elif p.valuation == "components":
            out = V.value_components(base).select(*CENSUS_COLUMNS)
        elif p.valuation == "mixed":
            out = V.value_mixed(base).select(*MIXED_COLUMNS)
        elif p.valuation == "capitalisation":
            out = V.value_capitalisation(base, on_zero="null").select(*FEATURE_COLUMNS)
        else:
            raise ValueError(f"unknown valuation {p.valuation!r}")
        if self.publish:
            # Checked before it is published, so that readers keep the last good version.
            out = materialize(out)
            if out.isEmpty():
                raise RuntimeError(f"preset {p.name}: no sector rows joined the accounts")
        out = _publish(self.ws, out, self.publish, self.key, "valuation")
        if self.publish:
            _publish(self.ws, self.unmatched_sectors(), True, self.key, "lost_sectors")
        return out

    def unmatched_sectors(self) -> DataFrame:
        return V.unmatched_sectors(self.sectors, self.accounts)


def _reaverage(allocated: DataFrame) -> DataFrame:
    """Job-weighted mean shares per (year, sector) (one row per sector in, one out)."""
    shares = ["total_data_share", "data_entry_share", "database_share", "data_analytics_share"]
    agg = allocated.groupBy("year", "sector").agg(
        F.sum("total_jobs").alias("total_jobs"),
        F.sum("any_data_intensive_jobs").alias("any_data_intensive_jobs"),
        *[F.sum(F.col(s) * F.col("total_jobs")).alias(f"_w_{s}") for s in shares],
    )
    den = F.when(F.col("total_jobs") == 0, F.lit(1.0)).otherwise(F.col("total_jobs"))
    return agg.select("year", "sector", "total_jobs", "any_data_intensive_jobs",
                      *[(F.col(f"_w_{s}") / den).alias(s) for s in shares])
