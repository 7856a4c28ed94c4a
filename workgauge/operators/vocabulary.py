"""Learning the data vocabulary from phrase usage in anchor occupations.

``V`` is the set of scored phrase occurrences, all years pooled, with
``sim >= min_sim`` and a valid four-digit code.  All counts are of distinct
advert ids within ``V``.  A phrase's lift (relative share) is the largest ratio,
over the anchor groups, of its usage share within the group to its usage share
in the whole economy.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import CATEGORIES, GOLD_TERMS, REVISED_ANCHORS, TARGET_WORD
from ..functions import codes as C
from ..functions import vectors as V
from ..session import broadcast_if_small
from .phrases import explode_phrases, phrase_vectors

GROUP_COUNT = {"entry": "count_entry", "database": "count_db", "analytics": "count_ana"}
GROUP_SHARE = {"entry": "share_entry", "database": "share_db", "analytics": "share_ana"}
GROUP_VALID = {"entry": "valid_entry", "database": "valid_database", "analytics": "valid_analytics"}


def valid_occurrences(packed: DataFrame, min_sim: float, anchors=REVISED_ANCHORS,
                      soc_mode: str = "regex") -> DataFrame:
    """V: (year, job_id, phrase, sim, in_entry, in_database, in_analytics)."""
    occ = explode_phrases(packed).filter(F.col("sim") >= F.lit(min_sim))
    code = C.soc4(F.col("soc_2020"), soc_mode)
    occ = occ.withColumn("soc4", code).filter(F.col("soc4").isNotNull())
    return occ.select(
        "year", "job_id", "phrase", "sim",
        *[C.in_group(F.col("soc4"), anchors[g]).alias(f"in_{g}") for g in CATEGORIES],
    )


def _job_groups(valid: DataFrame) -> DataFrame:
    """One row per distinct job_id of V with the groups it reaches."""
    return valid.groupBy("job_id").agg(
        *[F.max(F.col(f"in_{g}").cast("int")).alias(f"in_{g}") for g in CATEGORIES]
    )


def universe_counts(valid: DataFrame) -> DataFrame:
    """One row: valid_universe and the per-group valid advert counts."""
    jobs = _job_groups(valid)
    return jobs.agg(
        F.count("*").alias("valid_universe"),
        F.count_if((F.col("in_entry") + F.col("in_database") + F.col("in_analytics")) > 0)
        .alias("valid_anchor_jobs"),
        *[F.sum(F.col(f"in_{g}")).cast("long").alias(GROUP_VALID[g]) for g in CATEGORIES],
    ).select(
        "valid_universe", "valid_anchor_jobs",
        *[F.coalesce(F.col(GROUP_VALID[g]), F.lit(0)).cast("long").alias(GROUP_VALID[g]) for g in CATEGORIES],
    )


def coverage_report(packed: DataFrame, min_sim: float = 0.35, anchors=REVISED_ANCHORS) -> DataFrame:
    """One-row data-quality and coverage log for vocabulary learning."""
    valid = valid_occurrences(packed, min_sim, anchors)
    uni = universe_counts(valid).select(F.struct("*").alias("u")).scalar()
    rows = packed.agg(
        F.count("*").alias("total_rows"),
        F.count_if(C.soc4_regex(F.col("soc_2020")).isNull()).alias("missing_soc4"),
    )
    return rows.select(
        "total_rows", "missing_soc4",
        uni["valid_universe"].alias("valid_universe"),
        uni["valid_anchor_jobs"].alias("valid_anchor_jobs"),
        *[uni[GROUP_VALID[g]].alias(GROUP_VALID[g]) for g in CATEGORIES],
        F.round(F.lit(100.0) * uni["valid_universe"]
                / F.when(F.col("total_rows") == 0, F.lit(1)).otherwise(F.col("total_rows")), 2)
        .alias("coverage_pct"),
    )


def _term_counts(valid: DataFrame) -> DataFrame:
    """Per phrase: distinct adverts overall and per group, and the occurrence mean.

    Occurrences are first reduced to distinct (phrase, job_id) with their count
    and score sum, so a hot phrase or a hot advert is combined map-side before
    any shuffle.
    """
    per_job = valid.groupBy("phrase", "job_id").agg(
        F.count("*").alias("_occ"),
        F.sum("sim").alias("_sim"),
        *[F.max(F.col(f"in_{g}").cast("int")).alias(f"in_{g}") for g in CATEGORIES],
    )
    return per_job.groupBy("phrase").agg(
        F.count("*").alias("global_count"),
        (F.sum("_sim") / F.sum("_occ")).alias("avg_sim"),
        *[F.sum(f"in_{g}").cast("long").alias(GROUP_COUNT[g]) for g in CATEGORIES],
    )


def _nonzero(c):
    return F.when(c == 0, F.lit(1)).otherwise(c)


def term_statistics(packed: DataFrame, min_sim: float = 0.35, anchors=REVISED_ANCHORS) -> DataFrame:
    """All per-phrase statistics of V: counts, shares and lift."""
    valid = valid_occurrences(packed, min_sim, anchors)
    uni = universe_counts(valid).select(F.struct("*").alias("u")).scalar()
    return with_lift(_term_counts(valid), lambda name: uni[name])


def with_lift(counts: DataFrame, universe, *keys: str) -> DataFrame:
    """Shares and lift of counted phrases; ``universe`` gives the column of a universe count."""
    n_all = _nonzero(universe("valid_universe"))
    cols = [
        *keys, "phrase", "global_count", "avg_sim",
        (F.col("global_count") / n_all).alias("share_economy"),
        *[F.col(GROUP_COUNT[g]) for g in CATEGORIES],
        *[(F.col(GROUP_COUNT[g]) / _nonzero(universe(GROUP_VALID[g]))).alias(GROUP_SHARE[g]) for g in CATEGORIES],
    ]
    # Exact lift numerators and denominators: count_g x N and N_g x global_count.
    for g in CATEGORIES:
        cols.append((F.col(GROUP_COUNT[g]).cast("decimal(38,0)") * n_all.cast("decimal(38,0)")).alias(f"_num_{g}"))
        cols.append((_nonzero(universe(GROUP_VALID[g])).cast("decimal(38,0)")
                     * F.col("global_count").cast("decimal(38,0)")).alias(f"_den_{g}"))
    stats = counts.select(*cols)
    lift = F.greatest(*[F.col(f"_num_{g}").cast("double") / F.col(f"_den_{g}").cast("double") for g in CATEGORIES])
    return stats.withColumn("relative_share", lift)


def term_frequency(stats: DataFrame) -> DataFrame:
    return stats.select("phrase", "global_count", "avg_sim", "share_economy")


def group_term_frequency(stats: DataFrame) -> DataFrame:
    return stats.select(
        "phrase", *[GROUP_COUNT[g] for g in CATEGORIES], *[GROUP_SHARE[g] for g in CATEGORIES]
    )


TERM_LIFT_COLUMNS = ["phrase", "global_count", "avg_sim", "share_economy",
                     "share_entry", "share_db", "share_ana", "relative_share"]


def term_lift(stats: DataFrame) -> DataFrame:
    return stats.select(*TERM_LIFT_COLUMNS)


def passes_lift(min_lift: float):
    """Exact inclusive lift test: some group has count_g x N >= min_lift x N_g x global_count.

    The threshold is taken as the exact fraction p / q of its decimal text and
    compared as count_g x N x q >= N_g x global_count x p in whole numbers.
    """
    frac = Fraction(str(min_lift))
    p = F.lit(frac.numerator).cast("decimal(38,0)")
    q = F.lit(frac.denominator).cast("decimal(38,0)")
    tests = [F.col(f"_num_{g}") * q >= F.col(f"_den_{g}") * p for g in CATEGORIES]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def is_learned(min_sim: float, min_lift: float, min_count: int):
    """Whether a phrase's statistics reach the lift, advert-count and mean-score thresholds (all inclusive)."""
    return passes_lift(min_lift) & (F.col("global_count") >= F.lit(min_count)) & (F.col("avg_sim") >= F.lit(min_sim))


def learn_vocabulary(stats: DataFrame, min_sim: float = 0.35, min_lift: float = 10.0,
                     min_count: int = 500) -> DataFrame:
    """Terms passing the lift, advert-count and mean-score thresholds (all inclusive)."""
    return stats.filter(is_learned(min_sim, min_lift, min_count)).select(*TERM_LIFT_COLUMNS)


def yearly_term_statistics(packed: DataFrame, min_sim: float = 0.35, anchors=REVISED_ANCHORS) -> DataFrame:
    """The statistics of :func:`term_statistics` within each year and, with a null year, over all years.

    An advert posted in two years counts in each and once over all.  Grouping
    sets count both in one pass over V.
    """
    valid = valid_occurrences(packed, min_sim, anchors)
    groups = [F.max(F.col(f"in_{g}").cast("int")).alias(f"in_{g}") for g in CATEGORIES]
    members = lambda names: [F.sum(f"in_{g}").cast("long").alias(names[g]) for g in CATEGORIES]
    jobs = valid.groupingSets([["year", "job_id"], ["job_id"]], "year", "job_id").agg(*groups)
    universe = jobs.groupBy(F.col("year").alias("_year")).agg(F.count("*").alias("valid_universe"), *members(GROUP_VALID))
    uses = valid.groupingSets([["phrase", "year", "job_id"], ["phrase", "job_id"]], "phrase", "year", "job_id").agg(
        F.count("*").alias("_occ"), F.sum("sim").alias("_sim"), *groups)
    counts = uses.groupBy("year", "phrase").agg(
        F.count("*").alias("global_count"), (F.sum("_sim") / F.sum("_occ")).alias("avg_sim"), *members(GROUP_COUNT))
    counted = counts.join(F.broadcast(universe), F.col("year").eqNullSafe(F.col("_year")))  # one row per year
    return with_lift(counted, F.col, "year")


def vocabulary_stability(packed: DataFrame, min_sim: float = 0.35, min_lift: float = 10.0, min_count: int = 5,
                         anchors=REVISED_ANCHORS) -> DataFrame:
    """Per year of adverts: the phrases of the pooled vocabulary and of the one learned on that year alone.

    A lift is given where adverts use the phrase, whether or not it reaches the
    thresholds.  ``overlap`` is the share of the year's phrases that both
    vocabularies hold.
    """
    stats = yearly_term_statistics(packed, min_sim, anchors)
    entry = F.struct("year", F.col("relative_share").alias("lift"), is_learned(min_sim, min_lift, min_count).alias("learned"))
    phrases = stats.groupBy("phrase").agg(F.collect_list(entry).alias("_found"))  # one entry per year and one over all
    phrases = phrases.filter(F.exists("_found", lambda e: e["learned"]))
    years = packed.agg(F.array_sort(F.collect_set("year"))).scalar()
    rows = phrases.withColumn("_years", years).withColumn("_year", F.explode("_years"))
    pooled = F.get(F.filter("_found", lambda e: e["year"].isNull()), F.lit(0))
    own = F.get(F.filter("_found", lambda e: e["year"] == F.col("_year")), F.lit(0))
    rows = rows.select(F.col("_year").alias("year"), "phrase", pooled.alias("_pooled"), own.alias("_own")).select(
        "year", "phrase",
        F.coalesce("_pooled.learned", F.lit(False)).alias("in_pooled"), F.coalesce("_own.learned", F.lit(False)).alias("in_year"),
        F.col("_pooled.lift").alias("pooled_lift"), F.col("_own.lift").alias("year_lift"),
        (F.col("_own.lift") - F.col("_pooled.lift")).alias("lift_change"),
    ).filter("in_pooled or in_year")
    both = F.count_if(F.col("in_pooled") & F.col("in_year")).over(Window.partitionBy("year"))
    return rows.withColumn("overlap", both / F.count("*").over(Window.partitionBy("year")))


def gold_vectors(vectors: DataFrame, gold_terms=GOLD_TERMS, target: str = TARGET_WORD) -> DataFrame:
    """(phrase, vec) for the gold terms that have a usable mean vector."""
    gold = vectors.sparkSession.createDataFrame([(t,) for t in gold_terms], "phrase string")
    return phrase_vectors(gold, vectors, target)


def gold_similarity(vocab: DataFrame, vectors: DataFrame, gold_terms=GOLD_TERMS,
                    target: str = TARGET_WORD) -> DataFrame:
    """Per vocabulary phrase: the best cosine similarity to any usable gold term.

    The gold vectors (at most len(gold_terms) rows) travel as one scalar array,
    so each phrase is compared in-row without a join; a phrase with no vector,
    or no usable gold term, scores 0.0.
    """
    gold = gold_vectors(vectors, gold_terms, target)
    gold_arr = gold.select(F.collect_list("vec")).scalar()
    pv = phrase_vectors(vocab.select("phrase"), vectors, target)
    best = F.array_max(F.filter(F.transform("_gold", lambda g: V.cosine(F.col("vec"), g)),
                                lambda s: s.isNotNull()))
    scored = vocab.select("phrase").join(pv, "phrase", "left").withColumn("_gold", gold_arr)
    return scored.select("phrase", F.coalesce(best, F.lit(0.0)).alias("gold_sim_score"))


def polish_vocabulary(vocab: DataFrame, gold: DataFrame, min_gold: float = 0.45) -> DataFrame:
    """Learned terms whose gold similarity reaches min_gold (inclusive)."""
    return vocab.join(gold, "phrase").filter(F.col("gold_sim_score") >= F.lit(min_gold)).select(
        "phrase", "global_count", "avg_sim", "relative_share", "gold_sim_score"
    )


def term_usage_by_year(packed: DataFrame, vocab: DataFrame, min_sim: float = 0.35,
                       soc_mode: str = "regex") -> DataFrame:
    """Per (year, term): distinct valid adverts using the term and their share of the year's V.

    Shows how the use of each learned term moves over time.  V is taken per
    year (occurrences with sim >= min_sim and a valid code); the vocabulary is
    a size-checked broadcast.
    """
    occ = explode_phrases(packed).filter(F.col("sim") >= F.lit(min_sim))
    occ = occ.filter(C.soc4(F.col("soc_2020"), soc_mode).isNotNull())
    per_year = occ.select("year", "job_id").distinct().groupBy("year").agg(F.count("*").alias("year_universe"))
    terms = broadcast_if_small(vocab.select("phrase").distinct())
    used = occ.join(terms, "phrase", "left_semi").select("year", "phrase", "job_id").distinct()
    counts = used.groupBy("year", "phrase").agg(F.count("*").alias("adverts"))
    return counts.join(per_year, "year").select(
        "year", "phrase", "adverts", "year_universe",
        (F.col("adverts") / F.col("year_universe")).alias("share"),
    )
