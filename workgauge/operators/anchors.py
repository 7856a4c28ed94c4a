"""How far the result rests on each anchor occupation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import CATEGORIES, REVISED_ANCHORS
from ..functions import codes as C
from ..session import broadcast_if_small, materialize
from . import classify as K
from . import sectors as S
from . import valuation as V
from . import vocabulary as W
from .phrases import explode_phrases, passing

NONE = "none"


def without_each(anchors=REVISED_ANCHORS) -> dict[str, dict[str, tuple[str, ...]]]:
    """The anchor groups as they are, named ``none``, and without each of their occupations in turn."""
    codes = [c for g in CATEGORIES for c in anchors[g]]
    return {left_out: {g: tuple(c for c in anchors[g] if c != left_out) for g in CATEGORIES} for left_out in [NONE, *codes]}


def statistics_without_each(packed: DataFrame, min_sim: float = 0.35, anchors=REVISED_ANCHORS) -> DataFrame:
    """Term statistics for every set of anchors of :func:`without_each`, in one pass over the phrases.

    An anchor's adverts stay in the data when it is left out; they only stop
    counting for its group.
    """
    variants = without_each(anchors)
    codes = [c for g in CATEGORIES for c in anchors[g]]
    soc4 = C.soc4_regex(F.col("soc_2020"))
    valid = explode_phrases(packed).filter((F.col("sim") >= F.lit(min_sim)) & soc4.isNotNull()).select(
        "job_id", "phrase", "sim", *[(soc4 == c).alias(f"is_{c}") for c in codes])
    reached = [F.max(f"is_{c}").alias(f"is_{c}") for c in codes]

    def members(group):
        return F.count_if(reduce(lambda a, b: a | b, [F.col(f"is_{c}") for c in group], F.lit(False)))

    counts = [members(groups[g]).alias(f"{left_out}_{g}") for left_out, groups in variants.items() for g in CATEGORIES]

    def per_variant(names):
        return F.inline(F.array(*[F.struct(F.lit(v).alias("left_out"), *[F.col(f"{v}_{g}").alias(names[g]) for g in CATEGORIES])
                                  for v in variants]))

    universe = valid.groupBy("job_id").agg(*reached).agg(F.count("*").alias("valid_universe"), *counts)
    universe = universe.select("valid_universe", per_variant(W.GROUP_VALID))
    uses = valid.groupBy("phrase", "job_id").agg(F.count("*").alias("_occ"), F.sum("sim").alias("_sim"), *reached)
    terms = uses.groupBy("phrase").agg(F.count("*").alias("global_count"), (F.sum("_sim") / F.sum("_occ")).alias("avg_sim"), *counts)
    terms = terms.select("phrase", "global_count", "avg_sim", per_variant(W.GROUP_COUNT))
    return W.with_lift(terms.join(F.broadcast(universe), "left_out"), F.col, "left_out")  # one row per set of anchors


def vocabularies_without_each(packed: DataFrame, vectors: DataFrame, min_sim: float, min_lift: float, min_count: int,
                              min_gold: float, anchors=REVISED_ANCHORS) -> DataFrame:
    """``left_out, phrase``: the polished vocabulary learned with each set of anchors."""
    stats = statistics_without_each(packed, min_sim, anchors)
    learned = materialize(stats.filter(W.is_learned(min_sim, min_lift, min_count)).select("left_out", "phrase"))
    gold = W.gold_similarity(learned.select("phrase").distinct(), vectors)
    return learned.join(gold.filter(F.col("gold_sim_score") >= F.lit(min_gold)), "phrase").select("left_out", "phrase")


def occupations_by_vocabulary(packed: DataFrame, vocabularies: DataFrame, min_sim: float, threshold: int,
                              anchors=REVISED_ANCHORS) -> DataFrame:
    """The occupation summary under each vocabulary; adverts are read and shuffled once for all of them."""
    variants = list(without_each(anchors))
    terms = broadcast_if_small(vocabularies.groupBy("phrase").agg(F.collect_set("left_out").alias("_held")))
    soc4 = C.soc4_regex(F.col("soc_2020"))
    rows = packed.filter(soc4.isNotNull())
    strong = F.array_distinct(F.transform(passing("phrases", min_sim), lambda p: p["phrase"]))
    uses = rows.select(*K.TRIPLE, F.explode(strong).alias("phrase")).join(terms, "phrase").dropDuplicates([*K.TRIPLE, "phrase"])
    hits = uses.groupBy(*K.TRIPLE).agg(*[F.count_if(F.array_contains("_held", v)).alias(f"_{v}") for v in variants])
    adverts = rows.select(*K.TRIPLE).distinct().join(hits, K.TRIPLE, "left").select(
        "year", soc4.alias("soc4"),
        F.inline(F.array(*[F.struct(F.lit(v).alias("left_out"), F.col(f"_{v}").alias("terms")) for v in variants])))
    return K.summarise(K.add_flags(adverts, "terms", threshold, anchors), ["left_out", "year", "soc4"])


def anchor_sensitivity(vocabularies: DataFrame, occupations: DataFrame, weights: DataFrame, accounts: DataFrame,
                       anchors=REVISED_ANCHORS) -> DataFrame:
    """Per anchor left out and year: the vocabulary's size, its terms that the full one holds, and investment as a share of GVA.

    An empty vocabulary gives rows, too, with a share of zero.
    """
    vocabularies, occupations = materialize(vocabularies), materialize(occupations)
    weights, accounts = materialize(weights), materialize(accounts)
    full = vocabularies.filter(F.col("left_out") == NONE).select("phrase", F.lit(True).alias("_full"))
    sizes = vocabularies.join(full, "phrase", "left").groupBy("left_out").agg(
        F.count("*").alias("terms"), F.count("_full").alias("terms_shared"))

    def totals(left_out: str) -> DataFrame:
        summary = occupations.filter(F.col("left_out") == left_out).drop("left_out")
        sectors = S.allocate_to_sectors(S.attach_weights(summary, weights))
        valued = V.value_total(V.attach_alpha(V.attach_accounts(sectors, accounts)))
        return V.economy_totals(valued).select(F.lit(left_out).alias("left_out"), "year", F.col("econ_share_gva_sector").alias("share_gva"))

    shares = reduce(DataFrame.union, [totals(v) for v in without_each(anchors)])
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return shares.join(F.broadcast(sizes), "left_out", "left").select("left_out", "year", count("terms"), count("terms_shared"), "share_gva")
