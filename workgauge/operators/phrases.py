"""Phrase extraction, scoring and per-advert packing.

The chunker is a native expression (see :mod:`workgauge.functions.text`).  The
score of a phrase compares the mean vector of its words with the vector of the
target word.  Word vectors are broadcast, so each task scores the phrases of its
own adverts right after cutting them, and no occurrence is ever shuffled.  A
vector table too large for that is joined instead: distinct phrases are scored
once, and their scores go back to the occurrences through a join that salts hot
phrases.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import TARGET_WORD
from ..functions import text as T
from ..functions import vectors as V
from ..session import broadcast_if_small, is_small, spread_rows
from .common import DEFAULT_FAIR_SHARE_PARTITIONS, MIN_HOT_ROWS, hot_keys, salted_lookup_join

ROW_ID = "row_id"
META = ["job_id", "date", "year", "month", "soc_2020"]
# Distinct phrases whose vectors a task holds at a time.
MAX_PHRASES = 20_000
# Tell deliveries of one advert apart; kept where the feed has them.
POSTING = ["posting_id", "collected_at"]


def with_row_ids(adverts: DataFrame) -> DataFrame:
    """Give every advert row (repeats included) an identity for regrouping.

    The id is assigned right after the scan, so a recomputed partition gets the
    same ids again.
    """
    return adverts.withColumn(ROW_ID, F.monotonically_increasing_id())


def extract_phrases(adverts: DataFrame, mode: str = "digits") -> DataFrame:
    """One row per phrase occurrence: job_id, soc_2020, year, month, pos, phrase."""
    return spread_rows(adverts).select(
        "job_id", "soc_2020", "year", "month",
        F.posexplode(T.phrases(F.col("full_text"), mode)).alias("pos", "phrase"),
    )


def usable_vectors(vectors: DataFrame, target: str = TARGET_WORD) -> DataFrame:
    """Word vectors that can be compared with the target: non-null, same length."""
    target_vec = vectors.filter(F.col("word") == F.lit(target)).select("vector").scalar()
    return vectors.filter(
        F.col("vector").isNotNull() & (F.size("vector") == F.size(target_vec))
    ).select("word", "vector")


def vector_bytes():
    """Size of a word-vector row in memory."""
    return F.size("vector") * 8 + F.length("word") + 48


def phrase_scorer(vectors: DataFrame, target: str = TARGET_WORD):
    """A function from an array of phrases to the array of their scores, or None when the vectors are too many.

    The usable vectors are broadcast once.  Each phrase of a batch is scored
    once; a phrase without a matched word or with a zero mean vector scores
    null.  Sums run in the order of :mod:`workgauge.functions.vectors`, so the
    figures equal those of :func:`score_phrases_by_join` to the last bit.
    """
    usable = usable_vectors(vectors, target)
    if not is_small(usable, row_bytes=vector_bytes()):
        return None
    table = usable.toArrow()
    words = table.column("word").combine_chunks()
    if not len(words):
        return lambda phrases: F.transform(phrases, lambda _: F.lit(None).cast("double"))
    matrix = np.array(table.column("vector").to_pylist(), np.float64).reshape(len(words), -1)
    held = vectors.sparkSession.sparkContext.broadcast((words, matrix))

    def scores_of(distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, matrix = held.value
        parts = pc.split_pattern(distinct, " ")
        row = pc.index_in(parts.flatten(), value_set=words).fill_null(-1).to_numpy(zero_copy_only=False)
        phrase = np.repeat(np.arange(len(parts)), pc.list_value_length(parts).to_numpy(zero_copy_only=False))
        phrase, row = phrase[row >= 0], row[row >= 0]
        counts = np.bincount(phrase, minlength=len(parts))
        first = np.cumsum(counts) - counts
        total = np.zeros((len(parts), matrix.shape[1]))
        for place in range(counts.max(initial=0)):
            longer = np.flatnonzero(counts > place)
            total[longer] += matrix[row[first[longer] + place]]
        mean = total * (1.0 / np.maximum(counts, 1))[:, None]
        aim = matrix[words.index(target).as_py()]
        product, own, other = np.zeros(len(parts)), np.zeros(len(parts)), 0.0
        for value, x in zip(mean.T, aim, strict=True):
            product, own, other = product + value * x, own + value * value, other + x * x
        length = np.sqrt(own) * np.sqrt(other)
        known = (own > 0) & (other > 0)
        return np.clip(np.divide(product, length, out=np.zeros(len(parts)), where=known), -1.0, 1.0), known

    @F.arrow_udf("array<double>")
    def scores(phrases: pa.Array) -> pa.Array:
        met = phrases.flatten().dictionary_encode()
        sim, known = np.zeros(len(met.dictionary)), np.zeros(len(met.dictionary), bool)
        for start in range(0, len(sim), MAX_PHRASES):
            part = slice(start, start + MAX_PHRASES)
            sim[part], known[part] = scores_of(met.dictionary[part])
        each = pa.array(sim, mask=~known).take(met.indices)
        offsets = np.concatenate(([0], np.cumsum(pc.list_value_length(phrases).fill_null(0).to_numpy(zero_copy_only=False))))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), each)

    return scores


def phrase_vectors(phrases: DataFrame, vectors: DataFrame, target: str = TARGET_WORD) -> DataFrame:
    """(phrase, vec): the mean vector of each distinct phrase's matched words.

    Words are the parts of the phrase between single spaces and match the word
    table exactly; a word occurring twice counts twice.  Phrases without a
    matched word get no row.  The word table is broadcast after a size check.
    Vectors are summed in word order however the join runs, so a score does not
    depend on the size of the table.
    """
    usable = broadcast_if_small(usable_vectors(vectors, target), row_bytes=vector_bytes())
    words = phrases.select("phrase", F.posexplode(F.split("phrase", " ")).alias("at", "word"))
    matched = words.join(usable, "word")
    grouped = matched.groupBy("phrase").agg(F.array_sort(F.collect_list(F.struct("at", "vector"))).alias("_ws"))
    grouped = grouped.select("phrase", F.transform("_ws", lambda w: w["vector"]).alias("_vs"))
    mean = V.scale(V.vector_sum(F.col("_vs")), F.lit(1.0) / F.size("_vs"))
    return grouped.select("phrase", mean.alias("vec"))


def score_phrases(phrases: DataFrame, vectors: DataFrame, target: str = TARGET_WORD) -> DataFrame:
    """(phrase, sim): cosine similarity of each distinct phrase's mean vector to the target.

    Phrases with no matched word or a zero mean vector get no row; when the
    target word has no usable vector the result is empty.
    """
    scorer = phrase_scorer(vectors, target)
    if scorer is None:
        return score_phrases_by_join(phrases, vectors, target)
    distinct = phrases.select("phrase").distinct()
    # A filter on the score would be moved before the distinct, and every occurrence scored there.
    return distinct.select("phrase", F.explode(F.filter(scorer(F.array("phrase")), lambda sim: sim.isNotNull())).alias("sim"))


def score_phrases_by_join(phrases: DataFrame, vectors: DataFrame, target: str = TARGET_WORD) -> DataFrame:
    """:func:`score_phrases` for any number of word vectors, by joins in the JVM."""
    target_vec = vectors.filter(F.col("word") == F.lit(target)).select("vector").scalar()
    pv = phrase_vectors(phrases.select("phrase").distinct(), vectors, target)
    # A subquery cannot sit inside a lambda, so the target is projected first.
    sim = V.cosine(F.col("vec"), F.col("_target"))
    return pv.withColumn("_target", target_vec).select("phrase", sim.alias("sim")).filter(
        F.col("sim").isNotNull())


def meta_columns(adverts: DataFrame) -> list[str]:
    return META + [c for c in POSTING if c in adverts.columns]


def pack_phrases(adverts: DataFrame, vectors: DataFrame, mode: str = "digits", target: str = TARGET_WORD,
                 scorer=None, is_spread: bool = False) -> DataFrame:
    """One row per advert row with its scored phrases in text order.

    Output: row_id, job_id, date, year, month, soc_2020, posting_id and
    collected_at where the adverts have them, n_phrases (all occurrences, scored
    or not) and phrases array<struct<pos, phrase, sim>>, empty (never null) when
    the row has no scored phrase.

    Adverts stay in the tasks that read them, unless these are few and the
    adverts not yet spread (``is_spread``).  A ``scorer`` made before by
    :func:`phrase_scorer` may be given for repeated use.  Callers that finish
    with the result should call ``result.release()``; ``result.in_place`` tells
    whether the rows are still where the adverts were.
    """
    scorer = scorer or phrase_scorer(vectors, target)
    if scorer is None:
        return pack_phrases_by_join(adverts, vectors, mode, target)
    rows = with_row_ids(adverts) if is_spread else spread_rows(with_row_ids(adverts), ROW_ID)
    cut = rows.select(ROW_ID, *meta_columns(adverts), T.phrases(F.col("full_text"), mode).alias("_p"))
    scored = cut.withColumn("_s", scorer("_p"))
    every = F.transform("_p", lambda p, i: F.struct(i.alias("pos"), p.alias("phrase"), F.get("_s", i).alias("sim")))
    packed = scored.select(ROW_ID, *meta_columns(adverts), F.size("_p").alias("n_phrases"),
                           F.filter(every, lambda p: p["sim"].isNotNull()).alias("phrases"))
    packed.release = lambda: None  # nothing is kept between uses here
    packed.in_place = True
    return packed


def pack_phrases_by_join(
    adverts: DataFrame,
    vectors: DataFrame,
    mode: str = "digits",
    target: str = TARGET_WORD,
    partitions: int = DEFAULT_FAIR_SHARE_PARTITIONS,
    min_hot_rows: int = MIN_HOT_ROWS,
) -> DataFrame:
    """:func:`pack_phrases` for any number of word vectors, by joins in the JVM.

    The per-phrase occurrence counts are kept (persisted) between their uses:
    the distinct phrases to score and the hot-phrase check.  Callers that
    finish with the result should call ``result.release()``.
    """
    rows = spread_rows(with_row_ids(adverts), ROW_ID)
    # One lineage carries everything regrouped by row id: the row's metadata
    # rides on its first occurrence, and a row without phrases keeps one row
    # (posexplode_outer).  Row ids therefore never have to agree between two
    # evaluations of the input.
    occ = rows.select(ROW_ID, F.struct(*meta_columns(adverts)).alias("_m"),
                      F.posexplode_outer(T.phrases(F.col("full_text"), mode)).alias("pos", "phrase"))
    occ = occ.select(
        ROW_ID, "pos", "phrase",
        F.when(F.col("pos").isNull() | (F.col("pos") == 0), F.col("_m")).alias("m"),
        # Join key: the phrase, or for a row without phrases a unique key that
        # no phrase can equal (phrases never hold control characters).
        F.coalesce(F.col("phrase"), F.concat(F.lit("\u0000"), F.col(ROW_ID).cast("string"))).alias("_k"),
    )
    counts = (occ.filter(F.col("phrase").isNotNull()).groupBy("phrase").agg(F.count("*").alias("n"))
              .persist(StorageLevel.MEMORY_AND_DISK))
    hot = hot_keys(counts, "phrase", partitions, min_hot_rows)
    scores = score_phrases_by_join(counts.select("phrase"), vectors, target).select(F.col("phrase").alias("_k"), "sim")
    scored = salted_lookup_join(occ, scores, "_k", hot, F.xxhash64(ROW_ID, "pos"), how="left")
    packed = scored.groupBy(ROW_ID).agg(
        F.max("m").alias("m"),
        F.count("phrase").cast("int").alias("n_phrases"),
        F.array_sort(F.collect_list(F.when(F.col("sim").isNotNull(), F.struct("pos", "phrase", "sim"))))
        .alias("phrases"),
    )
    result = packed.select(ROW_ID, *[F.col("m")[c].alias(c) for c in meta_columns(adverts)], "n_phrases", "phrases")
    result.release = counts.unpersist
    result.in_place = False
    result.hot_phrases = hot
    return result


def explode_phrases(packed: DataFrame, keep_date: bool = False) -> DataFrame:
    """One row per packed element: job_id, soc_2020, year, month, pos, phrase, sim."""
    extra = ["date"] if keep_date else []
    return packed.select(
        "job_id", "soc_2020", *extra, "year", "month", F.inline("phrases"),
    )


def filter_similarity(exploded: DataFrame, min_sim: float = 0.35) -> DataFrame:
    return exploded.filter(F.col("sim") >= F.lit(min_sim))


def passing(phrases_col: str, min_sim: float):
    return F.filter(phrases_col, lambda p: p["sim"] >= F.lit(min_sim))


def job_features(packed: DataFrame, min_sim: float = 0.45, top_k: int = 10,
                 empty_mean: str = "null") -> DataFrame:
    """Per advert row: phrase counts, mean passing score and the top-scoring phrases.

    Ranking is by sim descending, then position; all array work stays within
    the row.
    """
    ok = passing("phrases", min_sim)
    n_ok = F.size(ok)
    total = F.aggregate(ok, F.lit(0.0), lambda acc, p: acc + p["sim"])
    mean_empty = F.lit(None).cast("double") if empty_mean == "null" else F.lit(0.0)
    ranked = F.slice(
        F.array_sort(F.transform(ok, lambda p: F.struct((-p["sim"]).alias("k"), p["pos"].alias("pos"),
                                                        p["phrase"].alias("phrase"), p["sim"].alias("sim")))),
        1, top_k,
    )
    return packed.select(
        "job_id", "soc_2020", "date", "year", "month",
        F.col("n_phrases").alias("n_chunks_total"),
        n_ok.alias("n_chunks_data"),
        F.when(n_ok > 0, total / n_ok).otherwise(mean_empty).alias("avg_sim_data"),
        F.transform(ranked, lambda s: s["phrase"]).alias("top_chunks"),
        F.transform(ranked, lambda s: s["sim"]).alias("top_sims"),
    )


def reduce_job_features(packed: DataFrame, min_sim: float = 0.45, top_k: int = 10) -> DataFrame:
    """Per dated advert (date, job_id, soc_2020) with at least one passing phrase.

    Repeated advert rows fall into one group; counts are of scored occurrences.
    Each row is first reduced to its counts and its own top list, so adverts are
    shuffled once and with ``top_k`` phrases at most.  The lists of a group are
    ranked by a sort that can spill, and only ``top_k`` phrases are gathered.
    """
    keys = ["date", "job_id", "soc_2020"]
    ranked = F.array_sort(F.transform(passing("phrases", min_sim), lambda p: F.struct((-p["sim"]).alias("k"), p["phrase"].alias("phrase"))))
    rows = packed.select(*keys, F.size("phrases").alias("_n"), ranked.alias("_ok"))
    total = F.aggregate("_ok", F.lit(0.0), lambda acc, p: acc - p["k"])
    # The counts of a row travel with the first of its phrases.
    lists = rows.select(*keys, "_n", F.size("_ok").alias("_hits"), total.alias("_sum"),
                        F.posexplode_outer(F.slice("_ok", 1, top_k)).alias("_at", "_top"))
    first = F.coalesce("_at", F.lit(0)) == 0
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("_top").asc_nulls_last()))
    groups = lists.withColumn("_place", place).groupBy(*keys).agg(
        F.sum(F.when(first, F.col("_n"))).alias("n_chunks_total"), F.sum(F.when(first, F.col("_hits"))).alias("n_chunks_data"),
        F.sum(F.when(first, F.col("_sum"))).alias("_sum"),
        F.array_sort(F.collect_list(F.when(F.col("_place") <= top_k, F.col("_top")))).alias("_top"))
    return groups.filter("n_chunks_data > 0").select(
        *keys, F.year("date").alias("year"), F.month("date").alias("month"), "n_chunks_total", "n_chunks_data",
        (F.col("_sum") / F.col("n_chunks_data")).alias("avg_sim_data"),
        F.transform("_top", lambda s: s["phrase"]).alias("top_chunks"), F.transform("_top", lambda s: -s["k"]).alias("top_sims"))


def count_data_phrases(exploded: DataFrame, min_sim: float = 0.50) -> DataFrame:
    """Passing occurrences per (year, job_id, soc_2020); repeated rows add up."""
    return (
        exploded.filter(F.col("sim") >= F.lit(min_sim))
        .groupBy("year", "job_id", "soc_2020")
        .agg(F.count("*").alias("n_data_phrases"))
    )
