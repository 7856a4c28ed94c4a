"""The likeliest occupation of adverts that came without a usable code."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import codes as C
from ..session import broadcast_if_small, is_small, materialize, stored

# Words in the longest run that is looked up.
LONGEST_RUN = 5
# Known runs that every task may hold, at 12 bytes each.
MAX_RUNS = 20_000_000
# Texts whose runs a task looks up at a time.
TEXTS_AT_A_TIME = 1000


def words_of(text: str) -> Column:
    """The words of a text, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), 0)


def word_runs(rows: DataFrame, text: str, *keep: str, longest: int = LONGEST_RUN) -> DataFrame:
    """The ``keep`` columns and ``run``: every run of one to ``longest`` words of a text, once per row.

    One length is spelled out at a time, so a very long text takes no more than
    its own size in memory.
    """
    words = rows.select(*keep, words_of(text).alias("words"))
    sized = words.withColumn("k", F.explode(F.filter(F.sequence(F.lit(1), F.lit(longest)), lambda k: k <= F.size("words"))))
    starts = F.sequence(F.lit(1), F.size("words") - F.col("k") + 1)
    return sized.select(*keep, F.explode(F.array_distinct(
        F.transform(starts, lambda i: F.array_join(F.slice("words", i, F.col("k")), " ")))).alias("run"))


def run_finder(known_runs: DataFrame, max_runs: int = MAX_RUNS):
    """A function from an array of words to the numbers of the known runs in it, or None when these are too many to hold.

    With each run, ``known_runs`` must have all runs within it.  A run is then
    its first words, known under a number of their own, and one more word, so
    the tasks hold two numbers per run and spell none out.
    """
    if not is_small(known_runs, max_runs, row_bytes=F.length("run") + 12):
        return None
    runs = known_runs.select("run").toArrow().column("run").combine_chunks()
    spaces = pc.count_substring(runs, " ").to_numpy(zero_copy_only=False)
    runs, single, total = runs.take(pa.array(np.argsort(spaces, kind="stable"))), int((spaces == 0).sum()), max(1, len(runs))
    words, longer = runs[:single], runs[single:]
    place = lambda part, among: pc.index_in(part, value_set=among).to_numpy(zero_copy_only=False).astype(np.int64)
    keys = (place(pc.replace_substring_regex(longer, " [^ ]*$", ""), runs) * total
            + place(pc.replace_substring_regex(longer, "^.* ", ""), words))
    order = np.argsort(keys)
    held = known_runs.sparkSession.sparkContext.broadcast((words, total, keys[order], (single + order).astype(np.int32)))

    def runs_in(texts: pa.Array) -> pa.Array:
        words, total, keys, numbers = held.value
        word = pc.index_in(texts.flatten(), value_set=words).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        text = np.repeat(np.arange(len(texts)), pc.list_value_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
        start = np.flatnonzero(word >= 0)
        run = word[start]
        found = [text[start] * total + run]
        for step in range(1, LONGEST_RUN if len(keys) else 1):
            fits = start + step < len(word)
            start, run = start[fits], run[fits]
            fits = (text[start + step] == text[start]) & (word[start + step] >= 0)
            start, run = start[fits], run[fits]
            key = run * total + word[start + step]
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            fits = keys[at] == key
            start, run = start[fits], numbers[at[fits]].astype(np.int64)
            found.append(text[start] * total + run)
        found = np.unique(np.concatenate(found))
        offsets = np.searchsorted(found, np.arange(len(texts) + 1) * total)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found % total, pa.int32()))

    @F.arrow_udf("array<int>")
    def finder(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([runs_in(texts[i:i + TEXTS_AT_A_TIME]) for i in range(0, max(1, len(texts)), TEXTS_AT_A_TIME)])

    return finder


def evidence(rows: DataFrame, known_runs: DataFrame, finder, *keep: str) -> DataFrame:
    """The ``keep`` columns, ``field`` and ``run``: the runs of each title and text that coded titles use, too.

    With a ``finder`` (:func:`run_finder`) runs are looked up where the texts are
    and named by number.  Without one they are joined as text.
    """
    def of_field(column):
        if finder is None:
            return word_runs(rows, column, *keep).withColumn("field", F.lit(column)).select(*keep, "field", "run")
        return rows.select(*keep, F.lit(column).alias("field"), F.explode(finder(words_of(column))).alias("run"))

    found = of_field("job_title").union(of_field("full_text"))
    return found if finder is not None else found.join(known_runs, "run", "left_semi")


def code_missing_occupations(adverts: DataFrame, usable: DataFrame, held_out: Column) -> DataFrame:
    """Likeliest codes for postings without a usable one, and for those held out to measure how often they are right.

    ``usable`` lists the codes (soc4) in use.  Every run of words that titles use is
    a witness for the occupation it goes with most often, as sure as the share of
    postings that bear it out, one doubtful posting added.  The surest witness in a
    posting's title or text decides, and its share is the confidence.  A posting
    without any gets the most common code.  Nothing is learned from held-out postings; without any others,
    codes and confidence are null.
    """
    known = broadcast_if_small(usable.select("soc4").filter("soc4 is not null").distinct().withColumn("_usable", F.lit(True)))
    postings = adverts.select("posting_id", "job_title", "full_text", C.soc4_regex(F.col("soc_2020")).alias("soc4"),
                              held_out.alias("_held")).dropDuplicates(["posting_id"])
    postings = stored(postings.join(known, "soc4", "left").select(
        "posting_id", "job_title", "full_text", F.when(F.col("_usable"), F.col("soc4")).alias("known_soc4"),
        F.coalesce("_held", F.lit(False)).alias("_held")))
    learned_from = postings.filter("known_soc4 is not null and not _held")
    wanted = postings.filter("known_soc4 is null or _held")

    known_runs = materialize(word_runs(learned_from, "job_title").distinct())
    finder = run_finder(known_runs)
    codes = learned_from.select(F.col("known_soc4").alias("soc4"))
    counts = evidence(learned_from.filter("posting_id is not null"), known_runs, finder, "known_soc4").groupBy(
        "field", "run", F.col("known_soc4").alias("soc4")).agg(F.count("*").alias("n"))
    # Highest first by surety, then by number of postings, then by code.
    witness = lambda: F.struct((F.max("n") / (F.sum("n") + 1)).alias("confidence"), F.max("n").alias("n"),
                               F.max(F.struct("n", "soc4"))["soc4"].alias("soc4")).alias("witness")
    rules = materialize(counts.groupBy("field", "run").agg(witness()))
    common = codes.groupBy("soc4").agg(F.count("*").alias("n")).groupBy().agg(witness())
    usual = common.filter("witness.soc4 is not null").select("witness").scalar()

    found = evidence(wanted, known_runs, finder, "posting_id").join(broadcast_if_small(rules, row_bytes=F.length("run") + 80), ["field", "run"])
    best = found.groupBy("posting_id").agg(F.max("witness").alias("witness"))
    coded = wanted.select("posting_id", "known_soc4").join(best, "posting_id", "left").withColumn("usual", usual)
    return coded.withColumn("chosen", F.coalesce("witness", "usual")).select(
        "posting_id", "known_soc4", F.col("chosen.soc4").alias("soc4"), F.col("chosen.confidence").alias("confidence"))
