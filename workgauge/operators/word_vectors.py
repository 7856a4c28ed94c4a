"""Learning word vectors from the adverts themselves."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as T
from ..session import is_small, materialize, spread_rows, stored
from .common import hot_keys, salted_lookup_join


# Uses of words by job ids whose vectors a task holds at a time.
MAX_USES = 100_000


def words_of_jobs(adverts: DataFrame) -> DataFrame:
    """``job_id, words``: the distinct words of each job id's phrases, for job ids with any."""
    distinct = lambda text: F.array_distinct(F.split(text, " "))
    # A text of words takes less room in a shuffle than a list of them.
    words = F.array_join(distinct(F.array_join(T.phrases(F.col("full_text")), " ")), " ")
    texts = spread_rows(adverts).select("job_id", words.alias("words")).filter("words <> ''")
    return texts.groupBy("job_id").agg(distinct(F.array_join(F.collect_set("words"), " ")).alias("words"))


def summed_over_jobs(jobs: DataFrame, vectors: DataFrame, size: int) -> DataFrame:
    """Per word, the sum over its job ids of the vectors of all words that they use.

    The vectors are broadcast and every task adds up its own job ids, so only
    one vector per task and word is shuffled.
    """
    table = vectors.select("word", "vector").toArrow()
    held = vectors.sparkSession.sparkContext.broadcast(
        (table.column("word").combine_chunks(), _matrix(table.column("vector").combine_chunks(), size)))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, matrix = held.value
        total, met = np.zeros_like(matrix), np.zeros(len(matrix), bool)
        for batch in batches:
            lists = batch.column("words")
            job = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
            word = pc.index_in(lists.flatten(), value_set=words).fill_null(-1).to_numpy(zero_copy_only=False)
            job, word = job[word >= 0], word[word >= 0]
            of_jobs = np.zeros((len(lists), size))
            for start in range(0, len(word), MAX_USES):
                part = slice(start, start + MAX_USES)
                first = np.flatnonzero(np.diff(job[part], prepend=-1))
                of_jobs[job[part][first]] += np.add.reduceat(matrix[word[part]], first)
            order = np.argsort(word, kind="stable")
            job, word = job[order], word[order]
            for start in range(0, len(word), MAX_USES):
                part = slice(start, start + MAX_USES)
                first = np.flatnonzero(np.diff(word[part], prepend=-1))
                total[word[part][first]] += np.add.reduceat(of_jobs[job[part]], first)
            met[word] = True
        found = np.flatnonzero(met)
        for start in range(0, len(found), 10_000):
            some = found[start:start + 10_000]
            yield pa.RecordBatch.from_arrays([words.take(pa.array(some)), _lists(total[some])], names=["word", "vector"])

    return _sum_by(jobs.select("words").mapInArrow(add_up, "word string, vector array<double>"), "word", size)


def _sum_by(rows: DataFrame, key: str, size: int) -> DataFrame:
    return rows.groupBy(key).agg(F.array(*[F.sum(F.col("vector")[i]) for i in range(size)]).alias("vector"))


def summed(uses: DataFrame, vectors: DataFrame, shared: str, into: str, size: int, hot: list[tuple]) -> DataFrame:
    """Per ``into``, the sum of the vectors of every ``shared`` it is used with."""
    joined = salted_lookup_join(uses, vectors, shared, hot, F.xxhash64(into))
    return _sum_by(joined, into, size)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(0, rows.size + 1, rows.shape[1]), pa.int32()), pa.array(rows.ravel()))


def orthonormal(vectors: DataFrame, size: int) -> DataFrame:
    """The word vectors turned so that their ``size`` dimensions are independent and equally long.

    Only sums of products between dimensions reach the driver.  Dimensions that
    few adverts can't tell apart stay short instead of growing without bound.
    """
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = _matrix(batch.column("vector"), size)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array((part.T @ part).ravel())], names=["cell", "product"])

    cells = vectors.select("vector").mapInArrow(products, "cell long, product double").groupBy("cell").agg(F.sum("product").alias("product"))
    gram = np.zeros(size * size)
    for cell, product in cells.collect():  # size x size rows
        gram[cell] = product
    length, axes = np.linalg.eigh(gram.reshape(size, size))
    turn = axes / np.sqrt(np.maximum(length, 1e-10 * max(length.max(), 1e-300)))

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("vector"), size) @ turn
            yield pa.RecordBatch.from_arrays([batch.column("word"), _lists(rows)], names=["word", "vector"])

    return vectors.select("word", "vector").mapInArrow(turned, "word string, vector array<double>")


def learn_word_vectors(adverts: DataFrame, size: int = 32, min_adverts: int = 5, rounds: int = 3) -> DataFrame:
    """``word, adverts, vector`` for every word that at least ``min_adverts`` job ids use.

    Words used by the same job ids get similar vectors: the leading ``size``
    directions of the table of job ids by words, rare words weighing more.
    They are found by sending random vectors from words to job ids and back
    ``rounds`` times.  The same adverts always give the same directions.  Only
    a vocabulary too large to broadcast is joined to its uses.
    """
    lists = stored(words_of_jobs(adverts))
    uses = lists.select("job_id", F.explode("words").alias("word")).filter("word <> ''")
    jobs = lists.agg(F.count("*")).scalar()
    counts = uses.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_adverts)
    words = materialize(counts.withColumn("jobs", jobs).select("word", "n", F.log1p(F.col("jobs") / F.col("n")).alias("rarity")))
    small = is_small(words, row_bytes=F.lit(8 * size + 64))
    hot = [] if small else hot_keys(words, "word")
    weighed = lambda vectors: vectors.join(words, "word").select(
        "word", F.transform("vector", lambda x: x * F.col("rarity")).alias("vector"))
    signs = F.transform(F.sequence(F.lit(1), F.lit(size)), lambda i: F.when(F.xxhash64("word", i) % 2 == 0, 1.0).otherwise(-1.0))
    vectors = words.select("word", signs.alias("vector"))
    for turn in range(rounds):
        if turn == rounds - 1:
            vectors = orthonormal(vectors, size)
        sent = materialize(weighed(vectors))
        if small:
            back = summed_over_jobs(lists, sent, size)
        else:
            back = summed(uses, materialize(summed(uses, sent, "word", "job_id", size, hot)), "job_id", "word", size, [])
        vectors = materialize(weighed(back))
    return words.select("word", F.col("n").alias("adverts")).join(vectors, "word")
