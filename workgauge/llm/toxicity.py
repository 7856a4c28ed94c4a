"""Toxicity scores from FTRL-proximal logistic regression over hashed n-grams.

Features are the words, their stems (the first few bytes, so that inflected forms
meet), word pairs and pairs with one word skipped that a text contains, hashed
into ``2**BITS`` columns; counts within a text do not matter.
Training follows McMahan et al. (2013): every coordinate has its own learning
rate, and the L1 term keeps all but the telling columns at exactly zero, so the
model is a short list of weights that is sent to every task.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workgauge.llm import words
from workgauge.llm.tables import remainder, table

BITS = 20
STEM_BYTES = (4, 5, 6)
# Numbers of the rows that carry something else than a column's weight.
BIAS, BOTH_KINDS = -1, -2
PAIR, SKIP, STEM = (np.uint64(x) for x in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB))


class Model(NamedTuple):
    """Weights of the telling columns; ``both_kinds`` tells whether toxic and harmless texts were learned from."""

    columns: np.ndarray
    weights: np.ndarray
    bias: float
    both_kinds: bool = True


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Column and text number of every n-gram occurrence."""
    raw, offsets = words.text_bytes(texts)
    starts, ends = words.word_edges(raw, offsets, plain=True)
    raw = words.fold(raw)
    h = words.hash_bytes(raw, starts, ends)
    owner = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets)))
    pair, skip = owner[1:] == owner[:-1], owner[2:] == owner[:-2]
    stems = [(long, words.hash_bytes(raw, starts[long], starts[long] + n))
             for n in STEM_BYTES for long in [np.flatnonzero(ends - starts > n)]]
    columns = np.concatenate([
        h,
        *(words.mix(stem + STEM) for _, stem in stems),
        words.mix(h[:-1] * PAIR + h[1:])[pair],
        words.mix(h[:-2] * SKIP + h[2:])[skip],
    ]) >> np.uint64(64 - BITS)
    return columns.astype(np.int64), np.concatenate([owner, *(owner[long] for long, _ in stems), owner[:-1][pair], owner[:-2][skip]])


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit(rows: list[np.ndarray], labels: np.ndarray, alpha: float, beta: float, l1: float, l2: float,
        epochs: int) -> Model:
    """FTRL-proximal over the distinct feature columns of each row, in a fixed shuffled order."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    bias, bias_n = 0.0, 0.0
    for epoch in range(epochs):
        for k in np.random.default_rng(epoch).permutation(len(rows)):
            at = rows[k]
            zi, ni = z[at], n[at]
            root = np.sqrt(ni)
            w = np.where(np.abs(zi) > l1, (np.sign(zi) * l1 - zi) / ((beta + root) / alpha + l2), 0)
            g = sigmoid(w.sum() + bias) - labels[k]
            z[at] = zi + g - (np.sqrt(ni + g * g) - root) / alpha * w
            n[at] = ni + g * g
            bias_n += g * g
            bias -= alpha * g / (beta + np.sqrt(bias_n))
    w = np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0)
    kept = np.flatnonzero(w)
    return Model(kept, w[kept], float(bias))


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", max_docs: int = 12_000, alpha: float = 1.0, beta: float = 1.0,
          l1: float = 4.0, l2: float = 0.1, epochs: int = 6) -> Model:
    """Fit a model to at most ``max_docs`` labelled documents, the first by a hash of their id.

    Rows of ``labels`` without an id or a label are ignored; a document labelled
    more than once counts as toxic if any label says so.  Without any labelled
    document every text scores 0.5.  With labels of one kind only, scores say
    nothing about a text, which ``both_kinds`` of the model tells.
    """
    label = F.col(label_col).cast("int")
    known = (labels.select(F.col(id_col).alias("id"), label.alias("label")).dropna()
             .groupBy("id").agg(F.max("label").alias("label"))
             .orderBy(F.xxhash64("id"), "id").limit(max_docs))

    @F.arrow_udf("array<int>")
    def features(texts: pa.Array) -> pa.Array:
        rows = []
        for _, piece in words.chunks(texts):
            columns, owner = text_features(piece)
            keys = np.unique(owner << BITS | columns)
            rows += np.split(keys & ((1 << BITS) - 1), np.searchsorted(keys, np.arange(1, len(piece)) << BITS))
        return pa.array([r.astype(np.int32) for r in rows], pa.list_(pa.int32()))

    sample = (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
              .join(F.broadcast(known), "id").limit(max_docs)
              .select(F.col("id").cast("string"), "label", features("text").alias("columns")))

    def train(table: pa.Table) -> pa.Table:
        table = table.append_column("n", pa.compute.list_value_length(table.column("columns")))
        table = table.sort_by([("id", "ascending"), ("label", "ascending"), ("n", "ascending")])
        rows = [r.values.to_numpy(zero_copy_only=False) for r in table.column("columns")]
        model = fit(rows, table.column("label").to_numpy().clip(0, 1), alpha, beta, l1, l2, epochs)
        both = pa.compute.count_distinct(table.column("label")).as_py() > 1
        return pa.table({"column": pa.array([BIAS, BOTH_KINDS, *model.columns], pa.int32()),
                         "weight": pa.array([model.bias, float(both), *model.weights], pa.float64())})

    got = sample.groupBy(F.lit(0).alias("all")).applyInArrow(lambda t: train(t), "column int, weight double").toArrow()
    columns, weights = got.column("column").to_numpy(), got.column("weight").to_numpy()
    kept = columns >= 0
    return Model(columns[kept], weights[kept], float(weights[columns == BIAS].sum()), bool(weights[columns == BOTH_KINDS].any()))


def toxicity(text: Column, model: Model) -> Column:
    """Probability that a text is toxic, 0 to 1; null and empty texts get the model's base rate."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        weights = np.zeros(1 << BITS)
        weights[model.columns] = model.weights
        out = []
        for _, piece in words.chunks(texts):
            columns, owner = text_features(piece)
            telling = np.flatnonzero(weights[columns])
            keys = np.unique(owner[telling] << BITS | columns[telling])
            total = np.bincount(keys >> BITS, weights[keys & ((1 << BITS) - 1)], minlength=len(piece))
            out.append(sigmoid(total + model.bias))
        return pa.array(np.concatenate(out) if out else np.empty(0), pa.float64())

    return score(text.cast("string"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every text of ``documents`` for toxicity with a model learned from ``labels``.

    Documents whose id hashes to 0 modulo 5 are held out of the training, so
    the scores of those can be compared with their labels.
    """
    docs = table(spark, tables_dir, "documents")
    labels = table(spark, tables_dir, "labels").filter(remainder("doc_id", 5) != 0)
    model = learn(docs, labels)
    scored = docs.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"),
                         toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
