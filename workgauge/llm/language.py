"""Language identification with piece probabilities summed over all segmentations.

Each language has a probability for every piece of one fixed public vocabulary.
A word's probability is the sum over all ways to cut it into pieces, computed by
a forward pass over its bytes; a text's is the product over its words.  The
probabilities are learned by expectation-maximisation on labelled texts.
"""

from __future__ import annotations

import os
import uuid
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workgauge.llm import words
from workgauge.llm.distinct import DistinctRows
from workgauge.llm.tables import remainder, table

# A byte that no piece explains has this probability in every language.
STRAY_BYTE = 1e-6
# Longer words are scored in sections of so many bytes.
LONGEST = 48


class Pieces:
    """Finds every vocabulary piece inside a list of words; a word starts with a space, as in the vocabulary."""

    def __init__(self, pieces: list[bytes]):
        data = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum([len(p) for p in pieces])
        hashes = words.hash_bytes(data, ends - [len(p) for p in pieces], ends)
        order = np.argsort(hashes)
        self.hashes, self.numbers, self.count = hashes[order], order, len(pieces)
        self.lengths = sorted({len(p) for p in pieces if len(p) <= LONGEST})
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[hashes >> np.uint64(42)] = True

    def lattice(self, many: list[bytes]) -> Lattice:
        sizes = np.fromiter(map(len, many), np.int64, len(many))
        raw = np.frombuffer(b"".join(many), np.uint8)
        first = np.concatenate(([0], np.cumsum(sizes)))
        stop = np.repeat(first[1:], sizes)
        word = np.repeat(np.arange(len(many)), sizes)
        at = np.arange(len(raw))
        sums, inverse = words.prefix(raw)
        edges = [(at, at + 1, np.full(len(raw), self.count))]
        for n in self.lengths:
            start = at[at + n <= stop]
            h = words.mix((sums[start + n] - sums[start]) * inverse[start])
            hit = np.flatnonzero(self.maybe[h >> np.uint64(42)])
            start, h = start[hit], h[hit]
            place = np.minimum(np.searchsorted(self.hashes, h), self.count - 1)
            sure = self.hashes[place] == h
            edges.append((start[sure], start[sure] + n, self.numbers[place[sure]]))
        start, end, piece = (np.concatenate(x) for x in zip(*edges, strict=True))
        owner = word[start]
        # Each word has one node more than bytes.
        return Lattice(start + owner, end + owner, piece, end - first[owner], start - first[owner],
                       first[:-1] + np.arange(len(many)), first[1:] + np.arange(len(many)), owner)


class Lattice(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    end_depth: np.ndarray
    start_depth: np.ndarray
    first: np.ndarray
    last: np.ndarray
    word: np.ndarray

    def sweep(self, chance: np.ndarray, backward: bool = False) -> np.ndarray:
        """Summed probability of all paths from a word's start (or to its end), by node and language."""
        source, target, depth = (self.end, self.start, -self.start_depth) if backward else (self.start, self.end, self.end_depth)
        total = np.zeros((self.last[-1] + 1, chance.shape[1]))
        total[self.last if backward else self.first] = 1
        order = np.lexsort((target, depth))
        source, target, piece = source[order], target[order], self.piece[order]
        for edges in np.split(np.arange(len(order)), np.flatnonzero(np.diff(depth[order])) + 1):
            heads = np.flatnonzero(np.diff(target[edges], prepend=-1))
            total[target[edges][heads]] += np.add.reduceat(total[source[edges]] * chance[piece[edges]], heads)
        return total


def tidy(many: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """Lower-cased words with a leading space, long ones in sections, and the word each section is of."""
    out, owner = [], []
    for i, word in enumerate(many):
        word = b" " + word.decode().lower().encode()
        for k in range(0, len(word), LONGEST):
            out.append(word[k:k + LONGEST])
            owner.append(i)
    return out, np.array(owner)


def learn_pieces(pieces: Pieces, texts: pa.Array, rounds: int, prior: float) -> np.ndarray:
    """Piece probabilities of one language from its texts."""
    seen: dict[bytes, int] = {}
    for _, part in words.chunks(texts):
        raw, offsets = words.text_bytes(part)
        data = raw.tobytes()
        for a, b in zip(*(x.tolist() for x in words.word_edges(raw, offsets, plain=True)), strict=True):
            seen[data[a:b]] = seen.get(data[a:b], 0) + 1
    chance = np.full((pieces.count + 1, 1), 1 / pieces.count)
    chance[-1] = STRAY_BYTE
    sections, owner = tidy(list(seen))
    times = np.fromiter(seen.values(), np.float64, len(seen))[owner] if sections else np.empty(0)
    for _ in range(rounds):
        expected = np.full(pieces.count + 1, prior)
        for i in range(0, len(sections), 50_000):
            paths = pieces.lattice(sections[i:i + 50_000])
            before, after = paths.sweep(chance), paths.sweep(chance, backward=True)
            share = (before[paths.start] * chance[paths.piece] * after[paths.end] / before[paths.last][paths.word])[:, 0]
            expected += np.bincount(paths.piece, share * times[i:i + 50_000][paths.word], minlength=pieces.count + 1)
        chance[:-1, 0] = expected[:-1] / expected[:-1].sum()
    return chance[:-1, 0]


class Model(NamedTuple):
    languages: list[str]
    pieces: list[bytes]
    chance: np.ndarray


def vocabulary(path: str | None = None) -> list[bytes]:
    """The pieces of a sentencepiece model file, by default the 32k file in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = (i for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return sorted({model.id_to_piece(i).replace("\u2581", " ").encode() for i in plain})


def learn(docs: DataFrame, pieces: list[bytes], text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
          docs_per_language: int = 2_000, max_languages: int = 1_000, rounds: int = 4, prior: float = 0.01) -> Model:
    """Learn every language from about ``docs_per_language`` of its texts, picked by a hash of their id.

    Rows without a language are ignored.  Beyond ``max_languages``, the
    languages with the fewest texts are not learned.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"),
                        F.col(text_col).cast("string").alias("text")).filter("lang is not null and text is not null")
    sizes = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages)
    share = (F.xxhash64("id", "lang").cast("double") / 2.0**64 + 0.5) * F.col("count") <= docs_per_language
    sample = known.join(F.broadcast(sizes), "lang").filter(share | (F.col("count") <= docs_per_language))

    def train(group: pa.Table) -> pa.Table:
        chance = learn_pieces(Pieces(pieces), group.column("text").combine_chunks(), rounds, prior)
        return pa.table({"lang": group.column("lang")[:1], "chance": pa.array([chance], pa.list_(pa.float64()))})

    rows = sample.select("lang", "text").groupBy("lang").applyInArrow(
        lambda group: train(group), "lang string, chance array<double>").toArrow().sort_by("lang")
    chance = np.array(rows.column("chance").to_pylist()).reshape(-1, len(pieces)).T
    return Model(rows.column("lang").to_pylist(), pieces, np.vstack([chance, np.full((1, chance.shape[1]), STRAY_BYTE)]))


class Scorer:
    """Adds up the log probabilities of a text's words; each distinct word is scored once per worker."""

    def __init__(self, model: Model):
        self.pieces, self.model = Pieces(model.pieces), model
        self.rows = DistinctRows(self.score, np.float32, limit=600_000)

    def score(self, many: list[bytes]) -> np.ndarray:
        sections, owner = tidy(many)
        out = np.zeros((len(many), len(self.model.languages)))
        for i in range(0, len(sections), 20_000):
            paths = self.pieces.lattice(sections[i:i + 20_000])
            np.add.at(out, owner[i:i + 20_000], np.log(paths.sweep(self.model.chance)[paths.last]))
        return out

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Best language number and its probability for every text."""
        best, sure = [], []
        for _, part in words.chunks(texts):
            raw, offsets = words.text_bytes(part)
            starts, ends = words.word_edges(raw, offsets, plain=True)
            slots = self.rows.slots_of(raw, words.hash_bytes(raw, starts, ends), starts, ends)
            scores = self.rows.values.reshape(-1, len(self.model.languages))[slots].astype(np.float64)
            sums = np.vstack([np.zeros(scores.shape[1]), np.cumsum(scores, axis=0)])
            total = np.diff(sums[np.searchsorted(starts, offsets)], axis=0)
            best.append(total.argmax(axis=1))
            sure.append(1 / np.exp(np.maximum(total - total.max(axis=1, keepdims=True), -700)).sum(axis=1))
        return np.concatenate(best), np.concatenate(sure)


_loaded: dict[str, Scorer] = {}


def language(text: Column, shared) -> Column:
    """``struct<lang, score>``: the likeliest language of a text and its probability among those learned.

    ``shared`` is a broadcast ``Model``.  Text that is null or has no letter is
    ``und`` with score 0, as is every text when no language was learned.  Equal
    scores go to the language that sorts first.
    """

    key = uuid.uuid4().hex

    @F.arrow_udf("struct<lang: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        if key not in _loaded:
            _loaded.clear()
            _loaded[key] = Scorer(shared.value)
        scorer = _loaded[key]
        if not scorer.model.languages or not len(texts):
            return pa.StructArray.from_arrays([pa.array(["und"] * len(texts), pa.string()), pa.array(np.zeros(len(texts)))],
                                              ["lang", "score"])
        best, sure = scorer.texts(texts)
        return pa.StructArray.from_arrays([pa.array(np.array(scorer.model.languages, object)[best], pa.string()),
                                           pa.array(sure, pa.float64())], ["lang", "score"])

    text = text.cast("string")
    nothing = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False)), identify.asNondeterministic()(text)).otherwise(nothing)


def language_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify the language of every text of ``documents``.

    Documents whose id hashes to 1 modulo 3 are held out of the training.
    """
    docs = table(spark, tables_dir, "documents")
    model = learn(docs.filter(remainder("doc_id", 3) != 1), vocabulary())
    found = docs.select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"),
                        language(F.col("text"), spark.sparkContext.broadcast(model)).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
