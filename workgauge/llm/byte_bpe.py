"""Byte-level BPE encoding and decoding of text columns.

The vocabulary comes from a public tokenizer file.  A piece of text is a doubly
linked list of symbols; a priority queue holds the rank of every mergeable
neighbour pair.  The lowest rank merges first, the leftmost of equal ranks
before the others, and queue entries whose symbols have changed since are
skipped.  Decoding concatenates the vocabulary strings of the ids.
"""

from __future__ import annotations

import json
import os
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workgauge.llm import words
from workgauge.llm.distinct import DistinctRows
from workgauge.llm.tables import table

# White space as the split pattern of the tokenizer sees it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
          rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
WIDE_SPACE = r"[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes follow
    from U+0100 on in ascending order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class ByteBpe:
    """One vocabulary with its merge ranks; made from the JSON text of a tokenizer file."""

    def __init__(self, text: str):
        spec = json.loads(text)
        to_byte = byte_symbols()
        raw = {token: bytes(to_byte[c] for c in token) for token in spec["model"]["vocab"]}
        self.ids = {raw[token]: i for token, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: b for b, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.ranks, self.made = {}, []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b = raw[left], raw[right]
            self.ranks[self.ids[a], self.ids[b]] = rank
            self.made.append(self.ids[a + b])
        self.singles = [self.ids[bytes([b])] for b in range(256)]
        self.pieces = regex.compile(PIECES)
        self.splits = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.rows = DistinctRows(lambda many: [self.encode(x.decode()) for x in many], limit=600_000)
        self.memo: dict[str, list[int]] = {}
        size = max(self.strings) + 1
        lengths = np.array([len(self.strings.get(i, b"")) for i in range(size)])
        self.string_starts = np.concatenate(([0], np.cumsum(lengths)))
        self.string_bytes = np.frombuffer(b"".join(self.strings.get(i, b"") for i in range(size)), np.uint8)

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one piece that no merge may cross."""
        symbols = [self.singles[b] for b in piece]
        n = len(symbols)
        if n == 1:
            return symbols
        ranks, made = self.ranks, self.made
        # Queue entries are rank * 2**40 + position, so ties go to the leftmost pair.
        queue = [ranks[pair] << 40 | i for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        if not queue:
            return symbols
        heapify(queue)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while queue:
            entry = heappop(queue)
            i, rank = entry & 0xFFFFFFFFFF, entry >> 40
            j = after[i]
            if j >= n or ranks.get((symbols[i], symbols[j])) != rank:
                continue  # one of the two has merged with another neighbour meanwhile
            symbols[i] = new = made[rank]
            symbols[j] = -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (found := ranks.get((new, symbols[k]))) is not None:
                    heappush(queue, found << 40 | i)
            h = before[i]
            if h >= 0 and (found := ranks.get((symbols[h], new))) is not None:
                heappush(queue, found << 40 | h)
        return [s for s in symbols if s >= 0]

    def encode(self, text: str) -> list[int]:
        """The ids of a text; special tokens in it are taken whole."""
        out: list[int] = []
        for part in self.splits.split(text) if self.splits and "<" in text else (text,):
            if part in self.special:
                out.append(self.special[part])
                continue
            for piece in self.pieces.findall(part):
                ids = self.memo.get(piece)
                if ids is None:
                    if len(self.memo) > 100_000:
                        self.memo.clear()
                    ids = self.memo[piece] = self.merge(piece.encode())
                out += ids
        return out

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """The ids of each text as a list column; null counts as empty.

        Texts are cut where a word ends, which no piece crosses, and each
        distinct cut is encoded once.  Texts with white space outside ASCII are
        encoded in one go, as there a run of spaces can span such a cut.
        """
        flat, sizes = [], []
        for _, part in words.chunks(texts):
            raw, offsets = words.text_bytes(part)
            wide = [i for i, t in enumerate(part.to_pylist()) if t and not t.isascii() and self.wide.search(t)]
            bounds = np.unique(np.concatenate((offsets, words.word_edges(raw, offsets)[1])))
            starts, ends = bounds[:-1], bounds[1:]
            slots = self.rows.slots_of(raw, words.hash_bytes(raw, starts, ends), starts, ends)
            ids, begins = self.rows.gather(slots)
            cut = begins[np.searchsorted(bounds, offsets)]
            if wide:
                rows = np.split(ids, cut[1:-1])
                for i in wide:
                    rows[i] = np.array(self.encode(part[i].as_py()), np.int32)
                flat += rows
                sizes.append(np.fromiter(map(len, rows), np.int64, len(rows)))
            else:
                flat.append(ids)
                sizes.append(np.diff(cut))
        offsets = np.concatenate(([0], np.cumsum(np.concatenate(sizes)))) if sizes else np.zeros(1, np.int64)
        values = np.concatenate(flat) if flat else np.empty(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))

    def decode_all(self, ids: pa.Array) -> pa.Array:
        """The text of each list of ids; bytes that are not UTF-8 become replacement characters."""
        begins = np.concatenate(([0], np.cumsum(np.nan_to_num(ids.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))))
        flat = ids.flatten().to_numpy(zero_copy_only=False)
        out = []
        for i in range(0, len(ids), 256):
            lo, hi = begins[i], begins[min(i + 256, len(ids))]
            own = flat[lo:hi]
            sizes = self.string_starts[own + 1] - self.string_starts[own]
            ends = np.concatenate(([0], np.cumsum(sizes)))
            data = self.string_bytes[np.repeat(self.string_starts[own] - ends[:-1], sizes) + np.arange(ends[-1])].tobytes()
            cut = ends[begins[i:min(i + 256, len(ids)) + 1] - lo].tolist()
            out += [data[a:b].decode("utf-8", "replace") for a, b in zip(cut, cut[1:])]
        return pa.array(out, pa.string())

    wide = regex.compile(WIDE_SPACE)


_loaded: dict[int, ByteBpe] = {}


def vocabulary(spark: SparkSession, path: str | None = None):
    """The text of a tokenizer file, shared with all tasks; by default the 50k file in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def loaded(shared) -> ByteBpe:
    """The vocabulary in this worker, built once however many tasks the worker runs."""
    text = shared.value
    if (key := hash(text)) not in _loaded:
        _loaded.clear()
        _loaded[key] = ByteBpe(text)
    return _loaded[key]


def encode_text(text: Column, shared) -> Column:
    """Token ids of a text column as ``array<int>``.

    Null and empty texts give an empty array.  Text that holds the name of a
    special token gets that token's id.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return loaded(shared).encode_all(texts)

    # Marked so that plans which use the ids twice still encode once.
    return encode.asNondeterministic()(text.cast("string"))


def decode_ids(ids: Column, shared) -> Column:
    """The text of an ``array<int>`` column of token ids; null and empty arrays give an empty text."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return loaded(shared).decode_all(rows)

    return decode(ids)


def round_trip(text: Column, shared) -> Column:
    """``struct<ids, decoded>``: a text's token ids and the text decoded from them, in one pass.

    The ids are those of ``encode_text``, the text that of ``decode_ids``; one
    Python worker holds the vocabulary for both.
    """

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def both(texts: pa.Array) -> pa.Array:
        bpe = loaded(shared)
        ids = bpe.encode_all(texts)
        return pa.StructArray.from_arrays([ids, bpe.decode_all(ids)], ["ids", "decoded"])

    return both.asNondeterministic()(text.cast("string"))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every text of ``documents`` with the 50k byte-level vocabulary and decode it again.

    Per document: its number of tokens and the SHA-256 of its ids (decimal,
    joined by commas) and of the decoded text.
    """
    coded = round_trip(F.col("text"), vocabulary(spark))
    return table(spark, tables_dir, "documents").select("doc_id", coded.alias("coded")).select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )
