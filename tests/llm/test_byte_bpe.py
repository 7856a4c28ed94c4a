"""Encoding and decoding against the tokenizers library on the same vocabulary."""

import os
import random

import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from workgauge.llm import byte_bpe

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")

# Made up for the test: contractions, odd white space, special tokens, emoji and control characters.
ODD = [None, "", " ", "a   b", "a  b\n\n c  ", "don't they'll 'S", "x<|endoftext|> y", "\x1c\x1d a\x85b \xa0 c",
       "a" * 300, "ab" * 2000, "\x00 \x00", "e\u0301 \u00f1 4\u00bd", "\U0001f642\U0001f642 \u65e5\u672c\u8a9e"]


def expected(texts):
    library = Tokenizer.from_file(PATH)
    return [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_random_strings_match_the_library():
    rng = random.Random(3)
    texts = ["".join(rng.choice("ab '\n\t\xa0\u3000\u00e91<|>.st") for _ in range(50)) for _ in range(1500)]
    with open(PATH, encoding="utf-8") as file:
        bpe = byte_bpe.ByteBpe(file.read())
    assert bpe.encode_all(pa.array(texts)).to_pylist() == expected(texts)


def test_columns_round_trip(spark):
    shared = byte_bpe.vocabulary(spark, PATH)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(ODD)], "doc_id long, text string, ids string")
    ids = docs.select("doc_id", "text", byte_bpe.encode_text(F.col("text"), shared).alias("found"))
    rows = ids.withColumn("back", byte_bpe.decode_ids(F.col("found"), shared)).orderBy("doc_id").collect()
    assert [list(r.found) for r in rows] == expected(ODD)
    assert [r.back for r in rows] == [t or "" for t in ODD]
    both = docs.select("doc_id", byte_bpe.round_trip(F.col("text"), shared).alias("c")).orderBy("doc_id").collect()
    assert [(list(r.c.ids), r.c.decoded) for r in both] == [(list(r.found), r.back) for r in rows]
    assert ids.limit(0).count() == 0


def test_cut_off_character_decodes_to_a_replacement(spark):
    shared = byte_bpe.vocabulary(spark, PATH)
    first = Tokenizer.from_file(PATH).encode("\U0001f642").ids[:1]
    df = spark.createDataFrame([(first,), (None,)], "ids array<int>")
    got = [r[0] for r in df.select(byte_bpe.decode_ids(F.col("ids"), shared)).collect()]
    assert got == ["\ufffd", ""]
