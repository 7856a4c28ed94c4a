"""Exact round trips of the coding and of whole files, against the tokenizers library."""

import os
import random
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from workgauge.llm import simple8b, token_files

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@settings(deadline=None, max_examples=150)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50_000), st.integers(0, 2**64 - 1)), max_size=3000),
       st.integers(1, 40))
def test_any_numbers_come_back(values, times):
    values = np.array(values * times, np.uint64)
    assert (simple8b.decode(*simple8b.encode(values), len(values)) == values).all()


def test_files_hold_the_ids_in_order(spark, scratch):
    rng = random.Random(8)
    texts = [None, "", " \n", "It's <|endoftext|> 12,5 x\xa0y", "Été été İI ΣΣ", "a" * 5000, "word " * 30_000]
    texts += [" ".join(rng.choice(["the", "The.", "of", "42", "naïve", "日本"]) for _ in range(rng.randrange(90))) for _ in range(300)]
    ids = list(range(len(texts)))
    docs = spark.createDataFrame([(i * 7 - 5, t, "clash") for i, t in zip(ids, texts, strict=True)], "doc_id long, text string, part string")
    token_files.write_token_files(docs.repartition(6), f"{scratch}/t", token_files.vocabulary(spark, PATH), part_bytes=9000)
    rows = token_files.read_token_files(spark, f"{scratch}/t").withColumn("crc", F.crc32("ids")).orderBy("doc_id").collect()
    library, start = Tokenizer.from_file(PATH), 0
    assert len(rows) == len(texts)
    for r, t, i in zip(rows, texts, ids, strict=True):
        own = np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        assert (r.doc_id, r.start, r.n_tokens, r.crc) == (i * 7 - 5, start, len(own), zlib.crc32(own.tobytes())), t
        start += len(own)


def test_empty_table_and_repeated_rows(spark, scratch):
    shared = token_files.vocabulary(spark, PATH)
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    token_files.write_token_files(docs, f"{scratch}/r", shared)
    got = token_files.read_token_files(spark, f"{scratch}/r").orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens) for r in got] == [(None, 0, 1), (1, 1, 3), (1, 4, 3)]
    token_files.write_token_files(docs.limit(0), f"{scratch}/e", shared)
    assert token_files.read_token_files(spark, f"{scratch}/e").count() == 0
