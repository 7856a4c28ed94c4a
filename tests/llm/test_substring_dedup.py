"""Removed passages against a plain dictionary of word windows."""

import random
import re
from collections import Counter

from workgauge.llm.substring_dedup import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(texts, width):
    split = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i:i + width]) for w in split for i in range(len(w) - width + 1))
    out = []
    for w in split:
        gone = set()
        for i in range(len(w) - width + 1):
            if seen[tuple(w[i:i + width])] > 1:
                gone.update(range(i, i + width))
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def test_matches_plain_windows_over_many_parts(spark):
    rng = random.Random(5)
    passage = " ".join(rng.choice("abcdefgh") * 2 for _ in range(9))
    texts = [None, "", " \n ", "é x y", "one", passage, passage, f"x {passage}\ty", passage * 2]
    texts += [" ".join(rng.choice("abc") for _ in range(rng.randrange(30))) for _ in range(60)]
    texts += [" ".join(str(rng.randrange(10**6)) for _ in range(3000)) + " " + passage]
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string, hashes string").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(docs, 5, part_bytes=500).collect()}
    assert [got[i] for i in range(len(texts))] == by_hand(texts, 5)


def test_intervals_are_maximal(spark):
    docs = spark.createDataFrame([(1, "q a b c d z"), (2, "a b c d"), (None, "k l m")], "doc_id long, text string")
    got = {r.doc_id: [tuple(x) for x in r.removed] for r in remove_repeated_passages(docs, 3).collect()}
    assert got == {1: [(1, 5)], 2: [(0, 4)], None: []}


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c")], "doc_id long, text string")
    assert [r.n_removed for r in remove_repeated_passages(docs, 3).collect()] == [3, 3]
    assert remove_repeated_passages(docs.limit(0), 3).count() == 0
