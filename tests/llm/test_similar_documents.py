"""Components against a comparison of all pairs."""

import random
import re

from workgauge.llm import similar_documents as module
from workgauge.llm.similar_documents import similar_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(rows, width, percent):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = []
    for _, text in rows:
        w = WORD.findall((text or "").translate(lower))
        sets.append({tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    root = list(range(len(rows)))
    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return [(doc_id, len(sets[i]), least[find(i)]) for i, (doc_id, _) in enumerate(rows)]


def made_up_rows(rng):
    texts = [None, "", " \t", "One", "one", "one two", "ONE two", "one two three", "é é", "a b c d", "A b c d e"]
    for _ in range(12):
        words = [rng.choice("abcdefghij") * rng.randrange(1, 4) for _ in range(rng.randrange(20, 90))]
        for _ in range(rng.randrange(1, 14)):
            copy = list(words)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(9999)}"
            texts.append(" ".join(copy))
    texts += [" ".join(rng.choice("abcdefghij") * 2 for _ in range(40)) for _ in range(30)]
    rng.shuffle(texts)
    return [(i * 3 - 7, t) for i, t in enumerate(texts)]


def test_matches_all_pairs_in_one_or_many_blocks(spark):
    rows = made_up_rows(random.Random(12))
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in rows], "doc_id long, text string, key string, component string")
    for part_bytes, block_docs in ((2_000, 20_000), (1 << 20, 3)):
        got = similar_documents(docs.repartition(3), part_bytes=part_bytes, block_docs=block_docs).collect()
        assert sorted(map(tuple, got)) == sorted(by_hand(rows, 4, 85))


def test_pages_of_one_template_meet_in_small_tasks(spark, monkeypatch):
    rng, tasks = random.Random(4), []

    def noted(*args):
        found = meetings(*args)
        tasks.extend(r["count"] for r in found.groupBy("group", "block").count().collect())
        return found

    meetings = module.meetings
    monkeypatch.setattr(module, "meetings", noted)
    template = [f"w{i}" for i in range(80)]
    pages = []
    for i in range(240):  # each page fills in some places of the template, with one of a few values
        page = list(template)
        for at in rng.sample(range(80), rng.choice([1, 4, 6])):
            page[at] = f"value{rng.randrange(4)}"
        pages.append((i, " ".join(page)))
    got = similar_documents(spark.createDataFrame(pages, "doc_id long, text string"), block_docs=20).collect()
    assert sorted(map(tuple, got)) == sorted(by_hand(pages, 4, 85))
    assert tasks and max(tasks) <= 3 * 20


def test_rows_without_ids_repeated_rows_and_empty_table(spark):
    text = "a b c d e f g"
    docs = spark.createDataFrame([(5, text), (5, text), (None, text), (None, "x y"), (3, "long " * 50_000)], "doc_id long, text string")
    got = similar_documents(docs).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(["(5, 4, 5)", "(5, 4, 5)", "(None, 4, 5)", "(None, 1, None)", "(3, 1, 3)"])
    assert similar_documents(docs.limit(0)).count() == 0
