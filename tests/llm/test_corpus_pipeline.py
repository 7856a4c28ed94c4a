"""Planted cases through all stages, and odd tables."""

import random

import corpus_pipeline


def made_up_text(rng, lines=6):
    return "\n".join(" ".join(f"{rng.choice('abcdefgh')}{rng.randrange(5000)}" for _ in range(15)) for _ in range(lines))


def write_tables(spark, folder, docs, labels, items):
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_planted_documents_go_and_clean_ones_stay(spark, scratch):
    rng = random.Random(20)
    items = [(i, made_up_text(rng, 2)) for i in range(5)]
    clean = [(i, made_up_text(rng)) for i in range(300)]
    # Made-up rude word for the test.
    toxic = [(i, made_up_text(rng) + " grumpf you grumpf") for i in range(1000, 1100)]
    copies = [(2000 + i, clean[i][1]) for i in range(10)]
    near = [(3000 + i, " ".join(clean[20 + i][1].split() + ["end"])) for i in range(10)]
    leaks = [(4000 + i, made_up_text(rng, 2) + " " + items[i][1] + " " + made_up_text(rng, 2)) for i in range(5)]
    rows = [(i, t, "en", "s", len(t)) for i, t in clean + toxic + copies + near + leaks] + [(None, None, None, None, None), (5000, "", "en", None, 0)]
    labels = [(i, 1, 0) for i, _ in clean[:200]] + [(i, 1, 1) for i, _ in toxic[:70]]
    write_tables(spark, scratch, rows, labels, items)
    got = corpus_pipeline.run(spark, scratch).collect()
    assert sorted(r.doc_id for r in got if r.doc_id is not None) == [i for i, _ in clean] + [5000]
    assert len(got) == 302 and all(r.exact for r in got)


def test_empty_tables(spark, scratch):
    write_tables(spark, scratch, [], [], [])
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_without_usable_labels_nothing_is_toxic(spark, scratch):
    rng = random.Random(3)
    rows = [(i, made_up_text(rng), "en", "s", 1) for i in range(50)]
    for name, labels in (("none", []), ("others", [(i, 1, i % 2) for i in range(900, 950)]), ("empty", [(i, None, None) for i in range(50)]),
                         ("toxic", [(i, 1, 1) for i in range(20)])):
        write_tables(spark, f"{scratch}/{name}", rows, labels, [])
        assert corpus_pipeline.drop_toxic(spark, spark.read.parquet(f"{scratch}/{name}/documents.parquet"), f"{scratch}/{name}").count() == 50


def test_near_copies_leave_no_fragments(spark, scratch):
    rng = random.Random(4)
    clean = [(i, made_up_text(rng, 8)) for i in range(40)]
    near = []
    for i, text in clean[:20]:
        words = text.split(" ")
        words[rng.randrange(1, len(words) - 1)] = "changed"
        near.append((100 + i, " ".join(words)))
    write_tables(spark, scratch, [(i, t, "en", "s", len(t)) for i, t in clean + near], [], [])
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()) == list(range(40))
