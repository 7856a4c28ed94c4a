"""Linked postings against a plain union of sets."""

import random

from workgauge.operators.vacancies import connected, link_vacancies

SCHEMA = "posting_id string, job_id string, full_text string, location_name string"


def linked(rows):
    """posting_id -> (smallest posting id, postings, job ids), by merging sets until none share a key."""
    groups = []
    for posting, job, text, place in set(rows):
        words = " ".join((text or "").lower().split())
        keys = {("job", job)} | ({("text", words, place)} if words and place is not None else set())
        merged = [({posting}, {job}, keys)] + [g for g in groups if g[2] & keys]
        groups = [g for g in groups if not g[2] & keys] + [tuple(set().union(*part) for part in zip(*merged))]
    return {p: (min(g[0]), len(g[0]), len(g[1])) for g in groups for p in g[0]}


def found(spark, rows):
    return {r.posting_id: tuple(r)[1:] for r in link_vacancies(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_equals_merged_sets(spark):
    rng = random.Random(5)
    texts = [None, "", "  \n", *[f"Clerk wanted {i}" for i in range(25)]]
    spaced = lambda t: t and rng.choice([t, t.upper(), "  " + t.replace(" ", "\r\n ")])
    rows = [(f"p{i:03}", f"j{rng.randrange(90)}", spaced(rng.choice(texts)), rng.choice(["Ayton", "ayton", "", None])) for i in range(150)]
    want = linked(rows)
    assert len({v[0] for v in want.values()}) > 10 and max(v[1] for v in want.values()) > 5
    assert found(spark, rows + rows[:40]) == want


def test_links_in_a_chain_and_no_postings(spark):
    chain = [(f"p{i:02}", f"j{i // 2}", f"text {(i + 1) // 2}", "Ayton") for i in range(40)]
    assert found(spark, chain) == {p: ("p00", 40, 20) for p, *_ in chain}
    assert found(spark, []) == {}


def test_a_node_with_most_edges(spark, monkeypatch):
    monkeypatch.setattr("workgauge.operators.vacancies.hot_keys", lambda counts, key: [
        (r[key], 3) for r in counts.filter("n > 20").collect()])
    edges = [(0, i) for i in range(1, 60)] + [(70, 71), (71, 72), (5, 5)]
    groups = {}
    for r in connected(spark.createDataFrame(edges, "a long, b long")).collect():
        groups.setdefault(r.group, set()).add(r.node)
    assert sorted(map(sorted, groups.values())) == [list(range(60)), [70, 71, 72]]
    rows = [(f"p{i:02}", "reposted" if i < 30 else f"j{i}", f"text {i}", "Ayton") for i in range(40)]
    assert found(spark, rows) == linked(rows)
