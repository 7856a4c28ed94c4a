"""Similar occupations against sums over plain dictionaries."""

import math
import random
from collections import defaultdict

from workgauge.operators import similar_occupations as S

SCHEMA = "job_id string, soc_2020 string, full_text string"


def ranked(rows, most):
    jobs, uses = defaultdict(set), defaultdict(lambda: defaultdict(set))
    for job, soc, text in rows:
        for phrase in filter(None, (text or "").lower().split(", ")):
            if soc and soc[-4:].isdigit():
                jobs[soc[-4:]].add(job)
                uses[soc[-4:]][phrase].add(job)
    used_by = lambda p: sum(p in u for u in uses.values())
    weight = {s: {p: len(j) / len(jobs[s]) * math.log(len(jobs) / used_by(p)) for p, j in u.items()} for s, u in uses.items()}
    norm = {s: math.sqrt(sum(w * w for w in ws.values())) for s, ws in weight.items()}
    out = {}
    for a in weight:
        near = []
        for b in weight:
            product = sum(w * weight[b].get(p, 0) for p, w in weight[a].items())
            if a != b and product > 0 and round(product / norm[a] / norm[b], 9) > 0:
                near.append((-round(product / norm[a] / norm[b], 9), b))
        out |= {(a, i + 1): (b, -s) for i, (s, b) in enumerate(sorted(near)[:most])}
    return out


def test_equals_plain_sums(spark, monkeypatch):
    rng = random.Random(2)
    words = ["care", "sql", "welding", "payroll", "driving", "night shift", "first aid", "tax", "roofing", "stock"]
    codes = ["0042", "SOC 2134", "2134", "4152", "6135", "9999", "1111", "3133", "n/a", None]
    rows = [(f"j{rng.randrange(60)}", rng.choice(codes), ", ".join(rng.choices(words, k=rng.randrange(4)))) for _ in range(90)]
    rows += [("all", c, "everyone") for c in codes] + [("alone", "7777", "seen nowhere else"), ("x", "4152", None)]
    want = ranked(rows, 3)
    assert want and not any(soc == "7777" for soc, _ in want)
    for cells in (S.MAX_CELLS, 20):  # all phrases in one table, and a few at a time
        monkeypatch.setattr(S, "MAX_CELLS", cells)
        got = {(r.soc4, r["rank"]): (r.similar_soc4, r.similarity) for r in
               S.similar_occupations(spark.createDataFrame(rows + rows[:9], SCHEMA), 3).collect()}
        assert got == want


def test_no_adverts(spark):
    assert S.similar_occupations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_counted_phrases_are_shuffled_once(spark):
    rows = [("1", "2134", "sql, tax"), ("2", "4152", "tax, payroll")]
    plan = S.phrase_weights(spark.createDataFrame(rows, SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(phrase") == 1 and "Window" not in plan
