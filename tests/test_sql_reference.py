"""Queries compared with their reference SQL, run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from workgauge.plans import queries as Q

TABLES = ("adverts", "census_matrix", "supply_use", "word_vectors")

CASES = [
    (Q.read_adverts_parquet, Q.ADVERT_UNIVERSE_SQL),
    (Q.drop_empty_text, Q.NONEMPTY_TEXT_SQL),
    (Q.normalize_soc4, Q.SOC4_MODES_SQL),
    (Q.read_census, Q.CENSUS_CODES_SQL),
    (Q.read_accounts, Q.BENCHMARK_ACCOUNTS_SQL),
    (Q.map_soc_to_section, Q.SECTION_RULE_SQL),
    (Q.append_keywords, Q.KEYWORD_APPEND_SQL),
    (Q.unpivot_census, Q.CENSUS_CELLS_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(sf01):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf01, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, sf01, duck, query, sql):
    df = query(spark, sf01)
    got = _rows(df.collect())
    res = duck.execute(sql)
    want = _rows(res.fetchall())
    assert [d[0] for d in res.description] == df.columns
    assert len(got) == len(want)
    assert got == want
