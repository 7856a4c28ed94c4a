from workgauge.config import REVISED_ANCHORS
from workgauge.operators import classify as K

PHRASE = "struct<pos:int,phrase:string,sim:double>"


def _packed(spark, rows):
    data = [(j, s, None, y, 1, len(p), [(i, ph, sim) for i, (ph, sim) in enumerate(p)]) for j, s, y, p in rows]
    return spark.createDataFrame(
        data, f"job_id string, soc_2020 string, date date, year int, month int, n_phrases int, phrases array<{PHRASE}>")


def test_distinct_terms_flags_and_universe(spark):
    three = [("sql", 0.9), ("etl", 0.9), ("data", 0.9), ("sql", 0.9)]
    rows = [
        ("1", "2134", 2024, three), ("1", "2134", 2024, three),   # exact repeat collapses
        ("1", "2134.0", 2024, three[:2]),                          # other code spelling: own row
        ("2", "9999", 2024, three),                                # intensive outside the anchors
        ("3", "4152", 2023, [("sql", 0.2), ("etl", 0.9)]),         # below the floor: not counted
        ("4", "n/a", 2024, three),                                 # invalid code: not in the universe
        ("5", None, 2024, []),
    ]
    packed = _packed(spark, rows)
    vocab = spark.createDataFrame([("sql",), ("etl",), ("data",)], "phrase string")
    uni = K.classify_by_terms(packed, vocab, 0.35, 3, REVISED_ANCHORS, "regex")
    got = {(r.year, r.job_id, r.soc_2020): (r.unique_data_terms, r.database, r.any_data_intensive)
           for r in uni.collect()}
    assert got == {
        (2024, "1", "2134"): (3, 1, 1),
        (2024, "1", "2134.0"): (2, 0, 0),
        (2024, "2", "9999"): (3, 0, 1),
        (2023, "3", "4152"): (1, 0, 0),
    }
    occ = {(r.year, r.soc4): r for r in K.occupation_summary(uni).collect()}
    assert occ[(2024, "2134")].total_jobs == 2
    assert occ[(2024, "2134")].database_jobs == 1
    assert occ[(2024, "2134")].total_data_share == 50.0
    for r in occ.values():
        assert r.data_entry_jobs + r.database_jobs + r.data_analytics_jobs <= r.any_data_intensive_jobs


def test_summary_by_region_counts_an_advert_in_each(spark):
    universe = spark.createDataFrame(
        [(2024, "1", "2134", "2134", 3, 0, 1, 0, 1), (2024, "2", "2134", "2134", 0, 0, 0, 0, 0)],
        "year int, job_id string, soc_2020 string, soc4 string, unique_data_terms long, data_entry int, database int, "
        "data_analytics int, any_data_intensive int")
    adverts = spark.createDataFrame(
        [(2024, "1", "2134", "N"), (2024, "1", "2134", "N"), (2024, "1", "2134", None), (2024, "2", "2134", "N"), (2024, "3", None, "N")],
        "year int, job_id string, soc_2020 string, region string")
    got = {r.region: (r.total_jobs, r.database_jobs, r.total_data_share)
           for r in K.occupation_summary_by_region(adverts, universe).collect()}
    assert got == {"N": (2, 1, 50.0), None: (1, 1, 100.0)}
