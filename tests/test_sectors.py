import pytest
from pyspark.sql import functions as F

from workgauge.functions.codes import plain_number
from workgauge.operators import sectors as S
from workgauge.plans.tables import Tables


def test_allocation_hand_case(spark):
    occ = spark.createDataFrame(
        [(2024, "X", 100, 0, 0, 0, 40), (2024, "Y", 200, 0, 0, 0, 20), (2024, "Z", 7, 0, 0, 0, 7)],
        "year int, soc4 string, total_jobs long, data_entry_jobs long, database_jobs long, "
        "data_analytics_jobs long, any_data_intensive_jobs long")
    weights = spark.createDataFrame([("X", "J", 0.75), ("X", "K", 0.25), ("Y", "J", 1.0)],
                                    "soc4 string, sector string, weight double")
    attached = S.attach_weights(occ, weights)
    z = attached.filter(F.col("soc4") == "Z").collect()
    assert len(z) == 1 and z[0].sector is None and z[0].weight == 0.0
    got = {r.sector: r for r in S.allocate_to_sectors(attached).collect()}
    assert got["J"].total_jobs == pytest.approx(275) and got["J"].any_data_intensive_jobs == pytest.approx(50)
    assert got["J"].total_data_share == pytest.approx(18.1818, abs=1e-4)
    assert got["K"].total_jobs == pytest.approx(25) and got["K"].total_data_share == pytest.approx(40.0)
    missing = S.missing_occupation_adverts(attached).collect()
    assert missing[0].adverts_missing == 7


def test_census_weights_sum_to_one(spark, sf001):
    cells = Tables(spark, sf001).census_cells()
    w = S.census_weights(S.group_divisions(cells))
    check = S.weight_sum_check(w)
    assert check.count() > 0
    assert check.filter(F.abs(F.col("weight_sum") - 1) > 1e-12).count() == 0
    # unmapped divisions never appear
    assert S.group_divisions(cells).filter(F.col("sic2").isin(4, 40, 44, 57, 67, 83, 89)).count() == 0


def test_validate_sector_summary(spark):
    df = spark.createDataFrame([(2024, " j ", 1.0, 2.0, 0.0, 0.0, 1.0), (2024, None, 1.0, 0.0, 0.0, 0.0, 0.0)],
                               "year int, sector string, total_jobs double, total_data_share double, "
                               "data_entry_share double, database_share double, data_analytics_share double")
    out = S.validate_sector_summary(df).collect()
    assert [r.sector for r in out] == ["J"]
    with pytest.raises(ValueError, match="database_share"):
        S.validate_sector_summary(df.drop("database_share"))
    with pytest.raises(ValueError, match="empty"):
        S.validate_sector_summary(df.filter(F.col("sector").isNull()))


def test_rule_sections_and_folding(spark):
    adv = spark.createDataFrame([(" 2134",), ("SOC 2134",), ("n/a",), (None,), ("",), ("8111",)], "soc_2020 string")
    got = {r.soc_2020: r.section for r in S.map_soc_to_section(adv).collect()}
    assert got == {" 2134": "M", "SOC 2134": None, "n/a": None, None: None, "": None, "8111": "C"}
    vals = spark.createDataFrame([("M",), ("n",), (" c ",), ("B-E",), ("TOTAL",), ("J",)], "value string")
    folded = {r.value: r.sector for r in S.group_sections(vals).collect()}
    assert folded == {"M": "M-N", "n": "M-N", " c ": "B-E", "B-E": "B-E", "TOTAL": "TOTAL", "J": "J"}


def test_numbers_and_blank_led_codes(spark):
    texts = ["12", " -3.5 ", "12\n", "1,200", "", None, "+7", "1e3"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.n for r in rows.select("i", plain_number(F.col("t")).alias("n")).orderBy("i").collect()]
    assert got == [12.0, -3.5, None, None, None, None, 7.0, None]
    features = spark.createDataFrame([(2021, "    2134", 2), (2021, "2134", 0)], "year int, soc_2020 string, n_chunks_data int")
    rows = S.reaggregate_shares(S.sector_summary_rule(features)).collect()
    assert [(r.sector, r.total_jobs, r.total_data_share) for r in rows] == [("M-N", 2, 50.0)]
