import pytest

from workgauge.operators import valuation as V


def _row(spark, comp=1000.0, gva=2000.0, sector="J", shares=(1.0, 2.0, 3.0, 10.0)):
    e, d, a, t = shares
    return spark.createDataFrame(
        [(2024, sector, gva, comp, t, e, d, a)],
        "year int, sector string, gva double, comp_emp double, total_data_share double, "
        "data_entry_share double, database_share double, data_analytics_share double")


def test_documented_examples(spark):
    base = V.attach_alpha(_row(spark))
    cap = V.value_capitalisation(base).collect()[0]
    assert cap.total_data_investment == pytest.approx(35.0)
    assert cap.data_investment_share_of_gva == pytest.approx(1.75)
    comp = V.value_components(base).collect()[0]
    assert comp.total_investment_low == pytest.approx(94.8)
    assert comp.total_investment_sector == pytest.approx(178.2)
    mixed = V.value_mixed(base).collect()[0]
    assert mixed.total_investment_sector == pytest.approx(178.2) and mixed.total_investment_low == pytest.approx(158.0)
    tot = V.value_total(base).collect()[0]
    assert tot.total_investment_sector == pytest.approx(297.0) and tot.inv_low_tot == pytest.approx(158.0)


def test_sector_j_table(spark):
    base = V.attach_alpha(_row(spark, comp=100567.0, gva=152297.0))
    cap = V.value_capitalisation(base).collect()[0]
    assert cap.total_data_investment == pytest.approx(3519.845)
    assert cap.data_investment_share_of_gva == pytest.approx(2.3112, abs=1e-4)
    comp = V.value_components(base).collect()[0]
    assert comp.total_investment_low == pytest.approx(9533.7516)
    assert comp.total_investment_sector == pytest.approx(17921.0394)
    tot = V.share_of_gva(V.value_total(base)).collect()[0]
    assert tot.inv_low_tot == pytest.approx(15889.586)
    assert tot.total_investment_sector == pytest.approx(29868.399)
    assert tot.inv_share_gva_sector == pytest.approx(19.6119, abs=1e-4)


def test_zero_gva_and_scaling(spark):
    zero = V.share_of_gva(V.value_total(V.attach_alpha(_row(spark, gva=0.0)))).collect()[0]
    assert zero.inv_share_gva_sector == 0.0
    null = V.share_of_gva(V.value_total(V.attach_alpha(_row(spark, gva=0.0))), "null").collect()[0]
    assert null.inv_share_gva_sector is None
    small = V.share_of_gva(V.value_total(V.attach_alpha(_row(spark)))).collect()[0]
    big = V.share_of_gva(V.value_total(V.attach_alpha(_row(spark, comp=1e9, gva=2e9)))).collect()[0]
    assert small.inv_share_gva_sector == pytest.approx(big.inv_share_gva_sector)


def test_alpha_lookup_normalises(spark):
    got = V.attach_alpha(_row(spark, sector=" m-n ")).collect()[0]
    assert got.alpha_sector == 2.79 and got.alpha_low == 1.58
    assert V.attach_alpha(_row(spark, sector="ZZ")).collect()[0].alpha_sector == 3.62


def test_sensitivity_ordering(spark):
    rows = _row(spark).unionByName(_row(spark, sector="K", shares=(0.5, 0.1, 0.2, 3.0)))
    sens = {r.alpha_scenario: r.total_data_investment for r in V.capitalisation_sensitivity(rows).collect()}
    assert sens["Low"] <= sens["Central"] <= sens["High"]


def test_totals_bounds_and_sensitivity_rows(spark):
    rows = _row(spark).unionByName(_row(spark, comp=500.0, gva=1000.0, sector="K", shares=(0.0, 1.0, 0.0, 4.0)))
    total = V.economy_totals(V.value_total(V.attach_alpha(rows))).collect()
    sector, low = 2.97 * 1000 * 0.1 + 3.91 * 500 * 0.04, 1.58 * (1000 * 0.1 + 500 * 0.04)
    assert len(total) == 1 and total[0].econ_gva == 3000
    assert total[0].econ_investment_sector == pytest.approx(sector) and total[0].econ_investment_low == pytest.approx(low)
    assert total[0].econ_share_gva_sector == pytest.approx(sector / 30) and total[0].econ_share_gva_low == pytest.approx(low / 30)
    bounds = sorted(tuple(r) for r in V.alpha_bounds(rows).collect())
    assert bounds == [("J", "economy_average", 3.62), ("J", "lower", 1.58), ("J", "upper", 2.97),
                      ("K", "economy_average", 3.62), ("K", "lower", 1.58), ("K", "upper", 3.91)]
    got = {r.sector: r for r in V.markup_sensitivity(rows).collect()}
    assert set(got) == {"J", "K", "ALL"} and got["ALL"].gva == 3000
    assert (got["J"].inv_low, got["J"].inv_central, got["J"].inv_sector) == pytest.approx((150.0, 362.0, 297.0))
    assert got["K"].share_low == pytest.approx(1.5 * 20 / 10) and got["ALL"].inv_sector == pytest.approx(sector)


def test_sectors_lost_on_either_side(spark):
    sectors = spark.createDataFrame([(2021, "J", 5.0), (2022, "U", 2.0), (2023, "U", 1.5)], "year int, sector string, total_jobs double")
    accounts = spark.createDataFrame([("J",), ("TOTAL",)], "sector string")
    got = sorted(tuple(r) for r in V.unmatched_sectors(sectors, accounts).collect())
    assert got == [("accounts_only", "TOTAL", None), ("allocation_only", "U", 3.5)]
