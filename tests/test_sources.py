"""CSV and Parquet readers on small files the test writes."""

import pytest

from workgauge.sources import adverts as A
from workgauge.sources.reference_tables import census_cells, read_accounts, read_census


def put(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def test_years_may_order_their_columns_differently(spark, tmp_path):
    put(tmp_path / "2020/a.csv", 'date,job_id,extra,soc_2020,job_title,full_text\n2020-01-02,1,x,2134,T,"a ""b"",\r\nc"\n')
    put(tmp_path / "2021/a.csv", 'full_text,job_title,soc_2020,date,job_id\n"d",U,3133,2021-03-04,2\n"",V,1,2021-03-04,3\n')
    got = sorted((r.job_id, str(r.date), r.soc_2020, r.job_title, r.full_text) for r in
                 A.read_adverts_csv(spark, str(tmp_path), (2020, 2021)).collect())
    assert got == [("1", "2020-01-02", "2134", "T", 'a "b",\r\nc'), ("2", "2021-03-04", "3133", "U", "d")]


def test_union_reports_missing_and_damaged_years(spark, tmp_path):
    spark.createDataFrame([(1, "a")], "job_id int, job_title string").write.parquet(str(tmp_path / "y0"))
    spark.createDataFrame([(2,)], "job_id int").write.parquet(str(tmp_path / "y1"))
    put(tmp_path / "y3/part-0.parquet", "this is no Parquet file")
    paths = {2020 + i: str(tmp_path / f"y{i}") for i in range(4)}
    found = A.union_years(spark, paths, skip_unreadable=True)
    assert (found.missing, found.unreadable) == ([2022], [2023])
    assert sorted(map(tuple, found.df.collect())) == [(1, "a"), (2, None)]
    with pytest.raises(Exception):
        A.union_years(spark, paths)


def test_reference_tables_from_csv(spark, tmp_path):
    accounts = put(tmp_path / "accounts.csv", "﻿year,SICSection_Full_name,SIC_Code,GVA_basic_prices,COMP_EMP\r\n"
                   '2023,"Farming, fishing",A,17839.5,4840\r\n2022,Other, j ,5,6\r\n2023,Information, j ,152297,100567')
    got = sorted(map(tuple, read_accounts(spark, accounts, 2023, 1).collect()))
    assert got == [(2023, "A", 17839.5, 4840.0), (2023, "J", 152297.0, 100567.0)]
    census = put(tmp_path / "census.csv", "4_digit_code,01 Crop's and animals,62 Software,total\n"
                 '2134 Programmers,"1,234",c,9\n1111 Chiefs,,7,7\nTotal,1,2,3\n')
    assert sorted(map(tuple, census_cells(spark, census).collect())) == [("1111", 62, 7), ("2134", 1, 1234)]
    assert [r.soc4 for r in read_census(spark, census).orderBy("description").collect()] == ["1111", "2134", None]
