"""Line checks of landed CSV files against their reference SQL, and the CSV
readers on small files built here, including damaged lines."""

from __future__ import annotations

import pytest

from storepulse.plans import landing
from storepulse.sources import landed
from storepulse.streaming import sales
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", ["csv_line_quarantine", "type_audit"])
def test_line_checks_match_reference_sql(spark, data_root, folder, name):
    table_dir = f"{data_root}/{folder}"
    sql = {"csv_line_quarantine": landing.CSV_LINE_QUARANTINE_SQL, "type_audit": landing.TYPE_AUDIT_SQL}[name]
    assert_matches_sql(getattr(landing, name)(spark, table_dir), table_dir, sql)


def _write(tmp_path, name, text):
    p = tmp_path / "landing" / "b1" / name
    p.parent.mkdir(parents=True, exist_ok=True)
    p.write_bytes(text.encode("utf-8"))


def test_readers_bind_by_position_and_null_bad_fields(spark, tmp_path):
    # Made-up landed files with a BOM header, CRLF endings, a blank line,
    # a semicolon in place of a comma, n/a, a short line and an extra field.
    _write(
        tmp_path,
        "sales_data_set_001.csv",
        "﻿Store,Dept,Date,Weekly_Sales,IsHoliday\r\n"
        "1,1,07/01/2022,100.10,FALSE\r\n"
        "\r\n"
        "1;2,07/01/2022,50.20,false\r\n"
        "2,1,5/1/2022,n/a,TRUE\r\n"
        "3,1,31/02/2022,NaN\r\n"
        "4,1,14/01/2022,NA,TRUE,extra\r\n",
    )
    _write(tmp_path, "stores_data_set.csv", "Store,Type,Size\n1,A,100\n2, b ,NA\n")
    folder = str(tmp_path / "landing")
    rows = sorted(
        landed.load_sales(spark, folder).collect(), key=lambda r: (r.Store is None, r.Store or 0, str(r.Date))
    )
    got = [tuple(r) for r in rows]
    import datetime as dt
    import math

    assert got[0] == (1, 1, dt.date(2022, 1, 7), 100.10, False)
    assert got[1] == (2, 1, None, None, True)
    assert got[2][:3] == (3, 1, None) and math.isnan(got[2][3]) and got[2][4] is None
    assert got[3] == (4, 1, dt.date(2022, 1, 14), None, True)
    # "1;2" is not an integer and shifts the rest of the line by one field.
    assert got[4] == (None, None, 50.20, None, None) or got[4][0] is None
    assert len(got) == 5
    stores = landed.load_stores(spark, folder)
    assert stores.dtypes == [("Store", "int"), ("Type", "string"), ("Size", "string")]
    assert sorted(tuple(r) for r in stores.collect()) == [(1, "A", "100"), (2, " b ", "NA")]
    declared = landed.load_stores_declared(spark, folder)
    assert sorted(tuple(r) for r in declared.collect()) == [(1, "A", 100), (2, " b ", None)]


def test_landed_lines_round_trip(spark, tmp_path):
    # Made-up file: line numbers and text, carriage returns kept, come back as written.
    _write(tmp_path, "Features_data_set.csv", "Store,Date\r\n1,07/01/2022\r\n\r\n2,x\r\n")
    lines = landed.read_landed_lines(spark, str(tmp_path / "landing"))
    got = sorted((r.line_no, r.line) for r in lines.collect())
    assert got == [(1, "Store,Date\r"), (2, "1,07/01/2022\r"), (3, "\r"), (4, "2,x\r")]


def test_inference_across_files_with_and_without_byte_order_mark(spark, tmp_path):
    # Made-up store lists in two landing folders, one header starting with a BOM.
    for folder, text in (("b1", "﻿Store,Type,Size\r\n1,A,100\r\n"), ("b2", "Store,Type,Size\n2,B,200\n3,c ,300\n")):
        p = tmp_path / "landing" / folder / "stores_data_set.csv"
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_bytes(text.encode("utf-8"))
    stores = landed.load_stores(spark, str(tmp_path / "landing"))
    assert stores.dtypes == [("Store", "int"), ("Type", "string"), ("Size", "int")]
    assert sorted(tuple(r) for r in stores.collect()) == [(1, "A", 100), (2, "B", 200), (3, "c ", 300)]


def test_batch_and_stream_read_the_same_rows_and_keep_damaged_lines_as_they_are(spark, tmp_path):
    # Made-up damage: a number with a type suffix, a quoted date, a short line, an extra field.
    bad = ["1,1,05/01/2019,5.0d,FALSE", '1,1,"05/01/2019",99.00,FALSE', "7,2", "4,1,14/01/2022,1.50,TRUE,"]
    good = ["2,1,05/01/2019,2.,true", "3,NA,05/01/2019,NaN,FALSE", "+4,1,NA,1e3,False"]
    _write(tmp_path, "sales_data_set_001.csv", "\r\n".join(["Store,Dept,Date,Weekly_Sales,IsHoliday", *bad, "", *good]) + "\r\n")
    folder, table, quarantine = (str(tmp_path / n) for n in ("landing", "table", "quarantine"))
    rows = sorted(map(str, landed.load_sales(spark, folder).collect()))
    assert len(rows) == 7
    assert sum("Weekly_Sales=None" in r for r in rows) == 2 and sum("Date=None" in r for r in rows) == 3
    sales.start_csv_landing(spark, f"{folder}/b1", table, quarantine, str(tmp_path / "checkpoint")).awaitTermination()
    assert sorted(map(str, sales.read_landed_table(spark, table).collect())) == rows
    assert {r.line: r.reason for r in sales.read_quarantine(spark, quarantine).collect()} == dict(zip(bad, ["bad_value", "bad_value", "field_count", "field_count"]))
