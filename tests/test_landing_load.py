"""Landed files are loaded once each, whatever happens in between."""

from __future__ import annotations

import pytest

from storepulse.plans import landing, landing_load
from storepulse.sources.tables import LANDED_LINES, read_table
from tests.compare import assert_matches_sql, duck, rows_of, same_rows

TABLES = ["stores", "features", "sales", "quarantine", "files"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_matches_reference_sql(spark, data_root, folder):
    assert_matches_sql(landing_load.landing_load_job(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", landing.LANDING_LOAD_SQL)


def test_repeated_and_broken_runs_load_each_file_once(spark, data_root, tmp_path, monkeypatch):
    lines, target = read_table(spark, f"{data_root}/odd", LANDED_LINES), str(tmp_path)
    landing_load.load_files(lines.where("file_name like '%stores%' or file_name like '%_001.csv'"), target)
    first = {t: landing_load.read_loaded(spark, target, t).count() for t in TABLES}
    assert 0 < first["sales"] and first["features"] == 0

    def fail(*_):
        raise RuntimeError("executor and driver lost")

    with monkeypatch.context() as broken:
        broken.setattr(landing_load, "_enter_run", fail)
        with pytest.raises(RuntimeError):
            landing_load.load_files(lines, target)
    assert {t: landing_load.read_loaded(spark, target, t).count() for t in TABLES} == first
    for _ in range(2):
        landing_load.load_files(lines, target)
        _, want = duck(f"{data_root}/odd", landing.LANDING_LOAD_SQL)
        ok, why = same_rows(rows_of(landing_load.load_report(spark, target)), want)
        assert ok, why


def test_bad_lines_keep_their_text_and_a_header_alone_counts_nothing(spark, tmp_path):
    rows = [
        ("d/sales_data_set_001.csv", 1, "Store,Dept,Date,Weekly_Sales,IsHoliday\r"), ("d/sales_data_set_001.csv", 2, "1,1,05/01/2019,5.0d,FALSE\r"),
        ("d/sales_data_set_001.csv", 3, "1,2,05/01/2019,NaN,false\r"), ("d/sales_data_set_001.csv", 4, "NA,2,NA,0.125,TRUE"),
        ("d/sales_data_set_001.csv", 5, '1,1,"05/01/2019",99.00,FALSE'), ("d/sales_data_set_001.csv", 6, ""),
        ("d/stores_data_set.csv", 1, "Store,Type,Size"), ("d/notes.txt", 1, "x"),
    ]
    landing_load.load_files(spark.createDataFrame(rows, "file_name string, line_no long, line string"), str(tmp_path))
    bad = landing_load.read_loaded(spark, str(tmp_path), "quarantine").orderBy("line_no").collect()
    assert [(r.line_no, r.reason, r.line) for r in bad] == [(2, "bad_value", rows[1][2]), (5, "bad_value", rows[4][2]), (6, "blank", "")]
    good = landing_load.read_loaded(spark, str(tmp_path), "sales").orderBy("line_no").collect()
    assert [(r.Store, str(r.Date), str(r.Weekly_Sales), r.IsHoliday) for r in good] == [(1, "2019-01-05", "nan", False), (None, "None", "0.125", True)]
    report = sorted(tuple(r) for r in landing_load.load_report(spark, str(tmp_path)).collect())
    assert report == [("d/sales_data_set_001.csv", "sales", 5, 2, 3, 0.13), ("d/stores_data_set.csv", "stores", 0, 0, 0, None)]
