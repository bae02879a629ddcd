"""Report files with preambles, footers and changing layouts read back into report rows."""

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from helpers import spark_frame
from wattgrid.sources.files import (LOAD_LAYOUTS, MIX_DAILY_LAYOUTS, read_report_folder,
                                    scan_reports)
from wattgrid.sources.tables import read_table


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="wattgrid-files-")


def _write(path, lines):
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")


def test_load_file_round_trip(spark, sf_tiny, folder):
    table = read_table(spark, sf_tiny, "load_reports")
    name = table.select(F.min("source_file")).first()[0]
    rows = spark_frame(table.filter((F.col("source_file") == name) & F.col("hour_ending").isNotNull()))
    rows = rows.sort_values(["market_day", "hour_ending", "region"], kind="mergesort").head(300)
    # Preamble text is made up for the test; the data lines are table rows.
    lines = ["Regional Forecast and Actual Load", "", "Report for history", "(MW)", "x", "y",
             "Row,Market Day,HourEnding,Region,Forecast,Actual"]
    for i, r in enumerate(rows.itertuples()):
        f = "" if pd.isna(r.forecast_load) else repr(r.forecast_load)
        a = "" if pd.isna(r.actual_load) else repr(r.actual_load)
        lines.append(f"{i},{r.market_day},{r.hour_ending},{r.region},{f},{a}")
    lines.append("Values for the latest day are preliminary")
    _write(os.path.join(folder, name), lines)
    got = spark_frame(scan_reports(spark, os.path.join(folder, name), LOAD_LAYOUTS, "load_reports"))
    assert len(got) == len(rows)
    keep = ["market_day", "hour_ending", "region", "forecast_load", "actual_load"]
    want = rows[keep].reset_index(drop=True)
    got = got[keep].reset_index(drop=True)
    want["region"] = want["region"].str.strip()
    pd.testing.assert_frame_equal(got, want, check_dtype=False)


def test_daily_mix_layout_changes_by_file_date(spark, folder):
    # Two made-up daily mix exports: the old layout (header on row 8, fuels in
    # columns 34-39) and the new one (header on row 4, fuels in columns 26-31).
    def sheet(header_row, first_col, day):
        lines = [f"pre {i}" for i in range(header_row)] + ["header"]
        for he in (1, 2):
            cells = [""] * (first_col + 6)
            cells[0] = str(he)
            for k in range(6):
                cells[first_col + k] = str(100 * he + k)
            lines.append(",".join(cells))
        return lines + ["footer one", "footer two"]
    _write(os.path.join(folder, "20160103_sr_gfm.xls"), sheet(8, 34, "20160103"))
    _write(os.path.join(folder, "20160104_sr_gfm.xls"), sheet(4, 26, "20160104"))
    got = spark_frame(scan_reports(spark, os.path.join(folder, "*_sr_gfm.xls"), MIX_DAILY_LAYOUTS,
                                   "mix_daily_reports")).sort_values(["source_file", "market_hour_ending"])
    assert list(got.market_hour_ending) == [1, 2, 1, 2]
    assert list(got.coal) == [100.0, 200.0, 100.0, 200.0]
    # the new layout has nuclear before hydro
    assert list(got.hydro) == [102.0, 202.0, 103.0, 203.0]
    assert list(got.nuclear) == [103.0, 203.0, 102.0, 202.0]
    assert list(got.other) == [105.0, 205.0, 105.0, 205.0]


def test_workbook_sheets_and_bad_lines(spark, folder):
    # Made-up yearly workbook exported as two sheet files; an hour straddles them.
    _write(os.path.join(folder, "Historical_Gen_Fuel_Mix_2014__2014.csv"),
           ["Fuel mix 2014", "Market Date,HourEnding,Fuel Type,MW",
            "2014-01-01,1,COAL,10.5", "2014-01-01,1,GAS,not a number"])
    _write(os.path.join(folder, "Historical_Gen_Fuel_Mix_2014__2014(1).csv"),
           ["2014-01-01,1,GAS,4.0", "2014-01-01,2,COAL,7.0"])
    tables = read_report_folder(spark, folder)
    got = spark_frame(tables["mix_yearly_reports"]).sort_values(["sheet", "hour_ending", "fuel_type"])
    assert set(got.source_file) == {"Historical_Gen_Fuel_Mix_2014.xls"}
    assert list(got.sheet) == ["2014", "2014", "2014(1)", "2014(1)"]
    assert got.rt_generation_mw.isna().sum() == 1
    assert len(got) == 4


def test_staged_csv_round_trip(spark, sf_tiny, folder):
    from wattgrid.plans import staging
    from wattgrid.sources.files import read_staged_csv, write_csv
    from wattgrid.sources.tables import MarketReports
    staged = staging.wind_series(MarketReports.from_dir(spark, sf_tiny))
    path = os.path.join(folder, "wind_csv")
    write_csv(staged, path)
    back = read_staged_csv(spark, path, staged.schema)
    assert back.exceptAll(staged).count() == 0 and staged.exceptAll(back).count() == 0


def _csv_cell(v):
    if v is None or (isinstance(v, float) and v != v):
        return ""
    return repr(v) if isinstance(v, float) else str(v)


def test_daily_files_rebuild_staged_series(spark, sf_tiny, folder):
    import calendar

    from helpers import assert_same_rows
    from wattgrid.plans import staging
    from wattgrid.schemas import HOUR_COLUMNS, MW_COLUMNS, PRICE_COLUMNS
    from wattgrid.sources.tables import MarketReports

    tables = MarketReports.from_dir(spark, sf_tiny)
    layouts = {
        "lmp_reports": (["node", "node_type", "value_type", *HOUR_COLUMNS], 3),
        "offer_reports": (["unit_code", "unit_type", "date_time_beginning", "economic_max",
                           "economic_min", "emergency_max", *PRICE_COLUMNS, *MW_COLUMNS], 0),
    }
    for table, (cols, header_row) in layouts.items():
        frame = tables.table(table)
        latest = frame.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))
        lines = spark_frame(frame.join(latest, ["source_file", "landed_at"]))
        for (name, landed), part in lines.groupby(["source_file", "landed_at"]):
            # preamble lines are made up for the test
            body = [f"preamble {i}" for i in range(header_row)] + [",".join(cols)]
            body += [",".join(_csv_cell(v) for v in row) for row in part[cols].itertuples(index=False)]
            path = os.path.join(folder, name)
            _write(path, body)
            stamp = calendar.timegm(landed.timetuple()) + landed.microsecond / 1e6
            os.utime(path, (stamp, stamp))
    from_files = MarketReports(spark=spark, frames=read_report_folder(spark, folder))
    for build in (staging.hub_prices, staging.offer_summary):
        assert_same_rows(spark_frame(build(from_files)), spark_frame(build(tables)))
