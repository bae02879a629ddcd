"""Texts of report files turned into values, kind by kind."""

import uuid
from datetime import datetime

from wattgrid.plans.report_files import load_report_files

# The files are made up for the test: one of each kind, and some that hold no data.
MIX = ["Coal", "Gas", "Nuclear", "Hydro", "Wind", "Other"]
FILES = {
    "a/20150131_rfal_hist.xls/S.csv": "x\n\nx\nx\nx\n,Market Day,HourEnding,Region,F,A\n,1/1/2015,1, North ,5,\n"
                                      ",1/1/2015,1, North ,5,\n,\"Preliminary, may change\",,,,\n",
    "a/20150131_hwd_hist.csv": "x\r\nx\r\nx\r\nx\r\nDay,Hour,Wind\r\n01/02/2015,24,7.5\r\nEnd of report\r\n",
    "a/20151228_rt_lmp_final.csv": "x\nx\nx\nNode,Type,Value," + ",".join(f"HE {k}" for k in range(1, 25))
                                   + "\nTEXAS.HUB,Hub,LMP," + ",".join(map(str, range(1, 25))) + "\n",
    "b/20151228_rt_lmp_final.csv": "<html>\n<body>\nError\n\nTry again, later, please</body></html>\n",
    "a/20160105_sr_gfm.xls/S.csv": "x\nx\nx\nx\n" + ",".join(["Hour"] + ["Coal"] * 25 + MIX) + "\n"
                                   + ",".join(["3"] + ["0"] * 25 + list("123456")) + "\nfoot\nfoot\n",
    "a/Historical_Gen_Fuel_Mix_2014.xls/2014(1).csv": "2014-01-06,23,WIND,9\n",
    "a/20151228_da_co.csv": "Region,Unit Code,Date/Time Beginning (EST),Economic Max,Unit Type,Price1,MW1\n"
                            "Central,77,12/28/2015 5:00,40,61,-2.5,10\n",
    "a/RNGWHHDd.xls/D.csv": "x\nx\nDate,Price\n3/3/2015,1.5\n",
    "b/RNGWHHDd.xls/D.csv": None,
}


def test_every_kind_of_report(spark, tmp_path):
    rows = [(path, next(p for p in path.split("/")[1:]), text) for path, text in FILES.items()]
    folder = f"{tmp_path}/{uuid.uuid4().hex}"
    found = load_report_files(spark.createDataFrame(rows, "path string, source_file string, content string"), folder)
    values: dict[str, list] = {}
    for r in found.collect():
        values.setdefault(r["path"], []).append(tuple(r)[1:])
    day = datetime(2015, 12, 28)
    assert sorted(values["a/20150131_rfal_hist.xls/S.csv"], key=str) == [
        (datetime(2015, 1, 1), "North", "actual_load", None)] * 2 + [(datetime(2015, 1, 1), "North", "forecast_load", 5.0)] * 2
    assert values["a/20150131_hwd_hist.csv"] == [(datetime(2015, 1, 2, 23), None, "wind_gen", 7.5)]
    assert sorted(values["a/20151228_rt_lmp_final.csv"]) == [
        (day.replace(hour=k), "TEXAS.HUB", "LMP", k + 1.0) for k in range(24)]
    assert {(m, v) for _, _, m, v in values["a/20160105_sr_gfm.xls/S.csv"]} == {
        (fuel.lower(), k + 1.0) for k, fuel in enumerate(MIX)}
    assert values["a/Historical_Gen_Fuel_Mix_2014.xls/2014(1).csv"] == [(datetime(2014, 1, 6, 22), None, "WIND", 9.0)]
    offer = values["a/20151228_da_co.csv"]
    assert len(offer) == 24 and {r[:2] for r in offer} == {(day.replace(hour=5), "77")}
    assert {r[2]: r[3] for r in offer if r[3] is not None} == {
        "unit_type": 61.0, "economic_max": 40.0, "price_1": -2.5, "mw_1": 10.0}
    assert values["a/RNGWHHDd.xls/D.csv"] == [(datetime(2015, 3, 3), None, "hh_price", 1.5)]
    empty = spark.read.parquet(f"{folder}/files_without_data").collect()
    assert {r["path"] for r in empty} == {"b/20151228_rt_lmp_final.csv", "b/RNGWHHDd.xls/D.csv"}
    assert spark.read.parquet(f"{folder}/values/report=gas").count() == 1
