"""Offer files as CSV: columns by name, bad lines kept, one large file read by several tasks."""

import os

import pytest

from wattgrid.sources.offer_files import read_offer_lines, scan_offer_files

# The header is that of published files; the lines are made up for the test.
HEADER = ",".join(["Region", "Unit Code", "Date/Time Beginning (EST)", "Economic Max", "Economic Min", "Emergency Max", "Unit Type",
                   *[f"{name}{k}" for k in range(1, 11) for name in ("Price", "MW")]])


def line(unit, hour="1/2/2014 3:00", kind="61", price="-4.5"):
    return ",".join(["Central", str(unit), hour, "10.5", "1", "12", kind, price, "7"] + [""] * 18)


def write(folder, name, lines, end="\n"):
    with open(os.path.join(folder, name), "w", newline="") as file:
        file.write(end.join([HEADER, *lines]) + end)


def test_bad_lines_cost_no_other(spark, tmp_path):
    bad = ["Central,5", line(6, "13/45/2014 3:00"), line(7, ""), line(8, kind="wind"), line(9) + ",1", "<html>"]
    write(tmp_path, "20140102_da_co.csv", [line(1), line(1), *bad, "", line(2)])
    write(tmp_path, "20140103_da_co.csv", [line(3, kind="", price="")], "\r\n")
    rows = scan_offer_files(spark, str(tmp_path)).collect()
    assert sorted(r.bad_line for r in rows if r.bad_line is not None) == sorted(bad)
    assert all(r.unit_code is None and r.source_file == "20140102_da_co.csv" for r in rows if r.bad_line is not None)
    good = sorted((r.source_file, r.unit_code, r.unit_type, str(r.timestamp), r.prices[:2], r.mws[:2]) for r in rows if r.bad_line is None)
    first = ("20140102_da_co.csv", 1, 61, "2014-01-02 03:00:00", [-4.5, None], [7.0, None])
    assert good == [first, first, (first[0], 2, *first[2:]), ("20140103_da_co.csv", 3, None, first[3], [None, None], [7.0, None])]


def test_one_file_is_read_by_several_tasks(spark, tmp_path):
    write(tmp_path, "20140104_da_co.csv", [line(k) for k in range(20_000)])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        lines = read_offer_lines(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 3
        assert lines.where("bad_line is null").select("unit_code").distinct().count() == 20_000 == lines.count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_header_must_have_all_columns(spark, tmp_path):
    write(tmp_path, "20140104_da_co.csv", [line(1)])
    with pytest.raises(ValueError, match="price_10"):
        read_offer_lines(spark, str(tmp_path), HEADER.replace(",Price10", ",Other"))
