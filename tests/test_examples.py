"""Small hand-computed cases of the column functions and ordered-series operators."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattgrid.functions import (file_day, hour_ending_timestamp, market_day_hour, parse_hour_beginning,
                                peak_flag, weighted_offer_price)
from wattgrid.operators.frames import decode_codes
from wattgrid.operators.series import centered_trend, duration_curve, seasonal_decompose, upsample_ffill
from wattgrid.schemas import MW_COLUMNS, PRICE_COLUMNS


def test_hour_ending_on_clock_change_day(spark):
    df = spark.createDataFrame([("3/9/2014", 1), ("03/09/2014 ", 3), ("3/9/2014", 24),
                                ("Values for the latest day", None), ("3/9/2014", 25)],
                               "d string, he int")
    got = [r[0] for r in df.select(market_day_hour("d", "he")).collect()]
    assert got == [dt.datetime(2014, 3, 9, 0), dt.datetime(2014, 3, 9, 2),
                   dt.datetime(2014, 3, 9, 23), None, None]
    day = df.select(hour_ending_timestamp(F.lit(dt.date(2014, 3, 9)), F.col("he"))).collect()
    assert day[2][0] == dt.datetime(2014, 3, 9, 23)


def test_hour_beginning_and_file_stamp(spark):
    df = spark.createDataFrame([("1/1/2014 1:00", "20140101_da_co.csv"),
                                ("99/99/2016 25:00", "Historical_Gen_Fuel_Mix_2014.xls"),
                                ("", "20161306_x.csv"), (None, None)], "t string, f string")
    rows = df.select(parse_hour_beginning("t"), file_day("f")).collect()
    assert rows[0] == (dt.datetime(2014, 1, 1, 1), dt.date(2014, 1, 1))
    assert rows[1] == (None, None)
    assert rows[2] == (None, None)
    assert rows[3] == (None, None)


def test_peak_flag_bounds(spark):
    df = spark.createDataFrame([(dt.datetime(2015, 1, 1, h),) for h in (6, 7, 21, 22)], "ts timestamp_ntz")
    assert [r[0] for r in df.select(peak_flag("ts")).collect()] == [0, 1, 1, 0]


def _offer(spark, points):
    row = {c: None for c in PRICE_COLUMNS + MW_COLUMNS}
    for i, (p, m) in enumerate(points, start=1):
        row[f"price_{i}"], row[f"mw_{i}"] = p, m
    schema = ", ".join(f"{c} double" for c in PRICE_COLUMNS + MW_COLUMNS)
    return spark.createDataFrame([tuple(row[c] for c in PRICE_COLUMNS + MW_COLUMNS)], schema)


@pytest.mark.parametrize("points,want", [([(10.0, 100.0), (20.0, 300.0)], 17.5),
                                         ([(None, 100.0), (20.0, 100.0)], 10.0),
                                         ([], None), ([(5.0, 0.0)], None)])
def test_weighted_offer_price(spark, points, want):
    got = _offer(spark, points).select(weighted_offer_price()).first()[0]
    assert got == (pytest.approx(want) if want is not None else None)


def test_decode_codes_passes_unknown_through(spark):
    df = spark.createDataFrame([(61,), (7,)], "code int")
    assert [r[0] for r in df.select(decode_codes(F.col("code"), {61: "Wind"})).collect()] == ["Wind", "7"]


def test_upsample_carries_null_rows(spark):
    df = spark.createDataFrame([(dt.date(2015, 1, 1), 1.0), (dt.date(2015, 1, 2), None),
                                (dt.date(2015, 1, 4), 3.0)], "d date, v double")
    got = upsample_ffill(df, "d", ["v"]).orderBy("timestamp").collect()
    assert len(got) == 73
    assert [r["v"] for r in got[:24]] == [1.0] * 24
    assert all(r["v"] is None for r in got[24:72]) and got[72]["v"] == 3.0
    assert got[72]["timestamp"] == dt.datetime(2015, 1, 4)


def test_duration_curve_orders_nulls_last(spark):
    ts = [dt.datetime(2015, 1, 1, h) for h in range(4)]
    df = spark.createDataFrame(list(zip(ts, [5.0, None, 9.0, 5.0])), "timestamp timestamp_ntz, v double")
    got = [(r["position"], r["timestamp"].hour, r["v"])
           for r in duration_curve(df, "v", "timestamp").orderBy("position").collect()]
    assert got == [(0, 2, 9.0), (1, 0, 5.0), (2, 3, 5.0), (3, 1, None)]


def test_decomposition_period_two(spark):
    ts = [dt.datetime(2015, 1, 1, h) for h in range(6)]
    df = spark.createDataFrame(list(zip(ts, [2.0, 1.0, 4.0, 3.0, 6.0, 5.0])), "timestamp timestamp_ntz, v double")
    got = seasonal_decompose(df, "timestamp", "v", 2).orderBy("timestamp").collect()
    assert [r["trend"] for r in got] == [None, 2.0, 3.0, 4.0, 5.0, None]
    assert [r["seasonal"] for r in got] == [1.0, -1.0] * 3
    assert [r["residual"] for r in got] == [None, 0.0, 0.0, 0.0, 0.0, None]


@pytest.mark.parametrize("period,parts", [(24, 3), (7, 5), (720, 2)])
def test_centred_trend_matches_numpy(spark, period, parts):
    rng = np.random.default_rng(period)
    n = 3000
    y = rng.normal(size=n).cumsum()
    ts = [dt.datetime(2014, 1, 1) + dt.timedelta(hours=i) for i in range(n)]
    df = spark.createDataFrame([(t, float(v)) for t, v in zip(ts, y)], "timestamp timestamp_ntz, v double")
    got = [r["trend"] for r in centered_trend(df, "timestamp", "v", period, parts)[0]
           .orderBy("timestamp").collect()]
    if period % 2 == 0:
        w = np.r_[0.5, np.ones(period - 1), 0.5] / period
    else:
        w = np.ones(period) / period
    want = np.convolve(y, w, mode="valid")
    half = period // 2
    assert all(v is None for v in got[:half] + got[n - half:])
    assert np.allclose(got[half:n - half], want, rtol=1e-9, atol=1e-9)
    dec = seasonal_decompose(df, "timestamp", "v", period, parts).collect()
    for r in dec:
        if r["trend"] is not None:
            assert r["trend"] + r["seasonal"] + r["residual"] == pytest.approx(r["value"])
