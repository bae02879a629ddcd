"""Incremental merges: stops, restarts and replays end in the batch result."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duckdb_frame, spark_frame
from wattgrid.plans import series_stats
from wattgrid.sources.tables import read_table
from wattgrid.streaming import merge, runner
from wattgrid.streaming.store import SnapshotTable


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="wattgrid-incr-")


def test_lmp_upsert_resumes_after_stops(spark, sf_tiny, folder):
    source = read_table(spark, sf_tiny, "lmp_reports")
    root = os.path.join(folder, "lmp")
    runner.run_in_batches(spark, source, merge.LMP_NODES, root, landings_per_batch=300, max_batches=1)
    first = SnapshotTable(spark, root, merge.LMP_NODES.schema).manifest()
    assert first["version"] == 1 and first["watermark"] is not None
    table = runner.run_in_batches(spark, source, merge.LMP_NODES, root, landings_per_batch=200)
    got = spark_frame(runner.read_view(table, merge.LMP_NODES))
    assert_same_rows(got, duckdb_frame(series_stats.NODE_PRICES_SQL, sf_tiny))


def test_replayed_batch_changes_nothing(spark, sf_tiny, folder):
    source = read_table(spark, sf_tiny, "offer_reports")
    root = os.path.join(folder, "offers")
    table = runner.run_in_batches(spark, source, merge.OFFER_LINES, root, landings_per_batch=400)
    before = spark_frame(runner.read_view(table, merge.OFFER_LINES))
    landings = sorted(r[0] for r in source.select("landed_at").distinct().collect())
    replay = source.filter(F.col("landed_at") <= F.lit(landings[len(landings) // 2]))
    runner.apply_batch(table, merge.OFFER_LINES, replay, watermark=landings[-1])
    after = spark_frame(runner.read_view(table, merge.OFFER_LINES))
    assert_same_rows(after, before)
    assert_same_rows(after, duckdb_frame(merge.OFFER_UPSERT_SQL, sf_tiny))


def test_repeated_batch_id_is_skipped(spark, sf_tiny, folder):
    source = read_table(spark, sf_tiny, "load_reports")
    table = SnapshotTable(spark, os.path.join(folder, "load"), merge.LOAD.schema)
    m1 = runner.apply_batch(table, merge.LOAD, source, batch_id=0)
    m2 = runner.apply_batch(table, merge.LOAD, source, batch_id=0)
    assert m1["version"] == m2["version"] == 1
    bad = runner.quarantine(table)
    assert bad.count() == source.filter(F.col("hour_ending").isNull()).count() > 0


def test_landing_split_over_batches_gives_the_mean_of_all_lines(spark, folder):
    # made-up load lines
    lines = [("20150101_load.csv", 3, 10.0, 1.0), ("20150101_load.csv", 3, 20.0, None), ("20150101_load.csv", 3, 60.0, 5.0)]
    landed = spark.createDataFrame(lines, "source_file string, hour_ending int, forecast_load double, actual_load double").selectExpr(
        "*", "'1/1/2015' AS market_day", "'North' AS region", "timestamp_ntz'2015-01-02 00:00:00' AS landed_at")
    table = SnapshotTable(spark, os.path.join(folder, "split"), merge.LOAD.schema)
    for number, forecast in enumerate([10.0, 20.0, 60.0, 60.0]):
        runner.apply_batch(table, merge.LOAD, landed.filter(F.col("forecast_load") == forecast), batch_id=min(number, 2))
    row = runner.read_view(table, merge.LOAD).first()
    assert (row["forecast_load"], row["actual_load"]) == (30.0, 3.0)
    runner.apply_batch(table, merge.LOAD, landed)  # the whole landing again replaces its parts
    assert runner.read_view(table, merge.LOAD).first()["forecast_load"] == 30.0


def test_merge_job_goes_on_in_its_folder(spark, sf_tiny):
    from wattgrid import jobs
    first = jobs.lmp_upsert(spark, sf_tiny).inputFiles()
    assert first and sorted(jobs.lmp_upsert(spark, sf_tiny).inputFiles()) == sorted(first)


def test_incremental_market_equals_batch_table(spark, sf_tiny, folder):
    from wattgrid.plans import market
    from wattgrid.sources.tables import MarketReports
    from wattgrid.streaming.market import IncrementalMarket
    reports = MarketReports.from_dir(spark, sf_tiny)
    # made up for the test: some lines of every offer file are for hours of a later month
    later = F.expr("date_format(try_to_timestamp(trim(date_time_beginning), 'MM/dd/yyyy HH:mm') + INTERVAL 40 DAYS, 'MM/dd/yyyy HH:mm')")
    reports = reports.replace(offer_reports=reports.offers.withColumn(
        "date_time_beginning", F.when(F.col("unit_code") % 5 == 0, later).otherwise(F.col("date_time_beginning"))))
    job = IncrementalMarket(spark, reports, os.path.join(folder, "market"))
    job.run(landings_per_batch=700, max_batches=1)
    incremental = job.run(landings_per_batch=700)
    batch = market.market_hourly(reports)
    got = spark_frame(incremental.select(*batch.columns))
    assert_same_rows(got, spark_frame(batch))
    extra = [c for c in incremental.columns if c not in batch.columns]
    assert incremental.select(*extra).dropna(how="all").count() == 0


def test_replayed_landings_keep_offer_capacities(spark, sf_tiny, folder):
    source = read_table(spark, sf_tiny, "offer_reports")
    table = SnapshotTable(spark, os.path.join(folder, "parts"), merge.OFFER_SUMMARY.schema)
    runner.apply_batch(table, merge.OFFER_SUMMARY, source)
    before = spark_frame(runner.read_view(table, merge.OFFER_SUMMARY))
    runner.apply_batch(table, merge.OFFER_SUMMARY, source)
    assert_same_rows(spark_frame(runner.read_view(table, merge.OFFER_SUMMARY)), before)


def test_wall_clock_bounds_ignore_the_drivers_zone(spark, monkeypatch):
    import datetime as dt
    import time

    from wattgrid.functions import wall_clock
    value = dt.datetime(2015, 7, 1, 12, 30, 15, 250000)
    row = spark.sql("SELECT timestamp_ntz'2015-07-01 12:30:15.25' AS t")
    try:
        for zone in ("Europe/Berlin", "America/Chicago", "UTC"):
            monkeypatch.setenv("TZ", zone)
            time.tzset()
            assert row.where(F.col("t") == wall_clock(value)).count() == 1
    finally:
        monkeypatch.undo()
        time.tzset()


def test_many_and_unknown_technologies_keep_their_columns(spark):
    from types import SimpleNamespace

    from wattgrid.plans.market import technology_columns
    lookup = spark.range(1, 1501).selectExpr("cast(id as int) AS code", "concat('Type ', id) AS name")
    offers = spark.range(1, 1502).selectExpr("cast(id as int) AS unit_type")
    found = technology_columns(SimpleNamespace(unit_types=lookup), offers)
    assert len(found) == 1501
    assert found[0] == (1, "type_1") and found[-1] == (1501, "1501")
