"""Larger tables are grouped in more parts, so that no task holds more lines; all lines here are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wattgrid.operators import frames
from wattgrid.plans import series_stats, staging
from wattgrid.schemas import HOUR_COLUMNS, RAW_SCHEMAS
from wattgrid.sources.tables import MarketReports
from wattgrid.streaming import merge, runner
from wattgrid.streaming.store import SnapshotTable


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(frames, "GROUPED_ROWS_PER_TASK", 5)


def _table(spark, name, rows, **columns):
    """``rows`` lines of a raw table; columns that are not given are null."""
    made = {f.name: columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS[name].fields}
    return spark.range(rows).select(*made.values())


def _offers(spark):
    hour = F.format_string("1/%d/2015 %d:00", F.col("id") % 3 + 1, F.col("id") % 24)
    return _table(spark, "offer_reports", 60, source_file=F.lit("20150101_da_co.csv"), landed_at=F.lit("2015-01-02 10:00:00"),
                  unit_code=F.col("id"), unit_type=F.col("id") % 4, date_time_beginning=hour, price_1=F.lit(20.0), mw_1=F.col("id") + 1)


def test_offer_lines_are_grouped_in_more_parts(spark, small_parts):
    lines = staging.offer_row_prices(MarketReports(spark, frames={"offer_reports": _offers(spark)}))
    assert lines.rdd.getNumPartitions() == 12
    assert sorted((r.unit_code, r.row_price, r.total_mw) for r in lines.collect()) == [(i, 20.0, i + 1.0) for i in range(60)]


def test_offer_curves_are_grouped_in_more_parts(spark, small_parts):
    points = staging.offer_curves(MarketReports(spark, frames={"offer_reports": _offers(spark)}))
    assert points.rdd.getNumPartitions() == 12
    found = sorted(map(tuple, points.collect()))
    assert found == [(i, dt.datetime(2015, 1, i % 3 + 1, i % 24), 1, 20.0, i + 1.0) for i in range(60)]


def test_node_prices_are_grouped_in_more_parts(spark, small_parts):
    kind = F.element_at(F.array(*map(F.lit, series_stats.VALUE_TYPES)), (F.col("id") % 3 + 1).cast("int"))
    file = F.format_string("2015010%d_rt_lmp_final.csv", F.floor(F.col("id") / 3) % 2 + 1)
    lmp = _table(spark, "lmp_reports", 60, source_file=file, landed_at=F.lit("2015-01-02 10:00:00"),
                 node=F.floor(F.col("id") / 3), node_type=F.lit("Hub"), value_type=kind, **{h: F.lit(float(k)) for k, h in enumerate(HOUR_COLUMNS)})
    prices = series_stats.node_prices(MarketReports(spark, frames={"lmp_reports": lmp}))
    assert prices.rdd.getNumPartitions() == 12
    found = series_stats.node_price_stats(prices).collect()
    assert len(found) == 20
    assert {tuple(r)[1:] for r in found} == {(dt.date(2015, 1, 1), 24, 11.5, 23.0, 11.5, 11.5)}


def test_merged_offer_lines_are_grouped_in_more_parts(spark, small_parts):
    rows, _ = merge.OFFER_LINES.prepare(_offers(spark))
    merged = merge.OFFER_LINES.resolve(rows.unionByName(rows), 120)
    assert merged.rdd.getNumPartitions() == 24 and merged.count() == 60


def test_small_batches_write_one_file_a_month(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "offers"), merge.OFFER_SUMMARY.schema)
    runner.apply_batch(table, merge.OFFER_SUMMARY, _offers(spark))
    assert len(table.read().inputFiles()) == 1
    assert runner.read_view(table, merge.OFFER_SUMMARY).count() == 24
