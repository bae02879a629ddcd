"""Staged tables as written, and results that are kept while their inputs stay the same."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duckdb_frame, spark_frame
from wattgrid import jobs
from wattgrid.plans import catalog, staged, staging
from wattgrid.sources.published import published

SQL = {"load": staging.LOAD_SERIES_SQL, "wind": staging.WIND_SERIES_SQL, "lmp": staging.HUB_PRICES_SQL,
       "mix": staging.GENERATION_MIX_SQL, "offers": staging.OFFER_SUMMARY_SQL, "gas": staging.GAS_SERIES_SQL}


@pytest.mark.parametrize("name", list(SQL))
def test_rows_bad_lines_and_status_are_written(spark, sf_tiny, name):
    folder = staged.staged_folder(spark, sf_tiny, name)
    assert_same_rows(spark_frame(spark.read.parquet(f"{folder}/rows")), duckdb_frame(SQL[name], sf_tiny), rtol=1e-7, atol=1e-7)
    table = staged.STAGED[name]
    if table.kinds:
        kinds = ", ".join(f"'{kind}'" for kind in table.kinds)
        want = duckdb_frame(f"SELECT * FROM ({catalog.REPORT_STATUS_SQL}) WHERE kind IN ({kinds})", sf_tiny)
        assert_same_rows(spark_frame(spark.read.parquet(f"{folder}/status")), want)
        if table.bad_lines is not None:
            # every bad line of the latest landings comes back with its file
            bad = spark.read.parquet(f"{folder}/bad_lines")
            newest = bad.join(bad.groupBy("source_file").agg(F.max("landed_at").alias("landed_at")), ["source_file", "landed_at"])
            got = {r.source_file: r["count"] for r in newest.groupBy("source_file").count().collect()}
            assert got == {r.source_file: r.bad_lines for r in want.itertuples() if r.bad_lines}


def test_results_are_kept_while_inputs_stay_the_same(spark, sf_tiny, tmp_path):
    for table in ("load_reports", "gas_prices"):
        shutil.copy(os.path.join(sf_tiny, f"{table}.parquet"), tmp_path)
    calls = []

    def write(folder):
        calls.append(folder)
        spark.range(len(calls)).write.parquet(folder)

    def fail(folder):
        spark.range(9).write.parquet(folder)
        raise RuntimeError("stopped half-way")

    paths = [str(tmp_path / "load_reports.parquet"), str(tmp_path / "gas_prices.parquet")]
    with pytest.raises(RuntimeError):
        published(spark, "kept", paths, fail)
    first = published(spark, "kept", paths, write)
    assert published(spark, "kept", paths, write).split("/")[-1] == first.split("/")[-1] and len(calls) == 1
    os.utime(paths[1], (1_500_000_000, 1_500_000_000))
    changed = published(spark, "kept", paths, write)
    assert len(calls) == 2 and spark.read.parquet(changed).count() == 2


def test_jobs_share_the_hourly_table_and_free_their_caches(spark, sf_tiny):
    spark.catalog.clearCache()
    hourly = jobs.market_hourly(spark, sf_tiny)
    assert hourly.inputFiles() == jobs.market_hourly(spark, sf_tiny).inputFiles()
    assert jobs.linear_fit(spark, sf_tiny).count() > 1 and jobs.market_profile(spark, sf_tiny).count() == len(hourly.columns) - 1
    assert spark.sparkContext._jsc.sc().getPersistentRDDs().isEmpty()
