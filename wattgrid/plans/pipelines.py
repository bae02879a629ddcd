"""The three end-to-end jobs: collection, exploration and modelling.

Each writes its results as Parquet datasets under an output folder and
returns an index (output name, path, rows).  Hourly tables are partitioned
by year so later jobs prune whole years.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from wattgrid.plans import catalog, explore, market, modeling, staging
from wattgrid.sources.tables import MarketReports

INDEX_SCHEMA = "output string, path string, rows bigint"


def write_outputs(spark: SparkSession, outputs: dict[str, DataFrame], out_dir: str,
                  by_year: tuple[str, ...] = ()) -> DataFrame:
    """Write every output under ``out_dir``, which must not hold it yet; return the index of what was written."""
    rows = []
    for name, df in outputs.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        writer = df
        if name in by_year:
            writer = df.withColumn("year", F.year("timestamp"))
            writer.write.partitionBy("year").parquet(path)
        else:
            writer.write.parquet(path)
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, INDEX_SCHEMA)


def collect_market_reports(reports: MarketReports, out_dir: str) -> DataFrame:
    """Turn all landed reports into the six staged tables, their quarantine and a per-file status."""
    quarantine = reduce(lambda a, b: a.unionByName(b), [
        staging.load_quarantine(reports), staging.wind_quarantine(reports),
        staging.offer_quarantine(reports)])
    outputs = {
        "load": staging.load_series(reports),
        "wind": staging.wind_series(reports),
        "lmp": staging.hub_prices(reports),
        "mix": staging.generation_mix(reports),
        "offers": staging.offer_summary(reports),
        "gas": staging.gas_series(reports),
        "report_status": catalog.report_status(reports),
        "quarantine": quarantine,
    }
    hourly = ("load", "wind", "lmp", "mix", "offers")
    return write_outputs(reports.spark, outputs, out_dir, by_year=hourly)


def explore_market(reports: MarketReports, out_dir: str, hourly: DataFrame | None = None) -> DataFrame:
    """Profile the hourly table, fit the wind offer price on each feature, build its duration curve."""
    hourly = hourly if hourly is not None else market.market_hourly(reports)
    outputs = explore.explore_market(hourly)
    return write_outputs(reports.spark, outputs, out_dir)


def model_wind_price(reports: MarketReports, out_dir: str, hourly: DataFrame | None = None) -> DataFrame:
    """Assemble features, split, fit and score every model of the wind offer price."""
    models = modeling.WindPriceModels(hourly if hourly is not None else market.market_hourly(reports))
    outputs = models.run()
    return write_outputs(reports.spark, outputs, out_dir)
