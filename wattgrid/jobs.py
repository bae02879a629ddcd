"""Entry points of the market jobs: each takes a session and a data folder.

The folder holds one Parquet dataset per raw report table (see
:mod:`wattgrid.sources.tables`).  Staged tables, the hourly table and the
forest are written below the session's shared folder when a job first needs
them, and read from there as long as the report files stay the same.
Exploration and model jobs write their results as well and then free what they
cached.  All other functions return a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from wattgrid.operators.frames import releasing
from wattgrid.plans import (catalog, explore, market, modeling, pipelines, quality, report_files as report_texts, revisions,
                            series_stats, staged, staging, supply)
from wattgrid.schemas import RAW_SCHEMAS
from wattgrid.session import shared_root, work_root
from wattgrid.sources.published import CODE, fingerprint, published
from wattgrid.sources.tables import MarketReports, read_table, table_path
from wattgrid.streaming import merge, runner


def _reports(spark: SparkSession, data_dir: str) -> MarketReports:
    return MarketReports.from_dir(spark, data_dir)


def _staged(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The rows of a staged table; its bad lines and file status lie beside them."""
    return spark.read.parquet(f"{staged.staged_folder(spark, data_dir, name)}/rows")


def _published(spark: SparkSession, data_dir: str, name: str, write: Callable[[str], None]) -> str:
    """The folder of a result of all raw tables, written unless it is there."""
    return published(spark, name, [table_path(data_dir, table) for table in RAW_SCHEMAS], write)


def _written(job: Callable[[SparkSession, str], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """The job with its result written and read back, so that what it cached can go."""
    @wraps(job)
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        folder = work_root(spark, job.__name__)
        with releasing():
            job(spark, data_dir).write.parquet(folder)
        return spark.read.parquet(folder)
    return run


def load_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staged(spark, data_dir, "load")


def wind_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staged(spark, data_dir, "wind")


def hub_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staged(spark, data_dir, "lmp")


def hub_price_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.hub_price_mean(_reports(spark, data_dir))


def generation_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staged(spark, data_dir, "mix")


def gas_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staged(spark, data_dir, "gas")


def offer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staged(spark, data_dir, "offers")


def offer_row_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.offer_row_prices(_reports(spark, data_dir))


def offer_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.offer_curves(_reports(spark, data_dir))


def decode_unit_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.decode_unit_types(_reports(spark, data_dir))


def gas_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.gas_hourly(_reports(spark, data_dir))


def offer_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.offer_pivot(_reports(spark, data_dir))


def market_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly table, written once for the same report files."""
    def write(folder: str) -> None:
        with releasing():
            market.market_hourly(_reports(spark, data_dir)).write.parquet(folder)

    return spark.read.parquet(_published(spark, data_dir, "market-hourly", write))


# ---------------------------------------------------------------- catalogue and quality

def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.date_spine(_reports(spark, data_dir))


def distinct_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.distinct_years(_reports(spark, data_dir))


def report_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.report_manifest(_reports(spark, data_dir))


def report_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """State of every report file, written beside the staged tables."""
    folder = _published(spark, data_dir, "report-status",
                        lambda folder: catalog.report_status(_reports(spark, data_dir)).write.parquet(folder))
    return spark.read.parquet(folder)


def late_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.late_landings(_reports(spark, data_dir))


def duplicate_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_hours(_reports(spark, data_dir))


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_hours(_reports(spark, data_dir))


def time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.time_bounds(_reports(spark, data_dir))


def clip_to_common_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.clip_to_common_range(_reports(spark, data_dir))


def mix_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.mix_source_overlap(_reports(spark, data_dir))


# ---------------------------------------------------------------- single-series statistics

def forecast_error_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_stats.forecast_error_stats(_reports(spark, data_dir))


def hub_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_stats.hub_spread(_reports(spark, data_dir))


def price_spike_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_stats.price_spike_hours(_reports(spark, data_dir))


def lmp_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_stats.lmp_quantiles_approx(_reports(spark, data_dir))


def node_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_stats.node_price_stats(series_stats.node_prices(_reports(spark, data_dir)))


def negative_offer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_stats.negative_offer_share(_reports(spark, data_dir))


def capacity_by_type_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_stats.capacity_by_type_daily(_reports(spark, data_dir))


def supply_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return supply.supply_curve(_reports(spark, data_dir))


def report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value in the report files of the table ``raw_files``, written to a table per kind of report."""
    files = spark.read.parquet(f"{data_dir}/raw_files.parquet")
    return report_texts.load_report_files(files, work_root(spark, "report-files"))


def report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.report_revisions(_reports(spark, data_dir))


# ---------------------------------------------------------------- exploration of the hourly table

@_written
def market_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.market_profile(market_hourly(spark, data_dir))


@_written
def market_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.market_profile(market_hourly(spark, data_dir), exact=False)


@_written
def market_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.market_preview(market_hourly(spark, data_dir))


@_written
def wind_price_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.wind_price_duration_curve(market_hourly(spark, data_dir))


@_written
def pairwise_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.pairwise_fits(market_hourly(spark, data_dir))


@_written
def pairwise_fit_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.pairwise_fit_bands(market_hourly(spark, data_dir))


@_written
def offer_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.offer_price_series(market_hourly(spark, data_dir))


@_written
def peak_offpeak_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.peak_offpeak_summary(market_hourly(spark, data_dir))


@_written
def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.hourly_profile(market_hourly(spark, data_dir))


@_written
def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.monthly_summary(market_hourly(spark, data_dir))


@_written
def wind_share_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.wind_share_stats(market_hourly(spark, data_dir))


# ---------------------------------------------------------------- models of the wind offer price

def _models(spark: SparkSession, data_dir: str) -> modeling.WindPriceModels:
    return modeling.WindPriceModels(market_hourly(spark, data_dir))


@_written
def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).rows.features_map()


@_written
def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).split.select("timestamp", "split")


@_written
def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.time_split(_models(spark, data_dir).rows.frame).select("timestamp", "split")


def _forest(spark: SparkSession, data_dir: str, models: modeling.WindPriceModels):
    """The fitted forest, stored so that one fit serves all jobs; None without train rows."""
    from pyspark.ml.regression import RandomForestRegressionModel
    if not modeling.has_train_rows(models.split):
        return None
    folder = _published(spark, data_dir, "wind-price-forest", lambda folder: models.forest.save(folder))
    return RandomForestRegressionModel.load(folder)


@_written
def random_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return modeling.random_forest_fit(m.rows, m.split, _forest(spark, data_dir, m))


@_written
def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return modeling.feature_importance(m.rows, m.split, model=_forest(spark, data_dir, m))


@_written
def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).linear()


@_written
def ols_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.ols_summary(_models(spark, data_dir).rows)


@_written
def ols_fit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.ols_fit_stats(_models(spark, data_dir).rows)


@_written
def ols_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.ols_diagnostics(_models(spark, data_dir).rows)


@_written
def ridge_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).ridge()


@_written
def lasso_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).lasso()


@_written
def model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).predictions()


@_written
def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.regression_metrics(_models(spark, data_dir).predictions())


@_written
def centered_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.wind_price_trend(market_hourly(spark, data_dir))


@_written
def seasonal_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.wind_price_decomposition(market_hourly(spark, data_dir))


@_written
def armax_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.armax_fit(_models(spark, data_dir).rows)


@_written
def armax_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _models(spark, data_dir).rows
    return modeling.armax_forecast(rows, modeling.armax_fit(rows))


# ---------------------------------------------------------------- incremental merges

def _merge_root(spark: SparkSession, data_dir: str, name: str, tables: list[str]) -> str:
    """The folder of a merge of these report files; after a stop the next call goes on in it."""
    return f"{shared_root(spark)}/{name}-{fingerprint(spark, [table_path(data_dir, t) for t in tables], CODE + ('streaming',))}"


def lmp_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the daily price files in landed_at batches into a node-level table; its final state."""
    table = runner.run_in_batches(spark, read_table(spark, data_dir, "lmp_reports"),
                                  merge.LMP_NODES, _merge_root(spark, data_dir, "lmp-upsert", ["lmp_reports"]))
    return runner.read_view(table, merge.LMP_NODES)


def offer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the cleared offer files in landed_at batches into a unit-hour table; its final state."""
    table = runner.run_in_batches(spark, read_table(spark, data_dir, "offer_reports"),
                                  merge.OFFER_LINES, _merge_root(spark, data_dir, "offer-upsert", ["offer_reports"]))
    return runner.read_view(table, merge.OFFER_LINES)


def market_hourly_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly table kept current landing batch by landing batch; its state after all landings."""
    from wattgrid.streaming.market import IncrementalMarket
    job = IncrementalMarket(spark, _reports(spark, data_dir), _merge_root(spark, data_dir, "market-incremental", list(RAW_SCHEMAS)))
    return job.run()


# ---------------------------------------------------------------- whole jobs

def collect_market_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipelines.collect_market_reports(_reports(spark, data_dir), work_root(spark, "collect"))


def explore_market(spark: SparkSession, data_dir: str) -> DataFrame:
    hourly = market_hourly(spark, data_dir)
    with releasing():
        return pipelines.explore_market(_reports(spark, data_dir), work_root(spark, "explore"), hourly)


def model_wind_price(spark: SparkSession, data_dir: str) -> DataFrame:
    hourly = market_hourly(spark, data_dir)
    with releasing():
        return pipelines.model_wind_price(_reports(spark, data_dir), work_root(spark, "model"), hourly)


@_written
def target_split_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.target_split_series(_models(spark, data_dir).rows)


def node_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long node-level prices: per day, node and price type, the latest landed line's hours."""
    return series_stats.node_prices(_reports(spark, data_dir))
