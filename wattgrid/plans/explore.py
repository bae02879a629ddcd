"""Exploration of the hourly market table: profiles, fits, curves and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wattgrid.functions import month_start
from wattgrid.operators.bootstrap import line_bands
from wattgrid.operators.frames import kept
from wattgrid.operators.series import duration_curve
from wattgrid.operators.stats import describe, pairwise_fit
from wattgrid.schemas import FUELS, SPIKE_LIMIT

TARGET = "wind_wavg_price"
EXCLUDED_PRICE = "run_of_river_wavg_price"


def _column(df: DataFrame, name: str):
    """A column of the table, or a typed NULL when the technology never cleared."""
    return F.col(name) if name in df.columns else F.lit(None).cast("double")


def price_columns(market: DataFrame) -> list[str]:
    """Every ``*_wavg_price`` column except run of river, in table order."""
    return [c for c in market.columns if c.endswith("_wavg_price") and c != EXCLUDED_PRICE]


def market_profile(market: DataFrame, exact: bool = True) -> DataFrame:
    """Summary statistics of every column of the hourly table except the timestamp."""
    cols = [c for c in market.columns if c != "timestamp"]
    return describe(market, cols, tiebreak="timestamp", exact=exact)


def market_preview(market: DataFrame, rows: int = 5) -> DataFrame:
    """The first ``rows`` hours of the table (a top-k, not a full sort)."""
    return market.orderBy("timestamp").limit(rows)


def wind_price_duration_curve(market: DataFrame) -> DataFrame:
    """Hourly wind offer prices from highest to lowest (NULLs last) with their position."""
    frame = market.select("timestamp", _column(market, TARGET).alias(TARGET))
    return duration_curve(frame, TARGET, "timestamp")


def pairwise_features(market: DataFrame) -> list[str]:
    return [c for c in FUELS + ["hh_price"] + price_columns(market) if c in market.columns]


def pairwise_fits(market: DataFrame, spike_limit: float = SPIKE_LIMIT) -> DataFrame:
    """Straight-line fit of the wind offer price on each feature over non-spike hours."""
    calm = market.filter(F.col("lmp") < spike_limit).withColumn(TARGET, _column(market, TARGET))
    return pairwise_fit(calm, pairwise_features(market), TARGET)


def pairwise_fit_bands(market: DataFrame, spike_limit: float = SPIKE_LIMIT, **options) -> DataFrame:
    """The 95% band around each line of :func:`pairwise_fits`, at 100 places from resampled hours."""
    calm = kept(market.filter(F.col("lmp") < spike_limit).withColumn(TARGET, _column(market, TARGET)))
    return line_bands(calm, pairwise_fit(calm, pairwise_features(market), TARGET), TARGET, **options)


def offer_price_series(market: DataFrame) -> DataFrame:
    """Long (timestamp, series, value) rows of the hourly mean offer price per technology."""
    cols = price_columns(market)
    if not cols:
        return market.select("timestamp", F.lit(None).cast("string").alias("series"),
                             F.lit(None).cast("double").alias("value")).limit(0)
    long = market.unpivot("timestamp", cols, "series", "value")
    return long.filter(F.col("value").isNotNull())


def peak_offpeak_summary(market: DataFrame) -> DataFrame:
    """Monthly means of price, load and wind offer price for peak and off-peak hours."""
    return market.groupBy(month_start("timestamp").alias("month"), "peak").agg(
        F.count(F.lit(1)).alias("hours"), F.avg("lmp").alias("mean_lmp"),
        F.avg("actual_load").alias("mean_actual_load"),
        F.avg(_column(market, TARGET)).alias("mean_wind_price"))


def hourly_profile(market: DataFrame) -> DataFrame:
    """Average daily shape: means by hour of day."""
    return market.groupBy(F.hour("timestamp").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("hours"), F.avg("lmp").alias("mean_lmp"),
        F.avg("actual_load").alias("mean_actual_load"), F.avg("wind_gen").alias("mean_wind_gen"),
        F.avg(_column(market, TARGET)).alias("mean_wind_price"))


def monthly_summary(market: DataFrame) -> DataFrame:
    """Monthly energy (MWh: one hour at 1 MW) and price summary."""
    return market.groupBy(month_start("timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("hours"), F.sum("actual_load").alias("load_mwh"),
        F.sum("wind_gen").alias("wind_mwh"), F.avg("lmp").alias("mean_lmp"),
        F.max("lmp").alias("max_lmp"), F.avg("hh_price").alias("mean_gas"),
        F.avg("wind_share").alias("mean_wind_share"))


def wind_share_stats(market: DataFrame, high: float = 0.2) -> DataFrame:
    """Monthly distribution of the wind share of load."""
    rows = market.filter(F.col("wind_share").isNotNull())
    return rows.groupBy(month_start("timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("wind_share").alias("mean_share"),
        F.min("wind_share").alias("min_share"), F.max("wind_share").alias("max_share"),
        F.count_if(F.col("wind_share") >= high).alias("hours_over_20pct"))


def explore_market(market: DataFrame) -> dict[str, DataFrame]:
    """The whole exploration job over one (persisted) hourly table."""
    market = kept(market)
    return {
        "market_preview": market_preview(market),
        "market_profile": market_profile(market),
        "offer_price_series": offer_price_series(market),
        "pairwise_fits": pairwise_fits(market),
        "wind_price_duration_curve": wind_price_duration_curve(market),
        "hourly_profile": hourly_profile(market),
        "peak_offpeak_summary": peak_offpeak_summary(market),
        "monthly_summary": monthly_summary(market),
        "wind_share_stats": wind_share_stats(market),
    }


# ---------------------------------------------------------------- equivalent SQL
# DuckDB statements over a view ``market_hourly`` of the hourly table.

MARKET_PROFILE_SQL = """
WITH cols AS (SELECT * EXCLUDE (timestamp) FROM market_hourly),
long AS (FROM cols UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))))
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev,
       min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT column_name, CAST(v AS DOUBLE) AS v FROM long) GROUP BY column_name
"""

WIND_PRICE_DURATION_CURVE_SQL = """
SELECT row_number() OVER (ORDER BY wind_wavg_price DESC NULLS LAST, timestamp) - 1 AS position,
       timestamp, wind_wavg_price
FROM market_hourly
"""

PAIRWISE_FITS_SQL = """
WITH long AS (
  UNPIVOT (SELECT wind_wavg_price AS y, coal, gas, hydro, nuclear, wind, other, hh_price,
                  COLUMNS(lambda c: suffix(c, '_wavg_price') AND c <> 'run_of_river_wavg_price')
           FROM market_hourly WHERE lmp < 150)
  ON COLUMNS(* EXCLUDE (y)) INTO NAME feature VALUE x),
pairs AS (SELECT * FROM long WHERE x IS NOT NULL AND y IS NOT NULL),
agg AS (
  SELECT feature, count(*) AS n, avg(x) AS mean_x, avg(y) AS my,
         regr_sxx(y, x) AS sxx, regr_sxy(y, x) AS sxy, regr_syy(y, x) AS syy
  FROM pairs GROUP BY feature),
fits AS (
  SELECT feature, n,
         CASE WHEN sxx <> 0 AND n >= 3 THEN sxy / sxx END AS slope,
         CASE WHEN sxx <> 0 AND n >= 3 THEN my - sxy / sxx * mean_x END AS intercept,
         CASE WHEN sxx <> 0 AND n >= 3 AND syy <> 0 THEN sxy * sxy / (sxx * syy) END AS r2,
         mean_x, sxx
  FROM agg),
sse AS (
  SELECT p.feature, sum((p.y - f.intercept - f.slope * p.x) * (p.y - f.intercept - f.slope * p.x)) AS sse
  FROM pairs p JOIN fits f USING (feature) GROUP BY p.feature)
SELECT feature, n, slope, intercept, r2, mean_x, sxx,
       CASE WHEN slope IS NOT NULL THEN sqrt(sse / (n - 2)) END AS resid_se
FROM fits LEFT JOIN sse USING (feature)
"""

OFFER_PRICE_SERIES_SQL = """
SELECT * FROM (
  UNPIVOT (SELECT timestamp, COLUMNS(lambda c: suffix(c, '_wavg_price') AND c <> 'run_of_river_wavg_price')
           FROM market_hourly)
  ON COLUMNS(* EXCLUDE (timestamp)) INTO NAME series VALUE value)
"""

PEAK_OFFPEAK_SUMMARY_SQL = """
SELECT CAST(date_trunc('month', timestamp) AS DATE) AS month, peak, count(*) AS hours,
       avg(lmp) AS mean_lmp, avg(actual_load) AS mean_actual_load,
       avg(wind_wavg_price) AS mean_wind_price
FROM market_hourly GROUP BY 1, 2
"""

HOURLY_PROFILE_SQL = """
SELECT CAST(hour(timestamp) AS INTEGER) AS hour_of_day, count(*) AS hours, avg(lmp) AS mean_lmp,
       avg(actual_load) AS mean_actual_load, avg(wind_gen) AS mean_wind_gen,
       avg(wind_wavg_price) AS mean_wind_price
FROM market_hourly GROUP BY 1
"""

MONTHLY_SUMMARY_SQL = """
SELECT CAST(date_trunc('month', timestamp) AS DATE) AS month, count(*) AS hours,
       sum(actual_load) AS load_mwh, sum(wind_gen) AS wind_mwh, avg(lmp) AS mean_lmp,
       max(lmp) AS max_lmp, avg(hh_price) AS mean_gas, avg(wind_share) AS mean_wind_share
FROM market_hourly GROUP BY 1
"""

WIND_SHARE_STATS_SQL = """
SELECT CAST(date_trunc('month', timestamp) AS DATE) AS month, count(*) AS n,
       avg(wind_share) AS mean_share, min(wind_share) AS min_share,
       max(wind_share) AS max_share, count(*) FILTER (WHERE wind_share >= 0.2) AS hours_over_20pct
FROM market_hourly WHERE wind_share IS NOT NULL GROUP BY 1
"""


def over_market(sql: str, market_sql: str) -> str:
    """Prefix a statement over ``market_hourly`` with the table's own definition."""
    body = sql.strip()
    head = f"WITH market_hourly AS ({market_sql})"
    if body.upper().startswith("WITH "):
        return f"{head}, {body[5:]}"
    return f"{head} {body}"
