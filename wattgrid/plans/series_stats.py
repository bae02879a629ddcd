"""Statistics of single staged series: load forecasts, hub prices, node prices and offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wattgrid.functions import file_day, hour_ending_timestamp, month_start
from wattgrid.operators.frames import dealt_by_key, landing_order
from wattgrid.plans import staging
from wattgrid.schemas import HOUR_COLUMNS, SPIKE_LIMIT
from wattgrid.sources.tables import MarketReports

# Price types of the daily price files: the price and its congestion and loss parts.
VALUE_TYPES = ["LMP", "MCC", "MLC"]


def forecast_error_stats(reports: MarketReports) -> DataFrame:
    """Load forecast bias, mean absolute error and mean absolute percentage error per region and month."""
    load = staging.load_series(reports)
    err = F.col("forecast_load") - F.col("actual_load")
    pct = F.when(F.col("actual_load") != 0, F.abs(err) / F.col("actual_load"))
    return load.groupBy("region", month_start("timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(err).alias("bias"), F.avg(F.abs(err)).alias("mae"),
        F.avg(pct).alias("mape"))


def hub_spread(reports: MarketReports) -> DataFrame:
    """Hourly spread between the highest and lowest hub price and the hub at the top."""
    prices = staging.hub_prices(reports).filter(F.col("lmp").isNotNull())
    agg = prices.groupBy("timestamp").agg(
        F.count(F.lit(1)).cast("int").alias("hubs"), F.max("lmp").alias("max_lmp"),
        F.min("lmp").alias("min_lmp"),
        F.min_by("node", F.struct(-F.col("lmp"), F.col("node"))).alias("top_node"))
    return agg.filter(F.col("hubs") >= 2).select(
        "timestamp", "hubs", "max_lmp", "min_lmp",
        (F.col("max_lmp") - F.col("min_lmp")).alias("spread"), "top_node")


def price_spike_hours(reports: MarketReports, limit: float = SPIKE_LIMIT) -> DataFrame:
    """Per hub and month: priced hours, hours at or above the spike limit, negative hours, maximum."""
    prices = staging.hub_prices(reports).filter(F.col("lmp").isNotNull())
    return prices.groupBy("node", month_start("timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("hours"), F.count_if(F.col("lmp") >= limit).alias("spike_hours"),
        F.count_if(F.col("lmp") < 0).alias("negative_hours"), F.max("lmp").alias("max_lmp"))


def lmp_quantiles_approx(reports: MarketReports, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of hourly hub price per hub and month.

    Mergeable quantile sketches (relative rank error 1 / accuracy), so a busy
    hub-month never gathers its raw prices in one task.
    """
    prices = staging.hub_prices(reports).filter(F.col("lmp").isNotNull())
    q = F.percentile_approx("lmp", F.array(F.lit(0.05), F.lit(0.5), F.lit(0.95)), accuracy)
    return prices.groupBy("node", month_start("timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "node", "month", "n", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p95"))


def node_prices(reports: MarketReports) -> DataFrame:
    """Long (timestamp, node, value_type, value) table: per key the latest-landed line's value.

    Lines are resolved per market day, node and price type before the 24
    hour columns are unpivoted, so the shuffle moves one row per line.
    """
    keys = ["_day", "node", "value_type"]
    lmp = reports.lmp.select(file_day("source_file").alias("_day"), "node", "value_type", landing_order().alias("_o"),
                             *HOUR_COLUMNS).filter(F.col("_day").isNotNull())
    latest = dealt_by_key(lmp, keys, reports.lmp.count()).groupBy(*keys).agg(
        *[F.max_by(h, "_o").alias(h) for h in HOUR_COLUMNS])
    rows = latest.select("_day", "node", "value_type",
                         F.posexplode(F.array(*HOUR_COLUMNS)).alias("_k", "value"))
    return rows.select(hour_ending_timestamp(F.col("_day"), F.col("_k") + 1).alias("timestamp"),
                       "node", "value_type", "value").filter(F.col("timestamp").isNotNull())


def node_price_stats(prices: DataFrame) -> DataFrame:
    """Monthly mean price, congestion and loss and maximum price for every node.

    ``prices`` is the long node-price table (batch or incrementally merged).
    Each day of a node keeps one bit for every hour seen, so distinct hours are
    counted without a row per hour.
    """
    value = {t: F.when(F.col("value_type") == t, F.col("value")) for t in VALUE_TYPES}
    days = prices.groupBy("node", F.col("timestamp").cast("date").alias("_day")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1), F.hour("timestamp"))).alias("_hours"),
        *[F.sum(v).alias(f"_{t}_sum") for t, v in value.items()], *[F.count(v).alias(f"_{t}_n") for t, v in value.items()],
        F.max(value["LMP"]).alias("_max"), F.count("value").alias("_values"))
    mean = {t: F.try_divide(F.sum(f"_{t}_sum"), F.sum(f"_{t}_n")).alias(f"mean_{t.lower()}") for t in VALUE_TYPES}
    agg = days.groupBy("node", month_start("_day").alias("month")).agg(
        F.sum(F.bit_count("_hours")).alias("hours"), mean["LMP"], F.max("_max").alias("max_lmp"), mean["MCC"], mean["MLC"],
        F.sum("_values").alias("_values"))
    return agg.filter(F.col("_values") > 0).drop("_values")


def negative_offer_share(reports: MarketReports) -> DataFrame:
    """Share of cleared offer lines whose first price point is negative, per code and month."""
    lines = staging.distinct_offer_lines(reports).filter(F.col("unit_type").isNotNull())
    agg = lines.groupBy("unit_type", month_start("timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("price_1") < 0).alias("negative_lines"))
    return agg.withColumn("share", F.col("negative_lines") / F.col("lines"))


def capacity_by_type_daily(reports: MarketReports) -> DataFrame:
    """Daily cleared economic capacity per technology code."""
    summary = staging.offer_summary(reports)
    return summary.groupBy("unit_type", F.col("timestamp").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("hours"), F.avg("economic_max").alias("mean_economic_max"),
        F.max("economic_max").alias("max_economic_max"))


# ---------------------------------------------------------------- equivalent SQL

FORECAST_ERROR_STATS_SQL = f"""
SELECT region, CAST(date_trunc('month', timestamp) AS DATE) AS month, count(*) AS n,
       avg(forecast_load - actual_load) AS bias, avg(abs(forecast_load - actual_load)) AS mae,
       avg(CASE WHEN actual_load <> 0 THEN abs(forecast_load - actual_load) / actual_load END) AS mape
FROM ({staging.LOAD_SERIES_SQL}) GROUP BY 1, 2
"""

HUB_SPREAD_SQL = f"""
SELECT timestamp, CAST(count(*) AS INTEGER) AS hubs, max(lmp) AS max_lmp, min(lmp) AS min_lmp,
       max(lmp) - min(lmp) AS spread, arg_min(node, (-lmp, node)) AS top_node
FROM ({staging.HUB_PRICES_SQL}) WHERE lmp IS NOT NULL GROUP BY timestamp HAVING count(*) >= 2
"""

PRICE_SPIKE_HOURS_SQL = f"""
SELECT node, CAST(date_trunc('month', timestamp) AS DATE) AS month, count(*) AS hours,
       count(*) FILTER (WHERE lmp >= 150) AS spike_hours,
       count(*) FILTER (WHERE lmp < 0) AS negative_hours, max(lmp) AS max_lmp
FROM ({staging.HUB_PRICES_SQL}) WHERE lmp IS NOT NULL GROUP BY 1, 2
"""

NODE_PRICES_SQL = f"""
WITH latest AS (
  SELECT CAST(try_strptime(regexp_extract(source_file, '^([0-9]{{8}})', 1), '%Y%m%d') AS TIMESTAMP) AS day,
         node, value_type,
         arg_max([{", ".join(HOUR_COLUMNS)}], landed_at) AS h
  FROM lmp_reports GROUP BY 1, 2, 3),
rows AS (SELECT day, node, value_type, unnest(h) AS value, unnest(range(24)) AS k FROM latest)
SELECT day + to_hours(k) AS timestamp, node, value_type, value FROM rows WHERE day IS NOT NULL
"""

NODE_PRICE_STATS_SQL = f"""
SELECT node, CAST(date_trunc('month', timestamp) AS DATE) AS month, count(DISTINCT timestamp) AS hours,
       avg(value) FILTER (WHERE value_type = 'LMP') AS mean_lmp,
       max(value) FILTER (WHERE value_type = 'LMP') AS max_lmp,
       avg(value) FILTER (WHERE value_type = 'MCC') AS mean_mcc,
       avg(value) FILTER (WHERE value_type = 'MLC') AS mean_mlc
FROM ({NODE_PRICES_SQL}) GROUP BY 1, 2 HAVING count(value) > 0
"""

NEGATIVE_OFFER_SHARE_SQL = f"""
SELECT unit_type, CAST(date_trunc('month', timestamp) AS DATE) AS month, count(*) AS lines,
       count(*) FILTER (WHERE price_1 < 0) AS negative_lines,
       (count(*) FILTER (WHERE price_1 < 0)) / count(*) AS share
FROM ({staging.DISTINCT_OFFER_LINES_SQL}) WHERE unit_type IS NOT NULL GROUP BY 1, 2
"""

CAPACITY_BY_TYPE_DAILY_SQL = f"""
SELECT unit_type, CAST(timestamp AS DATE) AS day, count(*) AS hours,
       avg(economic_max) AS mean_economic_max, max(economic_max) AS max_economic_max
FROM ({staging.OFFER_SUMMARY_SQL}) GROUP BY 1, 2
"""
