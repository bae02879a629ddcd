"""Staging: raw report lines to the six staged hourly and daily series.

Every staged series keeps one row per key.  Report files that land more than
once are resolved by landing time, lines whose hour does not parse are set
aside as quarantine rows, and all parsing is done with built-in column
expressions so the scans stay in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wattgrid.functions import (file_day, hour_ending_timestamp, market_day_hour,
                                parse_hour_beginning, weighted_offer_price, offer_total_mw)
from wattgrid.operators.frames import bounded_broadcast, dealt_by_key, keep_latest_landing, latest_per_key_mean
from wattgrid.schemas import FUELS, HOUR_COLUMNS, HUBS, MW_COLUMNS, PRICE_COLUMNS
from wattgrid.sources.tables import MarketReports


# ---------------------------------------------------------------- load & wind

def load_lines(reports: MarketReports) -> DataFrame:
    """Load report lines with their parsed hour (NULL when the line is bad)."""
    return reports.load.select(
        "source_file", "landed_at", "market_day", "hour_ending",
        market_day_hour("market_day", "hour_ending").alias("timestamp"),
        F.upper(F.trim("region")).alias("region"),
        "forecast_load", "actual_load")


def load_series(reports: MarketReports) -> DataFrame:
    """Hourly forecast and actual load per region.

    Per hour and region the latest-landed file wins; several lines of that
    file are averaged over non-null values; rows missing either load are
    dropped.
    """
    lines = load_lines(reports).filter(F.col("timestamp").isNotNull())
    staged = latest_per_key_mean(lines, ["timestamp", "region"],
                                 ["forecast_load", "actual_load"])
    return staged.filter(F.col("forecast_load").isNotNull() & F.col("actual_load").isNotNull())


def wind_lines(reports: MarketReports) -> DataFrame:
    return reports.wind.select(
        "source_file", "landed_at", "market_day", "hour_ending",
        market_day_hour("market_day", "hour_ending").alias("timestamp"), "wind_gen")


def wind_series(reports: MarketReports) -> DataFrame:
    """Hourly system wind output; the latest-landed file wins, NULL outputs are kept."""
    lines = wind_lines(reports).filter(F.col("timestamp").isNotNull())
    return latest_per_key_mean(lines, ["timestamp"], ["wind_gen"])


def _quarantine(lines: DataFrame, kind: str) -> DataFrame:
    return (lines.filter(F.col("timestamp").isNull())
            .select(F.lit(kind).alias("kind"), "source_file", "landed_at",
                    F.concat_ws(" ", F.col("market_day"), F.col("hour_ending").cast("string"))
                    .alias("line"),
                    F.lit("unparseable hour").alias("reason")))


def load_quarantine(reports: MarketReports) -> DataFrame:
    """Load lines whose day or hour does not parse (footers and the like), with their file."""
    return _quarantine(load_lines(reports), "load")


def wind_quarantine(reports: MarketReports) -> DataFrame:
    return _quarantine(wind_lines(reports), "wind")


# ---------------------------------------------------------------- prices

def lmp_hour_rows(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Unpivot the 24 hour columns of daily price lines; NULL prices stay as rows."""
    day = file_day("source_file")
    exploded = lines.select(*keep, day.alias("_day"),
                            F.posexplode(F.array(*HOUR_COLUMNS)).alias("_k", "value"))
    return exploded.select(
        hour_ending_timestamp(F.col("_day"), F.col("_k") + 1).alias("timestamp"),
        *keep, "value").filter(F.col("timestamp").isNotNull())


def hub_prices(reports: MarketReports, hubs: list[str] = HUBS) -> DataFrame:
    """Hourly real-time LMP of each hub from the latest posting of each daily file.

    The hub and price-type filter reaches the Parquet scan; the latest
    posting is decided over all lines of a file, so a re-posting without a
    hub removes that hub's day.
    """
    lmp = reports.lmp
    hub_lines = lmp.filter(F.col("node").isin(hubs) & (F.col("value_type") == "LMP"))
    rows = lmp_hour_rows(keep_latest_landing(hub_lines, lmp), ["node"])
    return rows.select("timestamp", "node", F.col("value").alias("lmp"))


def hub_price_mean(reports: MarketReports, hubs: list[str] = HUBS) -> DataFrame:
    """Hourly system price: plain mean of the non-null hub prices of the hour."""
    return hub_prices(reports, hubs).groupBy("timestamp").agg(F.avg("lmp").alias("lmp"))


# ---------------------------------------------------------------- generation mix

def mix_daily_hours(reports: MarketReports) -> DataFrame:
    """Hourly fuel MW from the latest landing of each daily mix file (repeats averaged)."""
    daily = reports.mix_daily
    lines = keep_latest_landing(daily.filter(F.col("market_hour_ending").between(1, 24)), daily)
    ts = hour_ending_timestamp(file_day("source_file"), "market_hour_ending")
    return (lines.select(ts.alias("timestamp"), *FUELS)
            .filter(F.col("timestamp").isNotNull())
            .groupBy("timestamp").agg(*[F.avg(f).alias(f) for f in FUELS]))


def mix_quarantine(reports: MarketReports) -> DataFrame:
    """Lines of daily mix files without a market hour (footers), with their file."""
    bad = ~F.coalesce(F.col("market_hour_ending").between(1, 24), F.lit(False))
    return reports.mix_daily.filter(bad).select(
        F.lit("mix_daily").alias("kind"), "source_file", "landed_at",
        F.coalesce(F.col("market_hour_ending").cast("string"), F.lit("")).alias("line"), F.lit("unparseable hour").alias("reason"))


def mix_yearly_hours(reports: MarketReports) -> DataFrame:
    """Hourly fuel MW from the yearly workbooks: all lines of an hour and fuel summed,
    whichever sheet they sit on."""
    fuel = F.lower(F.trim("fuel_type"))
    per_fuel = reports.mix_yearly.select(
        hour_ending_timestamp("market_date", "hour_ending").alias("timestamp"),
        fuel.alias("fuel"), "rt_generation_mw").filter(F.col("timestamp").isNotNull())
    wide = per_fuel.groupBy("timestamp").pivot("fuel", FUELS).agg(F.sum("rt_generation_mw"))
    return wide.select("timestamp", *FUELS)


def _with_total(df: DataFrame) -> DataFrame:
    total = F.col(FUELS[0])
    for f in FUELS[1:]:
        total = total + F.col(f)
    return df.withColumn("total", total)


def generation_mix(reports: MarketReports) -> DataFrame:
    """One row per hour of fuel MW; daily-file hours win over the yearly workbooks.

    Both sources are unioned with a priority and resolved in one aggregate on
    the hour; ``total`` is NULL when any fuel is NULL.
    """
    daily = mix_daily_hours(reports).withColumn("_prio", F.lit(1))
    yearly = mix_yearly_hours(reports).withColumn("_prio", F.lit(0))
    both = daily.unionByName(yearly)
    top = F.max("_prio")
    picked = both.groupBy("timestamp").agg(
        *[F.when(top == 1, F.max(F.when(F.col("_prio") == 1, F.col(f))))
          .otherwise(F.max(F.when(F.col("_prio") == 0, F.col(f)))).alias(f) for f in FUELS])
    return _with_total(picked)


# ---------------------------------------------------------------- gas

def gas_series(reports: MarketReports) -> DataFrame:
    """Daily gas spot price, one row per trading date (gaps are not filled)."""
    return reports.gas.select(F.col("trade_date").alias("date"), "hh_price")


# ---------------------------------------------------------------- offers

def offer_lines(reports: MarketReports) -> DataFrame:
    """Cleared offer lines of the latest landing of each file with the parsed hour."""
    offers = reports.offers
    lines = keep_latest_landing(offers, offers)
    return lines.withColumn("timestamp", parse_hour_beginning("date_time_beginning"))


def offer_quarantine(reports: MarketReports) -> DataFrame:
    """Offer lines set aside: hour not parseable or technology code missing."""
    lines = offer_lines(reports)
    reason = (F.when(F.col("timestamp").isNull(), F.lit("unparseable hour"))
              .otherwise(F.lit("missing unit type")))
    return (lines.filter(F.col("timestamp").isNull() | F.col("unit_type").isNull())
            .select(F.lit("offers").alias("kind"), "source_file", "landed_at",
                    F.coalesce(F.col("date_time_beginning"), F.lit("")).alias("line"),
                    reason.alias("reason")))


def offer_summary(reports: MarketReports) -> DataFrame:
    """Mean offer price and summed capacities per technology code and hour.

    The price of a technology-hour is the plain mean of its lines' MW-weighted
    prices (0 when none has MW); capacities are sums.  One aggregate with
    map-side combine, so a hot hour or code does not concentrate raw lines.
    """
    lines = offer_lines(reports).filter(
        F.col("timestamp").isNotNull() & F.col("unit_type").isNotNull())
    priced = lines.select("timestamp", "unit_type", "economic_max", "economic_min",
                          "emergency_max", weighted_offer_price().alias("row_price"))
    return priced.groupBy("timestamp", "unit_type").agg(
        F.coalesce(F.avg("row_price"), F.lit(0.0)).alias("wavg_price"),
        F.sum("economic_max").alias("economic_max"),
        F.sum("economic_min").alias("economic_min"),
        F.sum("emergency_max").alias("emergency_max"))


def distinct_offer_lines(reports: MarketReports) -> DataFrame:
    """One line per unit and parsed hour (copies within a landing collapse)."""
    cols = ["unit_type", "economic_max", "economic_min", "emergency_max",
            *PRICE_COLUMNS, *MW_COLUMNS]
    keys = ["unit_code", "timestamp"]
    lines = offer_lines(reports).filter(F.col("timestamp").isNotNull()).select(*keys, *cols)
    lines = dealt_by_key(lines, keys, reports.offers.count())
    # every column is taken from the same line: the one with the least hash of its values
    pick = -F.xxhash64(*[F.col(c) for c in cols])
    one = lines.withColumn("_h", pick).groupBy(*keys).agg(
        *[F.max_by(c, "_h").alias(c) for c in cols])
    return one.select(*keys, *cols)


def offer_row_prices(reports: MarketReports) -> DataFrame:
    """MW-weighted mean price and total MW of each cleared offer line."""
    lines = distinct_offer_lines(reports)
    return lines.select("unit_code", "timestamp", "unit_type",
                        weighted_offer_price().alias("row_price"),
                        offer_total_mw().alias("total_mw"))


def offer_curves(reports: MarketReports) -> DataFrame:
    """Offer curves as long (point, price, MW) rows; points with neither value are skipped."""
    lines = distinct_offer_lines(reports)
    pts = F.arrays_zip(F.array(*PRICE_COLUMNS).alias("price"), F.array(*MW_COLUMNS).alias("mw"))
    exploded = lines.select("unit_code", "timestamp", F.posexplode(pts).alias("_i", "_p"))
    return (exploded.select("unit_code", "timestamp", (F.col("_i") + 1).alias("point"),
                            F.col("_p.price").alias("price"), F.col("_p.mw").alias("mw"))
            .filter(F.col("price").isNotNull() | F.col("mw").isNotNull()))


def decode_unit_types(reports: MarketReports) -> DataFrame:
    """Technology name per offer type code seen, unknown codes passing through as text."""
    counts = (reports.offers.filter(F.col("unit_type").isNotNull())
              .groupBy("unit_type").agg(F.count(F.lit(1)).alias("offer_lines")))
    names = reports.unit_types.select(F.col("code").alias("unit_type"), "name")
    joined = counts.join(bounded_broadcast(names), "unit_type", "left")
    return joined.select("unit_type",
                         F.coalesce("name", F.col("unit_type").cast("string")).alias("technology"),
                         "offer_lines")


# ---------------------------------------------------------------- equivalent SQL
# DuckDB statements over the raw tables (registered as views under their
# names) that state what each staged series holds; tests compare with them.

_DAY = "CAST(try_strptime(trim(market_day), '%m/%d/%Y') AS DATE)"
_FILE_DAY = "CAST(try_strptime(regexp_extract(source_file, '^([0-9]{8})', 1), '%Y%m%d') AS TIMESTAMP)"
_ROW_PRICE = ("(" + " + ".join(f"coalesce(price_{i}, 0) * coalesce(mw_{i}, 0)" for i in range(1, 11))
              + ") / nullif(" + " + ".join(f"coalesce(mw_{i}, 0)" for i in range(1, 11)) + ", 0)")
_TOTAL_MW = " + ".join(f"coalesce(mw_{i}, 0)" for i in range(1, 11))

LOAD_SERIES_SQL = f"""
WITH good AS (
  SELECT CAST({_DAY} AS TIMESTAMP) + to_hours(hour_ending - 1) AS timestamp,
         upper(trim(region)) AS region, landed_at, source_file, forecast_load, actual_load
  FROM load_reports
  WHERE {_DAY} IS NOT NULL AND hour_ending BETWEEN 1 AND 24),
per_landing AS (
  SELECT timestamp, region, landed_at, source_file,
         avg(forecast_load) AS forecast_load, avg(actual_load) AS actual_load
  FROM good GROUP BY timestamp, region, landed_at, source_file),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY timestamp, region
                               ORDER BY landed_at DESC, source_file DESC) AS rn
  FROM per_landing)
SELECT timestamp, region, forecast_load, actual_load FROM ranked
WHERE rn = 1 AND forecast_load IS NOT NULL AND actual_load IS NOT NULL
"""

WIND_SERIES_SQL = f"""
WITH good AS (
  SELECT CAST({_DAY} AS TIMESTAMP) + to_hours(hour_ending - 1) AS timestamp,
         landed_at, source_file, wind_gen
  FROM wind_reports
  WHERE {_DAY} IS NOT NULL AND hour_ending BETWEEN 1 AND 24),
per_landing AS (
  SELECT timestamp, landed_at, source_file, avg(wind_gen) AS wind_gen
  FROM good GROUP BY timestamp, landed_at, source_file),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY timestamp
                               ORDER BY landed_at DESC, source_file DESC) AS rn
  FROM per_landing)
SELECT timestamp, wind_gen FROM ranked WHERE rn = 1
"""

HUB_PRICES_SQL = f"""
WITH latest AS (SELECT source_file, max(landed_at) AS landed_at FROM lmp_reports GROUP BY source_file),
lines AS (
  SELECT l.* FROM lmp_reports l JOIN latest USING (source_file, landed_at)
  WHERE node IN ('MINN.HUB', 'ILLINOIS.HUB', 'MICHIGAN.HUB', 'INDIANA.HUB',
                 'ARKANSAS.HUB', 'LOUISIANA.HUB', 'TEXAS.HUB')
    AND value_type = 'LMP'),
hours AS (
  SELECT {_FILE_DAY} AS day, node,
         unnest([{", ".join(f"he_{k}" for k in range(1, 25))}]) AS lmp,
         unnest(range(24)) AS k
  FROM lines)
SELECT day + to_hours(k) AS timestamp, node, lmp FROM hours WHERE day IS NOT NULL
"""

HUB_PRICE_MEAN_SQL = f"""
SELECT timestamp, avg(lmp) AS lmp FROM ({HUB_PRICES_SQL}) GROUP BY timestamp
"""

GENERATION_MIX_SQL = f"""
WITH latest AS (SELECT source_file, max(landed_at) AS landed_at FROM mix_daily_reports GROUP BY source_file),
daily AS (
  SELECT {_FILE_DAY} + to_hours(market_hour_ending - 1) AS timestamp,
         avg(coal) AS coal, avg(gas) AS gas, avg(hydro) AS hydro,
         avg(nuclear) AS nuclear, avg(wind) AS wind, avg(other) AS other
  FROM mix_daily_reports d JOIN latest USING (source_file, landed_at)
  WHERE market_hour_ending BETWEEN 1 AND 24 AND {_FILE_DAY} IS NOT NULL
  GROUP BY 1),
yearly AS (
  SELECT CAST(market_date AS TIMESTAMP) + to_hours(hour_ending - 1) AS timestamp,
         sum(rt_generation_mw) FILTER (WHERE lower(trim(fuel_type)) = 'coal') AS coal,
         sum(rt_generation_mw) FILTER (WHERE lower(trim(fuel_type)) = 'gas') AS gas,
         sum(rt_generation_mw) FILTER (WHERE lower(trim(fuel_type)) = 'hydro') AS hydro,
         sum(rt_generation_mw) FILTER (WHERE lower(trim(fuel_type)) = 'nuclear') AS nuclear,
         sum(rt_generation_mw) FILTER (WHERE lower(trim(fuel_type)) = 'wind') AS wind,
         sum(rt_generation_mw) FILTER (WHERE lower(trim(fuel_type)) = 'other') AS other
  FROM mix_yearly_reports
  WHERE hour_ending BETWEEN 1 AND 24
  GROUP BY 1),
hours AS (
  SELECT * FROM daily
  UNION ALL
  SELECT * FROM yearly WHERE timestamp NOT IN (SELECT timestamp FROM daily))
SELECT *, coal + gas + hydro + nuclear + wind + other AS total FROM hours
"""

GAS_SERIES_SQL = "SELECT trade_date AS date, hh_price FROM gas_prices"

OFFER_LINES_SQL = """
  SELECT o.*, try_strptime(trim(date_time_beginning), '%m/%d/%Y %H:%M') AS timestamp
  FROM offer_reports o
  JOIN (SELECT source_file, max(landed_at) AS landed_at FROM offer_reports GROUP BY source_file)
  USING (source_file, landed_at)
"""

OFFER_SUMMARY_SQL = f"""
WITH lines AS ({OFFER_LINES_SQL}),
priced AS (
  SELECT timestamp, unit_type, economic_max, economic_min, emergency_max,
         {_ROW_PRICE} AS row_price
  FROM lines WHERE timestamp IS NOT NULL AND unit_type IS NOT NULL)
SELECT timestamp, unit_type, coalesce(avg(row_price), 0) AS wavg_price,
       sum(economic_max) AS economic_max, sum(economic_min) AS economic_min,
       sum(emergency_max) AS emergency_max
FROM priced GROUP BY timestamp, unit_type
"""

DISTINCT_OFFER_LINES_SQL = f"""
  SELECT DISTINCT ON (unit_code, timestamp) *
  FROM ({OFFER_LINES_SQL}) WHERE timestamp IS NOT NULL
  ORDER BY unit_code, timestamp, unit_type NULLS FIRST, economic_max NULLS FIRST,
           economic_min NULLS FIRST, emergency_max NULLS FIRST,
           {", ".join(f"price_{i} NULLS FIRST" for i in range(1, 11))},
           {", ".join(f"mw_{i} NULLS FIRST" for i in range(1, 11))}
"""

OFFER_ROW_PRICES_SQL = f"""
SELECT unit_code, timestamp, unit_type, {_ROW_PRICE} AS row_price, {_TOTAL_MW} AS total_mw
FROM ({DISTINCT_OFFER_LINES_SQL})
"""

OFFER_CURVES_SQL = f"""
WITH pts AS (
  SELECT unit_code, timestamp,
         unnest([{", ".join(f"price_{i}" for i in range(1, 11))}]) AS price,
         unnest([{", ".join(f"mw_{i}" for i in range(1, 11))}]) AS mw,
         unnest(range(1, 11)) AS point
  FROM ({DISTINCT_OFFER_LINES_SQL}))
SELECT unit_code, timestamp, CAST(point AS INTEGER) AS point, price, mw FROM pts
WHERE price IS NOT NULL OR mw IS NOT NULL
"""

DECODE_UNIT_TYPES_SQL = """
SELECT o.unit_type, coalesce(u.name, CAST(o.unit_type AS VARCHAR)) AS technology, o.offer_lines
FROM (SELECT unit_type, count(*) AS offer_lines FROM offer_reports
      WHERE unit_type IS NOT NULL GROUP BY unit_type) o
LEFT JOIN unit_types u ON u.code = o.unit_type
"""
