"""Data-quality views of the staged series: repeats, gaps, spans and overlaps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from wattgrid.functions import file_day, hour_ending_timestamp, wall_clock
from wattgrid.plans import catalog, staging
from wattgrid.plans.market import StagedSeries
from wattgrid.schemas import FUELS, HISTORY_START, SYSTEM_REGION
from wattgrid.sources.tables import MarketReports


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_hours(reports: MarketReports) -> DataFrame:
    """Hours reported more than once in the raw load, wind and mix reports.

    Lines are counted before any deduplication; bad lines are ignored.  For
    the yearly workbooks an hour and fuel counts its distinct report keys,
    so lines split across sheets count once; 'mix_both' marks hours that
    both the daily files and the workbooks report.
    """
    load = staging.load_lines(reports).filter(
        F.col("timestamp").isNotNull() & (F.col("region") == SYSTEM_REGION))
    wind = staging.wind_lines(reports).filter(F.col("timestamp").isNotNull())
    daily = reports.mix_daily.select(
        hour_ending_timestamp(file_day("source_file"), "market_hour_ending").alias("timestamp"),
        "source_file").filter(F.col("timestamp").isNotNull())
    yearly = reports.mix_yearly.select(
        hour_ending_timestamp("market_date", "hour_ending").alias("timestamp"),
        F.lower(F.trim("fuel_type")).alias("fuel"), "fuel_type", "source_file",
    ).filter(F.col("timestamp").isNotNull())

    def counted(kind: str, lines: DataFrame) -> DataFrame:
        return lines.groupBy("timestamp").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("source_file").alias("files")).select(
            F.lit(kind).alias("source"), "timestamp", "lines", "files")

    per_fuel = yearly.groupBy("timestamp", "fuel").agg(
        F.count_distinct("fuel_type").alias("keys"))
    yearly_hours = per_fuel.groupBy("timestamp").agg(F.max("keys").alias("lines")).join(
        yearly.groupBy("timestamp").agg(F.count_distinct("source_file").alias("files")),
        "timestamp").select(F.lit("mix_yearly").alias("source"), "timestamp", "lines", "files")
    both_files = (daily.select("timestamp", "source_file")
                  .unionByName(yearly.select("timestamp", "source_file")))
    in_both = (daily.select("timestamp").distinct()
               .join(yearly.select("timestamp").distinct(), "timestamp"))
    mix_both = in_both.join(both_files, "timestamp").groupBy("timestamp").agg(
        F.count_distinct("source_file").alias("files")).select(
        F.lit("mix_both").alias("source"), "timestamp", F.lit(2).cast("bigint").alias("lines"),
        "files")
    out = _union([counted("load", load), counted("wind", wind),
                  counted("mix_daily", daily), yearly_hours, mix_both])
    return out.filter(F.col("lines") > 1)


def hour_grid(reports: MarketReports, first_day: str = HISTORY_START) -> DataFrame:
    """Every hour of every history day."""
    days = catalog.date_spine(reports, first_day)
    return days.select(F.explode(F.sequence(
        F.col("day").cast("timestamp_ntz"),
        F.col("day").cast("timestamp_ntz") + F.expr("INTERVAL 23 HOURS"),
        F.expr("INTERVAL 1 HOUR"))).alias("timestamp"))


def _sources(staged: StagedSeries, with_offers: str = "pivot") -> dict[str, DataFrame]:
    load = staged.load.filter(F.col("region") == SYSTEM_REGION)
    return {
        "load": load.select("timestamp"),
        "wind": staged.wind.select("timestamp"),
        "lmp": staged.lmp.select("timestamp"),
        "mix": staged.mix.select("timestamp"),
        "offers": (staged.offers if with_offers == "pivot" else staged.offer_summary)
        .select("timestamp"),
        "gas": staged.gas.select("timestamp"),
    }


def missing_hours(reports: MarketReports, first_day: str = HISTORY_START) -> DataFrame:
    """Per staged series, the history hours it has no row for (an inner join would lose them)."""
    grid = hour_grid(reports, first_day).cache()
    staged = StagedSeries(reports)
    parts = [grid.join(ts.distinct(), "timestamp", "left_anti")
             .select(F.lit(name).alias("source"), "timestamp")
             for name, ts in _sources(staged).items()]
    return _union(parts)


def time_bounds(reports: MarketReports) -> DataFrame:
    """First and last hour of each staged series and of the hourly table."""
    staged = StagedSeries(reports).persist()
    frames = _sources(staged, with_offers="summary")
    frames["market"] = staged.market_hourly().select("timestamp")
    parts = [f.agg(F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
             .select(F.lit(name).alias("source"), "first_ts", "last_ts")
             for name, f in frames.items()]
    return _union(parts)


def clip_to_common_range(reports: MarketReports) -> DataFrame:
    """Rows of each staged series inside and outside [first system load hour, last offer hour]."""
    staged = StagedSeries(reports).persist()
    frames = _sources(staged)
    lo = frames["load"].agg(F.min("timestamp")).first()[0]
    hi = frames["offers"].agg(F.max("timestamp")).first()[0]
    parts = []
    for name, f in frames.items():
        inside = F.col("timestamp").between(wall_clock(lo), wall_clock(hi)) if lo and hi else F.lit(False)
        parts.append(f.agg(
            F.count_if(inside).alias("rows_kept"), F.count_if(~inside).alias("rows_dropped"),
            F.min(F.when(inside, F.col("timestamp"))).alias("first_ts"),
            F.max(F.when(inside, F.col("timestamp"))).alias("last_ts"),
        ).select(F.lit(name).alias("source"), "rows_kept", "rows_dropped", "first_ts", "last_ts"))
    return _union(parts)


def clip_series(df: DataFrame, bounds: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Rows of ``df`` inside the (first_ts, last_ts) of a one-row bounds table."""
    b = bounds.first()
    return df.filter(F.col(ts).between(wall_clock(b["first_ts"]), wall_clock(b["last_ts"])))


def mix_source_overlap(reports: MarketReports) -> DataFrame:
    """Per fuel and hour reported by both daily files and workbooks: both values and their difference."""
    daily = staging.mix_daily_hours(reports)
    yearly = staging.mix_yearly_hours(reports)
    joined = daily.alias("d").join(yearly.alias("y"), "timestamp")
    pairs = F.array(*[F.struct(F.lit(f).alias("fuel"), F.col(f"d.{f}").alias("daily_mw"),
                               F.col(f"y.{f}").alias("yearly_mw")) for f in FUELS])
    long = joined.select("timestamp", F.explode(pairs).alias("_p")).select("timestamp", "_p.*")
    return long.withColumn("diff_mw", F.col("daily_mw") - F.col("yearly_mw"))


# ---------------------------------------------------------------- equivalent SQL

TIME_BOUNDS_SQL = """
WITH load AS ({load}), wind AS ({wind}), lmp AS ({lmp}), mix AS ({mix}),
offers AS ({offers}), gas AS ({gas}), market AS ({market})
SELECT 'load' AS source, min(timestamp) AS first_ts, max(timestamp) AS last_ts FROM load WHERE region = 'MISO'
UNION ALL SELECT 'wind', min(timestamp), max(timestamp) FROM wind
UNION ALL SELECT 'lmp', min(timestamp), max(timestamp) FROM lmp
UNION ALL SELECT 'mix', min(timestamp), max(timestamp) FROM mix
UNION ALL SELECT 'offers', min(timestamp), max(timestamp) FROM offers
UNION ALL SELECT 'gas', min(timestamp), max(timestamp) FROM gas
UNION ALL SELECT 'market', min(timestamp), max(timestamp) FROM market
"""

MIX_SOURCE_OVERLAP_SQL = """
WITH latest AS (SELECT source_file, max(landed_at) AS landed_at FROM mix_daily_reports GROUP BY source_file),
daily AS (
  SELECT CAST(try_strptime(regexp_extract(source_file, '^([0-9]{8})', 1), '%Y%m%d') AS TIMESTAMP)
           + to_hours(market_hour_ending - 1) AS timestamp,
         avg(coal) AS coal, avg(gas) AS gas, avg(hydro) AS hydro,
         avg(nuclear) AS nuclear, avg(wind) AS wind, avg(other) AS other
  FROM mix_daily_reports JOIN latest USING (source_file, landed_at)
  WHERE market_hour_ending BETWEEN 1 AND 24 GROUP BY 1 HAVING timestamp IS NOT NULL),
yearly AS (
  SELECT CAST(market_date AS TIMESTAMP) + to_hours(hour_ending - 1) AS timestamp,
         lower(trim(fuel_type)) AS fuel, sum(rt_generation_mw) AS yearly_mw
  FROM mix_yearly_reports WHERE hour_ending BETWEEN 1 AND 24 GROUP BY 1, 2),
yearly_hours AS (SELECT DISTINCT timestamp FROM yearly),
daily_long AS (
  SELECT timestamp, fuel, daily_mw FROM daily
  UNPIVOT INCLUDE NULLS (daily_mw FOR fuel IN (coal, gas, hydro, nuclear, wind, other)))
SELECT d.timestamp, d.fuel, d.daily_mw, y.yearly_mw, d.daily_mw - y.yearly_mw AS diff_mw
FROM daily_long d JOIN yearly_hours h USING (timestamp)
LEFT JOIN yearly y ON y.timestamp = d.timestamp AND y.fuel = d.fuel
"""


def _time_bounds_sql() -> str:
    from wattgrid.plans.market import GAS_HOURLY_SQL, MARKET_HOURLY_SQL
    return TIME_BOUNDS_SQL.format(
        load=staging.LOAD_SERIES_SQL, wind=staging.WIND_SERIES_SQL,
        lmp=staging.HUB_PRICE_MEAN_SQL, mix=staging.GENERATION_MIX_SQL,
        offers=staging.OFFER_SUMMARY_SQL, gas=GAS_HOURLY_SQL, market=MARKET_HOURLY_SQL)


TIME_BOUNDS_SQL = _time_bounds_sql()


def _quality_sql() -> tuple[str, str, str]:
    from wattgrid.plans.catalog import DATE_SPINE_SQL
    from wattgrid.plans.market import GAS_HOURLY_SQL
    series = f"""
load AS (SELECT timestamp FROM ({staging.LOAD_SERIES_SQL}) WHERE region = 'MISO'),
wind AS (SELECT timestamp FROM ({staging.WIND_SERIES_SQL})),
lmp AS (SELECT timestamp FROM ({staging.HUB_PRICE_MEAN_SQL})),
mix AS (SELECT timestamp FROM ({staging.GENERATION_MIX_SQL})),
offers AS (SELECT DISTINCT timestamp FROM ({staging.OFFER_SUMMARY_SQL})),
gas AS (SELECT timestamp FROM ({GAS_HOURLY_SQL}))"""
    missing = f"""
WITH grid AS (
  SELECT unnest(generate_series(CAST(day AS TIMESTAMP), CAST(day AS TIMESTAMP) + INTERVAL 23 HOUR,
                                INTERVAL 1 HOUR)) AS timestamp
  FROM ({DATE_SPINE_SQL})),
{series}
SELECT 'load' AS source, timestamp FROM grid WHERE timestamp NOT IN (SELECT timestamp FROM load)
UNION ALL SELECT 'wind', timestamp FROM grid WHERE timestamp NOT IN (SELECT timestamp FROM wind)
UNION ALL SELECT 'lmp', timestamp FROM grid WHERE timestamp NOT IN (SELECT timestamp FROM lmp)
UNION ALL SELECT 'mix', timestamp FROM grid WHERE timestamp NOT IN (SELECT timestamp FROM mix)
UNION ALL SELECT 'offers', timestamp FROM grid WHERE timestamp NOT IN (SELECT timestamp FROM offers)
UNION ALL SELECT 'gas', timestamp FROM grid WHERE timestamp NOT IN (SELECT timestamp FROM gas)
"""
    clip = f"""
WITH {series},
b AS (SELECT (SELECT min(timestamp) FROM load) AS lo, (SELECT max(timestamp) FROM offers) AS hi),
allrows AS (
  SELECT 'load' AS source, timestamp FROM load UNION ALL SELECT 'wind', timestamp FROM wind
  UNION ALL SELECT 'lmp', timestamp FROM lmp UNION ALL SELECT 'mix', timestamp FROM mix
  UNION ALL SELECT 'gas', timestamp FROM gas UNION ALL SELECT 'offers', timestamp FROM offers)
SELECT source,
       count(*) FILTER (WHERE timestamp BETWEEN lo AND hi) AS rows_kept,
       count(*) FILTER (WHERE NOT (timestamp BETWEEN lo AND hi)) AS rows_dropped,
       min(timestamp) FILTER (WHERE timestamp BETWEEN lo AND hi) AS first_ts,
       max(timestamp) FILTER (WHERE timestamp BETWEEN lo AND hi) AS last_ts
FROM allrows, b GROUP BY source
"""
    day_ok = "try_strptime(trim(market_day), '%m/%d/%Y') IS NOT NULL AND hour_ending BETWEEN 1 AND 24"
    ts = "CAST(CAST(try_strptime(trim(market_day), '%m/%d/%Y') AS DATE) AS TIMESTAMP) + to_hours(hour_ending - 1)"
    dup = f"""
WITH daily AS (
  SELECT CAST(try_strptime(regexp_extract(source_file, '^([0-9]{{8}})', 1), '%Y%m%d') AS TIMESTAMP)
           + to_hours(market_hour_ending - 1) AS timestamp, source_file
  FROM mix_daily_reports WHERE market_hour_ending BETWEEN 1 AND 24),
daily_ok AS (SELECT * FROM daily WHERE timestamp IS NOT NULL),
yearly AS (
  SELECT CAST(market_date AS TIMESTAMP) + to_hours(hour_ending - 1) AS timestamp,
         lower(trim(fuel_type)) AS fuel, fuel_type, source_file
  FROM mix_yearly_reports WHERE hour_ending BETWEEN 1 AND 24),
counted AS (
  SELECT 'load' AS source, {ts} AS timestamp, count(*) AS lines, count(DISTINCT source_file) AS files
  FROM load_reports WHERE {day_ok} AND upper(trim(region)) = 'MISO' GROUP BY 2
  UNION ALL
  SELECT 'wind', {ts}, count(*), count(DISTINCT source_file) FROM wind_reports WHERE {day_ok} GROUP BY 2
  UNION ALL
  SELECT 'mix_daily', timestamp, count(*), count(DISTINCT source_file) FROM daily_ok GROUP BY 2
  UNION ALL
  SELECT 'mix_yearly', k.timestamp, k.lines, f.files
  FROM (SELECT timestamp, max(keys) AS lines FROM (
          SELECT timestamp, fuel, count(DISTINCT fuel_type) AS keys FROM yearly GROUP BY 1, 2)
        GROUP BY 1) k
  JOIN (SELECT timestamp, count(DISTINCT source_file) AS files FROM yearly GROUP BY 1) f USING (timestamp)
  UNION ALL
  SELECT 'mix_both', h.timestamp, 2, count(DISTINCT x.source_file)
  FROM (SELECT DISTINCT timestamp FROM daily_ok INTERSECT SELECT DISTINCT timestamp FROM yearly) h
  JOIN (SELECT timestamp, source_file FROM daily_ok UNION ALL SELECT timestamp, source_file FROM yearly) x
    USING (timestamp)
  GROUP BY h.timestamp)
SELECT source, timestamp, CAST(lines AS BIGINT) AS lines, CAST(files AS BIGINT) AS files
FROM counted WHERE lines > 1
"""
    return missing, clip, dup


MISSING_HOURS_SQL, CLIP_TO_COMMON_RANGE_SQL, DUPLICATE_HOURS_SQL = _quality_sql()
