"""Report catalogue: the history calendar, the files it expects, and how they landed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from wattgrid.functions import file_day, market_day_hour, parse_hour_beginning
from wattgrid.schemas import HISTORY_START, MIX_DAILY_START
from wattgrid.sources.tables import MarketReports

# File-name suffixes that identify each report kind, in the order checked.
REPORT_SUFFIXES = [
    ("load", "_rfal_hist.xls"),
    ("wind", "_hwd_hist.csv"),
    ("lmp", "_rt_lmp_final.csv"),
    ("mix_daily", "_sr_gfm.xls"),
    ("offers", "_da_co.csv"),
]
MIX_YEARLY_PREFIX = "Historical_Gen_Fuel_Mix_"
# The yearly mix workbooks cover the years before this one; daily files follow.
MIX_YEARLY_BEFORE = 2016


def run_day(reports: MarketReports) -> DataFrame:
    """One row: the latest ``yyyyMMdd`` stamp among load history file names."""
    return reports.load.agg(F.max(file_day("source_file")).alias("run_day"))


def _spine(reports: MarketReports, first_day: str) -> DataFrame:
    """(day, run_day) for every day from ``first_day`` to the run day."""
    days = F.sequence(F.lit(first_day).cast("date"), F.col("run_day"))
    return run_day(reports).filter(F.col("run_day") >= F.lit(first_day).cast("date")) \
        .select(F.explode(days).alias("day"), "run_day")


def date_spine(reports: MarketReports, first_day: str = HISTORY_START) -> DataFrame:
    """Every day from ``first_day`` to the run day, both included."""
    return _spine(reports, first_day).select("day")


def distinct_years(reports: MarketReports, first_day: str = HISTORY_START) -> DataFrame:
    """Calendar years the history covers."""
    return date_spine(reports, first_day).select(F.year("day").alias("year")).distinct()


def _stamp(day: Column) -> Column:
    return F.date_format(day, "yyyyMMdd")


def report_manifest(reports: MarketReports, first_day: str = HISTORY_START) -> DataFrame:
    """Every report file expected for the history, with the days it covers.

    Daily price and offer files for every day, daily mix files from the
    daily-mix start to the day before the run day, yearly load and wind files
    stamped Dec 31 (or the run day in its own year), and yearly mix workbooks
    for the years before the daily mix era.
    """
    spine = _spine(reports, first_day)
    day = F.col("day")
    daily = [
        spine.select(F.lit("lmp").alias("kind"),
                     F.concat(_stamp(day), F.lit("_rt_lmp_final.csv")).alias("source_file"),
                     day.alias("first_day"), day.alias("last_day")),
        spine.select(F.lit("offers").alias("kind"),
                     F.concat(_stamp(day), F.lit("_da_co.csv")).alias("source_file"),
                     day.alias("first_day"), day.alias("last_day")),
        spine.filter((day >= F.lit(MIX_DAILY_START).cast("date")) & (day < F.col("run_day")))
        .select(F.lit("mix_daily").alias("kind"),
                F.concat(_stamp(day), F.lit("_sr_gfm.xls")).alias("source_file"),
                day.alias("first_day"), day.alias("last_day")),
    ]
    years = spine.groupBy(F.year(day).alias("year")).agg(
        F.min(day).alias("first_day"), F.max("run_day").alias("run_day"))
    stamp_day = F.when(F.year("run_day") == F.col("year"), F.col("run_day")) \
        .otherwise(F.make_date(F.col("year"), F.lit(12), F.lit(31)))
    yearly = [
        years.select(F.lit(kind).alias("kind"),
                     F.concat(_stamp(stamp_day), F.lit(suffix)).alias("source_file"),
                     "first_day", stamp_day.alias("last_day"))
        for kind, suffix in (("load", "_rfal_hist.xls"), ("wind", "_hwd_hist.csv"))
    ]
    workbooks = years.filter(F.col("year") < MIX_YEARLY_BEFORE).select(
        F.lit("mix_yearly").alias("kind"),
        F.concat(F.lit(MIX_YEARLY_PREFIX), F.col("year").cast("string"), F.lit(".xls"))
        .alias("source_file"),
        F.make_date(F.col("year"), F.lit(1), F.lit(1)).alias("first_day"),
        F.make_date(F.col("year"), F.lit(12), F.lit(31)).alias("last_day"))
    parts = daily + yearly + [workbooks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_kind(source_file: Column) -> Column:
    """Report kind from a file name's suffix (NULL when it matches none)."""
    expr = F.when(source_file.startswith(MIX_YEARLY_PREFIX), F.lit("mix_yearly"))
    for kind, suffix in REPORT_SUFFIXES:
        expr = expr.when(source_file.endswith(suffix), F.lit(kind))
    return expr


def _landing_stats(lines: DataFrame, bad: Column) -> DataFrame:
    """Per file: landings, and line and bad-line counts of its latest landing."""
    per_landing = lines.groupBy("source_file", "landed_at").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(bad).alias("bad_lines"))
    return per_landing.groupBy("source_file").agg(
        F.count("landed_at").alias("landings"),
        F.max_by("lines", "landed_at").alias("lines"),
        F.max_by("bad_lines", "landed_at").alias("bad_lines"))


def file_landings(reports: MarketReports, kinds: tuple[str, ...] | None = None) -> DataFrame:
    """Landing statistics of every file in the report tables, of all ``kinds`` or some."""
    day_bad = ~F.coalesce(market_day_hour("market_day", "hour_ending").isNotNull(), F.lit(False))
    hour_bad = ~F.coalesce(F.col("market_hour_ending").between(1, 24), F.lit(False))
    offer_bad = parse_hour_beginning("date_time_beginning").isNull() | F.col("unit_type").isNull()
    stats = {
        "load": lambda: _landing_stats(reports.load, day_bad),
        "wind": lambda: _landing_stats(reports.wind, day_bad),
        "mix_daily": lambda: _landing_stats(reports.mix_daily, hour_bad),
        "offers": lambda: _landing_stats(reports.offers, offer_bad),
        "lmp": lambda: _landing_stats(reports.lmp, F.lit(False)),
        "mix_yearly": lambda: reports.mix_yearly.groupBy("source_file").agg(
            F.lit(1).cast("bigint").alias("landings"), F.count(F.lit(1)).alias("lines"),
            F.lit(0).cast("bigint").alias("bad_lines")),
    }
    return reduce(DataFrame.unionByName, [stats[kind]() for kind in kinds or stats])


def report_status(reports: MarketReports, first_day: str = HISTORY_START,
                  kinds: tuple[str, ...] | None = None) -> DataFrame:
    """Per expected or landed file, of all ``kinds`` or some: landings, lines, bad lines and a status.

    Status is 'absent' (expected, never landed), 'unexpected' (landed, not
    expected), 'empty' (every line of the latest landing is bad) or 'ok'.
    """
    expected = report_manifest(reports, first_day)
    if kinds:
        expected = expected.filter(F.col("kind").isin(*kinds))
    expected = expected.select("source_file", F.lit(True).alias("_expected"))
    landed = file_landings(reports, kinds)
    both = expected.join(landed, "source_file", "full")
    status = (F.when(F.col("landings").isNull(), F.lit("absent"))
              .when(F.col("_expected").isNull(), F.lit("unexpected"))
              .when(F.col("bad_lines") == F.col("lines"), F.lit("empty"))
              .otherwise(F.lit("ok")))
    return both.select(
        report_kind(F.col("source_file")).alias("kind"), "source_file",
        F.coalesce("landings", F.lit(0)).cast("bigint").alias("landings"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("bad_lines", F.lit(0)).cast("bigint").alias("bad_lines"),
        status.alias("status"))


def late_landings(reports: MarketReports, late_hours: int = 48) -> DataFrame:
    """Daily report landings more than ``late_hours`` after their market day, or re-posted.

    Works on the distinct (file, landing) pairs, a table of one row per
    landing, so the per-file numbering window stays small.
    """
    parts = []
    for kind, frame in (("lmp", reports.lmp), ("mix_daily", reports.mix_daily),
                        ("offers", reports.offers)):
        parts.append(frame.select(F.lit(kind).alias("kind"), "source_file", "landed_at")
                     .distinct())
    landings = parts[0].unionByName(parts[1]).unionByName(parts[2])
    day = file_day("source_file")
    delay = F.floor(F.expr("timestampdiff(MICROSECOND, CAST(market_day AS TIMESTAMP_NTZ), landed_at)")
                    / F.lit(3_600_000_000)).cast("bigint")
    posting = F.row_number().over(Window.partitionBy("kind", "source_file").orderBy("landed_at"))
    out = (landings.withColumn("market_day", day)
           .withColumn("delay_hours", delay)
           .withColumn("posting", posting.cast("int")))
    return out.filter((F.col("delay_hours") > late_hours) | (F.col("posting") > 1)).select(
        "kind", "source_file", "landed_at", "market_day", "delay_hours", "posting")


# ---------------------------------------------------------------- equivalent SQL

_RUN_DAY = ("(SELECT max(CAST(try_strptime(regexp_extract(source_file, '^([0-9]{8})', 1), '%Y%m%d') AS DATE))"
            " FROM load_reports)")

DATE_SPINE_SQL = f"""
SELECT CAST(unnest(generate_series(DATE '2014-01-01', {_RUN_DAY}, INTERVAL 1 DAY)) AS DATE) AS day
"""

DISTINCT_YEARS_SQL = f"SELECT DISTINCT CAST(year(day) AS INTEGER) AS year FROM ({DATE_SPINE_SQL})"

REPORT_MANIFEST_SQL = f"""
WITH spine AS ({DATE_SPINE_SQL}),
rd AS (SELECT {_RUN_DAY} AS run_day),
years AS (SELECT year(day) AS y, min(day) AS first_day FROM spine GROUP BY 1),
stamps AS (
  SELECT y, first_day,
         CASE WHEN y = year(run_day) THEN run_day ELSE make_date(y, 12, 31) END AS stamp
  FROM years, rd)
SELECT 'lmp' AS kind, strftime(day, '%Y%m%d') || '_rt_lmp_final.csv' AS source_file,
       day AS first_day, day AS last_day FROM spine
UNION ALL
SELECT 'offers', strftime(day, '%Y%m%d') || '_da_co.csv', day, day FROM spine
UNION ALL
SELECT 'mix_daily', strftime(day, '%Y%m%d') || '_sr_gfm.xls', day, day FROM spine, rd
WHERE day >= DATE '2015-08-01' AND day < run_day
UNION ALL
SELECT 'load', strftime(stamp, '%Y%m%d') || '_rfal_hist.xls', first_day, stamp FROM stamps
UNION ALL
SELECT 'wind', strftime(stamp, '%Y%m%d') || '_hwd_hist.csv', first_day, stamp FROM stamps
UNION ALL
SELECT 'mix_yearly', 'Historical_Gen_Fuel_Mix_' || y || '.xls', make_date(y, 1, 1),
       make_date(y, 12, 31) FROM years WHERE y < 2016
"""

_KIND = """CASE WHEN source_file LIKE 'Historical_Gen_Fuel_Mix_%' THEN 'mix_yearly'
     WHEN suffix(source_file, '_rfal_hist.xls') THEN 'load'
     WHEN suffix(source_file, '_hwd_hist.csv') THEN 'wind'
     WHEN suffix(source_file, '_rt_lmp_final.csv') THEN 'lmp'
     WHEN suffix(source_file, '_sr_gfm.xls') THEN 'mix_daily'
     WHEN suffix(source_file, '_da_co.csv') THEN 'offers' END"""

_DAY_OK = ("(try_strptime(trim(market_day), '%m/%d/%Y') IS NOT NULL "
           "AND coalesce(hour_ending BETWEEN 1 AND 24, false))")


def _landing_sql(table: str, bad: str) -> str:
    return f"""
  SELECT source_file, count(DISTINCT landed_at) AS landings,
         arg_max(lines, landed_at) AS lines, arg_max(bad_lines, landed_at) AS bad_lines
  FROM (SELECT source_file, landed_at, count(*) AS lines, count(*) FILTER (WHERE {bad}) AS bad_lines
        FROM {table} GROUP BY ALL)
  GROUP BY source_file"""


REPORT_STATUS_SQL = f"""
WITH expected AS (SELECT source_file FROM ({REPORT_MANIFEST_SQL})),
landed AS (
  {_landing_sql("load_reports", f"NOT {_DAY_OK}")}
  UNION ALL {_landing_sql("wind_reports", f"NOT {_DAY_OK}")}
  UNION ALL {_landing_sql("mix_daily_reports", "NOT coalesce(market_hour_ending BETWEEN 1 AND 24, false)")}
  UNION ALL {_landing_sql("offer_reports",
                          "try_strptime(trim(date_time_beginning), '%m/%d/%Y %H:%M') IS NULL OR unit_type IS NULL")}
  UNION ALL {_landing_sql("lmp_reports", "false")}
  UNION ALL SELECT source_file, 1, count(*), 0 FROM mix_yearly_reports GROUP BY source_file),
both_sides AS (
  SELECT coalesce(e.source_file, l.source_file) AS source_file, e.source_file IS NOT NULL AS expected,
         l.landings, l.lines, l.bad_lines
  FROM expected e FULL JOIN landed l ON e.source_file = l.source_file)
SELECT {_KIND} AS kind, source_file, CAST(coalesce(landings, 0) AS BIGINT) AS landings,
       CAST(coalesce(lines, 0) AS BIGINT) AS lines, CAST(coalesce(bad_lines, 0) AS BIGINT) AS bad_lines,
       CASE WHEN landings IS NULL THEN 'absent' WHEN NOT expected THEN 'unexpected'
            WHEN bad_lines = lines THEN 'empty' ELSE 'ok' END AS status
FROM both_sides
"""

LATE_LANDINGS_SQL = """
WITH landings AS (
  SELECT DISTINCT 'lmp' AS kind, source_file, landed_at FROM lmp_reports
  UNION ALL SELECT DISTINCT 'mix_daily', source_file, landed_at FROM mix_daily_reports
  UNION ALL SELECT DISTINCT 'offers', source_file, landed_at FROM offer_reports),
t AS (
  SELECT kind, source_file, landed_at,
         CAST(try_strptime(regexp_extract(source_file, '^([0-9]{8})', 1), '%Y%m%d') AS DATE) AS market_day,
         CAST(row_number() OVER (PARTITION BY kind, source_file ORDER BY landed_at) AS INTEGER) AS posting
  FROM landings),
d AS (
  SELECT *, CAST(floor(date_diff('microsecond', CAST(market_day AS TIMESTAMP), landed_at) / 3600000000.0)
                 AS BIGINT) AS delay_hours FROM t)
SELECT kind, source_file, landed_at, market_day, delay_hours, posting FROM d
WHERE delay_hours > 48 OR posting > 1
"""
