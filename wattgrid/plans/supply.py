"""Merit order of the cleared offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from wattgrid.functions import parse_hour_beginning
from wattgrid.schemas import MW_COLUMNS, PRICE_COLUMNS
from wattgrid.sources.tables import MarketReports


def supply_curve(reports: MarketReports) -> DataFrame:
    """Capacity that all cleared units of an hour together offer at or below each price.

    A unit's curve comes from its lines of the latest landing.  Its MW values are
    levels of output, so each price adds what it lifts the level by.  Those steps
    are summed per hour and price before the running total.
    """
    points = F.filter(F.arrays_zip(F.array(*PRICE_COLUMNS).alias("price"), F.array(*MW_COLUMNS).alias("mw")),
                      lambda p: p["price"].isNotNull() & p["mw"].isNotNull())
    lines = reports.offers.select("unit_code", parse_hour_beginning("date_time_beginning").alias("timestamp"),
                                  F.struct("landed_at", points.alias("points")).alias("line"))
    units = lines.filter(F.col("timestamp").isNotNull()).groupBy("unit_code", "timestamp").agg(
        F.max("line.landed_at").alias("latest"), F.collect_set("line").alias("lines"))
    latest = F.filter("lines", lambda line: line["landed_at"].eqNullSafe(F.col("latest")))
    curve = F.array_sort(F.flatten(F.transform(latest, lambda line: line["points"])))
    start = F.struct(F.lit(0.0).alias("level"), F.array().cast("array<struct<price:double,added:double>>").alias("steps"))

    def climb(state, point):
        level = F.greatest(state["level"], point["mw"])
        step = F.struct(point["price"].alias("price"), (level - state["level"]).alias("added"))
        return F.struct(level.alias("level"), F.concat(state["steps"], F.array(step)).alias("steps"))

    steps = units.select("timestamp", F.inline(F.aggregate(curve, start, climb, lambda state: state["steps"])))
    prices = steps.groupBy("timestamp", "price").agg(F.sum("added").alias("added"))
    return prices.select("timestamp", "price", F.sum("added").over(
        Window.partitionBy("timestamp").orderBy("price")).alias("supply_mw"))


SUPPLY_CURVE_SQL = f"""
WITH lines AS (
  SELECT *, try_strptime(trim(date_time_beginning), '%m/%d/%Y %H:%M') AS timestamp FROM offer_reports),
latest AS (
  SELECT * FROM lines WHERE timestamp IS NOT NULL
  QUALIFY landed_at = max(landed_at) OVER (PARTITION BY unit_code, timestamp)),
points AS (
  SELECT unit_code, timestamp, unnest([{", ".join(PRICE_COLUMNS)}]) AS price, unnest([{", ".join(MW_COLUMNS)}]) AS mw
  FROM latest),
good AS (SELECT * FROM points WHERE price IS NOT NULL AND mw IS NOT NULL),
prices AS (SELECT DISTINCT timestamp, price FROM good),
units AS (
  SELECT p.timestamp, p.price, g.unit_code, greatest(0, max(g.mw)) AS mw
  FROM prices p JOIN good g ON g.timestamp = p.timestamp AND g.price <= p.price GROUP BY 1, 2, 3)
SELECT timestamp, price, sum(mw) AS supply_mw FROM units GROUP BY 1, 2
"""
