"""The hourly market table: staged series aligned on the hour with derived features."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wattgrid.functions import peak_flag
from wattgrid.functions.names import snake_case
from wattgrid.operators.frames import align_series, kept, pivot_measures
from wattgrid.operators.series import upsample_ffill
from wattgrid.plans import staging
from wattgrid.schemas import OFFER_MEASURES, SYSTEM_REGION
from wattgrid.sources.tables import MarketReports

def technology_columns(reports: MarketReports, summary: DataFrame | None = None
                       ) -> list[tuple[int, str]]:
    """(code, label) of every technology code in the offer summary.

    Known codes come first in code order with their snake-cased name;
    codes missing from the lookup follow, labelled by the code itself.
    """
    summary = summary if summary is not None else staging.offer_summary(reports)
    codes = summary.select(F.col("unit_type").alias("code")).where("code is not null").distinct()
    rows = codes.join(reports.unit_types.select("code", "name"), "code", "left").collect()
    known = sorted((r["code"], snake_case(r["name"])) for r in rows if r["name"] is not None)
    return known + sorted((r["code"], str(r["code"])) for r in rows if r["name"] is None)


def offer_pivot(reports: MarketReports, summary: DataFrame | None = None,
                technologies: list[tuple[int, str]] | None = None) -> DataFrame:
    """One row per hour with ``<technology>_<measure>`` columns for the four offer measures."""
    summary = summary if summary is not None else staging.offer_summary(reports)
    techs = technologies if technologies is not None else technology_columns(reports, summary)
    return pivot_measures(summary, ["timestamp"], "unit_type", OFFER_MEASURES,
                          [c for c, _ in techs], [label for _, label in techs])


def gas_hourly(reports: MarketReports) -> DataFrame:
    """Daily gas price carried forward to every hour until the next trading day."""
    gas = staging.gas_series(reports)
    return upsample_ffill(gas, "date", ["hh_price"])


def system_load(reports: MarketReports, load: DataFrame | None = None) -> DataFrame:
    """System-wide hourly load with the signed forecast error."""
    load = load if load is not None else staging.load_series(reports)
    load = load.filter(F.col("region") == SYSTEM_REGION)
    return load.select("timestamp", "forecast_load", "actual_load",
                       (F.col("forecast_load") - F.col("actual_load")).alias("forecast_error"))


class StagedSeries:
    """The six staged series of one market, built once and shared by jobs.

    ``persist()`` keeps them in executor memory (recomputed from lineage if
    an executor is lost) so a job that reads several of them scans the raw
    reports once.
    """

    def __init__(self, reports: MarketReports,
                 technologies: list[tuple[int, str]] | None = None):
        self.reports = reports
        self.load = staging.load_series(reports)
        self.wind = staging.wind_series(reports)
        self.lmp = staging.hub_price_mean(reports)
        self.mix = staging.generation_mix(reports)
        self.offer_summary = staging.offer_summary(reports)
        self.gas = gas_hourly(reports)
        self._technologies = technologies
        self._offers = None

    def persist(self) -> "StagedSeries":
        for name in ("load", "wind", "lmp", "mix", "offer_summary", "gas"):
            setattr(self, name, kept(getattr(self, name)))
        return self

    @property
    def offers(self) -> DataFrame:
        if self._offers is None:
            # the summary is read twice (its codes, then the pivot): compute it once
            self.offer_summary = kept(self.offer_summary)
            self._offers = offer_pivot(self.reports, self.offer_summary, self._technologies)
        return self._offers

    @property
    def system_load(self) -> DataFrame:
        return system_load(self.reports, self.load)

    def market_hourly(self) -> DataFrame:
        """The aligned hourly feature table from these series."""
        joined = align_series([self.system_load, self.wind, self.lmp, self.mix,
                               self.offers, self.gas])
        return joined.select(
            "*",
            peak_flag("timestamp").alias("peak"),
            F.try_divide(F.col("wind_gen"), F.col("actual_load")).alias("wind_share"))


def market_hourly(reports: MarketReports,
                  technologies: list[tuple[int, str]] | None = None) -> DataFrame:
    """The aligned hourly feature table.

    Inner join on the hour of system load, wind output, hub mean price, fuel
    mix, offers by technology and hourly gas price; an hour missing from any
    of them is dropped.  Adds the peak flag (hours 7..21) and the wind share
    of actual load (NULL on a zero load).  All six inputs are aggregates keyed
    by the hour, so the joins reuse their hash partitioning or broadcast.
    """
    return StagedSeries(reports, technologies).market_hourly()


# DuckDB statement of the hourly gas price over the raw ``gas_prices`` table.
GAS_HOURLY_SQL = """
WITH g AS (
  SELECT CAST(trade_date AS TIMESTAMP) AS d, hh_price,
         CAST(lead(trade_date) OVER (ORDER BY trade_date) AS TIMESTAMP) AS nd
  FROM gas_prices)
SELECT unnest(generate_series(d, coalesce(nd - INTERVAL 1 HOUR, d), INTERVAL 1 HOUR)) AS timestamp,
       hh_price
FROM g
"""

# DuckDB statement of the whole hourly table.  Technology columns come from a
# dynamic pivot, so their order differs from the Spark job's; queries that
# read named columns of it compare equal.
MARKET_HOURLY_SQL = """
WITH load AS (
  SELECT timestamp, forecast_load, actual_load, forecast_load - actual_load AS forecast_error
  FROM ({load}) WHERE region = 'MISO'),
wind AS ({wind}),
lmp AS ({lmp}),
mix AS ({mix}),
offers AS (
  SELECT * FROM (
    PIVOT (
      SELECT s.timestamp, s.wavg_price, s.economic_max, s.economic_min, s.emergency_max,
             coalesce(trim(regexp_replace(lower(u.name), '[^0-9a-z]+', '_', 'g'), '_'),
                      CAST(s.unit_type AS VARCHAR)) AS tech
      FROM ({summary}) s LEFT JOIN unit_types u ON u.code = s.unit_type)
    ON tech
    USING avg(wavg_price) AS wavg_price, avg(economic_max) AS economic_max,
          avg(economic_min) AS economic_min, avg(emergency_max) AS emergency_max
    GROUP BY timestamp)),
gas AS ({gas})
SELECT *, CAST(hour(timestamp) BETWEEN 7 AND 21 AS INTEGER) AS peak,
       wind_gen / nullif(actual_load, 0) AS wind_share
FROM load JOIN wind USING (timestamp) JOIN lmp USING (timestamp) JOIN mix USING (timestamp)
     JOIN offers USING (timestamp) JOIN gas USING (timestamp)
""".format(load=staging.LOAD_SERIES_SQL, wind=staging.WIND_SERIES_SQL,
           lmp=staging.HUB_PRICE_MEAN_SQL, mix=staging.GENERATION_MIX_SQL,
           summary=staging.OFFER_SUMMARY_SQL, gas=GAS_HOURLY_SQL)
