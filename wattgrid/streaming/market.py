"""Keep the hourly market table current as report files land.

The landed series (load, wind, hub prices, daily mix, offers) are kept in
snapshot tables by their merge rules; the workbooks and the gas sheet carry
no landing time and are read whole.  After each batch of landings only the
partitions (months) the batch touched are rebuilt and committed to the
market table, so a late or re-posted file updates exactly its hours.  The
market manifest keeps the landing watermark; a restart resumes there and
re-applies at most one batch, which the idempotent merges absorb.

Technology columns come from the ``unit_types`` lookup and the codes in the
offer files, so an offer of an unknown technology has its columns too.  Months
built before a code first appeared hold nulls for it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from wattgrid.functions import peak_flag, wall_clock
from wattgrid.operators.frames import align_series, bounded_broadcast, pivot_measures
from wattgrid.plans import market as batch_market
from wattgrid.plans import staging
from wattgrid.schemas import FUELS, OFFER_MEASURES, SYSTEM_REGION
from wattgrid.sources.tables import MarketReports
from wattgrid.streaming import merge
from wattgrid.streaming.runner import apply_batch
from wattgrid.streaming.store import SnapshotTable

LANDED = [("load", "load_reports", merge.LOAD), ("wind", "wind_reports", merge.WIND),
          ("lmp", "lmp_reports", merge.HUB_PRICES), ("mix_daily", "mix_daily_reports", merge.MIX_DAILY),
          ("offers", "offer_reports", merge.OFFER_SUMMARY)]


class IncrementalMarket:
    def __init__(self, spark: SparkSession, reports: MarketReports, root: str):
        self.spark = spark
        self.reports = reports
        self.root = root.rstrip("/")
        self.tables = {name: SnapshotTable(spark, f"{self.root}/{name}", rule.schema)
                       for name, _, rule in LANDED}
        self.market = SnapshotTable(spark, f"{self.root}/market", None)
        codes = reports.table("offer_reports").select("unit_type").union(reports.unit_types.select("code"))
        self.technologies = batch_market.technology_columns(reports, codes)
        self._static = None

    def _statics(self):
        if self._static is None:
            self._static = (staging.mix_yearly_hours(self.reports).persist(),
                            batch_market.gas_hourly(self.reports).persist())
        return self._static

    def _series(self, name: str, parts: list[str]) -> DataFrame:
        rule = dict((n, r) for n, _, r in LANDED)[name]
        return rule.view(self.tables[name].read(parts))

    def _offers(self, months: list[dt.date]) -> DataFrame:
        """Offer summary of the hours in ``months``; a file may hold hours of other months than its own."""
        return merge.OFFER_SUMMARY.view(self.tables["offers"].read().filter(F.col("month").isin(months)))

    def _offer_months(self, lines: DataFrame, files_in: list[str], watermark: str | None) -> set[str]:
        """Months of the hours that the files of ``lines`` held at ``watermark`` or hold now."""
        table = self.tables["offers"]
        rows = table.read(files_in, table.manifest_at(watermark)).unionByName(table.read(files_in))
        changed = rows.join(bounded_broadcast(lines.select("source_file").distinct()), "source_file", "left_semi")
        return {str(r[0]) for r in changed.filter("month is not null").select("month").distinct().collect()}

    def rebuild(self, parts: list[str]) -> DataFrame:
        """Market rows of the given partitions from the current staged state."""
        months = [dt.date.fromisoformat(p) for p in parts]
        in_parts = F.trunc(F.col("timestamp").cast("date"), "month").isin(months)
        yearly, gas = self._statics()
        load = self._series("load", parts).filter(F.col("region") == SYSTEM_REGION).select(
            "timestamp", "forecast_load", "actual_load",
            (F.col("forecast_load") - F.col("actual_load")).alias("forecast_error"))
        wind = self._series("wind", parts)
        lmp = self._series("lmp", parts).groupBy("timestamp").agg(F.avg("lmp").alias("lmp"))
        daily = self._series("mix_daily", parts).withColumn("_prio", F.lit(1))
        both = daily.unionByName(yearly.filter(in_parts).withColumn("_prio", F.lit(0)))
        top = F.max("_prio")
        mix = both.groupBy("timestamp").agg(*[
            F.when(top == 1, F.max(F.when(F.col("_prio") == 1, F.col(f))))
            .otherwise(F.max(F.when(F.col("_prio") == 0, F.col(f)))).alias(f) for f in FUELS])
        mix = mix.withColumn("total", reduce(lambda a, b: a + b, [F.col(f) for f in FUELS]))
        offers = pivot_measures(self._offers(months), ["timestamp"], "unit_type", OFFER_MEASURES,
                                [c for c, _ in self.technologies], [n for _, n in self.technologies])
        joined = align_series([load, wind, lmp, mix, offers, gas.filter(in_parts)])
        return joined.select("*", peak_flag("timestamp").alias("peak"),
                             F.try_divide(F.col("wind_gen"), F.col("actual_load")).alias("wind_share"),
                             F.col("timestamp").cast("date").alias("day"))

    def run(self, landings_per_batch: int = 512, max_batches: int | None = None) -> DataFrame:
        """Apply pending landings in landed_at order; returns the current market table."""
        sources = {name: self.reports.table(table) for name, table, _ in LANDED}
        landings = reduce(lambda a, b: a.unionByName(b),
                          [s.select("landed_at") for s in sources.values()]).distinct().persist()
        done = 0
        while max_batches is None or done < max_batches:
            mark = self.market.manifest()["watermark"]
            lower = None if mark is None else dt.datetime.fromisoformat(mark)
            pending = landings if lower is None else landings.filter(F.col("landed_at") > wall_clock(lower))
            nxt = pending.orderBy("landed_at").limit(landings_per_batch).collect()
            if not nxt:
                break
            upper = nxt[-1][0]
            touched = set()
            for name, _, rule in LANDED:
                lines = sources[name].filter(F.col("landed_at") <= wall_clock(upper))
                if lower is not None:
                    lines = lines.filter(F.col("landed_at") > wall_clock(lower))
                changed = apply_batch(self.tables[name], rule, lines, watermark=upper)["touched"]
                touched |= self._offer_months(lines, changed, mark) if name == "offers" else set(changed)
            if self.market.manifest()["version"] == 0:
                yearly, gas = self._statics()
                touched |= set(SnapshotTable(self.spark, self.root, None).partitions_of(
                    yearly.select(F.col("timestamp").cast("date").alias("day"))))
            parts = sorted(touched)
            self.market.commit(self.rebuild(parts), parts, watermark=upper.isoformat(sep=" "))
            done += 1
        landings.unpersist()
        return self.market.read().drop("day")
