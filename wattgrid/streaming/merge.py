"""Idempotent merge rules of the incrementally maintained staged tables.

A rule turns a batch of raw report lines into state rows (plus quarantine
rows), says how state rows of the same key or unit are resolved, and how the
state is read as the staged table.  Two resolutions are used:

* ``key``  - per key, the row of the latest (landed_at, source_file) wins;
* ``unit`` - per report file, only the rows of its latest landing stay (a
  re-posting replaces the whole file, lines it no longer carries included).

Both are "latest wins", so batches out of order give the same state, and so does
a batch applied twice: its landings replace themselves.  Means are kept as sums
and counts (``sums``), so a landing that arrives split over numbered batches
adds up to the mean of all its lines.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, functions as F, types as T

from wattgrid.functions import (file_day, hour_ending_timestamp, market_day_hour,
                                parse_hour_beginning, weighted_offer_price)
from wattgrid.operators.frames import bounded_broadcast, dealt_by_key, parts_for
from wattgrid.schemas import HOUR_COLUMNS, HUBS, MW_COLUMNS, PRICE_COLUMNS

ORDER = ["landed_at", "source_file"]

_S, _D, _TS, _DATE = T.StringType(), T.DoubleType(), T.TimestampNTZType(), T.DateType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


QUARANTINE_SCHEMA = _schema(("kind", _S), ("source_file", _S), ("landed_at", _TS),
                            ("line", _S), ("reason", _S))


@dataclass
class MergeRule:
    name: str
    schema: T.StructType
    prepare: Callable[[DataFrame], tuple[DataFrame, DataFrame | None]]
    mode: str
    keys: list[str]
    view: Callable[[DataFrame], DataFrame]
    sums: tuple[str, ...] = ()

    @property
    def combines(self) -> bool:
        """Whether state rows are few beside the lines they come from."""
        return self.mode == "unit" or bool(self.sums)

    def resolve(self, rows: DataFrame, count: int) -> DataFrame:
        """Resolve ``count`` state rows of the same key (or file) to the latest landing."""
        if self.mode == "key":
            if self.sums:
                same = [c for c in self.schema.fieldNames() if c not in self.sums]
                rows = rows.groupBy(*same).agg(*[F.sum(c).alias(c) for c in self.sums])
            others = [c for c in self.schema.fieldNames() if c not in self.keys]
            picked = dealt_by_key(rows, self.keys, count).groupBy(*self.keys).agg(
                F.max_by(F.struct(*others), F.struct(*ORDER)).alias("_r"))
            return picked.select(*self.keys, *[F.col(f"_r.{c}").alias(c) for c in others]) \
                .select(*self.schema.fieldNames())
        latest = rows.groupBy(*self.keys).agg(F.max("landed_at").alias("landed_at"))
        return rows.join(bounded_broadcast(latest), self.keys + ["landed_at"], "left_semi") \
            .select(*self.schema.fieldNames()).repartition(parts_for(count))


def _bad(lines: DataFrame, kind: str, text, reason: str) -> DataFrame:
    return lines.select(F.lit(kind).alias("kind"), "source_file", "landed_at",
                        F.coalesce(text.cast("string"), F.lit("")).alias("line"),
                        F.lit(reason).alias("reason"))


def _part_names(*values: str) -> tuple[str, ...]:
    return tuple(f"{v}_{part}" for v in values for part in ("sum", "n"))


def _mean_fields(*values: str) -> list[tuple]:
    return [(name, T.LongType() if name.endswith("_n") else _D) for name in _part_names(*values)]


def _mean_parts(*values: str) -> list[Column]:
    return [part(v).alias(f"{v}_{name}") for v in values for part, name in ((F.sum, "sum"), (F.count, "n"))]


def _mean(value: str) -> Column:
    return F.try_divide(f"{value}_sum", f"{value}_n").alias(value)


# ---------------------------------------------------------------- prices, every node

LMP_LINE_SCHEMA = _schema(("day", _DATE), ("node", _S), ("value_type", _S), ("landed_at", _TS),
                          ("source_file", _S), ("hours", T.ArrayType(_D)))


def _lmp_prepare(lines: DataFrame):
    day = file_day("source_file")
    rows = lines.select(day.alias("day"), "node", "value_type", "landed_at", "source_file",
                        F.array(*HOUR_COLUMNS).alias("hours"))
    bad = _bad(lines.filter(day.isNull()), "lmp", F.col("source_file"), "no market day in file name")
    return rows.filter(F.col("day").isNotNull()), bad


def _lmp_view(state: DataFrame) -> DataFrame:
    rows = state.select("day", "node", "value_type", F.posexplode("hours").alias("_k", "value"))
    return rows.select(hour_ending_timestamp(F.col("day"), F.col("_k") + 1).alias("timestamp"),
                       "node", "value_type", "value")


LMP_NODES = MergeRule("lmp_nodes", LMP_LINE_SCHEMA, _lmp_prepare, "key",
                      ["day", "node", "value_type"], _lmp_view)


# ---------------------------------------------------------------- hub prices, by posting

HUB_SCHEMA = _schema(("day", _DATE), ("source_file", _S), ("landed_at", _TS), ("node", _S),
                     ("hours", T.ArrayType(_D)))


def _hub_prepare(lines: DataFrame):
    day = file_day("source_file")
    markers = lines.select(day.alias("day"), "source_file", "landed_at").distinct().select(
        "day", "source_file", "landed_at", F.lit(None).cast("string").alias("node"),
        F.lit(None).cast("array<double>").alias("hours"))
    hubs = lines.filter(F.col("node").isin(HUBS) & (F.col("value_type") == "LMP")).select(
        day.alias("day"), "source_file", "landed_at", "node", F.array(*HOUR_COLUMNS).alias("hours"))
    bad = _bad(lines.filter(day.isNull()), "lmp", F.col("source_file"), "no market day in file name")
    return markers.unionByName(hubs).filter(F.col("day").isNotNull()), bad


def _hub_view(state: DataFrame) -> DataFrame:
    rows = state.filter(F.col("node").isNotNull()).select(
        "day", "node", F.posexplode("hours").alias("_k", "lmp"))
    return rows.select(hour_ending_timestamp(F.col("day"), F.col("_k") + 1).alias("timestamp"),
                       "node", "lmp")


HUB_PRICES = MergeRule("hub_prices", HUB_SCHEMA, _hub_prepare, "unit", ["source_file"], _hub_view)


# ---------------------------------------------------------------- offer summary contributions

#: ``day`` is the file's day, so that a re-posting finds all rows it replaces; ``month`` is the month of the row's hour.
OFFER_PART_SCHEMA = _schema(
    ("day", _DATE), ("source_file", _S), ("landed_at", _TS), ("timestamp", _TS), ("month", _DATE),
    ("unit_type", T.IntegerType()), ("price_sum", _D), ("price_n", T.LongType()),
    *[(f"{m}_{p}", t) for m in ("economic_max", "economic_min", "emergency_max")
      for p, t in (("sum", _D), ("n", T.LongType()))])


def _offer_part_prepare(lines: DataFrame):
    ts = parse_hour_beginning("date_time_beginning")
    parsed = lines.withColumn("timestamp", ts)
    good = parsed.filter(F.col("timestamp").isNotNull() & F.col("unit_type").isNotNull())
    caps = []
    for m in ("economic_max", "economic_min", "emergency_max"):
        caps += [F.sum(m).alias(f"{m}_sum"), F.count(m).alias(f"{m}_n")]
    parts = good.withColumn("_p", weighted_offer_price()).groupBy(
        "source_file", "landed_at", "timestamp", "unit_type").agg(
        F.sum("_p").alias("price_sum"), F.count("_p").alias("price_n"), *caps)
    hour_day = F.col("timestamp").cast("date")
    parts = parts.withColumns({"day": F.coalesce(file_day("source_file"), hour_day), "month": F.trunc(hour_day, "month")})
    markers = lines.select("source_file", "landed_at").distinct().withColumn(
        "day", file_day("source_file"))
    for f in OFFER_PART_SCHEMA.fields:
        if f.name not in markers.columns:
            markers = markers.withColumn(f.name, F.lit(None).cast(f.dataType))
    state = parts.unionByName(markers.select(*parts.columns)).select(*OFFER_PART_SCHEMA.fieldNames())
    bad = _bad(parsed.filter(F.col("timestamp").isNull() | F.col("unit_type").isNull()),
               "offers", F.col("date_time_beginning"), "unparseable hour or missing unit type")
    return state.filter(F.col("day").isNotNull()), bad


def _offer_part_view(state: DataFrame) -> DataFrame:
    rows = state.filter(F.col("timestamp").isNotNull())
    caps = []
    for m in ("economic_max", "economic_min", "emergency_max"):
        caps.append(F.when(F.sum(f"{m}_n") > 0, F.sum(f"{m}_sum")).alias(m))
    return rows.groupBy("timestamp", "unit_type").agg(
        F.coalesce(F.try_divide(F.sum("price_sum"), F.sum("price_n")), F.lit(0.0)).alias("wavg_price"),
        *caps)


OFFER_SUMMARY = MergeRule("offer_summary", OFFER_PART_SCHEMA, _offer_part_prepare, "unit",
                          ["source_file"], _offer_part_view)


# ---------------------------------------------------------------- offer lines per unit and hour

OFFER_LINE_SCHEMA = _schema(
    ("day", _DATE), ("unit_code", T.LongType()), ("timestamp", _TS), ("landed_at", _TS),
    ("source_file", _S), ("unit_type", T.IntegerType()), ("economic_max", _D),
    ("economic_min", _D), ("emergency_max", _D), ("prices", T.ArrayType(_D)),
    ("mws", T.ArrayType(_D)))


def _offer_line_prepare(lines: DataFrame):
    parsed = lines.withColumn("timestamp", parse_hour_beginning("date_time_beginning"))
    good = parsed.filter(F.col("timestamp").isNotNull()).select(
        F.col("timestamp").cast("date").alias("day"), "unit_code", "timestamp", "landed_at",
        "source_file", "unit_type", "economic_max", "economic_min", "emergency_max",
        F.array(*PRICE_COLUMNS).alias("prices"), F.array(*MW_COLUMNS).alias("mws"))
    bad = _bad(parsed.filter(F.col("timestamp").isNull()), "offers",
               F.col("date_time_beginning"), "unparseable hour")
    return good, bad


def _offer_line_view(state: DataFrame) -> DataFrame:
    return state.select("unit_code", "timestamp", "unit_type", "economic_max", "economic_min",
                        "emergency_max", "prices", "mws")


OFFER_LINES = MergeRule("offer_lines", OFFER_LINE_SCHEMA, _offer_line_prepare, "key",
                        ["unit_code", "timestamp"], _offer_line_view)


# ---------------------------------------------------------------- load per region and hour

LOAD_SCHEMA = _schema(("day", _DATE), ("timestamp", _TS), ("region", _S), ("landed_at", _TS), ("source_file", _S),
                      *_mean_fields("forecast_load", "actual_load"))


def _load_prepare(lines: DataFrame):
    parsed = lines.withColumn("timestamp", market_day_hour("market_day", "hour_ending"))
    good = parsed.filter(F.col("timestamp").isNotNull()).groupBy(
        "timestamp", F.upper(F.trim("region")).alias("region"), "landed_at", "source_file").agg(
        *_mean_parts("forecast_load", "actual_load"))
    state = good.withColumn("day", F.col("timestamp").cast("date")).select(*LOAD_SCHEMA.fieldNames())
    bad = _bad(parsed.filter(F.col("timestamp").isNull()), "load",
               F.concat_ws(" ", "market_day", F.col("hour_ending").cast("string")), "unparseable hour")
    return state, bad


def _load_view(state: DataFrame) -> DataFrame:
    return state.select("timestamp", "region", _mean("forecast_load"), _mean("actual_load")).dropna(
        subset=["forecast_load", "actual_load"])


LOAD = MergeRule("load", LOAD_SCHEMA, _load_prepare, "key", ["timestamp", "region"], _load_view,
                 _part_names("forecast_load", "actual_load"))


# ---------------------------------------------------------------- equivalent SQL
# DuckDB statements of the final state after every landing has been merged.

OFFER_UPSERT_SQL = """
WITH lines AS (
  SELECT *, try_strptime(trim(date_time_beginning), '%m/%d/%Y %H:%M') AS timestamp FROM offer_reports)
SELECT unit_code, timestamp,
       arg_max_null(unit_type, (landed_at, source_file)) AS unit_type,
       arg_max_null(economic_max, (landed_at, source_file)) AS economic_max,
       arg_max_null(economic_min, (landed_at, source_file)) AS economic_min,
       arg_max_null(emergency_max, (landed_at, source_file)) AS emergency_max,
       arg_max_null([price_1, price_2, price_3, price_4, price_5, price_6, price_7, price_8, price_9, price_10],
               (landed_at, source_file)) AS prices,
       arg_max_null([mw_1, mw_2, mw_3, mw_4, mw_5, mw_6, mw_7, mw_8, mw_9, mw_10],
               (landed_at, source_file)) AS mws
FROM lines WHERE timestamp IS NOT NULL GROUP BY unit_code, timestamp
"""


# ---------------------------------------------------------------- wind per hour

WIND_SCHEMA = _schema(("day", _DATE), ("timestamp", _TS), ("landed_at", _TS), ("source_file", _S),
                      *_mean_fields("wind_gen"))


def _wind_prepare(lines: DataFrame):
    parsed = lines.withColumn("timestamp", market_day_hour("market_day", "hour_ending"))
    good = parsed.filter(F.col("timestamp").isNotNull()).groupBy(
        "timestamp", "landed_at", "source_file").agg(*_mean_parts("wind_gen"))
    state = good.withColumn("day", F.col("timestamp").cast("date")).select(*WIND_SCHEMA.fieldNames())
    bad = _bad(parsed.filter(F.col("timestamp").isNull()), "wind",
               F.concat_ws(" ", "market_day", F.col("hour_ending").cast("string")), "unparseable hour")
    return state, bad


WIND = MergeRule("wind", WIND_SCHEMA, _wind_prepare, "key", ["timestamp"],
                 lambda s: s.select("timestamp", _mean("wind_gen")), _part_names("wind_gen"))


# ---------------------------------------------------------------- daily generation mix, by posting

_FUELS = ["coal", "gas", "hydro", "nuclear", "wind", "other"]
MIX_DAILY_SCHEMA = _schema(("day", _DATE), ("source_file", _S), ("landed_at", _TS), ("timestamp", _TS),
                           *[(f, _D) for f in _FUELS])


def _mix_prepare(lines: DataFrame):
    day = file_day("source_file")
    rows = lines.filter(F.col("market_hour_ending").between(1, 24)).select(
        day.alias("day"), "source_file", "landed_at",
        hour_ending_timestamp(day, "market_hour_ending").alias("timestamp"), *_FUELS)
    markers = lines.select(day.alias("day"), "source_file", "landed_at").distinct()
    for f in ["timestamp"] + _FUELS:
        markers = markers.withColumn(f, F.lit(None).cast("timestamp_ntz" if f == "timestamp" else "double"))
    state = rows.unionByName(markers).filter(F.col("day").isNotNull())
    bad = _bad(lines.filter(day.isNull()), "mix", F.col("source_file"), "no market day in file name")
    return state.select(*MIX_DAILY_SCHEMA.fieldNames()), bad


def _mix_view(state: DataFrame) -> DataFrame:
    return state.filter(F.col("timestamp").isNotNull()).groupBy("timestamp").agg(
        *[F.avg(f).alias(f) for f in _FUELS])


MIX_DAILY = MergeRule("mix_daily", MIX_DAILY_SCHEMA, _mix_prepare, "unit", ["source_file"], _mix_view)
