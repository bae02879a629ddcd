"""Declared schemas of the raw report tables and fixed market constants."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _I, _L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()
_TS, _DATE = T.TimestampNTZType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


HOUR_COLUMNS = [f"he_{k}" for k in range(1, 25)]
PRICE_COLUMNS = [f"price_{i}" for i in range(1, 11)]
MW_COLUMNS = [f"mw_{i}" for i in range(1, 11)]

LOAD_REPORTS = _struct(("source_file", _S), ("landed_at", _TS), ("market_day", _S),
                       ("hour_ending", _I), ("region", _S),
                       ("forecast_load", _D), ("actual_load", _D))
WIND_REPORTS = _struct(("source_file", _S), ("landed_at", _TS), ("market_day", _S),
                       ("hour_ending", _I), ("wind_gen", _D))
LMP_REPORTS = _struct(("source_file", _S), ("landed_at", _TS), ("node", _S),
                      ("node_type", _S), ("value_type", _S),
                      *[(c, _D) for c in HOUR_COLUMNS])
MIX_DAILY_REPORTS = _struct(("source_file", _S), ("landed_at", _TS),
                            ("market_hour_ending", _I), ("coal", _D), ("gas", _D),
                            ("hydro", _D), ("nuclear", _D), ("wind", _D), ("other", _D))
MIX_YEARLY_REPORTS = _struct(("source_file", _S), ("sheet", _S), ("market_date", _DATE),
                             ("hour_ending", _I), ("fuel_type", _S),
                             ("rt_generation_mw", _D))
OFFER_REPORTS = _struct(("source_file", _S), ("landed_at", _TS), ("unit_code", _L),
                        ("unit_type", _I), ("date_time_beginning", _S),
                        ("economic_max", _D), ("economic_min", _D), ("emergency_max", _D),
                        *[(c, _D) for c in PRICE_COLUMNS], *[(c, _D) for c in MW_COLUMNS])
GAS_PRICES = _struct(("trade_date", _DATE), ("hh_price", _D))
UNIT_TYPES = _struct(("code", _I), ("name", _S))

RAW_SCHEMAS: dict[str, T.StructType] = {
    "load_reports": LOAD_REPORTS,
    "wind_reports": WIND_REPORTS,
    "lmp_reports": LMP_REPORTS,
    "mix_daily_reports": MIX_DAILY_REPORTS,
    "mix_yearly_reports": MIX_YEARLY_REPORTS,
    "offer_reports": OFFER_REPORTS,
    "gas_prices": GAS_PRICES,
    "unit_types": UNIT_TYPES,
}

# The seven trading hubs whose real-time prices make the system price.
HUBS = ["MINN.HUB", "ILLINOIS.HUB", "MICHIGAN.HUB", "INDIANA.HUB",
        "ARKANSAS.HUB", "LOUISIANA.HUB", "TEXAS.HUB"]

# Fuels of the generation-mix reports, in output column order.
FUELS = ["coal", "gas", "hydro", "nuclear", "wind", "other"]

# Offer measures kept per technology and hour.
OFFER_MEASURES = ["wavg_price", "economic_max", "economic_min", "emergency_max"]

# Region name of the whole system in the load reports.
SYSTEM_REGION = "MISO"

# Price limit ($/MWh) at and above which an hour counts as a spike.
SPIKE_LIMIT = 150.0

# First market day of the collected history.
HISTORY_START = "2014-01-01"

# Daily generation-mix files start on this market day.
MIX_DAILY_START = "2015-08-01"
