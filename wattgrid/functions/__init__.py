"""Column expressions used by the market jobs."""

from wattgrid.functions.time import (file_day, hour_ending_timestamp, market_day_hour, month_start,
                                     parse_hour_beginning, parse_market_day, peak_flag, wall_clock)
from wattgrid.functions.offers import offer_total_mw, weighted_offer_price
from wattgrid.functions.names import snake_case

__all__ = ["file_day", "hour_ending_timestamp", "market_day_hour", "month_start", "parse_hour_beginning",
           "parse_market_day", "peak_flag", "offer_total_mw", "weighted_offer_price",
           "snake_case", "wall_clock"]
