"""Time parsing for market reports.

Report times are wall-clock values with no zone and no clock change: every
market day has 24 hours.  All results are ``TIMESTAMP_NTZ`` built from their
parts, so they do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

# Month/day/year as the load and wind history files write it; one- or
# two-digit month and day are both accepted.
MARKET_DAY_FORMAT = "M/d/yyyy"

# Hour-beginning stamp of the cleared offer files, e.g. 1/1/2014 13:00.
HOUR_BEGINNING_PATTERN = r"^(\d{1,2}/\d{1,2}/\d{4})\s+(\d{1,2}):(\d{2})$"

# The market day leads each daily file name as yyyyMMdd.
FILE_STAMP_PATTERN = r"^(\d{8})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Month/day/year text with one- or two-digit month and day.
MARKET_DAY_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}$"


def parse_market_day(text: Column | str) -> Column:
    """``M/d/yyyy`` text (zero padding and surrounding blanks allowed) to DATE; NULL if bad."""
    return F.try_to_date(F.trim(_col(text)), MARKET_DAY_FORMAT)


def market_day_hour(text: Column | str, hour_ending: Column | str) -> Column:
    """Start of hour ``hour_ending`` (1..24) of an ``M/d/yyyy`` market day, as TIMESTAMP_NTZ.

    Same result as ``hour_ending_timestamp(parse_market_day(text), hour_ending)``
    but built from the split text, without a date formatter per row.
    """
    s = F.trim(_col(text))
    parts = F.split(s, "/")
    he = _col(hour_ending)
    ok = s.rlike(MARKET_DAY_PATTERN) & he.between(1, 24)
    return F.when(ok, F.try_make_timestamp_ntz(
        F.get(parts, 2).cast("int"), F.get(parts, 0).cast("int"), F.get(parts, 1).cast("int"),
        he - 1, F.lit(0), F.lit(0)))


def file_day(source_file: Column | str) -> Column:
    """Market day from the ``yyyyMMdd`` stamp that starts a report file name (NULL if none)."""
    name = _col(source_file)
    stamp = F.try_make_timestamp_ntz(
        F.substring(name, 1, 4).cast("int"), F.substring(name, 5, 2).cast("int"),
        F.substring(name, 7, 2).cast("int"), F.lit(0), F.lit(0), F.lit(0))
    return F.when(name.rlike(FILE_STAMP_PATTERN), stamp.cast("date"))


def hour_ending_timestamp(day: Column | str, hour_ending: Column | str) -> Column:
    """Start of the hour: ``day`` 00:00 plus ``hour_ending - 1`` hours.

    NULL when the day is NULL or the hour is outside 1..24.
    """
    he = _col(hour_ending)
    d = _col(day)
    valid = he.between(1, 24)
    return F.when(valid, F.try_make_timestamp_ntz(
        F.year(d), F.month(d), F.dayofmonth(d), he - 1, F.lit(0), F.lit(0)))


def parse_hour_beginning(text: Column | str) -> Column:
    """``M/d/yyyy H:mm`` hour-beginning text to TIMESTAMP_NTZ; NULL if it does not parse.

    One pattern check, then plain text cuts and integer casts, as a split by
    pattern would run again for each part; out-of-range parts (month 99, hour
    25) give NULL.
    """
    s = F.trim(_col(text))

    def part(mark: str, n: int) -> Column:
        return F.split_part(s, F.lit(mark), F.lit(n))

    ok = s.rlike(HOUR_BEGINNING_PATTERN)
    return F.when(ok, F.try_make_timestamp_ntz(
        F.substring(part("/", 3), 1, 4).cast("int"), part("/", 1).cast("int"), part("/", 2).cast("int"),
        F.substring(part(":", 1), -2, 2).cast("int"), part(":", 2).cast("int"), F.lit(0)))


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a timestamp or date, as DATE."""
    return F.trunc(_col(ts).cast("date"), "month")


def wall_clock(value: dt.datetime) -> Column:
    """A time without zone as a literal, the same whatever zone the driver runs in."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def peak_flag(ts: Column | str, first_hour: int = 7, last_hour: int = 21) -> Column:
    """1 for hours of day ``first_hour``..``last_hour`` inclusive, every day; else 0."""
    return F.hour(_col(ts)).between(first_hour, last_hour).cast("int")
