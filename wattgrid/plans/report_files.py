"""Report files of every kind, read from their text into one long table of values.

A file's name tells its kind, and with it how many lines stand before and after
the data and where its columns are.  All kinds are parsed in one scan of the
texts; each ends up in its own table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from wattgrid.functions.time import file_day, hour_ending_timestamp, market_day_hour, parse_hour_beginning

#: Kind of report by a pattern in its name, with the header's line (from 0) and the number of footer lines.
KINDS = {
    "load": ("_rfal_hist", 5, 1),
    "wind": ("_hwd_hist", 4, 1),
    "price": ("_rt_lmp_final", 3, 0),
    "daily_mix": ("_sr_gfm", 8, 2),
    "yearly_mix": ("^Historical_Gen_Fuel_Mix_", 1, 0),
    "offer": ("_da_co", 0, 0),
    "gas": ("^RNGWHHD", 2, 0),
}
#: From this day on, daily mix files have a shorter preamble and fewer columns.
NEW_MIX_DAY, NEW_MIX_HEADER = "2016-01-04", 4
#: First column of the system's output by fuel in daily mix files, before that day and since.
OLD_MIX_COLUMN, NEW_MIX_COLUMN = 34, 26
#: Later sheets of a yearly workbook hold only data lines.
LATER_SHEET = r"\(\d+\)\.csv$"
MOST_COLUMNS = 40
#: Value columns of offer files, by their names in the header.
OFFER_COLUMNS = {"Unit Type": "unit_type", "Economic Max": "economic_max", "Economic Min": "economic_min",
                 "Emergency Max": "emergency_max",
                 **{f"{name}{k}": f"{name.lower()}_{k}" for name in ("Price", "MW") for k in range(1, 11)}}


def _by_kind(values: dict[str, Column]) -> Column:
    """The value that belongs to the row's kind of report, else NULL."""
    return F.coalesce(*[F.when(F.col("report") == kind, value) for kind, value in values.items()])


def _fields(line: Column) -> Column:
    """The cells of a CSV line, trimmed; the line is parsed once for all of them."""
    schema = ", ".join(f"c{k} string" for k in range(MOST_COLUMNS))
    parsed = F.transform(F.array(line), lambda text: F.from_csv(text, schema))
    return F.flatten(F.transform(parsed, lambda cells: F.array(*[F.trim(cells[f"c{k}"]) for k in range(MOST_COLUMNS)])))


def _measure(name: Column, value: Column, hour: Column | None = None) -> Column:
    return F.struct(name.alias("measure"), value.alias("text"), (F.lit(1) if hour is None else hour).cast("int").alias("hour"))


def report_values(files: DataFrame) -> DataFrame:
    """Rows (report, path, timestamp, item, measure, value) of ``files(path, source_file, content)``.

    One row per data line and value; an empty field gives a NULL value, and so
    does text where a number belongs.  Files of an unknown kind, web error pages
    and NULL contents give no rows.
    """
    new_mix = F.coalesce(file_day("source_file") >= F.lit(NEW_MIX_DAY).cast("date"), F.lit(False))
    report = F.coalesce(*[F.when(F.col("source_file").rlike(pattern), kind) for kind, (pattern, _, _) in KINDS.items()])
    header = {kind: F.lit(line) for kind, (_, line, _) in KINDS.items()}
    header["daily_mix"] = F.when(new_mix, NEW_MIX_HEADER).otherwise(header["daily_mix"])
    header["yearly_mix"] = F.when(F.col("path").rlike(LATER_SHEET), -1).otherwise(header["yearly_mix"])
    read = files.select("path", "source_file", report.alias("report"),
                        F.split(F.regexp_replace("content", r"\s+$", ""), r"\r\n|\n|\r").alias("lines"))
    read = read.where(F.col("report").isNotNull() & ~F.ltrim(F.get("lines", F.lit(0))).startswith("<"))
    read = read.withColumn("header_at", _by_kind(header)).withColumn(
        "data_end", F.size("lines") - _by_kind({kind: F.lit(footer) for kind, (_, _, footer) in KINDS.items()}))
    read = read.withColumn("head", _fields(F.get("lines", "header_at")))
    rows = read.select("path", "source_file", "report", "header_at", "data_end", "head", F.posexplode("lines").alias("at", "line"))
    rows = rows.where("at > header_at and at < data_end and trim(line) != ''").withColumn("cells", _fields(F.col("line")))

    def cell(k: int | Column) -> Column:
        return F.get("cells", F.lit(k) if isinstance(k, int) else k)

    def named(name: str) -> Column:
        return cell((F.array_position("head", name) - 1).cast("int"))

    fuel = F.when(new_mix, NEW_MIX_COLUMN).otherwise(OLD_MIX_COLUMN)
    measures = _by_kind({
        "load": F.array(_measure(F.lit("forecast_load"), cell(4)), _measure(F.lit("actual_load"), cell(5))),
        "wind": F.array(_measure(F.lit("wind_gen"), cell(2))),
        "price": F.transform(F.sequence(F.lit(1), F.lit(24)), lambda hour: _measure(cell(2), cell(hour + 2), hour)),
        "daily_mix": F.transform(F.sequence(F.lit(0), F.lit(5)), lambda k: _measure(
            F.lower(F.get("head", fuel + k)), cell(fuel + k))),
        "yearly_mix": F.array(_measure(cell(2), cell(3))),
        "offer": F.array(*[_measure(F.lit(measure), named(name)) for name, measure in OFFER_COLUMNS.items()]),
        "gas": F.array(_measure(F.lit("hh_price"), cell(1))),
    })
    item = _by_kind({"load": cell(3), "price": cell(0), "offer": named("Unit Code")})
    rows = rows.select("report", "path", "source_file", "cells", F.when(item != "", item).alias("item"),
                       named("Date/Time Beginning (EST)").alias("beginning"), F.inline(measures))
    timestamp = _by_kind({
        "load": market_day_hour(cell(1), cell(2).try_cast("int")),
        "wind": market_day_hour(cell(0), cell(1).try_cast("int")),
        "price": hour_ending_timestamp(file_day("source_file"), "hour"),
        "daily_mix": hour_ending_timestamp(file_day("source_file"), cell(0).try_cast("int")),
        "yearly_mix": hour_ending_timestamp(cell(0).try_cast("date"), cell(1).try_cast("int")),
        "offer": parse_hour_beginning("beginning"),
        "gas": market_day_hour(cell(0), F.lit(1)),
    })
    return rows.select("report", "path", timestamp.alias("timestamp"), "item", "measure",
                       F.col("text").try_cast("double").alias("value"))


def load_report_files(files: DataFrame, folder: str) -> DataFrame:
    """Write each kind's values to its own table below ``folder`` and return them all.

    ``values/report=<kind>`` holds the tables, ``files_without_data`` the paths
    of the files that gave no data line.
    """
    values = report_values(files)
    values.write.partitionBy("report").parquet(f"{folder}/values")
    written = files.sparkSession.read.schema(values.schema).parquet(f"{folder}/values")
    files.select("path").join(written.select("path").distinct(), "path", "left_anti").write.parquet(f"{folder}/files_without_data")
    return written.select("path", "timestamp", "item", "measure", "value")
