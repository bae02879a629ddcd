"""Cleared offer files, read line by line.

An offer file is plain CSV with one header line, so Spark can split it: one
file larger than memory is spread over tasks like many small ones.  Each line
is parsed with a declared schema and keeps its text, so a line that does not
fit comes back as it was written, with its file, and costs no other line.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, functions as F

from wattgrid.functions.time import parse_hour_beginning
from wattgrid.schemas import RAW_SCHEMAS

#: The report's name within a path: of the file itself, or of the folder that holds it in parts.
REPORT_NAME = r"([^/=]*_da_co[^/]*?)(?:/|$)"


def _key(name: str) -> str:
    """A column's name without case, punctuation and what stands in brackets."""
    return re.sub(r"\(.*?\)|[^A-Za-z0-9]", "", name).lower()


def _schema(header: str) -> str:
    """The types of an offer file's columns in the order of its header; columns we don't know are text."""
    known = {_key(f.name): f for f in RAW_SCHEMAS["offer_reports"].fields if f.name not in ("source_file", "landed_at")}
    found = [known.get(_key(name)) for name in header.split(",")]
    missing = {f.name for f in known.values()} - {f.name for f in found if f is not None}
    if missing:
        raise ValueError(f"the header lacks {sorted(missing)}")
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" if f else f"_other_{k} string" for k, f in enumerate(found))


def read_offer_lines(spark: SparkSession, paths: list[str] | str, header: str | None = None) -> DataFrame:
    """One row per line of the offer files but their headers: the raw columns, source_file, landed_at, line and bad_line.

    Columns are found by their names in ``header``, by default the header of
    the first file; all files of a call share it.  ``line`` is the text as
    written, and ``bad_line`` repeats it where cells are missing or surplus, or
    text stands where a number belongs.  Empty cells are NULL.  ``landed_at`` is
    the file's modification time.  Repeated lines stay; blank lines are left out.
    """
    text = spark.read.text(paths)
    if header is None:
        first = text.where(F.contains(F.lower("value"), F.lit("price"))).first()
        if first is None:
            raise ValueError(f"no file with a header in {paths}")
        header = first["value"].strip()
    path = F.col("_metadata.file_path")
    lines = text.select(F.regexp_extract(path, REPORT_NAME, 1).alias("source_file"),
                        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"), F.col("value").alias("line"))
    lines = lines.where((F.trim("line") != "") & (F.trim("line") != header))
    parsed = F.from_csv("line", f"{_schema(header)}, bad_line string", {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "bad_line"})
    known = [f.name for f in RAW_SCHEMAS["offer_reports"].fields]
    return lines.withColumn("_cells", parsed).select("source_file", "landed_at", "line", "_cells.*").select(*known, "line", "bad_line")


def scan_offer_files(spark: SparkSession, paths: list[str] | str, header: str | None = None) -> DataFrame:
    """Typed offer rows with their hour, prices and MW as arrays, and bad lines as text.

    A line without a valid hour is bad as well.  A bad line has only
    ``source_file`` and ``bad_line``; a good one has no ``bad_line``.
    """
    lines = read_offer_lines(spark, paths, header).withColumn("timestamp", parse_hour_beginning("date_time_beginning"))
    good = F.col("bad_line").isNull() & F.col("timestamp").isNotNull()
    points = {name: F.array(*[f"{prefix}_{k}" for k in range(1, 11)]) for name, prefix in (("prices", "price"), ("mws", "mw"))}
    columns = {name: F.col(name) for name in ("unit_code", "unit_type", "timestamp", "economic_max", "economic_min", "emergency_max")}
    return lines.select("source_file", *[F.when(good, column).alias(name) for name, column in {**columns, **points}.items()],
                        F.when(~good, F.col("line")).alias("bad_line"))


# DuckDB statement over the raw table for files that hold its rows, where a line without technology is torn.
_POINTS = {name: ", ".join(f"{name}_{k}" for k in range(1, 11)) for name in ("price", "mw")}
_HOUR = r"CASE WHEN regexp_full_match(trim(date_time_beginning), '\d{1,2}/\d{1,2}/\d{4}\s+\d{1,2}:\d{2}') " \
        "THEN try_strptime(trim(date_time_beginning), '%m/%d/%Y %H:%M') END"
GOOD_OFFER_LINES_SQL = f"""
SELECT source_file, unit_code, unit_type, {_HOUR} AS timestamp, economic_max, economic_min, emergency_max,
       [{_POINTS["price"]}] AS prices, [{_POINTS["mw"]}] AS mws
FROM offer_reports WHERE unit_type IS NOT NULL AND {_HOUR} IS NOT NULL
"""
