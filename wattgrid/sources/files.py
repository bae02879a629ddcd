"""Readers of report files as the market publishes them (spreadsheets exported as CSV).

A report file has preamble lines, one header line, data lines and footer
lines; columns are taken by position and named by the layout.  Files are
read whole (``wholetext``), one task per file, which suits daily and yearly
reports; every file of a folder is read in one parallel scan.  Offer files have
no preamble and are read line by line (see :mod:`wattgrid.sources.offer_files`).  Blank lines
are skipped before rows are counted.  The file's name becomes
``source_file`` and its modification time ``landed_at``.

A layout can be limited to files whose ``yyyyMMdd`` stamp falls in a date
range, so one scan applies the right layout to every file when a report
changed format.  Values that do not parse become NULL, so a bad line is
kept (and later quarantined by the staging jobs) rather than failing the file.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wattgrid.functions import file_day
from wattgrid.schemas import HOUR_COLUMNS, RAW_SCHEMAS
from wattgrid.sources.offer_files import read_offer_lines


@dataclass(frozen=True)
class Layout:
    """Where a report's rows and columns sit in its file.

    ``header_row`` is the 0-based index (after blank lines are dropped) of
    the header line; data lines follow it, less ``footer_rows`` at the end.
    ``header_row = -1`` means the file has no header.  ``columns`` maps an
    output column to its 0-based position.  ``valid_from`` / ``valid_to``
    bound the file stamps the layout applies to (both included).
    """

    columns: dict[str, int]
    header_row: int = 0
    footer_rows: int = 0
    valid_from: str | None = None
    valid_to: str | None = None
    name_filter: str | None = None
    from_name: dict[str, str] = field(default_factory=dict)


def _lines(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    raw = spark.read.text(paths, wholetext=True).select(
        "value", F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"))
    body = F.filter(F.split(F.regexp_replace("value", "\r", ""), "\n"), lambda x: F.trim(x) != "")
    return raw.select("source_file", "landed_at", F.size(body).alias("_n"),
                      F.posexplode(body).alias("_pos", "_line"))


def _fields(line: Column, width: int) -> Column:
    schema = ", ".join(f"_c{i} string" for i in range(width))
    return F.from_csv(line, schema)


def _applies(layout: Layout) -> Column:
    cond = F.lit(True)
    day = file_day("source_file")
    if layout.valid_from:
        cond = cond & (day >= F.lit(layout.valid_from).cast("date"))
    if layout.valid_to:
        cond = cond & (day <= F.lit(layout.valid_to).cast("date"))
    if layout.name_filter:
        cond = cond & F.col("source_file").rlike(layout.name_filter)
    return cond


def scan_reports(spark: SparkSession, paths: list[str] | str, layouts: list[Layout],
                 table: str) -> DataFrame:
    """Rows of report files in the schema of raw table ``table``.

    Each file takes the first layout that applies to it; files no layout
    applies to give no rows.  Text is cast with ``try_cast``.
    """
    schema = RAW_SCHEMAS[table]
    lines = _lines(spark, paths)
    width = 1 + max(p for lay in layouts for p in lay.columns.values())
    parsed = lines.withColumn("_f", _fields(F.col("_line"), width))
    pick = None
    for i, lay in enumerate(layouts):
        pick = F.when(_applies(lay), F.lit(i)) if pick is None else pick.when(_applies(lay), F.lit(i))
    parsed = parsed.withColumn("_lay", pick).filter(F.col("_lay").isNotNull())
    keep = None
    for i, lay in enumerate(layouts):
        inside = (F.col("_pos") > lay.header_row) & (F.col("_pos") < F.col("_n") - lay.footer_rows)
        cond = (F.col("_lay") == i) & inside
        keep = cond if keep is None else keep | cond
    parsed = parsed.filter(keep)
    out = []
    for f in schema.fields:
        if f.name in ("source_file", "landed_at"):
            out.append(F.col(f.name))
            continue
        expr = None
        for i, lay in enumerate(layouts):
            if f.name in lay.columns:
                value = F.col("_f").getField(f"_c{lay.columns[f.name]}")
            elif f.name in lay.from_name:
                value = F.regexp_extract("source_file", lay.from_name[f.name], 1)
            else:
                continue
            expr = F.when(F.col("_lay") == i, value) if expr is None else expr.when(F.col("_lay") == i, value)
        text = F.trim(expr) if expr is not None else F.lit(None)
        if f.dataType.simpleString() == "string":
            out.append(F.when(text != "", text).alias(f.name))
        else:
            out.append(F.when(text != "", text).try_cast(f.dataType).alias(f.name))
    return parsed.select(*out)


# Layouts of the published reports (positions of the exported sheets and files).
LOAD_LAYOUTS = [Layout(header_row=5, footer_rows=1, columns={
    "market_day": 1, "hour_ending": 2, "region": 3, "forecast_load": 4, "actual_load": 5})]
WIND_LAYOUTS = [Layout(header_row=4, footer_rows=1, columns={
    "market_day": 0, "hour_ending": 1, "wind_gen": 2})]
LMP_LAYOUTS = [Layout(header_row=3, columns={
    "node": 0, "node_type": 1, "value_type": 2, **{h: 3 + k for k, h in enumerate(HOUR_COLUMNS)}})]
MIX_DAILY_LAYOUTS = [
    Layout(header_row=8, footer_rows=2, valid_to="2016-01-03", columns={
        "market_hour_ending": 0, "coal": 34, "gas": 35, "hydro": 36, "nuclear": 37, "wind": 38,
        "other": 39}),
    Layout(header_row=4, footer_rows=2, valid_from="2016-01-04", columns={
        "market_hour_ending": 0, "coal": 26, "gas": 27, "nuclear": 28, "hydro": 29, "wind": 30,
        "other": 31}),
]
# Workbook sheets exported one file per sheet as <workbook>__<sheet>.csv; the
# first sheet has its header on row 1, the continuation sheets have none.
_SHEET = r"__(\d{4}(?:\(\d\))?)\.csv$"
MIX_YEARLY_LAYOUTS = [
    Layout(header_row=1, name_filter=r"__\d{4}\.csv$",
           columns={"market_date": 0, "hour_ending": 1, "fuel_type": 2, "rt_generation_mw": 3},
           from_name={"sheet": _SHEET}),
    Layout(header_row=-1, name_filter=r"__\d{4}\(\d\)\.csv$",
           columns={"market_date": 0, "hour_ending": 1, "fuel_type": 2, "rt_generation_mw": 3},
           from_name={"sheet": _SHEET}),
]
GAS_LAYOUTS = [Layout(header_row=2, columns={"trade_date": 0, "hh_price": 1})]

REPORT_FILES = {
    "load_reports": ("*_rfal_hist*", LOAD_LAYOUTS),
    "wind_reports": ("*_hwd_hist*", WIND_LAYOUTS),
    "lmp_reports": ("*_rt_lmp_final*", LMP_LAYOUTS),
    "mix_daily_reports": ("*_sr_gfm*", MIX_DAILY_LAYOUTS),
    "mix_yearly_reports": ("Historical_Gen_Fuel_Mix_*", MIX_YEARLY_LAYOUTS),
    "offer_reports": ("*_da_co*", None),
}


def read_report_folder(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Raw report tables from a folder of landed report files (kinds with no file are left out)."""
    out = {}
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.Path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for table, (pattern, layouts) in REPORT_FILES.items():
        glob = f"{folder.rstrip('/')}/{pattern}"
        found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(glob))
        if found is not None and len(found) > 0:
            # offer files are plain CSV and may be large, so they are read line by line
            frame = (scan_reports(spark, glob, layouts, table) if layouts else
                     read_offer_lines(spark, glob).where("bad_line is null").drop("line", "bad_line"))
            if table == "mix_yearly_reports":
                # one workbook per year, exported one file per sheet
                frame = frame.withColumn(
                    "source_file", F.regexp_replace("source_file", r"__[^_]*\.csv$", ".xls"))
            out[table] = frame
    return out


def write_csv(df: DataFrame, path: str) -> None:
    """Save a staged table as CSV with a header line (for tools that read text)."""
    df.write.mode("overwrite").option("header", True).csv(path)


def read_staged_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a staged table saved as CSV with a header line, with a declared schema."""
    return spark.read.schema(schema).option("header", True).csv(path)
