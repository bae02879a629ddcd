"""Intermediate tables in the shared work folder, and small column helpers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.session import work_root as new_folder

#: Whether Spark removes a query's shuffle files at its end.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


#: Bytes of rows that a Python task gets at a time, beyond which Spark waits for the next row.
BATCH_BYTES = 8 << 20


def bound_batches(spark: SparkSession) -> None:
    """Lower the session's limit on the bytes of one batch for Python, as 10,000 texts may take any amount of memory."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if int(spark.conf.get(name).rstrip("b")) > BATCH_BYTES:
        spark.conf.set(name, f"{BATCH_BYTES}b")


def stored(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet and read it back, which cuts its lineage.

    The files survive the loss of executors, so later stages never recompute
    what led to them.  The shuffle files behind them go as soon as they are
    written.
    """
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, None)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        writer = df.write.partitionBy(partition_by) if partition_by else df.write
        writer.parquet(path)
    finally:
        conf.unset(SHUFFLE_CLEANUP) if before is None else conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(column: str) -> Column:
    """The text column with null as the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def quoted(column: str) -> str:
    """A column name that may hold dots, quoted for use in expressions."""
    return "`" + column.replace("`", "``") + "`"


def whole_row(df: DataFrame) -> Column:
    """All columns as one struct, so helper columns beside it never clash with them."""
    return F.struct(*[F.col(quoted(c)) for c in df.columns])


def numbered_rows(df: DataFrame, name: str) -> DataFrame:
    """A stored copy of ``df``: each row whole as ``row``, and its number, ``row_number``, unlike all others.

    Ids may be null or repeat, so what is decided for a row is joined to it by
    number.  The numbers are stored since they may change when computed again.
    """
    rows = df.select(whole_row(df).alias("row"), F.monotonically_increasing_id().alias("row_number"))
    return stored(rows, new_folder(df.sparkSession, name))


def arrow_type(df: DataFrame, column: str) -> pa.DataType:
    """The Arrow type in which ``column`` reaches Python tasks."""
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(df.schema[column].dataType)


def shuffle_width(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
