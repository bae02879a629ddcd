"""Frame-level operators: landings, bounded broadcasts, pivots and alignment."""

from __future__ import annotations

from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from wattgrid.functions.names import snake_case

# Most rows a computed side may have for us to broadcast it.  Per-file and
# per-code tables stay far below this (files grow with days, not with data).
BROADCAST_ROW_LIMIT = 200_000

# Most rows that one task should group by key, since it keeps them in memory.
GROUPED_ROWS_PER_TASK = 500_000


_kept: ContextVar[list | None] = ContextVar("kept", default=None)


def kept(df: DataFrame) -> DataFrame:
    """``df`` cached, until the surrounding :func:`releasing` block ends if there is one."""
    df = df.cache()
    if _kept.get() is not None:
        _kept.get().append(df)
    return df


@contextmanager
def releasing():
    """Frees what operators cache within the block; results must be written before it ends."""
    before = _kept.set([])
    try:
        yield
    finally:
        for df in _kept.get():
            df.unpersist()
        _kept.reset(before)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after checking it has at most ``max_rows`` rows.

    The side is cached and counted (a small job over an aggregate or a
    lookup); when it is larger the plain DataFrame is returned and Spark
    plans a shuffle join instead.
    """
    cached = kept(df)
    rows = cached.limit(max_rows + 1).count()
    return F.broadcast(cached) if rows <= max_rows else cached


def parts_for(rows: int) -> int:
    """How many parts ``rows`` rows need so that one task can group its part in memory."""
    return max(1, -(-rows // GROUPED_ROWS_PER_TASK))


def dealt_by_key(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """``df``, which has about ``rows`` rows, dealt out by ``keys`` for grouping by them.

    For wide lines that seldom share a key: each is sent once, and no task
    first holds all lines that it read to combine them.  More rows get more
    parts, so the memory of a task does not grow.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, parts_for(rows)), *keys)


def keep_latest_landing(lines: DataFrame, whole: DataFrame | None = None,
                        unit: list[str] | str = "source_file", landed: str = "landed_at",
                        max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Lines of the latest landing of each unit (by default each report file).

    A file posted again replaces its earlier posting as a whole.  The latest
    landing is decided over ``whole`` (all lines of the table, default
    ``lines``) with a map-side-combined aggregate of one row per file, so hot
    files do not matter; that table is broadcast after a size check and
    semi-joined, so the large side is never shuffled.
    """
    units = [unit] if isinstance(unit, str) else list(unit)
    source = lines if whole is None else whole
    latest = source.groupBy(*units).agg(F.max(landed).alias(landed))
    return lines.join(bounded_broadcast(latest, max_broadcast_rows), units + [landed], "left_semi")


def landing_order(landed: str = "landed_at", file_col: str = "source_file") -> Column:
    """One BIGINT that orders landings: microseconds since 1970 of ``landed``, times 1024,
    plus a hash of the file name to break ties between files landing in the same microsecond.

    A primitive ordering keeps ``max_by`` inside hash aggregation (a struct
    ordering would force a sort-based aggregate).
    """
    micros = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {landed})")
    return micros * 1024 + F.pmod(F.xxhash64(F.col(file_col)), F.lit(1024))


def latest_per_key_mean(df: DataFrame, keys: list[str], measures: list[str],
                        landed: str = "landed_at", file_col: str = "source_file") -> DataFrame:
    """Per key, the mean of each measure over the lines of the latest-landed file.

    Two hash aggregates, both with map-side combine: per key and landing
    (mean of non-null values), then per key the values of the latest landing.
    """
    per_landing = df.groupBy(*keys, landed, file_col).agg(
        *[F.avg(m).alias(m) for m in measures]).withColumn("_o", landing_order(landed, file_col))
    return per_landing.groupBy(*keys).agg(*[F.max_by(m, "_o").alias(m) for m in measures])


def pivot_measures(df: DataFrame, index: list[str], column: str, measures: list[str],
                   values: list, labels: list[str] | None = None) -> DataFrame:
    """One row per index and one ``<label>_<measure>`` column per pivot value.

    Repeated rows of an index and value are averaged.  ``values`` must be
    given (no discovery job); ``labels`` names each value in the output
    (snake-cased), defaulting to the value itself.
    """
    labels = labels or [str(v) for v in values]
    aggs = [F.avg(m).alias(m) for m in measures]
    wide = df.groupBy(*index).pivot(column, values).agg(*aggs)
    out = [F.col(i) for i in index]
    for v, label in zip(values, labels):
        for m in measures:
            src = f"{v}_{m}" if len(measures) > 1 else str(v)
            out.append(F.col(f"`{src}`").alias(f"{snake_case(label)}_{m}"))
    return wide.select(*out)


def align_series(frames: list[DataFrame], on: str = "timestamp") -> DataFrame:
    """Inner join of series on ``on``; an hour missing anywhere is lost.

    Column names other than the key must not clash.
    """
    seen: set[str] = set()
    for f in frames:
        cols = set(f.columns) - {on}
        clash = seen & cols
        if clash:
            raise ValueError(f"columns {sorted(clash)} appear in more than one series")
        seen |= cols
    return reduce(lambda a, b: a.join(b, on, "inner"), frames)


def decode_codes(code: Column, names: dict[int, str]) -> Column:
    """Name of a code from a literal map; unknown codes pass through as text."""
    if not names:
        return code.cast("string")
    mapping = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, code), code.cast("string"))


def month_key(ts: str | Column) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(c.cast("date"), "month")
