"""Time-series operators: as-of upsampling, duration curves and decomposition.

Row-order steps number rows with :func:`global_positions` and reach
neighbours through halo blocks; the as-of upsampling works inside calendar
buckets.  No step needs a whole series in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from wattgrid.operators.frames import kept
from wattgrid.operators.ordered import (partition_count, block_size_for, global_positions,
                                        halo_blocks, neighbour_window, time_positions)


def upsample_ffill(df: DataFrame, ts: str, value_cols: list[str], step_hours: int = 1,
                   out_ts: str = "timestamp", keys: list[str] | None = None) -> DataFrame:
    """Regular grid from the first to the last observation, carried forward.

    Each grid point takes the row of the latest observation at or before it,
    even when that row's values are NULL.  The last observation yields only
    its own instant.  Observation times must be unique per series (``keys``).

    The next observation is found with ``lead`` inside calendar-year buckets
    (a bucket holds at most a year of observations, whatever the data size);
    the last row of a bucket takes the first time of the series' next
    non-empty bucket from a table of one row per series and year.
    """
    keys = list(keys or [])
    obs = df.select(*keys, F.col(ts).cast("timestamp_ntz").alias("_t"), *value_cols) \
        .withColumn("_y", F.year("_t"))
    inner = F.lead("_t").over(Window.partitionBy(*keys, "_y").orderBy("_t"))
    firsts = obs.groupBy(*keys, "_y").agg(F.min("_t").alias("_first"))
    following = firsts.select(
        *keys, "_y", F.lead("_first").over(Window.partitionBy(*keys).orderBy("_y")).alias("_after"))
    joined = obs.withColumn("_inner", inner).join(F.broadcast(following), keys + ["_y"], "left")
    nxt = F.coalesce(F.col("_inner"), F.col("_after"))
    step = F.expr(f"INTERVAL {int(step_hours)} HOURS")
    last = F.coalesce(nxt - step, F.col("_t"))
    grid = F.sequence(F.col("_t"), F.greatest(last, F.col("_t")), step)
    return joined.select(*keys, F.explode(grid).alias(out_ts), *value_cols)


def duration_curve(df: DataFrame, value: str, tiebreak: str,
                   position: str = "position") -> DataFrame:
    """Values from highest to lowest (NULLs last, ties by ``tiebreak``) with a 0-based position."""
    order = [F.col(value).desc_nulls_last(), F.col(tiebreak).asc()]
    numbered, _ = global_positions(kept(df.select(tiebreak, value)), order, position)
    return numbered.select(position, tiebreak, value)


def centered_trend(df: DataFrame, ts: str, value: str, period: int,
                   num_partitions: int | None = None) -> tuple[DataFrame, int]:
    """Centred moving average over ``period`` rows of the non-null values in time order.

    Times must be unique.  For even periods the two end rows weigh one half.  NULL for the first and
    last ``period // 2`` rows.  Returns (frame with ``position``, ``value``,
    ``trend``; row count).
    """
    rows = kept(df.filter(F.col(value).isNotNull()).select(ts, F.col(value).alias("value")))
    numbered, n = time_positions(rows, ts, "position")
    half = period // 2
    parts = partition_count(df, num_partitions)
    block = block_size_for(n, half, parts)
    blocks = halo_blocks(numbered, "position", block, half, half)
    w = neighbour_window("position")
    frame = w.rowsBetween(-half, half)
    total = F.sum("value").over(frame)
    if period % 2 == 0:
        ends = F.lag("value", half).over(w) + F.lead("value", half).over(w)
        trend = (total - 0.5 * ends) / period
    else:
        trend = total / period
    inside = (F.col("position") >= half) & (F.col("position") < n - half)
    out = (blocks.repartition(parts, "_block")
           .withColumn("trend", F.when(inside, trend))
           .filter("_core").drop("_block", "_core"))
    return out.select(ts, "position", "value", "trend"), n


def seasonal_decompose(df: DataFrame, ts: str, value: str, period: int,
                       num_partitions: int | None = None) -> DataFrame:
    """Additive decomposition into trend, seasonal and residual parts.

    Seasonal is the mean of value minus trend per position modulo the period,
    centred to mean zero; the table of ``period`` means is joined back by
    broadcast (its size is the period).  No rows when there are fewer than
    two periods of data.
    """
    trended, n = centered_trend(df, ts, value, period, num_partitions)
    trended = kept(trended)
    if n < 2 * period:
        return trended.limit(0).select(ts, "value", "trend",
                                       F.lit(None).cast("double").alias("seasonal"),
                                       F.lit(None).cast("double").alias("residual"))
    phase = (F.col("position") % period).alias("_j")
    detrended = trended.filter(F.col("trend").isNotNull()).select(
        phase, (F.col("value") - F.col("trend")).alias("_d"))
    means = kept(detrended.groupBy("_j").agg(F.avg("_d").alias("_s")))
    level = means.agg(F.avg("_s")).first()[0]
    centred = means.withColumn("seasonal", F.col("_s") - F.lit(level))
    joined = trended.withColumn("_j", F.col("position") % period).join(
        F.broadcast(centred.select("_j", "seasonal")), "_j")
    return joined.select(ts, "value", "trend", "seasonal",
                         (F.col("value") - F.col("trend") - F.col("seasonal")).alias("residual"))
