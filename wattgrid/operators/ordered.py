"""Order-dependent operators that stay distributed.

A global ``row_number`` or an unpartitioned window moves a whole series into
one task.  Instead, rows are range-partitioned on the sort key, numbered
inside each partition, and shifted by the row counts of earlier partitions
(a table with one row per partition).  Neighbour access (lag, lead, centred
windows) then works on fixed-size blocks of positions, each carrying a halo
of copied rows from the blocks next to it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from wattgrid.operators.frames import kept

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def partition_count(df: DataFrame, requested: int | None) -> int:
    if requested:
        return requested
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def global_positions(df: DataFrame, order: list[Column], name: str = "position",
                     num_partitions: int | None = None) -> tuple[DataFrame, int]:
    """Number rows 0..n-1 in ``order`` without a single-partition window.

    ``order`` must be a total order (add a unique tie-break).  Returns the
    frame with a BIGINT ``name`` column and the row count n.
    """
    parts = partition_count(df, num_partitions)
    ranged = kept(df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                  .withColumn("_part", F.spark_partition_id())
                  .withColumn("_mono", F.monotonically_increasing_id()))
    counts = {r["_part"]: r["count"] for r in ranged.groupBy("_part").count().collect()}
    offsets, running = {}, 0
    for p in sorted(counts):
        offsets[p] = running
        running += counts[p]
    if not offsets:
        return ranged.drop("_part", "_mono").withColumn(name, F.lit(None).cast("bigint")), 0
    offset_map = F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))])
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), _LOCAL_BITS)
    out = ranged.withColumn(name, F.element_at(offset_map, F.col("_part")) + local)
    return out.drop("_part", "_mono"), running


def block_size_for(n: int, reach: int, parts: int) -> int:
    """Block length: large against the halo, small enough to spread over ``parts`` tasks."""
    return max(8 * max(reach, 1), math.ceil(max(n, 1) / max(parts, 1)), 1024)


def halo_blocks(df: DataFrame, position: str, block: int, back: int, ahead: int) -> DataFrame:
    """Assign rows to blocks of ``block`` positions, copying neighbours as halo.

    Adds ``_block`` (the block a copy belongs to) and ``_core`` (true for the
    row's own block).  A window partitioned by ``_block`` and ordered by
    ``position`` then sees ``back`` rows before and ``ahead`` rows after every
    core row, even across block edges.
    """
    if back > block or ahead > block:
        raise ValueError("halo wider than a block")
    pos = F.col(position)
    own = F.floor(pos / block).cast("bigint")
    offset = pos - own * block
    targets = F.array_compact(F.array(
        own,
        F.when(offset >= block - back, own + 1),
        F.when(offset < ahead, own - 1)))
    return (df.withColumn("_own", own)
            .withColumn("_block", F.explode(targets))
            .withColumn("_core", F.col("_block") == F.col("_own"))
            .drop("_own"))


def neighbour_window(position: str = "position") -> Window:
    return Window.partitionBy("_block").orderBy(position)


def with_neighbours(df: DataFrame, position: str, n: int, columns: dict[str, tuple[str, int]],
                    num_partitions: int | None = None) -> DataFrame:
    """Add columns holding the value ``offset`` rows away in position order.

    ``columns`` maps an output name to (source column, offset); a negative
    offset looks back.  Values beyond either end are NULL.
    """
    back = max([-o for _, o in columns.values()] + [0])
    ahead = max([o for _, o in columns.values()] + [0])
    parts = partition_count(df, num_partitions)
    block = block_size_for(n, max(back, ahead), parts)
    blocks = halo_blocks(df, position, block, back, ahead)
    w = neighbour_window(position)
    exprs = {}
    for out, (src, off) in columns.items():
        exprs[out] = F.lead(src, off).over(w) if off > 0 else F.lag(src, -off).over(w)
    return (blocks.repartition(parts, "_block").withColumns(exprs)
            .filter("_core").drop("_block", "_core"))


def time_positions(df: DataFrame, ts: str, name: str = "position",
                   bucket_days: int = 30) -> tuple[DataFrame, int]:
    """Number rows 0..n-1 by a unique timestamp, without sampling the data.

    Rows fall in fixed calendar buckets of ``bucket_days``; a bucket holds at
    most that span of a series with unique times (720 hourly rows for 30 days),
    so no bucket can be hot.  Rows are numbered inside their bucket and shifted
    by the counts of earlier buckets (one small aggregate, one row per bucket).
    """
    seconds = bucket_days * 86_400
    epoch = F.expr(f"timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', CAST({ts} AS TIMESTAMP_NTZ))")
    bucketed = df.withColumn("_bk", F.floor(epoch / seconds).cast("bigint"))
    counts = {r["_bk"]: r["count"] for r in bucketed.groupBy("_bk").count().collect()}
    offsets, running = {}, 0
    for b in sorted(counts):
        offsets[b] = running
        running += counts[b]
    if not offsets:
        return df.withColumn(name, F.lit(None).cast("bigint")), 0
    offset_map = F.create_map(*[x for b, o in offsets.items() for x in (F.lit(b), F.lit(o))])
    local = F.row_number().over(Window.partitionBy("_bk").orderBy(ts)) - 1
    out = bucketed.withColumn(name, (F.element_at(offset_map, F.col("_bk")) + local).cast("bigint"))
    return out.drop("_bk"), running
