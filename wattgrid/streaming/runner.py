"""Drive merge rules over landed reports: in landed_at batches, or as a Structured Stream."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession, functions as F

from wattgrid.functions import wall_clock
from wattgrid.operators.frames import bounded_broadcast, releasing
from wattgrid.streaming.merge import QUARANTINE_SCHEMA, MergeRule
from wattgrid.streaming.store import SnapshotTable


def _stamp(value) -> str | None:
    return None if value is None else value.isoformat(sep=" ")


def apply_batch(table: SnapshotTable, rule: MergeRule, lines: DataFrame,
                watermark=None, batch_id=None) -> dict:
    """Merge one batch into ``table`` and commit it atomically.

    A batch without an id holds whole landings; numbered ones may hold parts.
    Only the partitions the batch touches are read and rewritten.  A batch id that
    is already committed is skipped, so a replayed micro-batch is a no-op.
    """
    manifest = table.manifest()
    if batch_id is not None and batch_id <= manifest.get("last_batch", -1):
        return dict(manifest, touched=[])
    rows, bad = rule.prepare(lines)
    if rule.combines:
        rows = rows.persist()
    sizes = table.partitions_of(rows)
    days = list(sizes)
    if bad is not None:
        tag = batch_id if batch_id is not None else "w" + re.sub(r"[^0-9]", "", str(_stamp(watermark)))
        bad.write.mode("overwrite").parquet(f"{table.root}/_quarantine/batch={tag}")
    if not days:
        rows.unpersist()
        out = table.commit(rows.select(*rule.schema.fieldNames()), [], _stamp(watermark), batch_id)
        return dict(out, touched=[])
    current = table.read(days, manifest)
    count = sum(sizes.values()) + current.count()
    with releasing():
        if rule.combines and batch_id is None:
            # a whole landing applied again replaces itself; numbered batches are skipped instead
            landings = rows.select("source_file", "landed_at").distinct()
            current = current.join(bounded_broadcast(landings), ["source_file", "landed_at"], "left_anti") \
                .select(*rule.schema.fieldNames())
        merged = rule.resolve(current.unionByName(rows.select(*rule.schema.fieldNames())), count)
        out = table.commit(merged, days, _stamp(watermark), batch_id)
    rows.unpersist()
    return dict(out, touched=days)


def run_in_batches(spark: SparkSession, source: DataFrame, rule: MergeRule, root: str,
                   landings_per_batch: int = 256, max_batches: int | None = None) -> SnapshotTable:
    """Merge ``source`` into the table at ``root`` in landed_at order, resuming where it stopped.

    Each batch takes the next ``landings_per_batch`` distinct landing times
    after the committed watermark; ``max_batches`` stops early (a later call
    continues from the watermark).
    """
    table = SnapshotTable(spark, root, rule.schema)
    done = 0
    while max_batches is None or done < max_batches:
        mark = table.manifest()["watermark"]
        pending = source if mark is None else source.filter(
            F.col("landed_at") > wall_clock(dt.datetime.fromisoformat(mark)))
        nxt = (pending.select("landed_at").distinct().orderBy("landed_at")
               .limit(landings_per_batch).collect())
        if not nxt:
            break
        upper = nxt[-1][0]
        apply_batch(table, rule, pending.filter(F.col("landed_at") <= wall_clock(upper)), watermark=upper)
        done += 1
    return table


def run_stream(spark: SparkSession, landing_dir: str, raw_schema, rule: MergeRule, root: str,
               checkpoint: str, files_per_trigger: int = 1) -> SnapshotTable:
    """Process report files landing in ``landing_dir`` with Structured Streaming until caught up.

    The stream's checkpoint records which files were taken; ``foreachBatch``
    merges each micro-batch into the table with an idempotent, atomically
    committed merge, so a restart neither loses nor double-counts a landing.
    """
    table = SnapshotTable(spark, root, rule.schema)
    stream = (spark.readStream.schema(raw_schema)
              .option("maxFilesPerTrigger", files_per_trigger).parquet(landing_dir))

    def merge(batch: DataFrame, batch_id: int) -> None:
        upper = batch.agg(F.max("landed_at")).first()[0]
        apply_batch(table, rule, batch, watermark=upper, batch_id=int(batch_id))

    query = (stream.writeStream.foreachBatch(merge)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return table


def read_view(table: SnapshotTable, rule: MergeRule) -> DataFrame:
    """The staged table the state stands for."""
    return rule.view(table.read())


def quarantine(table: SnapshotTable) -> DataFrame:
    """Lines set aside by all committed batches."""
    path = f"{table.root}/_quarantine"
    jvm = table.spark.sparkContext._jvm
    if not table._fs.exists(jvm.org.apache.hadoop.fs.Path(path)):
        return table.spark.createDataFrame([], QUARANTINE_SCHEMA)
    return table.spark.read.schema(QUARANTINE_SCHEMA).parquet(path)
