"""A day-partitioned table with atomic batch commits on a shared file system.

Each commit writes the new content of the days a batch touched under its own
version folder, then publishes one small manifest file naming, for every
day, the version that holds it.  Readers only follow the newest manifest, so
they see a batch completely or not at all; an interrupted commit leaves an
unreferenced folder and no manifest.  Manifests also carry the landing
watermark the producer has fully applied, which is where a restart resumes.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

MANIFEST_DIR = "_manifest"
PARTS_DIR = "parts"
DAY = "day"


class SnapshotTable:
    """Copy-on-write table of rows with a DATE column ``day``.

    Rows are grouped in partitions of ``grain`` ('month' by default, or
    'day' / 'year'); a commit rewrites whole partitions.  Keys must not span
    partitions (every merge rule keys on something within one day).
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None,
                 grain: str = "month"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.grain = grain
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # ------------------------------------------------------------ manifests

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/{MANIFEST_DIR}/{version:020d}.json"

    def _versions(self) -> list[int]:
        path = self._Path(f"{self.root}/{MANIFEST_DIR}")
        if not self._fs.exists(path):
            return []
        out = []
        for status in self._fs.listStatus(path):
            name = status.getPath().getName()
            if name.endswith(".json") and not name.startswith("."):
                out.append(int(name[:-5]))
        return sorted(out)

    def manifest(self) -> dict:
        """The newest committed manifest (version 0, no days, no watermark when empty)."""
        versions = self._versions()
        return self._manifest(versions[-1] if versions else 0)

    def manifest_at(self, watermark: str | None) -> dict:
        """The newest manifest that holds no landing after ``watermark``."""
        for version in reversed(self._versions()):
            found = self._manifest(version)
            if watermark is not None and found["watermark"] is not None and found["watermark"] <= watermark:
                return found
        return self._manifest(0)

    def _manifest(self, version: int) -> dict:
        if version == 0:
            return {"version": 0, "days": {}, "watermark": None, "last_batch": -1}
        stream = self._fs.open(self._Path(self._manifest_path(version)))
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            text = "".join(iter(reader.readLine, None))
        finally:
            stream.close()
        return json.loads(text)

    def _publish(self, manifest: dict) -> None:
        tmp = self._Path(f"{self.root}/{MANIFEST_DIR}/.tmp-{uuid.uuid4().hex}")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(json.dumps(manifest, sort_keys=True).encode("utf-8")))
        finally:
            out.close()
        final = self._Path(self._manifest_path(manifest["version"]))
        if not self._fs.rename(tmp, final):
            self._fs.delete(tmp, False)
            raise RuntimeError(f"could not commit version {manifest['version']} of {self.root}")

    # ------------------------------------------------------------ reads and commits

    def partition_key(self):
        """Column of the partition a row belongs to (text of the partition's first day)."""
        if self.grain == "day":
            return F.col(DAY).cast("string")
        return F.trunc(F.col(DAY), self.grain).cast("string")

    def partitions_of(self, rows: DataFrame) -> dict[str, int]:
        """Partitions holding ``rows``, in order, with their number of rows (one small aggregate, bounded by the calendar)."""
        counts = rows.groupBy(self.partition_key().alias("_k")).count().filter("_k is not null").collect()
        return dict(sorted(tuple(r) for r in counts))

    def read(self, partitions: list | None = None, manifest: dict | None = None) -> DataFrame:
        """Rows of the committed table, optionally only some partitions (others are not listed)."""
        manifest = manifest or self.manifest()
        wanted = manifest["days"] if partitions is None else {
            str(d): manifest["days"][str(d)] for d in partitions if str(d) in manifest["days"]}
        paths = [f"{self.root}/{PARTS_DIR}/v={v:020d}/_d={d}" for d, v in sorted(wanted.items())
                 if v is not None]
        if not paths:
            if self.schema is None:
                raise ValueError("empty table without a declared schema")
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.option("mergeSchema", "true") if self.schema is None else self.spark.read.schema(self.schema)
        return reader.parquet(*paths)

    def commit(self, content: DataFrame, days: list, watermark=None, batch_id=None) -> dict:
        """Replace the partitions ``days`` with ``content`` (rows of exactly those partitions) atomically.

        The new version goes to a fresh folder, so ``content`` may be built
        from earlier versions of this table.
        """
        current = self.manifest()
        version = current["version"] + 1
        target = f"{self.root}/{PARTS_DIR}/v={version:020d}"
        content = content.withColumn("_d", self.partition_key())
        content.write.mode("overwrite").partitionBy("_d").parquet(target)
        written = {s.getPath().getName().removeprefix("_d=") for s in self._fs.listStatus(self._Path(target))}
        day_map = dict(current["days"])
        for d in days:
            day_map[str(d)] = version if str(d) in written else None
        last_batch = max(current.get("last_batch", -1), -1 if batch_id is None else batch_id)
        if self.schema is None:
            self.schema = T.StructType([f for f in content.schema.fields if f.name != "_d"])
        manifest = {"version": version, "days": day_map,
                    "watermark": watermark if watermark is not None else current.get("watermark"),
                    "last_batch": last_batch}
        self._publish(manifest)
        return manifest
