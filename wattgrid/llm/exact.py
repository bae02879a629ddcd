"""Exact deduplication by Grace hashing.

Records are dealt by a hash of their content to bucket files.  A bucket whose
distinct contents would not fit in memory is dealt again with another hash,
and so on; then each bucket goes through an open-addressing table that
compares complete contents.  Every task first runs its own input through such
a table, so a text repeated a million times leaves each task once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.llm import work

#: Bytes of distinct content that one bucket's table may hold.
BUCKET_BYTES = 32 << 20
#: Bucket files into which one oversized bucket is dealt.
FANOUT = 32
#: Bytes of distinct content a task gathers before it passes them on.
LOCAL_BYTES = 16 << 20


class ContentTable:
    """Open-addressing hash table (linear probing) from content to its group.

    A slot holds the position of an entry.  The digest's first eight bytes
    choose the slot; two records are equal only if their whole contents are.
    """

    def __init__(self, slots: int = 1024) -> None:
        self.slots = np.full(slots, -1, dtype=np.int64)
        self.clear()

    def clear(self) -> None:
        self.slots[:] = -1
        self.digests: list[bytes] = []
        self.contents: list[bytes] = []
        self.keep: list = []
        self.copies: list[int] = []
        self.ties: list[int] = []
        self.bytes = 0

    def _slot(self, digest: bytes, content: bytes | None) -> int:
        mask = len(self.slots) - 1
        at = int.from_bytes(digest[:8], "little") & mask
        while (entry := self.slots[at]) >= 0 and (content is None or self.contents[entry] != content):
            at = (at + 1) & mask
        return at

    def _grow(self) -> None:
        self.slots = np.full(2 * len(self.slots), -1, dtype=np.int64)
        for entry, digest in enumerate(self.digests):
            self.slots[self._slot(digest, None)] = entry

    def add(self, digest: bytes, content: bytes, keep, copies: int, ties: int) -> None:
        """Merge a group of ``copies`` records, of which ``ties`` carry the id ``keep``."""
        at = self._slot(digest, content)
        entry = self.slots[at]
        if entry < 0:
            self.slots[at] = len(self.digests)
            self.digests.append(digest)
            self.contents.append(content)
            self.keep.append(keep)
            self.copies.append(copies)
            self.ties.append(ties)
            self.bytes += len(content)
            if 2 * len(self.digests) > len(self.slots):
                self._grow()
            return
        self.copies[entry] += copies
        best = self.keep[entry]
        if keep == best:
            self.ties[entry] += ties
        elif best is None or (keep is not None and keep > best):
            self.keep[entry], self.ties[entry] = keep, ties


def _groups(df: DataFrame, id_type, with_content: bool) -> tuple:
    """The task function over (digest, content, keep_id, group_size, ties[, bucket]) rows."""
    names = ["digest", "content", "keep_id", "group_size", "ties"]
    types = [pa.string(), pa.binary(), id_type, pa.int64(), pa.int64()]
    if not with_content:
        del names[1], types[1]
    schema = pa.schema(list(zip(names, types)))

    def emit(table: ContentTable) -> Iterator[pa.RecordBatch]:
        size = 2048
        for lo in range(0, len(table.digests), size):
            columns = [[d.hex() for d in table.digests[lo:lo + size]], table.contents[lo:lo + size],
                       table.keep[lo:lo + size], table.copies[lo:lo + size], table.ties[lo:lo + size]]
            if not with_content:
                del columns[1]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], schema=schema)
        table.clear()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, bucket = ContentTable(), None
        for batch in batches:
            rows = batch.to_pydict()
            buckets = rows.get("bucket") or [None] * batch.num_rows
            for b, digest, content, keep, copies, ties in zip(
                    buckets, rows["digest"], rows["content"], rows["keep_id"], rows["group_size"], rows["ties"]):
                if b != bucket:
                    yield from emit(table)
                    bucket = b
                table.add(bytes.fromhex(digest), content, keep, copies, ties)
                if with_content and table.bytes > LOCAL_BYTES:
                    yield from emit(table)
        yield from emit(table)

    return run


def _ddl(df: DataFrame, id_col: str, with_content: bool) -> str:
    kind = df.schema[id_col].dataType.simpleString()
    return f"digest string, {'content binary, ' if with_content else ''}keep_id {kind}, group_size long, ties long"


def content_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   bucket_bytes: int = BUCKET_BYTES, fanout: int = FANOUT) -> DataFrame:
    """One row per distinct text: digest, keep_id, group_size, ties.

    ``digest`` is the lowercase hex SHA-256 of the text in UTF-8; a null text
    counts as empty.  ``keep_id`` is the largest id of the group (null only if
    all its ids are) and ``ties`` the number of rows that carry it.  An empty
    table gives no rows; other columns are never read.
    """
    spark = docs.sparkSession
    work.bound_batches(spark)
    id_type = work.arrow_type(docs, id_col)
    content = work.whole_text(work.quoted(text_col)).cast("binary")
    rows = docs.select(F.sha2(content, 256).alias("digest"), content.alias("content"),
                       F.col(work.quoted(id_col)).alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                       F.lit(1).cast("long").alias("ties"))
    pending = rows.mapInArrow(_groups(docs, id_type, True), _ddl(docs, id_col, True))
    pending = pending.withColumn("parent", F.lit("").cast("string"))
    folder = work.new_folder(spark, "content-buckets")
    ready = []
    level = 0
    while pending is not None:
        part = F.pmod(F.xxhash64("digest", F.lit(level)), F.lit(fanout)).cast("int")
        files = work.stored(pending.withColumn("part", part), f"{folder}/{level}", partition_by="part")
        files = files.withColumn("bucket", F.concat_ws(".", "parent", F.col("part").cast("string")))
        # a bucket of one text never shrinks by dealing, and needs room for that text only
        sizes = files.groupBy("bucket").agg(
            ((F.sum(F.length("content")) > bucket_bytes) & (F.min("digest") < F.max("digest"))).alias("large"))
        large = sizes.where("large").select("bucket").persist()
        if large.isEmpty():
            ready.append(files)
            pending = None
        else:
            ready.append(files.join(large, "bucket", "left_anti"))
            pending = files.join(large, "bucket", "left_semi").withColumn("parent", F.col("bucket")).drop("bucket", "part")
            level += 1
    columns = ["bucket", "digest", "content", "keep_id", "group_size", "ties"]
    buckets = ready[0].select(columns)
    for more in ready[1:]:
        buckets = buckets.unionByName(more.select(columns))
    return (buckets.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(_groups(docs, id_type, False), _ddl(docs, id_col, False)))


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, keep_id, group_size, kept, text_sha256, ties.

    Texts are equal when every byte is; null counts as empty.  The row with the
    largest id stays.  Rows that repeat both text and id cannot be told apart:
    all of them are marked kept, ``ties`` counts them, and
    :func:`drop_duplicates` leaves one.
    """
    digest = F.sha2(work.whole_text(work.quoted(text_col)).cast("binary"), 256)
    keyed = docs.select(F.col(work.quoted(id_col)).alias(id_col), digest.alias("text_sha256"))
    groups = content_groups(docs, id_col, text_col).withColumnRenamed("digest", "text_sha256")
    return keyed.join(groups, "text_sha256").select(
        id_col, "keep_id", "group_size", F.col(work.quoted(id_col)).eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256", "ties")


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, with one row left of each distinct text."""
    groups = content_groups(docs, id_col, text_col)
    digest = F.sha2(work.whole_text(work.quoted(text_col)).cast("binary"), 256)
    rows = docs.select(digest.alias("digest"), F.col(work.quoted(id_col)).alias("id"),
                       work.whole_row(docs).alias("row")).join(groups, "digest")
    rows = rows.where(F.col("id").eqNullSafe(F.col("keep_id")))
    repeated = rows.where("ties > 1").dropDuplicates(["digest"])
    return rows.where("ties = 1").unionByName(repeated).select("row.*")


def document_copies(spark, data_dir: str) -> DataFrame:
    """Exact copies among all documents: which row of each group of equal texts stays."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mark_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
