"""Web archives in which equal payloads are stored once.

Headers are grouped by payload digest.  In each group one record stays the
response, and the others become revisit records that refer to it.  The new
archives get fresh headers; every record is a gzip member of its own, so a
reader can begin at any of them.
"""

from __future__ import annotations

import base64
import gzip
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm import files, work

#: Shorter payloads are always stored, as a revisit record would save nothing.
LEAST_BYTES = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Set in the record id of a page without an id.
NO_ID = 1 << 64


def record_id(page_id: int | None) -> str:
    """A UUID that holds the page's 64-bit id."""
    return f"<urn:uuid:{uuid.UUID(int=NO_ID if page_id is None else page_id & (NO_ID - 1))}>"


def page_of(record: str) -> int | None:
    """The page id in a record id."""
    number = uuid.UUID(record.strip("<>").removeprefix("urn:uuid:")).int
    return None if number == NO_ID else number - (1 << 64) * (number >> 63)


def resolve_revisits(headers: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """For each payload digest that several records share, the record to keep: digest, original.

    ``headers`` has page_id, digest and payload_bytes.  The largest page id
    stays.  Counts are combined before the shuffle, so a payload that a third
    of all records share is no burden.
    """
    groups = headers.where(F.col("payload_bytes") >= least_bytes).groupBy("digest")
    return groups.agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")


def format_record(page_id: int | None, url: str | None, digest: str, payload: bytes | None, size: int, original: int | None,
                  date: str) -> bytes:
    """One record; with ``payload`` None a revisit of ``original``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    fields = [("WARC-Type", "response" if payload is not None else "revisit"), ("WARC-Record-ID", record_id(page_id)),
              ("WARC-Date", date), ("WARC-Target-URI", " ".join((url or "about:blank").split())),
              ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode())]
    if payload is None:
        fields += [("WARC-Profile", PROFILE), ("WARC-Refers-To", record_id(original))]
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_records(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, with lower-case names, and block of each record."""
    with gzip.open(source) as lines:
        while line := lines.readline():
            if not line.strip():
                continue
            fields = {}
            while (line := lines.readline()).strip():
                name, _, value = line.decode().partition(":")
                fields[name.strip().lower()] = value.strip()
            yield fields, lines.read(int(fields["content-length"]))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   date: str | None = None) -> DataFrame:
    """Write one record per page and return the manifest: path, records.

    Payloads are the text in UTF-8; null counts as empty.  Pages that repeat
    both id and payload are all responses.  Ids are integers or null.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = work.whole_text(work.quoted(payload_col)).cast("binary")
    rows = pages.select(F.col(work.quoted(id_col)).cast("long").alias("page_id"), F.col(work.quoted(url_col)).cast("string").alias("url"),
                        payload.alias("payload"), F.sha1(payload).alias("digest"), F.octet_length(payload).alias("payload_bytes"))
    originals = resolve_revisits(rows.select("page_id", "digest", "payload_bytes"))
    rows = rows.join(originals, "digest", "left")
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    rows = rows.select("page_id", "url", "digest", "payload_bytes", F.when(revisit, F.col("original")).alias("original"),
                       F.when(~revisit, F.col("payload")).alias("payload"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, count = None, "", 0
        for batch in batches:
            if out is None and batch.num_rows:
                out, path = files.create(folder, f"pages-{TaskContext.get().partitionId():06d}.warc.gz")
            for page, url, digest, size, original, body in zip(*(c.to_pylist() for c in batch.columns)):
                out.write(gzip.compress(format_record(page, url, digest, body, size, original, date), 5))
                count += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([count], pa.int64())})

    return work.stored(rows.mapInArrow(run, "path string, records long"), f"{folder}/manifest")


def read_archives(manifest: DataFrame) -> DataFrame:
    """One row per record: page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload.

    The size of a revisit's payload comes from its HTTP header, its digest from
    the record's; those of a response are checked against the payload.
    """
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        for paths in batches:
            for path in paths.column("path").to_pylist():
                rows, held = [], 0
                with files.read(path) as source:
                    for fields, block in parse_records(source):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        size = int(http.lower().rpartition(b"content-length:")[2].split()[0])
                        digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
                        whole = fields["warc-type"] == "response"
                        if whole and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
                            raise ValueError(f"record {fields['warc-record-id']} of {path} is damaged")
                        rows.append((page_of(fields["warc-record-id"]), fields["warc-target-uri"], size, digest, fields["warc-type"],
                                     None if whole else page_of(fields["warc-refers-to"]), payload if whole else None))
                        held += len(block)
                        if held > 8 << 20 or len(rows) == 2000:
                            yield batch(rows)
                            rows, held = [], 0
                if rows:
                    yield batch(rows)

    apart = manifest.select("path").repartition(work.shuffle_width(manifest.sparkSession), "path")
    return apart.mapInArrow(run, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
                                 "refers_to long, payload binary")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page archived with revisit records for repeated payloads, as read back."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return read_archives(write_archives(pages, work.new_folder(spark, "archives"))).drop("url", "payload")
