"""Removal of every passage that also stands elsewhere, byte for byte.

Two places share a passage of 200 bytes exactly if their suffixes share a
prefix of that length.  Sorting all suffixes would order far more than that
question needs, so a sample is compared and the rest induced from it, as in
induced suffix sorting.  The sample holds, for every run of 200 bytes, the
place within it where a hash of 64 bytes is least; equal runs have theirs at
the same offset.  Where such a sample repeats, a hash of the bytes around it tells
if they repeat whole; only where they differ are the bytes themselves compared,
and all runs that belong to the sample are settled together.

Spark's shuffles do the external sorting; no task holds more than one text, one
bounded group of contexts, or a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm import work

#: Bytes of a passage, and of the hashed strings from which its sample is chosen.
LENGTH, SAMPLE = 200, 64
#: Sample places that repeat more often are compared by window, spread over tasks.
LARGE_GROUP = 20_000
#: Positions handled at a time in a long text; the low bits of a key hold the position.
SEGMENT_BITS = 20
#: Contexts held at a time while groups are compared.
HELD_ROWS = 8192

_random = np.random.default_rng(7)
_BYTE = _random.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def _power(base: int, size: int) -> np.ndarray:
    """Powers of an odd base modulo 2^64."""
    known = _powers.get(base)
    if known is None or len(known) < size:
        steps = np.full(1 << max(12, int(size - 1).bit_length()), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:size]


def _sums(data: np.ndarray) -> np.ndarray:
    """Weighted sums of all prefixes along the last axis, from which any run's hash follows."""
    total = np.zeros((*data.shape[:-1], data.shape[-1] + 1), np.uint64)
    np.cumsum(_BYTE[data] * _power(_BASE, data.shape[-1]), axis=-1, out=total[..., 1:])
    return total


def _mixed(code: np.ndarray) -> np.ndarray:
    code = (code ^ (code >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return code ^ (code >> np.uint64(29))


def _run_hashes(total: np.ndarray, length: int) -> np.ndarray:
    size = total.shape[-1] - length
    return _mixed((total[..., length:] - total[..., :-length]) * _power(pow(_BASE, -1, 1 << 64), size))


def rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` bytes along the last axis."""
    return _run_hashes(_sums(data), length)


def samples(data: np.ndarray, length: int = LENGTH, sample: int = SAMPLE) -> tuple[np.ndarray, ...]:
    """(first, end, hash, context): the runs that begin in [first, end) have the same sample, with this hash.

    ``context`` is a hash of all bytes of those runs.
    """
    firsts, ends, codes, contexts = [], [], [], []
    span, segment = length - sample + 1, 1 << SEGMENT_BITS
    for lo in range(0, len(data) - length + 1, segment):
        total = _sums(data[lo:lo + segment + length - 1])
        hashes = _run_hashes(total, sample)
        index = np.arange(len(hashes), dtype=np.uint64)
        keys = (hashes & ~np.uint64((2 << SEGMENT_BITS) - 1)) | index  # the leftmost of equal ones is least
        padded = np.full(-(-len(keys) // span) * span, np.iinfo(np.uint64).max, np.uint64)
        padded[:len(keys)] = keys
        rows = padded.reshape(-1, span)
        ahead = np.minimum.accumulate(rows, axis=1).ravel()
        behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        count = len(keys) - span + 1
        least = np.minimum(behind[:count], ahead[span - 1:span - 1 + count])
        first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        at = (least[first] & np.uint64((2 << SEGMENT_BITS) - 1)).astype(np.int64)
        end = np.r_[first[1:], count]
        around = (total[end + length - 1] - total[first]) * _power(pow(_BASE, -1, 1 << 64), count)[first]
        firsts.append(first + lo), ends.append(end + lo), codes.append(hashes[at])
        contexts.append(_mixed(around + (end - first).astype(np.uint64)))
    if not firsts:
        nothing = np.zeros(0, np.int64)
        return nothing, nothing, nothing.view(np.uint64), nothing.view(np.uint64)
    return tuple(np.concatenate(x) for x in (firsts, ends, codes, contexts))


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: each text's sample hashes with the runs they stand for."""
    names, kinds = ["code", "context", "first", "runs"], [np.int64, np.int64, np.int32, np.int32]
    for batch in batches:
        for lo in range(0, batch.num_rows, 256):
            part = batch.slice(lo, 256)
            sizes, found = [0], [[np.zeros(0, kind) for kind in kinds]]
            for content in part.column("content"):
                first, end, code, context = samples(np.frombuffer(content.as_buffer(), np.uint8))
                sizes.append(sizes[-1] + len(first))
                found.append([code.view(np.int64), context.view(np.int64), first.astype(np.int32), (end - first).astype(np.int32)])
            lists = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(np.concatenate(c)) for c in zip(*found)], names=names))
            yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b"), lists], names=["a", "b", "samples"])


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: the bytes of the runs asked for; equal texts that follow each other answer once."""
    names = ["code", "context", "n", "large", "bytes"]
    last = None
    for batch in batches:
        for lo in range(0, batch.num_rows, 128):
            part = batch.slice(lo, 128)
            rows = []
            for a, b, content, places in zip(*(part.column(c) for c in ("a", "b", "content", "places"))):
                if (a.as_py(), b.as_py()) == last:
                    continue
                last = (a.as_py(), b.as_py())
                view = memoryview(content.as_buffer())
                rows += [(p["code"], p["context"], p["n"], p["large"], bytes(view[p["first"]:p["first"] + p["runs"] + LENGTH - 1]))
                         for p in places.as_py()]
            columns = zip(*rows) if rows else [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=names)


def _windows(contexts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs in the contexts, with context number and offset."""
    sizes = np.array([len(c) for c in contexts])
    widest = int(sizes.max())
    data = np.frombuffer(b"".join(c.ljust(widest, b"\0") for c in contexts), np.uint8).reshape(len(contexts), widest)
    hashes = np.concatenate([rolling_hashes(data[k:k + 1024], LENGTH) for k in range(0, len(data), 1024)])
    row, offset = np.nonzero(np.arange(hashes.shape[1]) < (sizes - LENGTH + 1)[:, None])
    return hashes[row, offset], row, offset


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function over contexts sorted by sample and hash: the runs of each that stand elsewhere too.

    Rows are held until a sample's group is complete; a repeated row counts once.
    """
    def settle(rows: list[tuple]) -> pa.RecordBatch:
        codes, contexts, contents, counts = zip(*rows)
        hashes, row, offset = _windows(contents)
        order = np.argsort(hashes, kind="stable")
        first = np.flatnonzero(np.r_[True, hashes[order][1:] != hashes[order][:-1]])
        totals = np.add.reduceat(np.array(counts)[row[order]], first)
        repeated = np.empty(len(hashes), bool)
        repeated[order] = np.repeat(totals, np.diff(np.r_[first, len(hashes)])) > 1
        row, offset = row[repeated], offset[repeated]
        # neighbouring runs form ranges [from, to)
        begins = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (offset[1:] != offset[:-1] + 1)]) if len(row) else row
        ends = np.r_[begins[1:], len(row)][:len(begins)] - 1
        ranges = np.stack([offset[begins], offset[ends] + 1], axis=1).astype(np.int32).ravel()
        starts = 2 * np.searchsorted(row[begins], np.arange(len(rows) + 1))
        lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ranges))
        return pa.RecordBatch.from_arrays([pa.array(codes, pa.int64()), pa.array(contexts, pa.int64()), lists],
                                          names=["code", "context", "ranges"])

    held: list[tuple] = []
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("code", "context", "bytes", "n"))):
            if held and row[:2] == held[-1][:2]:
                continue
            if len(held) >= HELD_ROWS and row[0] != held[-1][0]:
                yield settle(held)
                held = []
            held.append(row)
    if held:
        yield settle(held)


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: a row for each run of each context."""
    for batch in batches:
        for lo in range(0, batch.num_rows, 1024):
            part = batch.slice(lo, 1024)
            hashes, row, offset = _windows(part.column("bytes").to_pylist())
            at = pa.array(row)
            yield pa.RecordBatch.from_arrays([part.column("code").take(at), part.column("context").take(at), part.column("n").take(at),
                                              pa.array(hashes.view(np.int64)), pa.array(offset, pa.int32())],
                                             names=["code", "context", "n", "run", "at"])


def _removal(id_type: pa.DataType):
    """Task function: the bytes that stay, and what was removed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part = batch.slice(lo, 256)
                rows = []
                for content, ranges in zip(part.column("content").to_pylist(), part.column("ranges").to_pylist()):
                    spans: list[list[int]] = []
                    for first, end in sorted(zip(ranges[::2], ranges[1::2])) if ranges else ():
                        if spans and first <= spans[-1][1]:
                            spans[-1][1] = max(spans[-1][1], end + LENGTH - 1)
                        else:
                            spans.append([first, end + LENGTH - 1])
                    edges = [0, *(x for span in spans for x in span), len(content)]
                    kept = b"".join(content[a:b] for a, b in zip(edges[::2], edges[1::2]))
                    rows.append((len(content), len(content) - len(kept), len(spans), kept))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([part.column("id").cast(id_type), *columns],
                                                 names=["id", "n_bytes", "n_removed", "n_spans", "kept"])
    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             large_group: int = LARGE_GROUP) -> DataFrame:
    """One row per document: its id, n_bytes, n_removed, n_spans and ``kept``, the bytes that stay.

    Every byte goes that a string of 200 bytes covers which starts at another
    place too, in any document.  Texts are taken as UTF-8, null as empty;
    shorter ones stay whole.  Places are judged on the input, so all copies go.
    """
    kind, id_type = docs.schema[id_col].dataType.simpleString(), work.arrow_type(docs, id_col)
    folder = work.new_folder(docs.sparkSession, "passages")
    text = work.whole_text(work.quoted(text_col))
    # equal texts have equal passages, so two hashes of the text are its key
    rows = docs.select(F.col(work.quoted(id_col)).alias("id"), text.cast("binary").alias("content"),
                       F.xxhash64(text).alias("a"), F.xxhash64(text, F.lit(1)).alias("b"))
    sampled = work.stored(rows.select("a", "b", "content").mapInArrow(
        _sampled, "a long, b long, samples array<struct<code: long, context: long, first: int, runs: int>>"), f"{folder}/samples")
    places = sampled.select("a", "b", F.inline("samples"))
    repeated = places.groupBy("code").agg(F.count("*").alias("n"), (F.min("context") != F.max("context")).alias("differs"))
    # read from files, the samples of a very common passage can be split over tasks in the join
    repeated = work.stored(repeated.where("n > 1").select("code", "differs", (F.col("n") > large_group).alias("large")),
                           f"{folder}/repeated")
    # a sample with the same bytes around it everywhere is settled: all its runs repeat
    place = F.struct("first", "runs", *[F.when(F.col("differs"), F.col(c)).alias(c) for c in ("code", "context", "large")])
    places = places.join(repeated, "code").groupBy("a", "b").agg(F.collect_set(place).alias("places"), F.count("*").alias("all"))
    places = work.stored(places.select("a", "b", (F.col("all") / F.size("places")).cast("long").alias("copies"), "places"),
                         f"{folder}/places")
    settled = places.select("a", "b", F.flatten(F.transform(F.filter("places", lambda p: p["code"].isNull()), lambda p: F.array(
        p["first"], p["first"] + p["runs"]))).alias("ranges")).where(F.size("ranges") > 0)

    # of each of the other contexts one text sends the bytes
    other = places.select("a", "b", "copies", F.inline("places")).where("code is not null")
    asked = other.groupBy("code", "context").agg(F.sum("copies").alias("n"), F.min(F.struct("a", "b", "first", "runs", "large")).alias("at"))
    asked = asked.groupBy("at.a", "at.b").agg(F.collect_list(F.struct(
        "code", "context", "n", "at.first", "at.runs", "at.large")).alias("places"))
    contexts = work.stored(rows.select("a", "b", "content").join(asked, ["a", "b"]).mapInArrow(
        _contexts, "code long, context long, n long, large boolean, bytes binary"), f"{folder}/contexts")
    small = contexts.where("not large").repartition("code").sortWithinPartitions("code", "context")
    found = small.mapInArrow(_compare, "code long, context long, ranges array<int>").where(F.size("ranges") > 0)
    runs = contexts.where("large").dropDuplicates(["code", "context"]).select("code", "context", "n", "bytes").mapInArrow(
        _spread, "code long, context long, n long, run long, at int")
    again = runs.groupBy("code", "run").agg(F.sum("n").alias("total")).where("total > 1").select("code", "run")
    wide = runs.join(again, ["code", "run"]).groupBy("code", "context").agg(
        F.flatten(F.collect_list(F.array("at", F.col("at") + 1))).alias("ranges"))
    ranges = other.select("a", "b", "first", "code", "context").join(found.unionByName(wide), ["code", "context"])
    ranges = ranges.select("a", "b", F.transform("ranges", lambda x: x + F.col("first")).alias("ranges")).unionByName(settled)
    ranges = work.stored(ranges.groupBy("a", "b").agg(F.flatten(F.collect_list("ranges")).alias("ranges")), f"{folder}/ranges")
    removed = rows.join(ranges, ["a", "b"], "left").select("id", "content", "ranges").mapInArrow(
        _removal(id_type), f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    return removed.withColumnRenamed("id", id_col)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its repeated passages."""
    found = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
