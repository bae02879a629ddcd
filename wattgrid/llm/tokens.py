"""Byte-level BPE encoding and decoding, with long texts encoded in parallel.

A long text is cut into overlapping chunks, which are split into pre-tokens
side by side.  A chunk may begin within a pre-token, but soon its boundaries
fall where those of the chunk before it fall.  The text is cut at such a place
in each overlap, and the pieces between the cuts are encoded separately; their
ids together are those of the whole text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm import work

#: The split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
#: Characters of one chunk, and by how many it reaches into the next one.
CHUNK, OVERLAP = 1 << 16, 1 << 10
#: Characters at the end of a chunk's text whose boundaries may depend on what follows.
UNSURE = 3


def rank_file(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS)


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """The encoder of a rank file, and the bytes of each id."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), table


def encode_text(path: str, text: str) -> bytes:
    """Ids of a text as little-endian unsigned 32-bit integers."""
    ids = load_encoding(path)[0].encode_ordinary(text)
    return np.array(ids, "<u4").tobytes()


def boundaries(text: str, lo: int, hi: int, last: bool) -> list[int]:
    """Starts of pre-tokens from ``lo`` to ``hi`` that follow a character other than white space.

    Only at such places does a piece encode as it does within the whole text.
    """
    sure = len(text) if last else len(text) - UNSURE
    return [m.start() for m in regex.finditer(PATTERN, text)
            if max(lo, 1) <= m.start() < min(hi, sure) and not text[m.start() - 1].isspace()]


def _chunks(chunk: int, overlap: int, id_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, key, text in zip(*(batch.column(c) for c in ("row", "id", "text"))):
                whole = text.as_py()
                count = -(-len(whole) // chunk)
                for k in range(count):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row.as_py()], pa.int64()), pa.array([key.as_py()], id_type), pa.array([k], pa.int32()),
                         pa.array([k == count - 1]), pa.array([whole[k * chunk:(k + 1) * chunk + overlap]], pa.string())],
                        names=["row", "id", "k", "last", "part"])
    return run


def _edges(chunk: int, overlap: int):
    """Task function: a chunk's boundaries in the overlaps with its neighbours."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.int32())
        for batch in batches:
            head, tail = [], []
            for last, text in zip(batch.column("last").to_pylist(), batch.column("part").to_pylist()):
                found = boundaries(text, 0, len(text), last)
                head.append([b for b in found if b < overlap])
                tail.append([] if last else [b - chunk for b in found if b >= chunk])
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("k"), pa.array(head, kind), pa.array(tail, kind)],
                                             names=["row", "k", "head", "tail"])
    return run


def _encode(path: str):
    """Task function: the ``text`` column becomes ``ids``; others pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            for lo in range(0, batch.num_rows, 256):
                part = batch.slice(lo, 256)
                ids = pa.array([encode_text(path, text) for text in part.column(at).to_pylist()], pa.binary())
                yield part.set_column(at, "ids", ids)
    return run


def encode(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK,
           overlap: int = OVERLAP) -> DataFrame:
    """One row per document: its id, and ``ids``, little-endian unsigned 32-bit integers.

    Special tokens are ordinary text.  Null counts as empty, and an empty text
    has no ids.  Where two chunks share no boundary, as in a long run of
    letters, the whole text is encoded in one piece.
    """
    work.bound_batches(docs.sparkSession)
    kind, id_type = docs.schema[id_col].dataType.simpleString(), work.arrow_type(docs, id_col)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(work.quoted(id_col)).alias("id"),
                       work.whole_text(work.quoted(text_col)).alias("text"))
    short = rows.where(F.length("text") <= chunk).select("id", "text").mapInArrow(_encode(ranks), f"id {kind}, ids binary")
    folder = work.new_folder(docs.sparkSession, "chunks")
    cut = rows.where(F.length("text") > chunk).mapInArrow(
        _chunks(chunk, overlap, id_type), f"row long, id {kind}, k int, last boolean, part string")
    cut = work.stored(cut.repartition("row", "k"), folder)
    edges = cut.mapInArrow(_edges(chunk, overlap), "row long, k int, head array<int>, tail array<int>")
    before = edges.select("row", (F.col("k") + 1).alias("k"), "tail")
    joints = edges.where("k > 0").select("row", "k", "head").join(before, ["row", "k"]).select(
        "row", "k", F.array_min(F.array_intersect("head", "tail")).alias("cut"))
    joints = work.stored(joints, f"{folder}-joints")
    broken = joints.where("cut is null").select("row").distinct()
    begin = joints.select("row", "k", F.col("cut").alias("begin"))
    end = joints.select("row", (F.col("k") - 1).alias("k"), (F.col("cut") + chunk).alias("end"))
    pieces = cut.join(broken, "row", "left_anti").join(begin, ["row", "k"], "left").join(end, ["row", "k"], "left")
    begin, end = F.coalesce("begin", F.lit(0)), F.coalesce("end", F.length("part"))
    pieces = pieces.select("row", "id", "k", F.substring("part", begin + 1, end - begin).alias("text"))
    # without a common boundary the chunks are joined again, less their overlaps
    whole = cut.join(broken, "row", "left_semi").groupBy("row").agg(
        F.first("id").alias("id"), F.sort_array(F.collect_list(F.struct("k", "last", "part"))).alias("parts"))
    text = F.array_join(F.transform("parts", lambda p: F.when(p.last, p.part).otherwise(F.substring(p.part, 1, chunk))), "")
    pieces = pieces.unionByName(whole.select("row", "id", F.lit(0).alias("k"), text.alias("text")))
    coded = pieces.mapInArrow(_encode(ranks), f"row long, id {kind}, k int, ids binary")
    joined = coded.groupBy("row").agg(F.first("id").alias("id"), F.sort_array(F.collect_list(F.struct("k", "ids"))).alias("parts"))
    joined = joined.select("id", F.unhex(F.array_join(F.transform("parts", lambda p: F.hex(p.ids)), "")).alias("ids"))
    return short.unionByName(joined).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes of all its ids in a row.

    The bytes are joined before anyone reads them as text, since a character
    may be spread over several ids.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = load_encoding(ranks)[1]
        for batch in batches:
            raw = [b"".join([table[i] for i in np.frombuffer(ids, "<u4").tolist()]) for ids in batch.column("ids").to_pylist()]
            yield batch.append_column("decoded", pa.array(raw, pa.binary()))

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{columns}, decoded binary")


def round_trip(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Number and digests of every document's ids and of the bytes that they decode to."""
    ranks = ranks or rank_file()
    return decode(encode(docs, ranks), ranks).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again."""
    return round_trip(spark.read.parquet(f"{data_dir}/documents.parquet"))
