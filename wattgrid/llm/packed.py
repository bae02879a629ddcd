"""Token ids in seekable Zstandard files.

Each document is one independent frame with a checksum, so a reader opens only
the frames it needs.  Two skippable frames end a file: the ids of its documents
as an Arrow stream, and a seek table with each frame's compressed size,
decompressed size and checksum, in the layout of the seekable format:

    0x184D2A5E, length | (compressed, decompressed, checksum) ... | frames, 0x80, 0x8F92EAB1

All numbers are little-endian and 32 bits wide but for the descriptor byte 0x80
(checksums present); a checksum is the lower half of XXH64.  Decoders that know
nothing of the seek table read the file as one stream of ids.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattgrid.llm import files, pieces, work

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
SKIPPABLE, SEEK_TABLE, SEEKABLE, CHECKSUMS = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1, 0x80


class PackedWriter:
    """Appends documents to one file."""

    def __init__(self, out) -> None:
        self.out, self.frames, self.keys = out, [], []
        self.zstd = zstandard.ZstdCompressor(level=3, write_checksum=True, write_content_size=True)

    def add(self, key, ids: np.ndarray) -> None:
        raw = ids.astype("<u4").tobytes()
        frame = self.zstd.compress(raw)
        self.out.write(frame)
        self.frames.append(struct.pack("<III", len(frame), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))
        self.keys.append(key)

    def close(self, key_type: pa.DataType) -> None:
        sink = pa.BufferOutputStream()
        batch = pa.RecordBatch.from_arrays([pa.array(self.keys, key_type)], names=["id"])
        with pa.ipc.new_stream(sink, batch.schema) as stream:
            stream.write_batch(batch)
        keys = sink.getvalue().to_pybytes()
        self.out.write(struct.pack("<II", SKIPPABLE, len(keys)) + keys)
        table = b"".join(self.frames)
        footer = struct.pack("<IBI", len(self.frames), CHECKSUMS, SEEKABLE)
        self.out.write(struct.pack("<II", SEEK_TABLE, len(table) + len(footer)) + table + footer)
        self.out.close()


class PackedReader:
    """Reads documents of one file by position."""

    def __init__(self, source) -> None:
        self.source = source
        size = source.size()
        source.seek(size - 9)
        count, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE:
            raise ValueError("the file has no seek table")
        source.seek(size - 9 - 12 * count)
        self.table = np.frombuffer(source.read(12 * count), "<u4").reshape(count, 3).astype(np.int64)
        self.starts = np.r_[0, np.cumsum(self.table[:, 0])]
        self.zstd = zstandard.ZstdDecompressor()

    def keys(self) -> pa.Array:
        self.source.seek(int(self.starts[-1]))
        _, size = struct.unpack("<II", self.source.read(8))
        return pa.ipc.open_stream(self.source.read(size)).read_all()["id"].combine_chunks()

    def document(self, k: int) -> np.ndarray:
        """The ids of document ``k``; a damaged frame raises an error."""
        self.source.seek(int(self.starts[k]))
        raw = self.zstd.decompress(self.source.read(int(self.table[k, 0])), max_output_size=max(1, int(self.table[k, 1])))
        if len(raw) != self.table[k, 1] or xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != self.table[k, 2]:
            raise ValueError(f"frame {k} does not match its checksum")
        return np.frombuffer(raw, "<u4")


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    return tokenizer


class PieceEncoder:
    """Encodes texts piece by piece and keeps the ids of pieces it has met."""

    def __init__(self, path: str) -> None:
        self.tokenizer = _tokenizer(path)
        self.lengths = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, k in self.tokenizer.get_vocab().items():
            self.lengths[k] = len(token)  # one character stands for one byte
        self.table = pieces.PieceTable(lambda new: [pieces.encode_joined(new, self._encode, self.lengths)], [np.uint32])

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text."""
        data, starts = pieces.bytes_of(texts)
        edges, first = pieces.cut(data, starts)
        numbers = self.table.numbers(pieces.binary_array(data, edges))
        ids, counts = self.table.columns[0].take(numbers)
        bounds = np.concatenate([[0], np.cumsum(counts)])[first].tolist()
        return [ids[lo:hi] for lo, hi in zip(bounds, bounds[1:])]


@lru_cache(maxsize=1)
def _encoder(path: str) -> PieceEncoder:
    """The encoder that all tasks of one Python worker share."""
    return PieceEncoder(path)


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = END_ID) -> DataFrame:
    """Write all documents' ids in ascending order of document id; return the manifest.

    The manifest has a row per file: its number in that order, path, documents
    and n_tokens.  Each document ends with ``end_id``, so a null or empty text
    is that id alone.  Null document ids come first; rows that repeat an id
    follow each other.  An empty table gives an empty manifest.
    """
    spark = docs.sparkSession
    work.bound_batches(spark)
    key_type = work.arrow_type(docs, id_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, path, total = None, "", 0
        encoder = _encoder(tokenizer)
        for batch in batches:
            for part in pieces.slices(batch, "text"):
                if writer is None:
                    out, path = files.create(folder, f"tokens-{TaskContext.get().partitionId():06d}.zst")
                    writer = PackedWriter(out)
                for key, own in zip(part.column("id").to_pylist(), encoder.encode(part.column("text"))):
                    ids = np.append(own, np.uint32(end_id))
                    writer.add(key, ids)
                    total += len(ids)
        if writer is not None:
            writer.close(key_type)
            yield pa.RecordBatch.from_pydict({
                "number": pa.array([TaskContext.get().partitionId()], pa.int64()), "path": [path],
                "documents": pa.array([len(writer.keys)], pa.int64()), "n_tokens": pa.array([total], pa.int64())})

    rows = docs.select(F.col(work.quoted(id_col)).alias("id"), work.whole_text(work.quoted(text_col)).alias("text"))
    rows = rows.repartitionByRange(work.shuffle_width(spark), "id").sortWithinPartitions("id")
    written = rows.mapInArrow(run, "number long, path string, documents long, n_tokens long")
    return work.stored(written, f"{folder}/manifest")


def read_tokens(manifest: DataFrame, id_kind: str = "long") -> DataFrame:
    """One row per document of the files: doc_id, start and ids.

    ``start`` counts the ids of all documents before it; ``ids`` holds its own
    as little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = manifest.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                with files.read(path) as source:
                    reader = PackedReader(source)
                    keys = reader.keys()
                    for lo in range(0, len(keys), 256):
                        ids = [reader.document(k) for k in range(lo, min(lo + 256, len(keys)))]
                        starts = start + np.cumsum([0, *map(len, ids)])
                        start = int(starts[-1])
                        yield pa.RecordBatch.from_arrays(
                            [keys.slice(lo, 256), pa.array(starts[:-1], pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())],
                            names=["doc_id", "start", "ids"])

    files_apart = placed.repartition(work.shuffle_width(manifest.sparkSession), "path")
    return files_apart.mapInArrow(run, f"doc_id {id_kind}, start long, ids binary")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document written to token files and read back: its place, length and checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    manifest = write_tokens(docs, work.new_folder(spark, "token-files"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return read_tokens(manifest).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                                        F.crc32("ids").alias("ids_crc32"))
