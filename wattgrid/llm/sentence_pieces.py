"""Sentence-piece encoding that keeps each token's place in the original text, and decoding.

A text is normalised first: the longest rule of the model's compiled character
map that fits at a place replaces what it covers, and white space becomes a
mark of its own.  Each normalised byte remembers where it comes from, so every
piece is led back to the bytes of the original text that it stands for.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm import pieces, work

MODEL = "piece_bpe_32k.model"
#: The mark that stands for a space in normalised texts.
MARK = "▁"
_MARK = MARK.encode()


class CharacterMap:
    """Replacement rules compiled to a double array: a trie whose units hold label, offset and leaf in 32 bits.

    The blob holds the trie's size in bytes, its units, and the replacements,
    each ended by a zero byte.
    """

    def __init__(self, blob: bytes) -> None:
        size = int.from_bytes(blob[:4], "little") if blob else 0
        self.units = np.frombuffer(blob[4:4 + size], "<u4").tolist()
        self.replacements = blob[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest rule that fits at ``at``, and what it puts there."""
        found = None
        if not self.units:
            return found
        unit = self.units[0]
        node = (unit >> 10) << ((unit & 0x200) >> 6)
        for k in range(at, len(text)):
            node ^= text[k]
            if node >= len(self.units):
                break
            unit = self.units[node]
            if unit & 0x800000FF != text[k]:
                break
            node ^= (unit >> 10) << ((unit & 0x200) >> 6)
            if unit & 0x100:
                begin = self.units[node] & 0x7FFFFFFF
                found = k + 1 - at, self.replacements[begin:self.replacements.index(0, begin)]
        return found


class SentencePieces:
    """A model with what alignment needs: its character map and the normalised length of each id."""

    def __init__(self, proto: bytes) -> None:
        from sentencepiece import sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto.FromString(proto)
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=proto)
        self.rules, self.marks = spec.normalizer_spec, CharacterMap(spec.normalizer_spec.precompiled_charsmap)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.lengths = np.array([1 if p.type == kinds.BYTE else len(p.piece.encode()) for p in spec.pieces], np.int64)
        self.suffix = spec.trainer_spec.treat_whitespace_as_suffix
        # texts may be cut before a space if nothing but the mark changes and no piece reaches over a mark
        self.by_piece = (not self.marks.units and self.rules.add_dummy_prefix and self.rules.escape_whitespaces
                         and not self.rules.remove_extra_whitespaces and not self.suffix
                         and spec.trainer_spec.byte_fallback and all(MARK not in p.piece.lstrip(MARK) for p in spec.pieces)
                         and not any(p.type == kinds.USER_DEFINED for p in spec.pieces))
        # a piece's bytes in the original, where a mark is one space
        self.widths = self.lengths - 2 * np.array([p.piece.count(MARK) for p in spec.pieces])
        self.table = pieces.PieceTable(self._learn, [np.uint32, np.int64])

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes and the end the place in ``text`` it comes from."""
        trim, out, source = self.rules.remove_extra_whitespaces, bytearray(), []

        def put(piece: bytes, at: int) -> None:
            if self.rules.escape_whitespaces:
                piece = piece.replace(b" ", _MARK)
            out.extend(piece)
            source.extend([at] * len(piece))

        at, steps = 0, []
        while at < len(text):
            rule = self.marks.longest(text, at)
            if rule is None:
                first = text[at]
                size = 1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4
                rule = size, text[at:at + size]
            steps.append((at, rule[1]))
            at += rule[0]
        while trim and steps and steps[0][1] == b" ":
            steps.pop(0)
        end = len(text)
        if not steps:
            return b"", np.array([end])
        if self.rules.add_dummy_prefix and not self.suffix:
            put(b" ", steps[0][0])
        spaced = trim
        for at, piece in steps:
            if spaced:
                piece = piece.lstrip(b" ")
            if piece:
                put(piece, at)
                spaced = trim and piece.endswith(b" ")
        last = _MARK if self.rules.escape_whitespaces else b" "
        while trim and out.endswith(last):
            del out[-len(last):]
            end = source[len(out)]
            del source[len(out):]
        if self.rules.add_dummy_prefix and self.suffix:
            put(b" ", end)
        return bytes(out), np.array([*source, end])

    def align(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text, and where each one's bytes end in it."""
        ids = np.array(self.processor.encode(text), np.int64)
        lengths = self.lengths[ids]
        if (ids == self.processor.unk_id()).any():  # an unknown piece is as long as its own text
            lengths = np.array([len(p.encode()) if i == self.processor.unk_id() else n for i, p, n in
                                zip(ids.tolist(), self.processor.encode(text, out_type=str), lengths.tolist())])
        source = self.normalise(text.encode())[1]
        return ids, source[np.cumsum(lengths)]

    def _learn(self, new: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of new pieces and the width of each; all begin with the space that the model puts first."""
        def encode(texts: list[str]) -> list[np.ndarray]:
            return [np.array(ids, np.int64) for ids in self.processor.encode([t[1:] for t in texts], num_threads=1)]

        ids, counts = pieces.encode_joined(new, encode, self.widths, apart=_MARK)
        widths = self.widths[ids]
        for k in [k for k, piece in enumerate(new) if _MARK in piece]:
            at = counts[:k].sum()
            widths[at:at + counts[k]] = np.diff(self.align(new[k][1:].decode())[1] + 1, prepend=0)
        return [(ids, counts), (widths, counts)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts, the offset at which each one's bytes end in its text, and where each text's ids begin."""
        if not self.by_piece:
            found = [self.align(text) for text in texts.to_pylist()]
            begins = np.cumsum([0, *(len(ids) for ids, _ in found)])
            return *(np.concatenate([np.zeros(0, np.int64), *part]) for part in zip(*found)), begins
        spaced = prefixed(texts)
        data, starts = pieces.bytes_of(spaced)
        edges, first = pieces.cut(data, starts)
        numbers = self.table.numbers(pieces.binary_array(data, edges))
        ids, counts = self.table.columns[0].take(numbers)
        widths, _ = self.table.columns[1].take(numbers)
        begins = np.concatenate([[0], np.cumsum(counts)])[first]
        ends = np.cumsum(widths) - np.repeat(starts[:-1], np.diff(begins)) - 1
        return ids, ends, begins


def prefixed(texts: pa.Array) -> pa.Array:
    """Each text with the space that the model puts before it; an empty one stays empty."""
    texts = texts.cast(pa.large_string())
    empty = pc.equal(pc.binary_length(texts), 0)
    space = pc.if_else(empty, pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string()))
    return pc.binary_join_element_wise(space, texts, pa.scalar("", pa.large_string()))


@lru_cache(maxsize=2)
def load_model(path: str) -> SentencePieces:
    """The model that all tasks of one Python worker share."""
    with open(path, "rb") as file:
        return SentencePieces(file.read())


def with_ends(values: np.ndarray, begins: np.ndarray, first: np.ndarray | int, last: np.ndarray | int) -> np.ndarray:
    """The values of each text between ``first`` and ``last``."""
    texts = len(begins) - 1
    out = np.empty(len(values) + 2 * texts, values.dtype)
    shift = np.repeat(2 * np.arange(texts) + 1, np.diff(begins))
    out[np.arange(len(values)) + shift] = values
    out[begins[:-1] + 2 * np.arange(texts)] = first
    out[begins[1:] + 2 * np.arange(texts) + 1] = last
    return out


def _encode(model: str, id_type: pa.DataType):
    """Task function: ids of each text, and where each token lies in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = load_model(model)
        for batch in batches:
            for part in pieces.slices(batch, "text"):
                texts = part.column("text")
                ids, ends, begins = own.encode(texts)
                starts = np.concatenate([[0], ends[:-1]])[:len(ends)]
                starts[begins[:-1][np.diff(begins) > 0]] = 0
                size = pc.binary_length(texts).to_numpy(zero_copy_only=False)
                ids = with_ends(ids, begins, own.processor.bos_id(), own.processor.eos_id()).astype("<u4")
                at = begins + 2 * np.arange(len(begins))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").cast(id_type), pieces.binary_array(ids.view(np.uint8), 4 * at).cast(pa.binary()),
                     pieces.by_text(with_ends(starts, begins, 0, size), at, pa.int32()),
                     pieces.by_text(with_ends(ends, begins, 0, size), at, pa.int32())], names=["id", "ids", "starts", "ends"])
    return run


def _decode(model: str):
    """Task function: adds the text that the column ``ids`` gives."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = load_model(model).processor
        for batch in batches:
            texts = [processor.decode(np.frombuffer(ids, "<u4").tolist()) for ids in batch.column("ids").to_pylist()]
            yield batch.append_column("decoded", pa.array(texts, pa.string()))
    return run


def _rows(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, str]:
    work.bound_batches(docs.sparkSession)
    rows = docs.select(F.col(work.quoted(id_col)).alias("id"), work.whole_text(work.quoted(text_col)).alias("text"))
    return rows, f"id {docs.schema[id_col].dataType.simpleString()}, ids binary, starts array<int>, ends array<int>"


def encode(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``ids``, and ``starts`` and ``ends`` of each token's bytes in the text.

    ``ids`` are little-endian unsigned 32-bit integers with the model's begin
    and end ids, which cover no bytes.  The space that a model puts before a
    text covers none either, and the bytes of a character that falls apart
    into byte tokens each have their own.  Null counts as empty, and an empty
    text has only the begin and end ids.
    """
    rows, columns = _rows(docs, id_col, text_col)
    return rows.mapInArrow(_encode(model, work.arrow_type(docs, id_col)), columns).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text that its ids give."""
    columns = ", ".join(f"{work.quoted(f.name)} {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(_decode(model), f"{columns}, decoded string")


def round_trip(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What :func:`encode` and then :func:`decode` give, with one Python worker per task for both."""
    there, back = _encode(model, work.arrow_type(docs, id_col)), _decode(model)
    rows, columns = _rows(docs, id_col, text_col)
    return rows.mapInArrow(lambda batches: back(there(batches)), f"{columns}, decoded string").withColumnRenamed("id", id_col)


def document_sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded as sentence pieces and decoded again, with digests of both."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    return round_trip(spark.read.parquet(f"{data_dir}/documents.parquet"), model).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
