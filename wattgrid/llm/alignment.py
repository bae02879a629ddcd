"""Which tokens of two tokenizers stand for the same bytes, in every document and over the whole corpus.

Each tokenizer gives an incidence matrix of tokens by bytes.  The product of
one with the other's transpose, row by row as Gustavson forms it, links all
tokens that overlap.  Where tokens of both end together a group ends; the
product of the token-by-group matrices links all tokens that share a group.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm import packed, pieces, sentence_pieces, work

#: Most id pairs whose counts every task knows.  Any other pair has less than this part of all links.
FREQUENT = 1 << 18
PAIRS = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int32())]))
PAIRS_DDL = "array<struct<a: int, b: int, times: int>>"


@dataclass(frozen=True)
class Incidence:
    """A sparse matrix of ones in compressed rows: where each row begins, and its columns."""

    begins: np.ndarray
    columns: np.ndarray
    width: int

    def transposed(self) -> Incidence:
        rows = np.repeat(np.arange(len(self.begins) - 1), np.diff(self.begins))
        order = np.argsort(self.columns, kind="stable")
        return Incidence(np.searchsorted(self.columns[order], np.arange(self.width + 1)), rows[order], len(self.begins) - 1)

    def times(self, other: Incidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows, columns and values of the product: each row gathers the rows of ``other`` that its columns name."""
        sizes = np.diff(other.begins)[self.columns]
        rows = np.repeat(np.repeat(np.arange(len(self.begins) - 1), np.diff(self.begins)), sizes)
        keys = np.sort(rows * other.width + other.columns[pieces.expand(other.begins[self.columns], sizes)], kind="stable")
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        return *np.divmod(keys[first], max(other.width, 1)), np.diff(first, append=len(keys))


def token_bytes(ends: np.ndarray) -> Incidence:
    """Tokens by bytes, for tokens that follow each other and end at ``ends``."""
    size = int(ends[-1]) if len(ends) else 0
    return Incidence(np.concatenate([[0], ends]), np.arange(size), size)


class Alignment:
    """Two tokenizers, and the tokens, groups and links of every piece of text they have met."""

    def __init__(self, byte_level: str, sentence: str) -> None:
        self.a, self.b = packed._tokenizer(byte_level), sentence_pieces.load_model(sentence)
        self.a_lengths = np.zeros(self.a.get_vocab_size(), np.int64)
        for token, k in self.a.get_vocab().items():
            self.a_lengths[k] = len(token)  # one character stands for one byte
        size = max(len(self.a_lengths), len(self.b.widths))
        self.decimal = pa.array([str(k) for k in range(size)], pa.large_string())
        # ids of a, ids of b, groups, links by overlap, links by group; and the groups as text
        self.table = pieces.PieceTable(self._learn, [np.int32, np.int32, np.int8, np.int64, np.int64, np.uint8], share=4)

    def _encode_a(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.int64) for x in self.a.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_b(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self.b.processor.encode([t[1:] for t in texts], num_threads=1)]

    def _groups(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The ids of each group in decimal, comma-separated."""
        lists = pa.LargeListArray.from_arrays(pa.array(bounds, pa.int64()), self.decimal.take(pa.array(ids)))
        return pc.binary_join(lists, pa.scalar(",", pa.large_string()))

    def _learn(self, new: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        """All columns of new pieces.  One whose bytes the second tokenizer changes gets the group -1 and nothing else."""
        mark = sentence_pieces.MARK.encode()
        good = np.fromiter((mark not in piece for piece in new), bool, len(new))
        if not good.all():
            found = iter(zip(*[self._split(*column) for column in self._learn([p for p, ok in zip(new, good) if ok])]))
            nothing = [np.zeros(0, np.int64)] * 2 + [np.array([-1])] + [np.zeros(0, np.int64)] * 3
            rows = [next(found) if ok else nothing for ok in good]
            return [(np.concatenate(column), np.array([len(x) for x in column])) for column in zip(*rows)]
        if not new:
            return [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * 6
        a, a_counts = pieces.encode_joined(new, self._encode_a, self.a_lengths)
        b, b_counts = pieces.encode_joined(new, self._encode_b, self.b.widths)
        a_ends, b_ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b.widths[b])
        piece_ends = np.cumsum([len(piece) for piece in new])
        ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        per_piece = np.diff(np.searchsorted(ends, piece_ends, side="right"), prepend=0)
        links = token_bytes(a_ends).times(token_bytes(b_ends).transposed())
        a_group, b_group = (Incidence(np.arange(len(x) + 1), np.searchsorted(ends, x), len(ends)) for x in (a_ends, b_ends))
        shared = a_group.times(b_group.transposed())

        def coded(product) -> tuple[np.ndarray, np.ndarray]:
            """Id pairs of linked tokens, and how many links each piece has."""
            of_piece = np.searchsorted(piece_ends, a_ends[product[0]])
            return a[product[0]] << 32 | b[product[1]], np.bincount(of_piece, minlength=len(new))

        bounds = [np.concatenate([[0], np.searchsorted(x, ends, side="right")]) for x in (a_ends, b_ends)]
        text = pc.binary_join_element_wise(self._groups(a, bounds[0]), self._groups(b, bounds[1]), pa.scalar("|", pa.large_string()))
        text = pc.binary_join_element_wise(text, pa.scalar("", pa.large_string()), pa.scalar(";", pa.large_string()))
        text, starts = pieces.bytes_of(text)
        sizes = np.diff(starts[np.concatenate([[0], np.cumsum(per_piece)])])
        return [(a, a_counts), (b, b_counts), (np.ones(len(ends), np.int8), per_piece), coded(links), coded(shared), (text, sizes)]

    @staticmethod
    def _split(values: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
        return np.split(values, np.cumsum(sizes)[:-1]) if len(sizes) else []

    def align(self, texts: pa.Array, shared_groups: bool = False) -> dict[str, pa.Array]:
        """Columns n_a, n_b, n_groups, n_links, groups and pairs for each text."""
        data, starts = pieces.bytes_of(sentence_pieces.prefixed(texts))
        edges, first = pieces.cut(data, starts)
        numbers, columns = self.table.numbers(pieces.binary_array(data, edges)), self.table.columns
        flags, counts = columns[2].take(numbers)
        owner = np.repeat(np.arange(len(texts)), np.diff(first))
        fits = np.bincount(np.repeat(owner, counts)[flags < 0], minlength=len(texts)) == 0
        numbers, owner = numbers[fits[owner]], owner[fits[owner]]

        def per_text(sizes: np.ndarray) -> np.ndarray:
            return np.bincount(owner, weights=sizes, minlength=len(texts)).astype(np.int64)

        n_a, n_b, n_groups = (per_text(np.diff(c.starts[:c.count + 1])[numbers]) for c in columns[:3])
        links, sizes = columns[4 if shared_groups else 3].take(numbers)
        order = np.lexsort((links, of_text := np.repeat(owner, sizes)))
        links, of_text = links[order], of_text[order]
        distinct = np.flatnonzero((np.diff(links, prepend=-1) != 0) | (np.diff(of_text, prepend=-1) != 0))
        times = np.diff(distinct, append=len(links))
        pairs = pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in (links[distinct] >> 32, links[distinct] & 0xFFFFFFFF, times)],
                                           fields=list(PAIRS.value_type))
        text, text_sizes = columns[5].take(numbers)
        bounds = np.concatenate([[0], np.cumsum(per_text(text_sizes))])
        groups = pc.binary_slice(pieces.binary_array(text, bounds).cast(pa.binary()), 0, -1)  # without the last semicolon
        return {"n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(n_groups), "n_links": pa.array(per_text(sizes)),
                "groups": groups.cast(pa.string()),
                "pairs": pa.ListArray.from_arrays(pa.array(np.searchsorted(of_text[distinct], np.arange(len(texts) + 1)), pa.int32()), pairs)}


@lru_cache(maxsize=1)
def _alignment(byte_level: str, sentence: str) -> Alignment:
    """The tokenizers that all tasks of one Python worker share."""
    return Alignment(byte_level, sentence)


def align_tokens(docs: DataFrame, byte_level: str, sentence: str, id_col: str = "doc_id", text_col: str = "text",
                 shared_groups: bool = False) -> DataFrame:
    """One row per document: its id, n_a, n_b, n_groups, n_links, ``groups`` and ``pairs``.

    Both tokenizers encode a space and the text: the byte-level one as it is, the
    sentence-piece one by putting the space there itself.  ``groups`` is
    ``a1,a2|b1;a3|b2,b3``, the ids of both in each group.  ``pairs`` lists the
    distinct linked id pairs with their number of links; a link joins two tokens
    with a common byte, or with ``shared_groups`` two tokens of one group.
    Null and empty texts have no tokens, nor have texts that the second
    tokenizer does not keep as they are (those with its space mark).
    """
    work.bound_batches(docs.sparkSession)
    kind, id_type = docs.schema[id_col].dataType.simpleString(), work.arrow_type(docs, id_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _alignment(byte_level, sentence)
        for batch in batches:
            for part in pieces.slices(batch, "text", 1 << 20):
                found = own.align(part.column("text"), shared_groups)
                yield pa.RecordBatch.from_pydict({"id": part.column("id").cast(id_type), **found})

    rows = docs.select(F.col(work.quoted(id_col)).alias("id"), work.whole_text(work.quoted(text_col)).alias("text"))
    found = rows.mapInArrow(run, f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, pairs {PAIRS_DDL}")
    return found.withColumnRenamed("id", id_col)


def _known_counts(keys: np.ndarray, counts: np.ndarray, best: np.ndarray):
    """Task function: sums over pairs with known counts, and all other pairs as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = batch.column("pairs")
            a, b, times = (pairs.flatten().field(k).to_numpy().astype(np.int64) for k in range(3))
            row = pc.list_parent_indices(pairs).to_numpy()
            at = np.minimum(np.searchsorted(keys, code := a << 32 | b), len(keys) - 1)
            known = keys[at] == code
            sums = [np.bincount(row[known], weights=(value[at] * times)[known], minlength=len(batch)).astype(np.int64) for value in (best, counts)]
            others = pa.ListArray.from_arrays(pa.array(np.searchsorted(row[~known], np.arange(len(batch) + 1)), pa.int32()),
                                              pairs.flatten().filter(pa.array(~known)))
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, sums), others],
                                             names=["row", "n_best", "count_sum", "others"])
    return run


def score_links(aligned: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """``aligned`` without its pairs, with ``n_best`` and ``count_sum`` of each row.

    The count of an id pair is its number of links in all rows.  ``count_sum``
    adds it up over a row's links; ``n_best`` counts the links whose pair has the
    highest count of all with the same second id, ties included.  Tasks know the
    counts of frequent pairs, at most ``frequent`` by arithmetic; the others, each
    with a small part of all links, are joined.
    """
    spark, folder = aligned.sparkSession, work.new_folder(aligned.sparkSession, "token-links")
    rows = work.stored(aligned.withColumn("row", F.monotonically_increasing_id()), f"{folder}/rows")
    counts = rows.select(F.inline("pairs")).groupBy("a", "b").agg(F.sum("times").alias("n"))
    counts = work.stored(counts, f"{folder}/counts")
    highest = counts.groupBy("b").agg(F.max("n").alias("highest"))
    counts = counts.join(highest, "b").select("a", "b", "n", (F.col("n") == F.col("highest")).alias("best"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    known = counts.where(F.col("n") * frequent > total).toArrow()
    keys = known["a"].to_numpy().astype(np.int64) << 32 | known["b"].to_numpy()
    order = np.argsort(keys)
    table = [keys[order], known["n"].to_numpy()[order], known["best"].to_numpy()[order].astype(np.int64)]
    if not len(keys):  # an entry that no pair equals
        table = [np.array([-1]), np.zeros(1, np.int64), np.zeros(1, np.int64)]
    sums = rows.select("row", "pairs").mapInArrow(_known_counts(*table), f"row long, n_best long, count_sum long, others {PAIRS_DDL}")
    sums = work.stored(sums, f"{folder}/sums")
    rare = counts.where(F.col("n") * frequent <= total)
    rest = sums.select("row", F.inline("others")).join(rare, ["a", "b"]).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("times")).alias("count_sum"))
    sums = sums.select("row", "n_best", "count_sum").unionByName(rest).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.drop("pairs").join(sums, "row").drop("row")


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level and sentence-piece tokens of every document aligned, with links weighed over all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(folder, packed.TOKENIZER),
                           os.path.join(folder, sentence_pieces.MODEL))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return score_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest.alias("groups_sha256"), "pairs")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
