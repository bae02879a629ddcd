"""Benchmark decontamination with a BM25 index of the test items.

The inverted index holds the test items, which are few beside the training
texts; every passage of every document is a query.  A score is divided by the
item's score for itself, so one threshold serves all items.  Items lie in
blocks with the largest weight of each word per block.  As in block-max WAND,
a block whose maxima cannot reach the threshold is skipped unscored, and common
words alone never make a candidate.  What is retrieved is then verified on
word shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm import work
from wattgrid.llm.shingles import shingle_hashes

K1, B = 1.2, 0.75
#: Least share of an item's own score at which a passage is retrieved.
SCORE = 0.5
#: Least share of an item's shingles that the passage must hold.
OVERLAP = 0.8
SHINGLE = 5
#: Share of an item's score that its commonest words may hold without making it a candidate.
COMMON_SHARE = 0.25
#: Items that share one entry of word maxima.
ITEM_BLOCK = 16
#: Words of test items in one index; larger benchmarks make several, searched in turn.
INDEX_WORDS = 2_000_000
NOT_WORD = r"[^\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class ItemIndex:
    """Postings of one part of the test items, by word and then by item."""

    items: pa.Array
    vocabulary: pa.Array
    starts: np.ndarray  # first posting of each word
    item: np.ndarray
    weight: np.ndarray  # share of the item's own score
    block_starts: np.ndarray
    block: np.ndarray
    block_weight: np.ndarray  # largest weight of the word in the block
    rare: np.ndarray  # words that can make a candidate
    words: list[np.ndarray]  # each item's text as word numbers
    answers: list[np.ndarray]  # each item's answer as word numbers
    stride: int


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lower-case words of all texts, and the text each belongs to."""
    lists = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")), NOT_WORD)
    words = lists.flatten()
    full = pc.greater(pc.binary_length(words), 0)
    return words.filter(full), pc.list_parent_indices(lists).to_numpy()[full.to_numpy(zero_copy_only=False)]


def build_index(items: pa.Table, frequency: dict[str, int], total: int, mean_length: float) -> ItemIndex:
    """Index of (id, text, answer) rows, with document frequencies over all ``total`` items."""
    texts, answers = (items[c].combine_chunks().cast(pa.large_string()) for c in ("text", "answer"))
    both = pc.binary_join_element_wise(pc.fill_null(texts, ""), pc.fill_null(answers, ""), pa.scalar(" ", pa.large_string()))
    words, owner = _words(both)
    encoded = words.dictionary_encode()
    vocabulary, number = encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)
    pairs, counts = np.unique(number * len(items) + owner, return_counts=True)
    word, item = np.divmod(pairs, max(len(items), 1))
    lengths = np.bincount(owner, minlength=len(items))
    df = np.array([frequency[w] for w in vocabulary.to_pylist()], float)
    idf = np.log1p((total - df + 0.5) / (df + 0.5))
    weight = idf[word] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[item] / mean_length))
    weight /= np.bincount(item, weights=weight, minlength=len(items))[item]
    # the commonest words of each item, up to a share of its score, cannot make it a candidate
    order = np.lexsort((-df[word], item))
    begun = np.cumsum(weight[order])
    first = np.r_[True, item[order][1:] != item[order][:-1]]
    base = np.maximum.accumulate(np.where(first, begun - weight[order], 0))
    rare = np.zeros(len(vocabulary), bool)
    rare[word[order][begun - base > COMMON_SHARE]] = True
    size = len(items) // ITEM_BLOCK + 1
    blocks, at = np.unique(word * size + item // ITEM_BLOCK, return_inverse=True)
    block_weight = np.zeros(len(blocks))
    np.maximum.at(block_weight, at, weight)
    every = np.arange(len(vocabulary) + 1)
    text_words, text_owner = _words(texts)
    answer_words, answer_owner = _words(answers)

    def split(found: pa.Array, owners: np.ndarray) -> list[np.ndarray]:
        codes = pc.index_in(found, vocabulary).to_numpy().astype(np.uint64)
        return np.split(codes, np.searchsorted(owners, np.arange(1, len(items))))

    return ItemIndex(items["id"].combine_chunks(), vocabulary, np.searchsorted(word, every), item, weight,
                     np.searchsorted(blocks // size, every), blocks % size, block_weight, rare,
                     split(text_words, text_owner), split(answer_words, answer_owner), max(int(lengths.max(initial=1)), 1))


def _expand(starts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word its postings: the position in ``words``, and the posting."""
    sizes = starts[words + 1] - starts[words]
    row = np.repeat(np.arange(len(words)), sizes)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[words][row]


def _sums(groups: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(groups, return_inverse=True)
    return keys, np.bincount(at, weights=weights, minlength=len(keys))


def search(index: ItemIndex, texts: pa.Array) -> list[tuple[int, int, float, float]]:
    """(text, item, score, overlap) of all verified items, the best passage of each text.

    Passages are twice as long as the longest item and start every item length,
    so every copy of an item lies whole in one.
    """
    words, owner = _words(texts)
    encoded = words.dictionary_encode()
    known = pc.fill_null(pc.index_in(encoded.dictionary, index.vocabulary), -1).to_numpy().astype(np.int64)
    codes = known[encoded.indices.to_numpy()] if len(words) else np.zeros(0, np.int64)
    begins = np.searchsorted(owner, np.arange(len(texts) + 1))
    # passages are numbered through all texts, with an empty one before each text
    counts = -(-np.diff(begins) // index.stride) + 1
    offsets = np.cumsum(counts) - counts + 1
    passage = offsets[owner] + (np.arange(len(codes)) - begins[owner]) // index.stride
    size = len(index.vocabulary)

    def terms(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (passage, word) pairs; a word counts for the passage before its own as well."""
        own = passage[chosen] * size + codes[chosen]
        return np.divmod(np.unique(np.r_[own, own - size]), size)

    at, word = terms(np.flatnonzero((codes >= 0) & index.rare[codes]))
    row, posting = _expand(index.block_starts, word)
    blocks = len(index.items) // ITEM_BLOCK + 1
    keys, bounds = _sums(at[row] * blocks + index.block[posting], index.block_weight[posting])
    open_passages = np.unique(keys[bounds >= SCORE - COMMON_SHARE] // blocks)
    if not len(open_passages):
        return []
    inside = np.isin(passage, np.r_[open_passages, open_passages + 1]) & (codes >= 0)
    at, word = terms(np.flatnonzero(inside))
    row, posting = _expand(index.starts, word)
    keys, scores = _sums(at[row] * len(index.items) + index.item[posting], index.weight[posting])
    found: dict[tuple[int, int], tuple[float, float]] = {}
    for key, score in zip(keys[scores >= SCORE].tolist(), scores[scores >= SCORE].tolist()):
        p, item = divmod(key, len(index.items))
        doc = max(int(np.searchsorted(offsets - 1, p, side="right")) - 1, 0)
        lo = begins[doc] + max(p - offsets[doc], 0) * index.stride
        hi = min(begins[doc] + (p - offsets[doc] + 2) * index.stride, begins[doc + 1])
        part = codes[lo:hi].astype(np.uint64)
        own = np.unique(shingle_hashes(index.words[item], SHINGLE))
        width = min(SHINGLE, len(index.words[item]))
        overlap = float(np.isin(own, shingle_hashes(part, width)).mean()) if len(own) and len(part) >= width else 0.0
        answer = np.unique(index.answers[item])
        answered = not len(answer) or np.isin(answer, part).mean() >= OVERLAP
        if overlap >= OVERLAP and answered and (score, overlap) > found.get((doc, item), (0.0, 0.0)):
            found[doc, item] = (score, overlap)
    return [(doc, item, *values) for (doc, item), values in sorted(found.items())]


def benchmark_matches(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_id_col: str = "item_id", question_col: str = "text", answer_col: str | None = None) -> DataFrame:
    """Rows (document id, item id, score, overlap) for each test item found in a document.

    An item is found if a passage reaches half its BM25 score, holds 0.8 of the
    question's distinct runs of five words (of the whole question if shorter)
    and, where ``answer_col`` is given, 0.8 of the answer's words.  Case and
    punctuation don't count.  Null or empty texts match nothing; repeated ids
    give a row for each of their texts.
    """
    work.bound_batches(docs.sparkSession)
    answer = F.col(work.quoted(answer_col)).cast("string") if answer_col else F.lit(None).cast("string")
    asked = items.select(F.col(work.quoted(item_id_col)).alias("id"),
                         F.col(work.quoted(question_col)).cast("string").alias("text"), answer.alias("answer"))
    asked = asked.where(F.coalesce("text", F.lit("")).rlike(r"[\p{L}\p{N}]"))
    word = F.explode(F.array_distinct(F.split(F.lower(F.concat_ws(" ", "text", "answer")), NOT_WORD)))
    length = F.size(F.split(F.concat_ws(" ", "text", "answer"), NOT_WORD))
    total, all_words = asked.agg(F.count("*"), F.coalesce(F.sum(length), F.lit(0))).first()
    id_type, item_type = work.arrow_type(docs, id_col), work.arrow_type(items, item_id_col)
    kinds = [df.schema[c].dataType.simpleString() for df, c in ((docs, id_col), (items, item_id_col))]
    rows = docs.select(F.col(work.quoted(id_col)).alias("id"), F.col(work.quoted(text_col)).cast("string").alias("text"))
    parts = max(1, -(-all_words // INDEX_WORDS))
    frequency = asked.select(word.alias("word")).groupBy("word").count()
    result = None
    for part in range(parts):
        # one part has a bounded number of words, and so have its postings and frequencies
        own = asked.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part)
        table = own.toArrow()
        known = frequency if parts == 1 else frequency.join(own.select(word.alias("word")).distinct(), "word")
        index = docs.sparkSession.sparkContext.broadcast(
            build_index(table, _Frequencies({r["word"]: r["count"] for r in known.collect()}), total,
                        max(all_words / max(total, 1), 1.0)))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for lo in range(0, batch.num_rows, 512):
                    some = batch.slice(lo, 512)
                    found = search(index.value, some.column("text")) if len(index.value.items) else []
                    doc, item, score, overlap = zip(*found) if found else ((), (), (), ())
                    yield pa.RecordBatch.from_arrays(
                        [some.column("id").take(pa.array(doc, pa.int64())).cast(id_type),
                         index.value.items.take(pa.array(item, pa.int64())).cast(item_type),
                         pa.array(score, pa.float64()), pa.array(overlap, pa.float64())],
                        names=["id", "item", "score", "overlap"])

        found = rows.mapInArrow(run, f"id {kinds[0]}, item {kinds[1]}, score double, overlap double")
        result = found if result is None else result.unionByName(found)
    return result.toDF(id_col, item_id_col, "score", "overlap")


class _Frequencies(dict):
    """Document frequencies; a word that lower-cases otherwise on the JVM counts as rare."""

    def __missing__(self, word: str) -> int:
        return 1


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      **columns) -> DataFrame:
    """The rows of ``docs``, all columns, in which no test item was found.

    Each row goes by its own text, also where ids are null or repeat.
    """
    rows = work.numbered_rows(docs, "benchmark-rows")
    texts = rows.select("row_number", F.col("row").getField(text_col).alias("text"))
    found = benchmark_matches(texts, items, "row_number", "text", **columns).select("row_number").distinct()
    # once stored, its size is known: a small table is sent to the rows, which then need no shuffle
    found = work.stored(found, work.new_folder(docs.sparkSession, "benchmark-leaks"))
    return rows.join(found, "row_number", "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return benchmark_matches(spark.read.parquet(f"{data_dir}/documents.parquet"),
                             spark.read.parquet(f"{data_dir}/benchmark.parquet"))
