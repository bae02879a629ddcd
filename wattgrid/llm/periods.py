"""Periodic runs of words: the same few words over and over, found by their suffixes.

Two places whose suffixes share many words, at a distance within what they
share, begin a repetition.  Suffixes are sorted, and neighbours united by
decreasing common prefix, as Kruskal joins edges.  Each class keeps its
positions in order; whenever a union makes two positions neighbours, their
distance is a period of the words from the first one on.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.llm import pieces, work

#: A run has at least this many words, and its period this many times.
LEAST_WORDS, LEAST_TIMES = 6, 4
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words of all texts, runs without ASCII white space, and where each text's words begin."""
    data, starts = pieces.bytes_of(texts)
    lists = pc.ascii_split_whitespace(pieces.binary_array(data, starts).cast(pa.large_string()))
    words = lists.flatten()
    full = pc.greater(pc.binary_length(words), 0)
    owner = pc.list_parent_indices(lists).to_numpy()[full.to_numpy(zero_copy_only=False)]
    return words.filter(full), np.searchsorted(owner, np.arange(len(texts) + 1))


def suffix_ranks(words: np.ndarray, text: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, .. words; equal ranks stand for equal words.

    Suffixes end with their text and never equal those of another.  Each round
    sorts only suffixes that still share their rank.  The last array has no
    equal ranks left.  All have one more entry, for the end.
    """
    size = len(words)
    keys = text * (int(words.max(initial=0)) + 1) + words
    order = np.argsort(keys, kind="stable")
    found, rank, reach = [], np.full(size + 1, -1, np.int64), 1
    new = np.diff(keys[order], prepend=-1) != 0
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(size), 0))
    found.append(rank)
    while True:
        order = order[~new | ~np.r_[new[1:], True]]
        if not len(order):
            return found
        own = rank[order]
        after = np.minimum(order + reach, size)
        second = np.where(text[np.minimum(after, size - 1)] == text[order], rank[after], -1)
        order = order[np.lexsort((second, own))]
        own, after = rank[order], np.minimum(order + reach, size)
        second = np.where(text[np.minimum(after, size - 1)] == text[order], rank[after], -1)
        first = np.diff(own, prepend=-1) != 0
        new = first | (np.diff(second, prepend=-2) != 0)
        place = np.arange(len(order))
        start = np.maximum.accumulate(np.where(first, place, 0))
        rank = rank.copy()
        rank[order] = own + np.maximum.accumulate(np.where(new, place, 0)) - start
        found.append(rank)
        reach *= 2


def common_words(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the suffixes at ``a`` and ``b`` share."""
    shared, end = np.zeros(len(a), np.int64), len(ranks[0]) - 1
    for k in reversed(range(len(ranks))):
        left, right = np.minimum(a + shared, end), np.minimum(b + shared, end)
        shared += (ranks[k][left] == ranks[k][right]).astype(np.int64) << k
    return shared


def unite(pairs: Iterator[tuple[int, int, int]], times: int) -> list[tuple[int, int, int]]:
    """(start, distance, shared) of neighbours in one class whose distance fits ``times`` times.

    ``pairs`` are neighbouring suffixes (a, b, shared words) by decreasing
    number of shared words.  The smaller class goes into the larger one.
    """
    owner: dict[int, int] = {}
    members: dict[int, list[int]] = {}
    seeds = []

    def find(x: int) -> int:
        root = x
        while (up := owner.get(root, root)) != root:
            root = up
        while x != root:
            owner[x], x = root, owner.get(x, x)
        return root

    for a, b, shared in pairs:
        a, b = find(a), find(b)
        small, large = members.pop(a, None) or [a], members.pop(b, None) or [b]
        if len(small) > len(large):
            a, b, small, large = b, a, large, small
        owner[a] = b
        farthest = shared // (times - 1)
        added = set(small) if len(small) > 1 else ()
        for x in small:
            at = bisect_left(large, x)
            large.insert(at, x)
        for x in small:
            at = bisect_left(large, x)
            if at and x - large[at - 1] <= farthest and large[at - 1] not in added:
                seeds.append((large[at - 1], x - large[at - 1], shared))
            if at + 1 < len(large) and large[at + 1] - x <= farthest and large[at + 1] not in added:
                seeds.append((x, large[at + 1] - x, shared))
        members[b] = large
    return seeds


def runs_of(words: np.ndarray, begins: np.ndarray, least: int = LEAST_WORDS, times: int = LEAST_TIMES) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and period; starts count through all texts."""
    none = np.zeros((0, 3), np.int64)
    if not len(words):
        return none
    text = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    ranks = suffix_ranks(words.astype(np.int64), text)
    shared = min(max(least - p, (times - 1) * p) for p in range(1, least + 1))
    level = min(shared.bit_length() - 1, len(ranks) - 1)
    order = np.argsort(ranks[-1][:-1])
    same = ranks[level][order[1:]] == ranks[level][order[:-1]]
    a, b = order[:-1][same], order[1:][same]
    common = common_words(ranks, a, b)
    picked = np.flatnonzero(common >= shared)
    picked = picked[np.argsort(-common[picked], kind="stable")]
    seeds = np.array(unite(zip(a[picked].tolist(), b[picked].tolist(), common[picked].tolist()), times), np.int64).reshape(-1, 3)
    start, period, length = seeds[:, 0], seeds[:, 1], seeds[:, 1] + seeds[:, 2]
    before = np.maximum(start - 1, 0)
    first = (start == begins[text[start]]) | (words[before] != words[before + period])
    full = first & (length >= np.maximum(least, times * period))
    runs = np.column_stack([start, length, period])[full]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))] if len(runs) else none


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = LEAST_WORDS,
              times: int = LEAST_TIMES) -> DataFrame:
    """One row per document: its id, ``n_words``, ``runs`` and ``collapsed``.

    A run is a stretch of words that repeats its smallest period at least
    ``times`` times over at least ``least`` words, and that no neighbouring word
    continues; ``runs`` lists start (a word number), length and period by start
    and period.  ``collapsed`` is the text with only the first period of each run
    left, its words joined by single spaces.  Null counts as empty, which has no
    words and no runs.
    """
    work.bound_batches(docs.sparkSession)
    kind, id_type = docs.schema[id_col].dataType.simpleString(), work.arrow_type(docs, id_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces.slices(batch, "text"):
                words, begins = words_of(part.column("text"))
                runs = runs_of(words.dictionary_encode().indices.to_numpy(zero_copy_only=False), begins, least, times)
                start, length, period = runs.T
                again = np.zeros(len(words) + 1, np.int64)  # how many runs repeat each word
                np.add.at(again, start + period, 1)
                np.add.at(again, start + length, -1)
                kept = np.cumsum(again)[:-1] == 0
                ends = np.concatenate([[0], np.cumsum(kept)])[begins]
                left = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.filter(pa.array(kept)))
                of_text = np.searchsorted(start, begins)
                own = np.searchsorted(begins, start, side="right") - 1
                found = pa.StructArray.from_arrays([pa.array(start - begins[own]), pa.array(length), pa.array(period)],
                                                   fields=list(RUN_TYPE))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").cast(id_type), pa.array(np.diff(begins), pa.int64()),
                     pa.ListArray.from_arrays(pa.array(of_text, pa.int32()), found),
                     pc.binary_join(left, pa.scalar(" ", pa.large_string())).cast(pa.string())], names=["id", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col(work.quoted(id_col)).alias("id"), work.whole_text(work.quoted(text_col)).alias("text"))
    found = rows.mapInArrow(run, f"id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, "
                                 "collapsed string")
    return found.withColumnRenamed("id", id_col)


def summarise_runs(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document the number of runs, the run with most repetitions, and digests of all runs and of the collapsed text.

    Of equally many repetitions the smallest start counts, then the smallest
    period; without runs the four columns of that run are null.
    """
    def more(best, run):
        return F.when(best.isNull() | (run.length * best.period > best.length * run.period), run).otherwise(best)

    first = F.lit(None).cast("struct<start: long, length: long, period: long>")
    rows = found.select(F.col(work.quoted(id_col)), "runs", "collapsed", F.aggregate("runs", first, more).alias("best"))
    lines = F.transform("runs", lambda r: F.concat(r.start.cast("string"), F.lit(","), r.length.cast("string"), F.lit(","),
                                                   r.period.cast("string"), F.lit("\n")))
    return rows.select(
        F.col(work.quoted(id_col)), F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
