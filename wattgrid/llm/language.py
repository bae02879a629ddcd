"""Language identification by word: script ranges, then a Viterbi path.

A naive Bayes model over letter n-grams gives each word a score per language.
The word's script first rules out languages never written in it.  The best
path through a document's words, with a penalty for each switch of language,
labels spans; the language that covers most letters labels the document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm import work

#: About how many labelled documents of each language the model is fitted on.
SAMPLE_PER_LANGUAGE = 2000
#: N-gram lengths, and the number of hash buckets that they share.
ORDERS = (1, 2, 3, 4)
BUCKETS = 1 << 16
#: Cost of a change of language between two words, in nats.
SWITCH_PENALTY = 12.0
#: The worst score a word can give a language, so no single word decides.
FLOOR = -6.0
UNDETERMINED = "und"

#: First code points of Unicode ranges, with the script that begins there.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "other_indic"), (0x0E00, "thai"),
    (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"),
    (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"),
    (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "latin"), (0xFB07, "other"),
    (0xFF21, "latin"), (0xFF5B, "other"), (0x20000, "han"), (0x323B0, "other"),
]
SCRIPT_STARTS = np.array([start for start, _ in SCRIPTS])
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
SCRIPT_IDS = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])

NOT_LETTERS = r"[^\p{L}\p{M}]+"


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of n-gram buckets, and of scripts, for each language."""

    languages: list[str]
    grams: np.ndarray  # (BUCKETS, languages), float32
    scripts: np.ndarray  # (scripts, languages), bool: the language is written in it


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words, each between zeros, and where each word begins."""
    joined = "\0" + "\0".join(words.to_pylist()) + "\0"
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    return points, np.flatnonzero(points == 0)[:-1]


def _gram_buckets(points: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the n-gram at each position, and whether it stays within a word.

    The zeros around a word belong to its n-grams, so beginnings and endings
    count as such.
    """
    size = len(points) - order + 1
    if size <= 0:
        return np.zeros(0, np.int64), np.zeros(0, bool)
    code = np.full(size, order, np.uint64)
    within = np.ones(size, bool)
    for k in range(order):
        part = points[k:k + size]
        code = (code ^ part) * np.uint64(0x9E3779B97F4A7C15)
        code ^= code >> np.uint64(29)
        if 0 < k < order - 1 or order == 1:
            within &= part != 0
    return (code & np.uint64(BUCKETS - 1)).astype(np.int64), within


def _words(texts: pa.Array) -> pa.ListArray:
    """Lower-case runs of letters of each text, with empty strings at its ends."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    return pc.split_pattern_regex(pc.utf8_lower(texts), NOT_LETTERS)


def _count_grams(languages: list[str]):
    """Task function: (language, bucket, count) and (language, -1 - script, count)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), BUCKETS + len(SCRIPT_NAMES)), np.int64)
        for batch in batches:
            lang = np.array([languages.index(x) for x in batch.column("lang").to_pylist()])
            lists = _words(batch.column("text"))
            flat = lists.flatten()
            owner = lang[pc.list_parent_indices(lists).to_numpy()]
            for code in np.unique(owner):
                words = flat.filter(pa.array(owner == code))
                words = words.filter(pc.greater(pc.binary_length(words), 0))
                if not len(words):
                    continue
                points, starts = _letters(words)
                for order in ORDERS:
                    buckets, within = _gram_buckets(points, order)
                    counts[code, :BUCKETS] += np.bincount(buckets[within], minlength=BUCKETS)
                scripts = SCRIPT_IDS[np.searchsorted(SCRIPT_STARTS, points[starts + 1], side="right") - 1]
                counts[code, BUCKETS:] += np.bincount(scripts, minlength=len(SCRIPT_NAMES))
        where = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({"code": pa.array(where[0], pa.int64()), "bucket": pa.array(where[1], pa.int64()),
                                          "n": pa.array(counts[where], pa.int64())})

    return run


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit the model on a bounded sample of labelled documents.

    Of each language about ``sample_per_language`` documents are taken, chosen
    by a hash of their text, so memory and time stay the same at every size.
    Rows without text or label are left out.  Without labelled rows the model
    has no language, and every document stays undetermined.  Only the n-gram
    table (buckets times languages) reaches the driver.
    """
    spark = labelled.sparkSession
    rows = labelled.select(F.col(work.quoted(lang_col)).cast("string").alias("lang"),
                           F.col(work.quoted(text_col)).cast("string").alias("text")).where("lang is not null and text is not null")
    totals = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(totals)
    counts = np.zeros((BUCKETS + len(SCRIPT_NAMES), len(languages)))
    if languages:
        share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, sample_per_language / totals[lang]))])
        chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
        grams = chosen.mapInArrow(_count_grams(languages), "code long, bucket long, n long")
        for r in [grams.groupBy("code", "bucket").agg(F.sum("n").alias("n")).toPandas()]:
            counts[r["bucket"].to_numpy(int), r["code"].to_numpy(int)] = r["n"]
    grams, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    share_of_script = scripts / np.maximum(scripts.sum(axis=0), 1)
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32), share_of_script >= 0.001)


def _word_scores(model: LanguageModel, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Log posterior of each language for each distinct word, not below FLOOR, and whether any language uses its script.

    The word's script narrows the candidates; if no language uses it, the word
    says nothing and all scores are zero.
    """
    points, starts = _letters(words)
    total = np.zeros((len(words), len(model.languages)), np.float64)
    owner = np.searchsorted(starts, np.arange(len(points)), side="right") - 1
    for order in ORDERS:
        buckets, within = _gram_buckets(points, order)
        at = np.flatnonzero(within)
        for k in range(len(model.languages)):
            total[:, k] += np.bincount(owner[at], weights=model.grams[buckets[at], k], minlength=len(words))
    scripts = SCRIPT_IDS[np.searchsorted(SCRIPT_STARTS, points[starts + 1], side="right") - 1]
    candidates = model.scripts[scripts]
    known = candidates.any(axis=1)
    total = np.where(candidates | ~known[:, None], total, -np.inf)
    top = total.max(axis=1, keepdims=True)
    total -= top + np.log(np.exp(total - top).sum(axis=1, keepdims=True))
    total = np.maximum(total, FLOOR)
    total[~known] = 0.0
    return total, known


def best_path(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Viterbi path through (words, languages) scores with a cost for each switch.

    Let a stretch be the most that any other language gains on the best single
    one over neighbouring words, and an edge the same over the first words or
    the last ones, whichever is less.  If both together stay below the penalty,
    no switch can pay and the single language is the path; this settles most
    documents without the recursion.
    """
    single = int(scores.sum(axis=0).argmax())
    gain = np.cumsum(scores - scores[:, [single]], axis=0)
    lowest = np.minimum(np.minimum.accumulate(gain, axis=0), 0.0)
    stretch = (gain - np.vstack([np.zeros_like(gain[:1]), lowest[:-1]])).max(initial=0.0)
    edge = min(max(gain.max(initial=0.0), 0.0), max((gain[-1] - gain).max(initial=0.0), 0.0))
    if stretch + edge <= penalty:
        return np.full(len(scores), single)
    value = [0.0] * scores.shape[1]
    switches = []  # for each word: where a switch would come from, and which languages take it
    for row in scores.tolist():
        top = max(value)
        floor = top - penalty
        best = value.index(top)
        switches.append((best, [v < floor for v in value]))
        value = [(v if v >= floor else floor) + x for v, x in zip(value, row)]
    path = np.empty(len(scores), np.int64)
    state = value.index(max(value))
    for t in range(len(scores) - 1, -1, -1):
        path[t] = state
        best, taken = switches[t]
        if taken[state]:
            state = best
    return path


SPAN_TYPE = pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()), ("lang", pa.string())]))


def _label(model: LanguageModel, texts: pa.Array, penalty: float) -> tuple[list, list, list, list]:
    """Label, score and spans of each text, and the mean posterior of all its words in their spans' languages."""
    lists = _words(texts)
    flat = lists.flatten()
    parents = pc.list_parent_indices(lists).to_numpy()
    lengths = pc.utf8_length(flat).to_numpy()
    real = lengths > 0
    labels, scores, spans = [UNDETERMINED] * len(texts), [0.0] * len(texts), [[] for _ in range(len(texts))]
    certainty = [0.0] * len(texts)
    if not real.any() or not model.languages:
        return labels, scores, spans, certainty
    encoded = flat.filter(pa.array(real)).dictionary_encode()
    by_word, known = _word_scores(model, encoded.dictionary)
    indices = encoded.indices.to_numpy()
    lettered = pc.match_substring_regex(encoded.dictionary, r"\p{L}").to_numpy(zero_copy_only=False)  # not marks alone
    table, parents, lengths = by_word[indices], parents[real], lengths[real] * lettered[indices]
    told = lengths * known[indices]  # letters of words that tell a language
    edges = np.flatnonzero(np.r_[True, parents[1:] != parents[:-1], True])
    for lo, hi in zip(edges[:-1], edges[1:]):
        if not told[lo:hi].any():
            if lengths[lo:hi].any():
                labels[parents[lo]] = model.languages[0]
            continue
        path = best_path(table[lo:hi], penalty)
        weight, letters = np.bincount(path, weights=told[lo:hi], minlength=len(model.languages)), lengths[lo:hi].sum()
        top = int(weight.argmax())
        own = path == top
        sure = np.exp(table[lo:hi][own, top]) @ told[lo:hi][own] / weight[top]
        doc = parents[lo]
        labels[doc] = model.languages[top]
        scores[doc] = float(min(1.0, weight[top] / letters * sure))
        certainty[doc] = float(np.exp(table[np.arange(lo, hi), path]) @ told[lo:hi] / letters)
        cuts = np.flatnonzero(np.r_[True, path[1:] != path[:-1], True])
        spans[doc] = [{"first_word": int(a), "end_word": int(b), "lang": model.languages[path[a]]}
                      for a, b in zip(cuts[:-1], cuts[1:])]
    return labels, scores, spans, certainty


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
                       penalty: float = SWITCH_PENALTY) -> DataFrame:
    """One row per document: its id, lang_pred, score and spans.

    ``spans`` lists stretches of words (runs of letters, counted from 0, end
    exclusive) with their language.  ``score`` is the share of letters in the
    predicted language times the mean posterior of its words.  Words in a script
    that no learned language uses join the span around them, but count as
    letters of no language; a text of such words only has score 0 and no spans.
    Null texts and texts without a letter give ``und``, 0 and no spans.  Equal
    scores go to the language that sorts first.
    """
    spark = docs.sparkSession
    work.bound_batches(spark)
    shared = spark.sparkContext.broadcast(model)  # n-gram buckets times languages
    id_type = work.arrow_type(docs, id_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part = batch.slice(lo, 256)
                labels, scores, spans, _ = _label(shared.value, part.column("text"), penalty)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").cast(id_type), pa.array(labels, pa.string()), pa.array(scores, pa.float64()),
                     pa.array(spans, SPAN_TYPE)], names=["id", "lang_pred", "score", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(work.quoted(id_col)).alias("id"), F.col(work.quoted(text_col)).cast("string").alias("text"))
    found = rows.mapInArrow(run, f"id {kind}, lang_pred string, score double, "
                                 "spans array<struct<first_word: long, end_word: long, lang: string>>")
    return found.withColumnRenamed("id", id_col)


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text", min_score: float = 0.3,
                    languages: list[str] | None = None) -> DataFrame:
    """The documents, all columns, whose languages are clear (and the main one is one of ``languages``).

    Texts without a word in a known script go, and so do texts whose words have
    a mean posterior below ``min_score`` in the languages of their spans (0 in
    unknown scripts); how many languages share a text doesn't matter.  A model that learned no language
    can't judge, so all documents stay.
    """
    if not model.languages:
        return docs
    work.bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part = batch.slice(lo, 256)
                labels, _, _, certainty = _label(shared.value, part.column(at), SWITCH_PENALTY)
                keep = [x != UNDETERMINED and s >= min_score and (languages is None or x in languages)
                        for x, s in zip(labels, certainty)]
                yield part.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones.

    Documents whose id hashes to 1 modulo 3 are held out of the fit, so the
    prediction can be measured on them.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
