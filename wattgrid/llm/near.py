"""Near-duplicate documents: MinHash bands, odd sketches, exact confirmation.

Bands of MinHash samples bring documents that may be alike into common buckets.
The shingles with the smallest hashes, folded into a parity bitmap (an odd
sketch), tell how much two sets differ from the population count of the XOR,
most precisely for high similarities, so only promising pairs are confirmed on
their full shingle sets.

Buckets may hold a large part of all documents, so pairs are never listed
within a bucket.  First each document is compared with the first and the last
one of its buckets.  Confirmed links form components, and only documents that share a bucket but not yet a
component are compared further: with their most similar partners first, then
with all that remain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm import graph, work
from wattgrid.llm.shingles import common, shingle_sets

#: A pair at similarity 0.8 misses all 32 bands of 4 samples once in 20 million cases.
BANDS, ROWS = 32, 4
SAMPLES = BANDS * ROWS
#: Bits of one odd sketch, held as 64-bit words.
SKETCH_BITS = 1024
SKETCH_WORDS = SKETCH_BITS // 64
#: A sketch folds in every shingle of a set up to this size, and about half as many or more of larger sets.
SKETCH_SAMPLES = 512
#: Standard errors by which a sample may understate a pair's similarity before it is ruled out.
MARGIN = 5.0
#: Documents of one bucket that a task compares at a time.
BLOCK = 2048
#: Most similar partners tried per document and bucket, round by round; None: all that remain.
PARTNERS = (4, None)

_random = np.random.default_rng(20240229)
_FLIP = _random.integers(0, 1 << 63, SAMPLES, dtype=np.uint64)
_MULTIPLY = _random.integers(0, 1 << 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """One MinHash sample per hash function."""
    lowest = np.full(SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    for lo in range(0, len(shingles), 4096):
        part = (shingles[lo:lo + 4096, None] ^ _FLIP) * _MULTIPLY
        lowest = np.minimum(lowest, part.min(axis=0))
    return lowest


def sketch_level(size: int) -> int:
    """How often the hash range is halved until about SKETCH_SAMPLES shingles or fewer fall in it."""
    return max(0, int(np.ceil(np.log2(max(size, 1) / SKETCH_SAMPLES))))


def odd_sketches(shingles: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Parity bitmaps of the smallest hashes at the set's level and the next one, and their numbers.

    Sets whose sizes allow a high similarity differ by one level at most, so
    any two have a level in common.
    """
    level = sketch_level(len(shingles))
    code = (shingles ^ _FLIP[0]) * _MULTIPLY[0]
    code ^= code >> np.uint64(32)
    words, sizes = [], []
    for halvings in (level, level + 1):
        part = code[code >> np.uint64(64 - halvings) == 0] if halvings else code
        flips = np.bincount((part & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS) & 1
        words.append(np.packbits(flips.astype(np.uint8)).view(np.int64))
        sizes.append(len(part))
    return np.concatenate(words), sizes


def most_bits(sizes, sampled, percent: int, root):
    """The largest XOR population count of two sketches whose sets may still be linked.

    Each element in one set only flips one bit, so the count never exceeds
    their number.  ``sizes`` is that of both samples together; only if they are
    ``sampled`` does chance need a margin.
    """
    allowed = sizes * ((100 - percent) / (100 + percent))
    return allowed + sampled * (MARGIN * root(allowed) + MARGIN)


def _profile(width: int, id_type: pa.DataType):
    """Task function: signature, set size, band keys and sketch of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 512):
                part = batch.slice(lo, 512)
                sets = shingle_sets(part.column("text"), width)
                signatures, bands, sketches, sampled = [], [], [], []
                for shingles in sets:
                    if not len(shingles):
                        signatures.append(None), bands.append([]), sketches.append([]), sampled.append([])
                        continue
                    signatures.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                    samples = minhash(shingles)
                    keys = np.full(BANDS, 1, np.uint64) + np.arange(BANDS, dtype=np.uint64)
                    for column in samples.reshape(BANDS, ROWS).T:
                        keys = (keys ^ column) * np.uint64(0x9E3779B97F4A7C15)
                        keys ^= keys >> np.uint64(32)
                    bands.append(keys.view(np.int64))
                    sketch, sizes = odd_sketches(shingles)
                    sketches.append(sketch), sampled.append(sizes)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").cast(id_type), part.column("text_hash"), pa.array(signatures, pa.binary()),
                     pa.array([len(s) for s in sets], pa.int64()), pa.array(bands, pa.list_(pa.int64())),
                     pa.array(sketches, pa.list_(pa.int64())), pa.array(sampled, pa.list_(pa.int64()))],
                    names=["id", "text_hash", "signature", "n_shingles", "bands", "sketch", "sampled"])

    return run


def _with_signature(width: int):
    """Task function: drops rows whose text does not have the signature asked for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 512):
                part = batch.slice(lo, 512)
                right = [len(s) > 0 and xxhash.xxh3_128_digest(s.tobytes()) == want for s, want in
                         zip(shingle_sets(part.column("text"), width), part.column("signature").to_pylist())]
                yield part.filter(pa.array(right, pa.bool_()))

    return run


def _confirm(width: int, percent: int):
    """Task function: whether each pair of texts reaches the similarity on its full sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part = batch.slice(lo, 256)
                left = part.column("text_u").dictionary_encode()
                own = shingle_sets(left.dictionary, width)
                linked = []
                for k, other in zip(left.indices.to_pylist(), shingle_sets(part.column("text_v"), width)):
                    both = common(own[k], other)
                    linked.append(100 * both >= percent * (len(own[k]) + len(other) - both))
                yield pa.RecordBatch.from_arrays([part.column("u"), part.column("v"), pa.array(linked, pa.bool_())],
                                                 names=["u", "v", "linked"])

    return run


def _partners(limit: int | None, percent: int):
    """Task function over one block pair of a bucket: promising pairs of different components.

    Rows with ``asks`` look for partners among the rows with ``answers``; each
    takes its ``limit`` most similar ones.
    """
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        asks = np.flatnonzero(table["asks"].to_numpy(zero_copy_only=False))
        answers = np.flatnonzero(table["answers"].to_numpy(zero_copy_only=False))
        nodes = table["node"].combine_chunks()
        groups = table["component"].combine_chunks().dictionary_encode().indices.to_numpy()
        sizes = table["n_shingles"].to_numpy()
        levels = np.array([sketch_level(n) for n in sizes.tolist()])
        sketches = np.stack(table["sketch"].to_numpy()).view(np.uint64).reshape(len(sizes), 2, SKETCH_WORDS)
        sampled = np.stack(table["sampled"].to_numpy())
        found_u, found_v = [], []
        for k in asks:
            near = answers[(groups[answers] != groups[k]) & (100 * np.minimum(sizes[answers], sizes[k])
                                                             >= percent * np.maximum(sizes[answers], sizes[k]))]
            level = np.maximum(levels[near], levels[k])
            own, other = level - levels[k], level - levels[near]
            distance = np.bitwise_count(sketches[near, other] ^ sketches[k, own]).sum(axis=1)
            together = sampled[near, other] + sampled[k, own]
            fits = distance <= most_bits(together, level > 0, percent, np.sqrt)
            near, distance = near[fits], distance[fits] / together[fits]
            if limit is not None and len(near) > limit:
                near = near[np.argsort(distance, kind="stable")[:limit]]
            found_u.append(np.full(len(near), k)), found_v.append(near)
        u, v = (pa.array(np.concatenate(x) if x else np.zeros(0), pa.int64()) for x in (found_u, found_v))
        return pa.table({"u": nodes.take(u), "v": nodes.take(v)})

    return run


def _promising(percent: int) -> Column:
    """Whether the sizes and sketches of the rows ``a`` and ``b`` leave a link possible."""
    size_a, size_b = F.col("a.n_shingles"), F.col("b.n_shingles")
    levels = [F.greatest(F.lit(0), F.ceil(F.log2(n / SKETCH_SAMPLES))).cast("int") for n in (size_a, size_b)]
    level = F.greatest(*levels)
    at_a, at_b = level - levels[0], level - levels[1]
    differ = F.aggregate(F.zip_with(F.slice("a.sketch", at_a * SKETCH_WORDS + 1, SKETCH_WORDS),
                                    F.slice("b.sketch", at_b * SKETCH_WORDS + 1, SKETCH_WORDS),
                                    lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    together = F.get("a.sampled", at_a) + F.get("b.sampled", at_b)
    similar_size = 100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b)
    return similar_size & (differ <= most_bits(together, (level > 0).cast("int"), percent, F.sqrt))


def deal_out(rows: DataFrame, block: int = BLOCK) -> DataFrame:
    """Rows (bucket, node, component, main, size, main_size) dealt to cells, in which some ask and some answer.

    Only rows outside their bucket's main component ask.  Each asks in one line
    of cells and each row answers in one column, so a pair meets in one cell.
    There is a line for every ``block`` asking rows: a bucket with few of them
    is copied few times, however large it is.
    """
    columns, lines = (F.ceil(n / block).cast("int") for n in (F.col("size"), F.col("size") - F.col("main_size")))
    rows = rows.withColumn("outside", F.col("component") != F.col("main")).withColumn(
        "column", F.pmod(F.xxhash64("node"), columns).cast("int")).withColumn("line", F.pmod(F.xxhash64("node", F.lit(1)), lines).cast("int"))
    asked = F.transform(F.sequence(F.lit(0), columns - 1), lambda k: F.struct(F.col("line").alias("i"), k.alias("j")))
    answered = F.transform(F.sequence(F.lit(0), lines - 1), lambda k: F.struct(k.alias("i"), F.col("column").alias("j")))
    cells = F.array_union(F.when(F.col("outside"), asked).otherwise(F.array().cast("array<struct<i:int,j:int>>")), answered)
    return rows.withColumn("cell", F.explode(cells)).select(
        "bucket", "cell", "node", "component", (F.col("outside") & (F.col("cell.i") == F.col("line"))).alias("asks"),
        (F.col("cell.j") == F.col("column")).alias("answers"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row per input row: its id, n_shingles, component_id, kept.

    Two documents are linked if at least ``percent`` hundredths of their united
    distinct shingles (runs of ``width`` words) are common to both.
    ``component_id`` is the smallest id that links reach.  Texts that are null
    or have no word get size 0 and stay alone; a shorter text is one shingle.
    Rows that repeat an id share its component only if their texts do.
    """
    spark = docs.sparkSession
    work.bound_batches(spark)
    folder = work.new_folder(spark, "near-duplicates")
    id_type, id_kind = work.arrow_type(docs, id_col), docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(work.quoted(id_col)).alias("id"), F.col(work.quoted(text_col)).cast("string").alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    profiles = work.stored(texts.mapInArrow(
        _profile(width, id_type), f"id {id_kind}, text_hash long, signature binary, n_shingles long, "
                                  "bands array<long>, sketch array<long>, sampled array<long>"), f"{folder}/profiles")
    full = profiles.where("signature is not null")

    # buckets that hold at least two different sets; equal sets are one node from here on
    banded = full.select(F.explode("bands").alias("bucket"), F.col("signature").alias("node"))
    leaders = banded.groupBy("bucket").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader < last")
    members = work.stored(banded.join(leaders, "bucket").distinct(), f"{folder}/members")
    wanted = members.select("node").distinct().withColumnRenamed("node", "signature")
    about = full.join(wanted, "signature", "left_semi").groupBy("signature").agg(
        F.min_by(F.struct("id", "text_hash", "n_shingles", "sketch", "sampled"), F.xxhash64("id", "text_hash")).alias("row"))
    about = work.stored(about.select(F.col("signature").alias("node"), "row.*"), f"{folder}/nodes")
    source = about.select(F.col("id").alias("node_id"), F.col("text_hash").alias("node_hash"), F.col("node").alias("signature"))
    content = texts.join(source, (F.col("text_hash") == F.col("node_hash")) & F.col("id").eqNullSafe(F.col("node_id")))
    content = content.select("signature", "text").dropDuplicates(["signature"])
    content = work.stored(content.mapInArrow(_with_signature(width), "signature binary, text string"), f"{folder}/texts")

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs (u, v) with their full sets compared."""
        left = content.select(F.col("signature").alias("u"), F.col("text").alias("text_u"))
        right = content.select(F.col("signature").alias("v"), F.col("text").alias("text_v"))
        rows = pairs.join(right, "v").join(left, "u").select("u", "v", "text_u", "text_v")
        return work.stored(rows.mapInArrow(_confirm(width, percent), "u binary, v binary, linked boolean"), f"{folder}/{name}")

    # each document against the first and the last one of its buckets, which settles buckets of up to three
    ends = members.select(F.col("node").alias("v"), F.explode(F.array("leader", "last")).alias("u")).where("u != v")
    ends = ends.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()
    sketch = about.select("node", "n_shingles", "sketch", "sampled")
    first = ends.join(sketch.select(F.col("node").alias("u"), F.struct("*").alias("a")), "u")
    first = first.join(sketch.select(F.col("node").alias("v"), F.struct("*").alias("b")), "v")
    first = first.where(_promising(percent)).select("u", "v")
    tried = confirmed(first, "leaders")
    links = tried.where("linked").select("u", "v")
    components = work.stored(graph.connected_components(links, f"{folder}/components-0"), f"{folder}/components-0/all")

    for turn, limit in enumerate(PARTNERS, 1):
        rows = members.select("bucket", "node").join(components, "node", "left")
        rows = rows.withColumn("component", F.coalesce("component", "node"))
        parts = rows.groupBy("bucket", "component").agg(F.count("*").alias("n"))
        mixed = parts.groupBy("bucket").agg(F.max_by("component", "n").alias("main"), F.sum("n").alias("size"),
                                            F.max("n").alias("main_size"),
                                            F.count("*").alias("parts")).where("parts > 1 and size > 3")
        rows = deal_out(rows.join(mixed, "bucket")).join(sketch, "node")
        pairs = rows.groupBy("bucket", "cell").applyInArrow(_partners(limit, percent), "u binary, v binary")
        pairs = pairs.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()
        pairs = pairs.join(tried, ["u", "v"], "left_anti")
        now = confirmed(pairs, f"partners-{turn}")
        if now.isEmpty():
            continue
        tried = tried.unionByName(now)
        fresh = now.where("linked").select("u", "v")
        if not fresh.isEmpty():
            links = components.select(F.col("node").alias("u"), F.col("component").alias("v")).unionByName(fresh)
            components = work.stored(graph.connected_components(links, f"{folder}/components-{turn}"),
                                     f"{folder}/components-{turn}/all")

    sets = full.groupBy("signature").agg(F.min("id").alias("first_id"))
    sets = sets.join(components.withColumnRenamed("node", "signature"), "signature", "left")
    sets = sets.withColumn("component", F.coalesce("component", "signature"))
    names = sets.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = sets.join(names, "component").select("signature", "component_id")
    result = profiles.select("id", "n_shingles", "signature").join(named, "signature", "left")
    component_id = F.when(F.col("signature").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return result.select(F.col("id").alias(id_col), "n_shingles", component_id.alias("component_id"),
                         F.col("id").eqNullSafe(component_id).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                         percent: int = 80) -> DataFrame:
    """One row of ``docs``, all columns, of each component: that with the smallest id.

    Null ids come last, and rows with equal ids are told apart, so each row
    stays or goes by its own text.
    """
    rows = work.numbered_rows(docs, "near-duplicate-rows")
    ids = rows.select("row_number", F.col("row").getField(id_col).alias("id"))
    texts = rows.select("row_number", F.col("row").getField(text_col).alias("text"))
    found = near_duplicates(texts, "row_number", "text", width, percent)
    order = F.struct(F.col("id").isNull(), "id", "row_number")
    first = found.join(ids, "row_number").groupBy("component_id").agg(F.min(order).getField("row_number").alias("row_number"))
    return rows.join(first, "row_number", "left_semi").select("row.*")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents, by three-word shingles at 0.85."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs, width=3, percent=85)
