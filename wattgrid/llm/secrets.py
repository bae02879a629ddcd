"""Scan for secrets: known shapes, and strings that pass a battery of randomness tests.

Keys and passwords have telling shapes.  Others are just random strings, so
each long run of letters and digits is tested in its encoding: are its
characters evenly spread over the alphabet, does it rise and fall as often as
chance would have it, are neighbours unrelated?  Each test asks how likely a
patterned string would look as random; the joint answers are held against a
false-discovery rate within each class of length, since short strings look
random more easily.

Everything is a column expression, so the scan runs without Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm import work

#: Kinds of spans in the order in which equal starts are listed, with their patterns.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ["assign", "access", "hex", "random"]
ASSIGN_LENGTH = 6
SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"
#: Values that are added up at a time.
BLOCK = 64

#: Candidates of the randomness tests, and the encodings they may be in (the first that fits counts).
#: Words and numbers joined by hyphens or underscores are names; in keys of one case digits touch letters.
#: Characters outside the alphabet only separate groups and are not tested.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
ENCODINGS = [
    (r"^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$", "0123456789ABCDEF"),
    (r"^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (r"^(?=.*[0-9])(?=.*[A-Z])[A-Z0-9]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    (r"^(?=.*[0-9])(?=.*[a-z])[a-z0-9]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    (r"^(?=.*(?:[0-9][A-Z]|[A-Z][0-9]))[A-Z0-9_-]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    (r"^(?=.*(?:[0-9][a-z]|[a-z][0-9]))[a-z0-9_-]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9+/]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
    (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9_-]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"),
]
#: Strings of one case with hyphens or underscores; many are still names.
JOINED = r"^(?=.*[_-])(?:[A-Z0-9_-]+|[a-z0-9_-]+)$"
#: What a patterned string shows at least: coincidences (times those of chance), runs missing, correlation.
PATTERNED_COINCIDENCE, PATTERNED_RUNS, PATTERNED_CORRELATION = 2.0, 0.35, 0.45
#: Accepted share of patterned strings among the reported ones.
FALSE_DISCOVERIES = 0.01
#: Probabilities are counted in tenths of a decade, down to 1e-30.
BINS_PER_DECADE, LAST_BIN = 10, 300


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once, also where lambda functions refer to it."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, combine) -> Column:
    """For each place of an integer array, all values up to there combined.

    Appending to an array copies it, so it is done within blocks, and once over
    the blocks' results.
    """
    def appended(block: Column, first: Column) -> Column:
        return F.aggregate(block, F.array(first), lambda s, x: F.concat(s, F.array(combine(F.element_at(s, -1), x))))

    def joined(blocks: Column) -> Column:
        before = appended(F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), combine)), F.lit(0))
        return F.flatten(F.zip_with(blocks, F.slice(before, 1, F.size(blocks)),
                                    lambda b, first: F.slice(appended(b, first), 2, F.size(b))))

    def cut(v: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(v) - 1) / BLOCK).cast("int"))
        return F.transform(numbers, lambda j: F.slice(v, j * BLOCK + 1, F.lit(BLOCK)))

    return _let(values, lambda v: F.when(F.size(v) == 0, v).otherwise(_let(cut(v), joined)))


def _located(text: Column, pattern: str, kind: str, accepted=None) -> Column:
    """Leftmost matches from left to right as (start, order, end, kind), in code points.

    Splitting at the pattern gives the gaps between matches, so their lengths
    add up to the positions.
    """
    regex = F.lit(pattern)
    found = F.regexp_extract_all(text, regex, F.lit(0))
    value = F.regexp_extract_all(text, regex, F.lit(2)) if accepted else found

    def placed(m: Column) -> Column:
        lengths = F.zip_with(F.slice(m["gaps"], 1, F.size(m["found"])), m["found"], lambda gap, match: F.length(gap) + F.length(match))
        ends = _running(lengths, lambda total, n: total + n)
        return F.transform(F.arrays_zip(m["found"].alias("match"), m["value"].alias("value"), ends.alias("end")), lambda x: F.struct(
            (x["end"] - F.length(x["match"])).alias("start"), F.lit(KINDS.index(kind)).alias("rank"), x["end"].alias("end"),
            F.lit(kind).alias("kind"), x["value"].alias("value")))

    spans = _let(F.struct(found.alias("found"), value.alias("value"), F.split(text, pattern, -1).alias("gaps")), placed)
    if accepted:
        spans = F.filter(spans, lambda s: accepted(s["value"]))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPANS))


def _touches(span: Column, base: Column, reach: Column) -> Column:
    """Whether a span overlaps one of ``base``, which is sorted by start; ``reach`` is the furthest end up to each."""
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(28))])
    before = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (at + step <= F.size(base)) & (F.get(base, at + step - 1)["start"] < span["end"]), at + step).otherwise(at))
    return F.coalesce(F.get(reach, before - 1) > span["start"], F.lit(False))


def base_spans(text: Column) -> Column:
    """Spans of the known shapes, sorted by start and kind."""
    return F.array_sort(F.concat(_located(text, ASSIGN, "assign", lambda v: F.length(v) >= ASSIGN_LENGTH),
                                 _located(text, ACCESS, "access"), _located(text, HEX, "hex")))


def _below(z: Column) -> Column:
    """The normal distribution function, to about 1e-4."""
    return _let(z, lambda z: 1 / (1 + F.exp(-(1.5976 * z + 0.070566 * z * z * z))))


def patterned_probability(token: Column) -> Column:
    """How likely a patterned string of this length looks at least as random; null without an encoding."""
    alphabet = F.lit(None).cast("string")
    for pattern, letters in reversed(ENCODINGS):
        alphabet = F.when(token.rlike(pattern), F.lit(letters)).otherwise(alphabet)

    def total(values: Column, term) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda s, x: s + term(x))

    def tested(given: Column) -> Column:
        values, k, n = given["values"], given["k"], given["n"]
        # chi-squared uniformity, as the rate at which two characters coincide
        pairs = total(F.array_distinct(values), lambda a: _let(
            total(values, lambda x: (x == a).cast("double")), lambda c: c * (c - 1)))
        spread = F.sqrt(2 * PATTERNED_COINCIDENCE * (k - 1)) / n
        even = _below((pairs * k / (n * (n - 1)) - PATTERNED_COINCIDENCE) / spread)
        # runs above and below the middle of the alphabet
        both = F.arrays_zip(F.slice(values, 1, F.size(values) - 1).alias("a"), F.slice(values, 2, F.size(values) - 1).alias("b"))
        expected = _let(total(values, lambda x: (2 * x >= k).cast("double")), lambda high: 2 * high * (n - high) / n)
        changes = total(both, lambda x: ((2 * x["a"] >= k) != (2 * x["b"] >= k)).cast("double"))
        runs = _below(-(changes - (1 - PATTERNED_RUNS) * expected) / (F.sqrt(n) / 2))
        # correlation of neighbours
        correlation = _let(total(values, lambda x: x) / n, lambda mean: total(
            both, lambda x: (x["a"] - mean) * (x["b"] - mean)) / (total(values, lambda x: (x - mean) * (x - mean)) + 1e-9))
        apart = _below((F.abs(correlation) - PATTERNED_CORRELATION) * F.sqrt(n))
        # Fisher's combination; its chi-squared tail with six degrees of freedom has a closed form
        x = -(F.log(even + 1e-12) + F.log(runs + 1e-12) + F.log(apart + 1e-12))
        return _let(x, lambda x: F.exp(-x) * (1 + x + x * x / 2))

    def in_encoding(letters: Column) -> Column:
        places = F.transform(F.filter(F.split(token, ""), lambda c: c != ""),
                             lambda c: (F.call_function("locate", c, letters) - 1).cast("double"))
        numbers = _let(F.filter(places, lambda v: v >= 0), lambda values: F.struct(
            values.alias("values"), F.length(letters).cast("double").alias("k"), F.size(values).cast("double").alias("n")))
        return F.when(letters.isNotNull(), _let(numbers, tested))

    return _let(alphabet, in_encoding)


def _length_class(token: Column) -> Column:
    """Class of length, negative for joined names, so that many of them don't raise the bar for other strings."""
    length = F.floor(2 * F.log2(F.length(token).cast("double"))).cast("int")
    return F.when(token.rlike(JOINED), -length).otherwise(length)


def _bin(token: Column) -> Column:
    """Tenths of decades by which the probability is below one; null without an encoding."""
    decades = -F.log10(patterned_probability(token) + 1e-31)
    return F.least(F.lit(LAST_BIN), F.floor(BINS_PER_DECADE * F.greatest(decades, F.lit(0.0)))).cast("int")


def discovery_bins(texts: DataFrame, rate: float = FALSE_DISCOVERIES) -> dict[int, int]:
    """For each class of length the least bin that keeps the false-discovery rate.

    The Benjamini-Hochberg rule is applied to counts per bin over all texts, a
    table of bounded size; classes in which nothing passes are absent.
    """
    tokens = texts.where(F.col("text").rlike(CANDIDATE)).select(
        F.explode(F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))).alias("token"))
    counts = tokens.select(_length_class(F.col("token")).alias("length"), _bin(F.col("token")).alias("bin"))
    least: dict[int, list[tuple[int, int]]] = {}
    total: dict[int, int] = {}
    for r in counts.groupBy("length", "bin").count().orderBy(F.desc("bin")).collect():
        if r["bin"] is None:
            continue
        total.setdefault(r["length"], 0)
        total[r["length"]] += r["count"]
        least.setdefault(r["length"], []).append((r["bin"], total[r["length"]]))
    passing = {n: [b for b, seen in bins if 10 ** (-b / BINS_PER_DECADE) <= rate * seen / total[n]] for n, bins in least.items()}
    return {n: min(bins) for n, bins in passing.items() if bins}


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """One row per document: its id, base and random, arrays of (start, rank, end, kind, value).

    ``base`` holds the known shapes, ``random`` further strings that pass the
    tests and touch no base span.  Positions are code points, ends exclusive.
    Null counts as empty, and an empty text has no span.
    """
    texts = docs.select(F.col(work.quoted(id_col)).alias("id"), work.whole_text(work.quoted(text_col)).alias("text"))
    least = discovery_bins(texts, rate)
    text = F.col("text")
    rows = texts.select("id", "text", base_spans(text).alias("base"))
    random = F.array().cast(SPANS)
    if least:
        bins = F.create_map(*[F.lit(x) for pair in sorted(least.items()) for x in pair])
        reach = _running(F.transform("base", lambda s: s["end"]), lambda a, b: F.greatest(a, b))
        known = F.struct(F.col("base").alias("base"), reach.alias("reach"))
        found = _located(text, CANDIDATE, "random")
        random = F.when(text.rlike(CANDIDATE), _let(known, lambda k: F.filter(found, lambda s: F.coalesce(
            _bin(s["value"]) >= bins[_length_class(s["value"])], F.lit(False)) & ~_touches(s, k["base"], k["reach"])))).otherwise(random)
    return rows.select(F.col("id").alias(id_col), "base", random.alias("random"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                        _listed(F.array_sort(F.concat("base", "random"))).alias("spans"),
                        F.size("random").cast("long").alias("n_random"))
