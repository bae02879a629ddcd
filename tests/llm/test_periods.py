"""Periodic runs against a version that tries every start and period."""

import re

import numpy as np
import pytest

from wattgrid.llm import periods


def plain_runs(words, least, times):
    """Every maximal stretch with a period, unless a smaller period covers the same stretch."""
    found = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(least, times * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, runs):
    gone = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


def rows():
    random = np.random.default_rng(12)
    texts = [None, "", "  ", "a", "a " * 6, "a " * 5, "a b " * 4, " a\tb\x0bb a\n" * 30 + "end", "x " * 3000, "a a a a b " * 12]
    for _ in range(300):
        words = random.integers(0, random.integers(2, 5), random.integers(1, 60)).tolist()
        lo = random.integers(0, len(words))
        part = words[lo:lo + random.integers(1, 9)]
        texts.append(" ".join(map(str, words[:lo] + part * random.integers(1, 8) + words[lo:])))
    return [(k if k else None, text, "clash", "clash") for k, text in enumerate(texts)]


@pytest.mark.parametrize("least, times", [(6, 4), (2, 2), (10, 3)])
def test_runs_equal_brute_force(spark, least, times):
    table = spark.createDataFrame(rows(), "doc_id long, text string, runs string, id string").repartition(3)
    found = {r.doc_id: r for r in periods.find_runs(table, least=least, times=times).collect()}
    for doc, text, *_ in rows():
        words = re.findall(r"[^\x20\x09-\x0d]+", text or "")
        want = plain_runs(words, least, times)
        assert [tuple(r) for r in found[doc].runs] == want, text
        assert found[doc].n_words == len(words) and found[doc].collapsed == collapsed(words, want)
    assert periods.find_runs(table.limit(0)).count() == 0


def test_run_with_most_repetitions(spark):
    table = spark.createDataFrame([(1, "a b a b a b a b a x x x x x x x y"), (2, "no run"), (3, "q q q q q q - q q q q q q")],
                                  "doc_id long, text string")
    found = {r.doc_id: r for r in periods.summarise_runs(periods.find_runs(table)).collect()}
    best = {k: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for k, r in found.items()}
    assert best == {1: (2, 9, 7, 1, 7000), 2: (0, None, None, None, None), 3: (2, 0, 6, 1, 6000)}
