"""Token alignment of two tokenizers against plain loops over byte ranges."""

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from wattgrid.llm import alignment, packed, sentence_pieces

PARTS = [" ", "  ", "\n", "\t ", " ", "a", "It's", "42", " 007.5", "--", "é", " é", "😀", "é", "<s>", "<|endoftext|>", " the", " mill",
         " river", " unbelievable", " tokenization", "x" * 80, "中文", "\x00", "ﬁ"]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (packed.TOKENIZER, sentence_pieces.MODEL)]


def rows():
    random = np.random.default_rng(31)
    texts = [None, "", " ", "the ▁ mark", "▁"] + ["".join(random.choice(PARTS, random.integers(1, 14))) for _ in range(200)]
    return [(k or None, t, "clash", "clash") for k, t in enumerate(texts)] + [(7, "the mill", "clash", "clash")] * 3


def spans(ids, lengths):
    ends = np.cumsum([lengths[k] for k in ids])
    return [(k, int(end) - lengths[k], int(end)) for k, end in zip(ids, ends)]


def plain(text, a, b):
    """Tokens of both with their bytes, groups, and links by overlap and by group."""
    if not text or "▁" in text:
        return "", [], []
    left = spans(a.encode(" " + text, add_special_tokens=False).ids, {k: len(t) for t, k in a.get_vocab().items()})
    right = spans(b.encode(text), {k: 1 if b.is_byte(k) else len(b.id_to_piece(k).replace("▁", " ").encode()) for k in b.encode(text)})
    ends = sorted({x[2] for x in left} & {x[2] for x in right})
    parts = [[[x for x in side if lo < x[2] <= hi] for side in (left, right)] for lo, hi in zip([0, *ends], ends)]
    groups = ";".join("|".join(",".join(str(x[0]) for x in side) for side in part) for part in parts)
    overlap = [(x[0], y[0]) for x in left for y in right if x[1] < y[2] and y[1] < x[2]]
    return groups, overlap, [(x[0], y[0]) for part in parts for x in part[0] for y in part[1]]


@pytest.mark.parametrize("shared, frequent", [(False, 1 << 18), (False, 20), (True, 1)])
def test_links_equal_plain_loops(spark, paths, shared, frequent):
    a, b = packed._tokenizer(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    table = spark.createDataFrame(rows(), "doc_id long, text string, pairs string, row string").repartition(3)
    aligned = alignment.align_tokens(table, *paths, shared_groups=shared)
    found = alignment.score_links(aligned, frequent).collect()
    want = [(doc, *plain(text, a, b)) for doc, text, *_ in rows()]
    counts = Counter(pair for _, _, overlap, group in want for pair in (group if shared else overlap))
    highest = Counter()
    for (_, second), n in counts.items():
        highest[second] = max(highest[second], n)
    expected = []
    for doc, groups, overlap, group in want:
        links = group if shared else overlap
        n_a, n_b = (sum(len(part.split("|")[k].split(",")) for part in groups.split(";")) if groups else 0 for k in (0, 1))
        expected.append((doc or -1, n_a, n_b, len(groups.split(";")) if groups else 0, len(links), groups,
                         sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links)))
    got = [(r.doc_id or -1, r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in found]
    assert sorted(got) == sorted(expected)


def test_empty_table(spark, paths):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.score_links(alignment.align_tokens(table, *paths)).count() == 0
