"""Sets of word shingles as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the offset at which each text's words begin.

    Words are runs without ASCII white space; A-Z count as a-z.  Null texts
    have no words.
    """
    texts = texts.take(pa.array(np.arange(len(texts)))).cast(pa.large_string())  # ascii_lower misreads slices
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = lists.flatten()
    full = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    parents = pc.list_parent_indices(lists).to_numpy()[full]
    encoded = words.filter(pa.array(full)).dictionary_encode()
    known = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in encoded.dictionary.cast(pa.large_binary()).to_pylist()),
                        np.uint64, len(encoded.dictionary))
    hashes = known[encoded.indices.to_numpy()] if len(encoded) else np.zeros(0, np.uint64)
    return hashes, np.searchsorted(parents, np.arange(len(texts) + 1))


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` words; of the whole sequence if it is shorter."""
    if not len(words):
        return words
    span = min(width, len(words))
    size = len(words) - span + 1
    code = np.full(size, span, np.uint64)
    for k in range(span):
        code = _mixed(code * MIX + words[k:k + size])
    return code


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """For each text its distinct shingles, sorted."""
    words, starts = word_hashes(texts)
    return [np.unique(shingle_hashes(words[a:b], width)) for a, b in zip(starts[:-1], starts[1:])]


def common(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted sets."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return 0
    at = np.searchsorted(b, a)
    return int((b[np.minimum(at, len(b) - 1)] == a).sum())
