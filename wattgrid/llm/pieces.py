"""Texts cut into pieces that tokenizers never merge across, and a memory of what pieces encode to.

Byte-level BPE and sentence pieces begin a new token at a single space between
two visible characters, so a text may be cut before each such space and gives
the same tokens as in one piece.  Words repeat often, so few pieces of a batch
are new, and those are encoded many at a time.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of pieces and number of pieces that a worker remembers.
KNOWN_BYTES, KNOWN_PIECES = 32 << 20, 800_000
#: Bytes of new pieces that go to a tokenizer as one text.
JOINED_BYTES = 1 << 11
#: Texts that a tokenizer gets at a time, as what it returns takes much memory.
TEXTS = 128


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row (nulls are empty), and the offsets of the texts and of the end."""
    if texts.null_count:
        texts = texts.fill_null("" if not pa.types.is_large_binary(texts.type) else b"")
    texts = pa.concat_arrays([texts.cast(pa.large_binary())])
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between neighbouring offsets, without copying it."""
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(data)])


def _visible(data: np.ndarray, at: np.ndarray, lead: np.ndarray) -> np.ndarray:
    """Whether the bytes at ``at`` belong to ASCII or to two-byte characters that are no white space.

    ``lead`` is where a two-byte character there begins.  Longer characters count as not visible, which only
    leaves pieces longer.
    """
    own, first = data[at], data[np.maximum(lead, 0)]
    return ((own > 0x20) & (own < 0x7F)) | ((own >= 0x80) & (first >= 0xC3) & (first <= 0xDF))


def cut(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of all pieces (and of the end), and for each text the number of its first piece."""
    at = np.flatnonzero(data[1:-1] == 0x20) + 1
    at = at[_visible(data, at - 1, at - 2) & _visible(data, at + 1, at + 1)]
    ends = np.searchsorted(starts, at + 1)  # a space that ends a text is no cut
    at = at[starts[np.minimum(ends, len(starts) - 1)] != at + 1]
    edges = np.sort(np.concatenate([at, starts]), kind="stable")
    edges = edges[np.diff(edges, prepend=-1) > 0]
    return edges, np.searchsorted(edges, starts)


def expand(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, .. of every stretch, one stretch after another."""
    total = np.cumsum(sizes)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(starts - total + sizes, sizes)


class Lists:
    """Growing table of lists of numbers."""

    def __init__(self, dtype=np.int64) -> None:
        self.values, self.starts = np.zeros(1024, dtype), np.zeros(1024, np.int64)
        self.count = 0

    def append(self, values: np.ndarray, sizes: np.ndarray) -> None:
        used, more = self.starts[self.count], self.count + len(sizes) + 1
        if used + len(values) > len(self.values):
            self.values = np.concatenate([self.values[:used], np.zeros(used + 2 * len(values), self.values.dtype)])
        if more > len(self.starts):
            self.starts = np.concatenate([self.starts[:self.count + 1], np.zeros(2 * more, np.int64)])
        self.values[used:used + len(values)] = values
        self.starts[self.count + 1:more] = used + np.cumsum(sizes)
        self.count = more - 1

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of the lists of these numbers in a row, and their sizes."""
        starts = self.starts[numbers]
        sizes = self.starts[numbers + 1] - starts
        return self.values[expand(starts, sizes)], sizes


class PieceTable:
    """Numbers pieces and keeps ``columns``, lists of numbers that ``learn`` works out for new pieces."""

    def __init__(self, learn: Callable[[list[bytes]], list[tuple[np.ndarray, np.ndarray]]], kinds: list,
                 share: int = 1) -> None:
        """``share``: what part of the usual number of pieces is kept, for tables with large columns."""
        self.learn, self.kinds, self.share = learn, kinds, share
        self.clear()

    def clear(self) -> None:
        self.known: dict[bytes, int] = {}
        self.bytes, self.columns = 0, [Lists(kind) for kind in self.kinds]

    def numbers(self, pieces: pa.Array) -> np.ndarray:
        """The number of each piece, valid until the next call."""
        if self.bytes * self.share > KNOWN_BYTES or len(self.known) * self.share > KNOWN_PIECES:
            self.clear()
        encoded = pieces.dictionary_encode()
        words, known = encoded.dictionary.to_pylist(), self.known
        fresh = [w for w in words if w not in known]
        if fresh:
            for column, (values, sizes) in zip(self.columns, self.learn(fresh)):
                column.append(values, sizes)
            known.update(zip(fresh, range(len(known), len(known) + len(fresh))))
            self.bytes += sum(map(len, fresh))
        return np.fromiter(map(known.__getitem__, words), np.int64, len(words))[encoded.indices.to_numpy()]


def encode_joined(pieces: list[bytes], encode: Callable[[list[str]], list[np.ndarray]], lengths: np.ndarray,
                  apart: bytes | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all pieces in a row, and how many each has.

    Pieces that begin and end as cuts do are encoded as one text, and the ids
    dealt to them by ``lengths``, the bytes of each id; the others, and those
    that hold ``apart``, are encoded by themselves.
    """
    data = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    ends = np.cumsum(sizes)
    starts = ends - sizes
    last = np.maximum(ends - 1, 0)
    joined = (sizes > 1) & (data[np.minimum(starts, len(data) - 1)] == 0x20)
    second = np.minimum(starts + 1, len(data) - 1)
    joined &= _visible(data, second, second) & _visible(data, last, last - 1)
    if apart is not None:
        joined &= np.fromiter((apart not in p for p in pieces), bool, len(pieces))
    together, alone = np.flatnonzero(joined), np.flatnonzero(~joined)
    bounds = np.cumsum(sizes[together])
    groups = np.split(together, np.flatnonzero(np.diff(bounds // JOINED_BYTES)) + 1) if len(together) else []
    texts = [b"".join([pieces[k] for k in group.tolist()]).decode() for group in groups]
    texts += [pieces[k].decode() for k in alone.tolist()]
    found = [ids for lo in range(0, len(texts), TEXTS) for ids in encode(texts[lo:lo + TEXTS])]
    counts = np.zeros(len(pieces), np.int64)
    for group, ids in zip(groups, found):
        counts[group] = np.diff(np.searchsorted(np.cumsum(lengths[ids]), np.cumsum(sizes[group]), side="right"), prepend=0)
    counts[alone] = [len(ids) for ids in found[len(groups):]]
    order = np.concatenate([together, alone])
    flat = np.concatenate(found) if found else np.zeros(0, np.int64)
    begins = np.zeros(len(pieces), np.int64)
    begins[order] = np.cumsum(counts[order]) - counts[order]
    return flat[expand(begins, counts)], counts


def slices(batch: pa.RecordBatch, column: str, limit: int = 4 << 20):
    """The batch in stretches of rows whose ``column`` has up to ``limit`` bytes; a longer text goes alone."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends, lo = np.cumsum(sizes), 0
    while lo < batch.num_rows:
        before = ends[lo - 1] if lo else 0
        hi = max(int(np.searchsorted(ends, before + limit, side="right")), lo + 1)
        yield batch.slice(lo, hi - lo)
        lo = hi


def by_text(values: np.ndarray, ends: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The values between neighbouring ``ends`` as one list each."""
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, kind))
