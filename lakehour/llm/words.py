"""Words of many texts at once, as numpy arrays over the texts' bytes.

A word is a run of characters other than space and ``\\t\\n\\v\\f\\r``. Arrow hands a batch of
texts to a task as one byte buffer; the functions here find and hash every word of that buffer
with array operations, in blocks of bounded size, so a task needs the same memory whatever the
batch holds. Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KEEP_BYTES = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [2**64 - 1], np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD2 = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; distinct values stay distinct."""
    values = (values ^ (values >> np.uint64(32))) * _ODD2
    return values ^ (values >> np.uint64(29))


class Words:
    """The words of consecutive texts.

    ``data`` holds the bytes, each text followed by a newline; word ``i`` is
    ``data[starts[i]:ends[i]]``; text ``t`` has the words ``first[t]`` to ``first[t + 1]`` and
    the bytes ``edges[t]`` to ``edges[t + 1] - 1``.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        closed = pc.binary_join_element_wise(texts, pa.scalar("\n", pa.large_string()), pa.scalar("", pa.large_string()))
        _, offsets, data = closed.buffers()
        self.edges = np.frombuffer(offsets, np.int64)[closed.offset : closed.offset + len(closed) + 1]
        size = int(self.edges[-1]) if len(self.edges) else 0
        padded = np.zeros(size + 16, np.uint8)
        if size:
            padded[:size] = np.frombuffer(data, np.uint8)[:size]
        if lower:
            padded = _LOWER[padded]
        self.padded, self.data = padded, padded[:size]
        space = np.ones(size + 1, bool)
        space[1:] = _IS_SPACE[self.data]
        turns = np.flatnonzero(space[1:] != space[:-1])
        self.starts, self.ends = turns[0::2], turns[1::2]
        self.first = np.searchsorted(self.starts, self.edges)

    @property
    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """Index of the text each word belongs to."""
        return np.repeat(np.arange(len(self.edges) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word's bytes."""
        eight = np.ndarray(len(self.padded) - 8, "<u8", self.padded, strides=(1,))
        at, left = self.starts, self.ends - self.starts
        out = mix((eight[at] & _KEEP_BYTES[np.minimum(left, 8)]) ^ (left.astype(np.uint64) * _ODD))
        more = np.flatnonzero(left > 8)
        at, left = at[more], left[more]
        while len(more):
            at, left = at + 8, left - 8
            out[more] = mix((out[more] * _ODD) ^ (eight[at] & _KEEP_BYTES[np.minimum(left, 8)]))
            longer = left > 8
            more, at, left = more[longer], at[longer], left[longer]
        return out

    def shingles(self, width: int, hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every run of ``width`` words within a text, and the bounds of each text's runs.

        A text of fewer words, but at least one, has its whole sequence as its only run.
        """
        words = self.hashes() if hashes is None else hashes
        counts = self.counts
        runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
        bounds = np.concatenate([[0], np.cumsum(runs)])
        if not bounds[-1]:
            return np.zeros(0, np.uint64), bounds
        at = np.arange(bounds[-1]) + np.repeat(self.first[:-1] - bounds[:-1], runs)
        last = np.repeat(self.first[1:], runs)
        out = np.zeros(len(at), np.uint64)
        for k in range(width):
            inside = at + k < last
            out = np.where(inside, mix((out * _ODD) ^ words[np.minimum(at + k, len(words) - 1)]), out)
        return out, bounds


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges covering ``texts``, each of at most ``limit`` bytes or a single text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        base = ends[start - 1] if start else 0
        stop = max(int(np.searchsorted(ends, base + limit, side="right")), start + 1)
        yield start, stop
        start = stop


def per_block(texts: pa.Array, work, lower: bool = False) -> list:
    """``work(Words, slice of texts)`` for each block of ``texts``, in order."""
    return [work(Words(texts[a:b], lower), texts[a:b]) for a, b in blocks(texts)]
