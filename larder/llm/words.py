"""Words, word windows and lines of many UTF-8 texts at once, as numpy arrays.

A word is a run of bytes other than the space and the bytes 9 to 13, which
splits texts as the pattern ``[^\\x20\\x09-\\x0D]+`` does.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
# Slices for work that needs many numbers per byte.
SMALL_SLICE_BYTES = 1 << 20
SLICE_TEXTS = 1 << 15

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Everything in ASCII but letters and digits.
MARKS = np.zeros(256, bool)
MARKS[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> list[np.ndarray]:
    """``BASE`` and its inverse to the powers 0 to n - 1, modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((BASE, BASE_INVERSE)):
            steps = np.full(max(n, SMALL_SLICE_BYTES), base)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def give_back_memory() -> None:
    """Return freed memory to the system: several workers share an executor's, and idle ones would keep theirs."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # GNU systems have it
    if trim:
        trim(0)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Runs of texts of about ``limit`` bytes and at most ``SLICE_TEXTS`` texts; a longer text comes alone."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = min(start + SLICE_TEXTS, max(start + 1, int(np.searchsorted(ends, done + limit, "right"))))
        yield texts.slice(start, stop - start)
        start = stop
    give_back_memory()


class Texts:
    """The words of some texts: ``starts`` and ``ends`` in ``data``, and ``doc``, each word's text number.

    ``space`` flags the bytes between words.  A null text counts as empty.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, space: np.ndarray = SPACE):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        self.n = len(texts)
        _, offsets, data = texts.buffers()
        at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + self.n + 1] if self.n else np.zeros(1, np.int64)
        self.data = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data else np.zeros(0, np.uint8)
        if lower:
            self.data = LOWER[self.data]
        self.offsets = at - at[0]
        self.space = space[self.data]
        full = self.offsets[:-1][np.diff(self.offsets) > 0]
        before, after = np.ones(len(self.data), bool), np.ones(len(self.data), bool)
        before[1:], after[:-1] = self.space[:-1], self.space[1:]
        before[full] = True
        after[self.offsets[1:][np.diff(self.offsets) > 0] - 1] = True
        self.starts = np.flatnonzero(~self.space & before)
        self.ends = np.flatnonzero(~self.space & after) + 1
        self.doc = self.doc_of(self.starts)
        self._sums = None

    def doc_of(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, places, "right") - 1

    def per_doc(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    def count(self, doc: np.ndarray) -> np.ndarray:
        return np.bincount(doc, minlength=self.n)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the byte ranges, equal for equal bytes."""
        up, down = powers(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum((self.data + np.uint64(1)) * up[: len(self.data)], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * down[starts])

    def word_hashes(self) -> np.ndarray:
        return self.hashes(self.starts, self.ends)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words within a text, and the number of each run's first word."""
        words = self.word_hashes()
        n = max(len(words) - size + 1, 0)
        run = np.zeros(n, np.uint64)
        for k in range(size):
            run = run * BASE + words[k : k + n]
        first = np.flatnonzero(self.doc[:n] == self.doc[size - 1 : size - 1 + n])
        return mix(run[first]), first

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of each line, cut at line feeds."""
        breaks = np.flatnonzero(self.data == 10)
        doc = np.concatenate([np.arange(self.n), self.doc_of(breaks)])
        start = np.concatenate([self.offsets[:-1], breaks + 1])
        order = np.lexsort((start, doc))
        doc, start = doc[order], start[order]
        end = self.offsets[1:][doc]
        inner = np.flatnonzero(doc[:-1] == doc[1:])
        end[inner] = start[inner + 1] - 1
        return start, end, doc

    def within(self, hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """The hashes made different between texts."""
        return mix(hashes + doc.astype(np.uint64) * BASE)
