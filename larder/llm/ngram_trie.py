"""A compact trie of word pairs with quantised probabilities in one flat buffer.

The first level holds the words, the second the contexts seen before each
word.  Both are rising sequences in Elias-Fano form: the low bits of every
entry side by side, the high bits in unary.  A word's contexts are the entries
between two pointers, which rise too.  So that all contexts together rise, each
word's are counted on from the last entry of the word before; a search starts
from that entry and ends with the word's own last one.  The buffer can be a file that is memory-mapped,
an anonymous map or plain bytes.
"""

from __future__ import annotations

import numpy as np

PAGE = 1 << 14


def log_steps(values: np.ndarray, bits: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Logarithms rounded to equal steps, and (lowest, step) to read them by."""
    low = float(values.min()) if len(values) else 0.0
    step = max((float(values.max()) - low if len(values) else 0.0) / ((1 << bits) - 1), 1e-12)
    return np.rint((values - low) / step).astype("<u2"), np.array([low, step])


def rising(values: np.ndarray) -> list[np.ndarray]:
    """Elias-Fano parts of a sorted sequence: [numbers per part, low bytes, high bits, first values of the pages]."""
    n = len(values)
    spread = (int(values[-1]) // n).bit_length() if n else 0
    low = -(-spread // 8)
    high = (values >> np.uint64(8 * low)) if low < 8 else np.zeros(n, np.uint64)
    bits = np.zeros(n + int(high[-1]) + 1 if n else 0, bool)
    bits[high.astype(np.int64) + np.arange(n)] = True
    lows = np.ascontiguousarray(values.astype("<u8")).view(np.uint8).reshape(n, 8)[:, :low]
    firsts = values[::PAGE].astype("<u8")
    starts = (high[::PAGE].astype(np.int64) + np.arange(0, n, PAGE)).astype("<u8")
    return [np.array([n, low], "<u8"), lows.ravel(), np.packbits(bits), firsts, starts]


class Rising:
    """Searches a sequence written by ``rising``; a page of entries is decoded at a time."""

    def __init__(self, parts: list[np.ndarray]):
        (self.n, self.low), lows, self.bits, self.firsts, self.starts = (int(x) for x in parts[0]), *parts[1:]
        self.lows = lows.reshape(self.n, self.low)

    def page(self, k: int) -> np.ndarray:
        a, b = k * PAGE, min((k + 1) * PAGE, self.n)
        start = int(self.starts[k])
        stop = int(self.starts[k + 1]) + 1 if k + 1 < len(self.starts) else 8 * len(self.bits)
        bits = np.unpackbits(self.bits[start // 8 : -(-stop // 8)])[start % 8 :]
        high = np.flatnonzero(bits)[: b - a] + start - np.arange(a, b)
        value = high.astype(np.uint64) << np.uint64(8 * self.low) if self.low < 8 else np.zeros(b - a, np.uint64)
        for j in range(self.low):
            value |= self.lows[a:b, j].astype(np.uint64) << np.uint64(8 * j)
        return value

    def at(self, places: np.ndarray) -> np.ndarray:
        """The entries at sorted places."""
        found = np.empty(len(places), np.uint64)
        pages = places // PAGE
        edges = [*np.flatnonzero(np.diff(pages, prepend=-1)).tolist(), len(places)]
        for a, b in zip(edges, edges[1:]):
            found[a:b] = self.page(int(pages[a]))[places[a:b] % PAGE]
        return found

    def successors(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For sorted values: the place of the first entry not below each, and whether it is equal."""
        at, equal = np.full(len(wanted), self.n), np.zeros(len(wanted), bool)
        if self.n:
            page = np.maximum(np.searchsorted(self.firsts, wanted, "right") - 1, 0)
            edges = [0, *(np.flatnonzero(np.diff(page)) + 1).tolist(), len(wanted)]
            for a, b in zip(edges, edges[1:]):
                if a < b:
                    values = self.page(int(page[a]))
                    place = np.searchsorted(values, wanted[a:b])
                    at[a:b] = int(page[a]) * PAGE + place
                    equal[a:b] = values[np.minimum(place, len(values) - 1)] == wanted[a:b]
        return at, equal


def write_trie(words: np.ndarray, backoffs: np.ndarray, pointers: np.ndarray, contexts: np.ndarray, logs: np.ndarray) -> bytes:
    """The trie of sorted ``words``; word k has the sorted ``contexts`` from ``pointers[k]`` to ``pointers[k + 1]``.

    ``backoffs`` are the logarithms for a word in unseen contexts, ``logs`` those of the pairs.
    """
    counts = np.diff(pointers.astype(np.int64))
    lasts = np.zeros(len(words), np.uint64)
    lasts[counts > 0] = contexts[np.cumsum(counts)[counts > 0] - 1] + np.uint64(1)
    counted_on = contexts + np.repeat(np.cumsum(lasts) - lasts, counts)
    parts = [*rising(words), *log_steps(backoffs), *rising(pointers), *rising(counted_on), *log_steps(logs)]
    sizes = np.array([len(parts), *(p.nbytes for p in parts)], "<u8")
    return b"".join([sizes.tobytes(), *(p.tobytes() + bytes(-p.nbytes % 8) for p in parts)])


class Trie:
    """Reads a buffer written by ``write_trie`` in place."""

    TYPES = ["<u8", "u1", "u1", "<u8", "<u8"]

    def __init__(self, buffer):
        raw = np.frombuffer(buffer, np.uint8)
        count = int(raw[:8].view("<u8")[0])
        sizes, at, parts = raw[8 : 8 * (count + 1)].view("<u8"), 8 * (count + 1), []
        for size, kind in zip(sizes.tolist(), [*self.TYPES, "<u2", "<f8", *self.TYPES, *self.TYPES, "<u2", "<f8"]):
            parts.append(raw[at : at + size].view(kind))
            at += size + -size % 8
        self.words, self.pointers, self.contexts = Rising(parts[:5]), Rising(parts[7:12]), Rising(parts[12:17])
        self.backoffs, self.logs = parts[5:7], parts[17:19]

    def read(self, words: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Logarithm of each pair, sorted by word and context, and which words are known.

        A pair is looked up as its context's successor between its word's
        pointers; an unseen pair gets its word's backoff, an unknown word NaN.
        """
        place, known = self.words.successors(words)
        value, asked = np.full(len(words), np.nan), np.flatnonzero(known)
        codes, (low, step) = self.backoffs
        value[asked] = codes[place[asked]] * step + low

        begin, end = (self.pointers.at(place[asked] + k).astype(np.int64) for k in (0, 1))
        asked, begin, end = (x[end > begin] for x in (asked, begin, end))
        wanted = contexts[asked] + np.where(begin > 0, self.contexts.at(np.maximum(begin - 1, 0)) + np.uint64(1), np.uint64(0))
        inside = wanted <= self.contexts.at(end - 1)
        at, seen = self.contexts.successors(wanted[inside])
        codes, (low, step) = self.logs
        value[asked[inside][seen]] = codes[at[seen]] * step + low
        return value, known
