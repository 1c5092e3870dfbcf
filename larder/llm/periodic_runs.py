"""Stretches of a text that repeat the same words over and over, found by seeds and extension.

A run with period q is a stretch in which words q apart are equal.  If it is
at least ``repeats`` periods long, it agrees with itself, shifted by q, over a
guaranteed number of words.  Word windows of that size are the seeds: two
neighbouring occurrences of a window in one text, q apart, lie on the
diagonal of a possible run, which is then extended word by word both ways.
Longer periods guarantee longer overlaps, so the windows double from one
range of periods to the next; a window at least as long as the period recurs
exactly one period later, never earlier, which finds every run at its
smallest period without looking at all pairs of occurrences.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.words import BASE, Texts, mix, slices

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def first_window(shortest: int, repeats: int) -> int:
    """Words over which any run of the shortest periods agrees with itself, shifted by one period."""
    return min(max(shortest - q, (repeats - 1) * q) for q in range(1, max(shortest, 1) + 1))


def agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many first elements are equal in both."""
    done, size = 0, 64
    while done < len(a):
        differ = np.flatnonzero(a[done : done + size] != b[done : done + size])
        if len(differ):
            return done + int(differ[0])
        done, size = done + size, 2 * size
    return len(a)


def seeds(window: np.ndarray, at: np.ndarray, low: int, high: int) -> list[tuple[int, int]]:
    """(lag, place) where windows of ``at`` recur after over ``low`` and at most ``high`` words.

    Of seeds one after another on a diagonal only the first is given.
    """
    order = at[np.argsort(window[at], kind="stable")]
    here, following = order[:-1], order[1:]
    lag = following - here
    near = (lag > low) & (lag <= high) & (window[here] == window[following])
    here, lag = here[near], lag[near]
    order = np.lexsort((here, lag))
    here, lag = here[order], lag[order]
    first = (np.diff(lag, prepend=-1) != 0) | (np.diff(here, prepend=-1) != 1)
    return list(zip(lag[first].tolist(), here[first].tolist()))


def find_runs(words: np.ndarray, doc: np.ndarray, shortest: int, repeats: int) -> list[tuple[int, int, int, int]]:
    """(text, start, length, period) of every run, by text, start and period; starts count within the text.

    ``words`` stand for the words of all texts in order, ``doc`` for their texts.
    """
    size, low, found = first_window(shortest, repeats), 0, []
    if len(words) < size:
        return found
    edge = np.flatnonzero(np.diff(doc, prepend=-1, append=-1))
    begin, end = edge[:-1], edge[1:]
    text = np.repeat(np.arange(len(begin)), end - begin)
    length, room = (end - begin)[text], end[text] - np.arange(len(words))
    window = mix(doc.astype(np.uint64) * BASE + words)
    for k in range(1, size):
        window[: len(words) - k] = window[: len(words) - k] * BASE + words[k:]
    while True:
        at = np.flatnonzero((room >= size) & (length >= max(shortest, repeats * (low + 1))))
        if not len(at):
            return sorted(found)
        reached: dict[int, int] = {}  # per lag, the place up to which its diagonal is known
        for lag, place in seeds(window, at, low, size):
            if place < reached.get(lag, 0):
                continue
            a, b = int(begin[text[place]]), int(end[text[place]])
            right = agreeing(words[place : b - lag], words[place + lag : b])
            left = agreeing(words[a:place][::-1], words[a + lag : place + lag][::-1])
            reached[lag] = place + right + 1
            if left + right + lag >= max(shortest, repeats * lag):
                found.append((int(doc[place]), place - left - a, left + right + lag, lag))
        window[: len(words) - size] = mix(window[: len(words) - size] * BASE + window[size:])
        low, size = size, 2 * size


def collapsed(t: Texts, runs: list[tuple[int, int, int, int]]) -> list[bytes]:
    """Each text's words joined by one space, without those that a run repeats after its first period."""
    begin = np.searchsorted(t.doc, np.arange(t.n))
    cover = np.zeros(len(t.doc) + 1, np.int64)
    for doc, start, length, period in runs:
        cover[begin[doc] + start + period] += 1
        cover[begin[doc] + start + length] -= 1
    kept = np.flatnonzero(np.cumsum(cover[:-1]) == 0)
    more = np.append(t.doc[kept[:-1]] == t.doc[kept[1:]], False) if len(kept) else np.zeros(0, bool)
    ends = t.ends[kept] + more
    edges = np.zeros(len(t.data) + 2, np.int8)
    edges[t.starts[kept]] += 1
    edges[ends] -= 1
    inside = np.cumsum(edges[: len(t.data)], dtype=np.int8) > 0
    data = t.data.copy()
    data[t.ends[kept[more]]] = ord(" ")
    sizes = t.per_doc(inside)
    stops = np.cumsum(sizes)
    out = data[inside].tobytes()
    return [out[b - n : b] for b, n in zip(stops.tolist(), sizes.tolist())]


def with_runs(docs: DataFrame, shortest: int = 24, repeats: int = 3, text: str = "text") -> DataFrame:
    """(doc_id, runs, collapsed) for every row of ``docs``.

    ``runs`` lists each stretch of at least ``shortest`` words and ``repeats``
    (3 or more) periods that no neighbouring word extends: its first word's
    number, its length and its smallest period in words, by start and period.
    Words are separated by blanks, tabs and line ends.  ``collapsed`` is the
    text with each run cut down to its first period and words joined by single
    spaces.  A null or empty text has no runs and collapses to an empty one;
    repeated rows get equal results.
    """
    if repeats < 3:
        raise ValueError("a run has at least three periods")

    @F.arrow_udf(f"struct<runs: {RUNS}, collapsed: string>")
    def search(texts: pa.Array) -> pa.Array:
        lists, rest = [], []
        for part in slices(texts):
            t = Texts(part)
            runs = find_runs(t.word_hashes(), t.doc, shortest, repeats)
            of: list[list[dict]] = [[] for _ in range(t.n)]
            for doc, start, length, period in runs:
                of[doc].append({"start": start, "length": length, "period": period})
            lists += of
            rest += collapsed(t, runs)
        layout = pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])
        return pa.StructArray.from_arrays(
            [pa.array(lists, pa.list_(layout)), pa.array(rest, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return docs.select("doc_id", search(text).alias("found")).select("doc_id", "found.runs", "found.collapsed")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the one with most periods, and digests of all runs and of the collapsed text.

    Ties go to the smallest start, then the smallest period; a document without runs has none to name.
    """
    found = with_runs(docs)
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("most.start")).alias("start"), F.col("most.length").alias("length"),
        (-F.col("most.period")).alias("period"), F.expr("1000 * most.length div -most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
