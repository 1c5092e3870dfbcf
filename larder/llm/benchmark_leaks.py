"""Passages of benchmark items in training documents, found with a suffix automaton of the items.

The automaton reads a document's words and tracks the longest stretch that
ends at each word and occurs in an item.  Documents seldom hold many short
word sequences of items in a row, so stretches that do are picked out first,
with a table of these sequences, and only they are read.

Items are dealt into parts of bounded size, each with an automaton.  Usually
one reading of the documents serves all parts; for very many items there are
more readings, and what they find in a text is put together.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from larder.llm.frames import corpus_table, fresh_name, saved
from larder.llm.suffix_automaton import SuffixAutomaton
from larder.llm.words import MARKS, Texts, slices

WINDOW = 10
# Bytes of item text in one automaton on average, which takes about ten times as much memory, and automata used at once.
PART_BYTES = 1 << 20
PARTS_AT_ONCE = 8
# Words in a row by which stretches are picked out.
SHORT = 3
SPANS = "array<struct<start: bigint, length: bigint>>"


class ItemIndex:
    """An automaton of items, and a table to pass over words that can't match."""

    def __init__(self, names: list[str | None], texts: list[str | None], window: int):
        t = Texts(pa.array(texts, pa.large_string()), lower=True, space=MARKS)
        self.names, count = names, t.count(t.doc)
        self.vocabulary, ids = np.unique(t.word_hashes(), return_inverse=True)
        self.automaton = SuffixAutomaton([part.tolist() for part in np.split(ids, np.cumsum(count)[:-1])], window)
        self.least = min([window, *count[count > 0].tolist()])
        self.gram = min(self.least, SHORT)
        grams, _ = t.windows(self.gram)
        self.table = np.zeros(1 << (64 * len(grams) + 1).bit_length(), bool)
        self.table[self.slot(grams)] = True

    def slot(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64(len(self.table) - 1)).astype(np.int64)

    def stretches(self, t: Texts) -> list[tuple[int, int]]:
        """Runs of words that may hold a window, as numbers of the first word and the one after the last."""
        grams, first = t.windows(self.gram)
        first = first[self.table[self.slot(grams)]]
        new = (np.diff(first, prepend=-2) != 1) | (np.diff(t.doc[first], prepend=-1) != 0)
        starts, ends = first[new], first[np.append(new[1:], True)[: len(first)]] + self.gram
        long = ends - starts >= self.least
        return list(zip(starts[long].tolist(), ends[long].tolist()))

    def find(self, t: Texts, spans: dict[int, list], items: dict[int, set]) -> None:
        """Add to each text's spans of hit words, numbered over all texts, and to the names of the items they are from."""
        words = t.word_hashes()
        for a, b in self.stretches(t):
            ids = np.searchsorted(self.vocabulary, words[a:b]).clip(max=len(self.vocabulary) - 1)
            ids[self.vocabulary[ids] != words[a:b]] = -1
            for start, end, found in self.automaton.matches(ids.tolist()):
                doc = int(t.doc[a])
                spans.setdefault(doc, []).append((a + start, a + end))
                items.setdefault(doc, set()).update(self.names[k] for k in found)


def item_indexes(items: DataFrame, window: int) -> list[Broadcast]:
    """The items' indexes, each built in a task of its own."""
    named = items.select(F.col("item_id").cast("string").alias("name"), "text").where("text IS NOT NULL")
    parts = -(-(named.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES)

    def build(part: pd.DataFrame) -> pd.DataFrame:
        names = [None if pd.isna(name) else name for name in part["name"]]
        return pd.DataFrame({"index": [pickle.dumps(ItemIndex(names, part["text"].tolist(), window))]})

    if not parts:
        return []
    dealt = named.withColumn("part", F.pmod(F.xxhash64("name", "text"), F.lit(parts)))
    built = saved(dealt.groupBy("part").applyInPandas(build, "index binary"))
    return [items.sparkSession.sparkContext.broadcast(bytes(r["index"])) for r in built.toLocalIterator()]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def leaks(text: str, indexes: list[Broadcast]) -> Column:
    """Struct of a text's ``n_words``, its ``spans`` of hit words and the ``items`` they are from."""
    loaded: list[ItemIndex] = []

    @F.arrow_udf(f"struct<n_words: bigint, spans: {SPANS}, items: array<string>>")
    def search(texts: pa.Array) -> pa.Array:
        if not loaded:
            loaded.extend(pickle.loads(b.value) for b in indexes)
        counts, lists, names = [np.zeros(0, np.int64)], [], []
        for part in slices(texts):
            t = Texts(part, lower=True, space=MARKS)
            spans: dict[int, list] = {}
            items: dict[int, set] = {}
            for index in loaded:
                index.find(t, spans, items)
            count = t.count(t.doc)
            begin = np.cumsum(count) - count
            counts.append(count)
            lists += [[{"start": a - int(begin[d]), "length": b - a} for a, b in merged(spans[d])] if d in spans else [] for d in range(t.n)]
            names += [sorted(items[d] - {None}) if d in items else [] for d in range(t.n)]
        layout = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(counts)), pa.array(lists, layout), pa.array(names, pa.list_(pa.string()))], ["n_words", "spans", "items"])

    return search(text)


def with_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW, name: str = "leaks") -> DataFrame:
    """``docs`` with a struct column ``name``: n_words, spans, items.

    Texts and items are lower-cased (A-Z); ASCII marks and blanks separate
    words.  A document's word is hit when it lies in an occurrence of
    ``window`` consecutive words of an item, or of all words of a shorter item.
    ``spans`` give the hit words as start and length, ``items`` the sorted ids
    (as text) of the items with such occurrences.  A null or empty text has no
    words; items without words match nothing, and those without an id hit words
    but are not listed.
    """
    indexes = item_indexes(items, window)
    groups = [indexes[k : k + PARTS_AT_ONCE] for k in range(0, len(indexes), PARTS_AT_ONCE)] or [[]]
    found = docs.withColumn(name, leaks("text", groups[0]))
    if len(groups) == 1:
        return found
    # Every further reading keeps texts with a hit only; equal texts are joined back by their digest.
    key = fresh_name(found, "digest")
    hits = [docs.select(F.sha2("text", 256).alias("same"), leaks("text", group).alias("more")).where("size(more.spans) > 0") for group in groups[1:]]
    rest = hits[0]
    for more in hits[1:]:
        rest = rest.unionByName(more)
    rest = rest.groupBy("same").agg(F.collect_set("more.spans").alias("_spans"), F.collect_set("more.items").alias("_items"))
    rest = rest.select(F.col("same").alias(key), F.struct(F.flatten("_spans").alias("spans"), F.flatten("_items").alias("items")).alias(f"{key}_more"))
    none = lambda c, kind: F.coalesce(F.col(f"{key}_more.{c}"), F.array().cast(kind))
    return found.withColumn(key, F.sha2("text", 256)).join(rest, key, "left").withColumn(name, F.struct(
        F.col(f"{name}.n_words").alias("n_words"), F.array_union(f"{name}.spans", none("spans", SPANS)).alias("spans"),
        F.array_sort(F.array_union(f"{name}.items", none("items", "array<string>"))).alias("items"))).select(*docs.columns, name)


def hit_words(spans: str) -> Column:
    """How many words the spans hold, each counted once."""
    return F.size(F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))))).cast("long")


@F.arrow_udf(StringType())
def cut_out(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without the words of their spans; what stands between two words of a span goes too."""
    out = []
    for text, found in zip(texts.to_pylist(), spans.to_pylist()):
        if found:
            t = Texts(pa.array([text]), space=MARKS)
            raw, at, kept = text.encode(), 0, []
            for start, end in merged([(s["start"], s["start"] + s["length"]) for s in found]):
                kept.append(raw[at : t.starts[start]])
                at = int(t.ends[end - 1])
            text = b"".join([*kept, raw[at:]]).decode()
        out.append(text)
    return pa.array(out, pa.string())


def remove_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW, most: float = 0.5) -> DataFrame:
    """``docs`` without passages of ``window`` item words or more, and without documents of which they are over ``most``.

    Columns stay as they are; a document without such passages is unchanged.
    """
    name = fresh_name(docs, "leaks")
    found = with_leaks(docs, items, window, name)
    share = hit_words(f"{name}.spans") / F.greatest(F.col(f"{name}.n_words"), F.lit(1))
    return found.where(share <= most).withColumn("text", cut_out("text", f"{name}.spans")).select(*docs.columns)


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, those that are from benchmark items, and how many items these are with a digest of their ids."""
    found = with_leaks(corpus_table(spark, root, "documents").select("doc_id", "text"), corpus_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "leaks.n_words", hit_words("leaks.spans").alias("n_hit"), F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaks.items", ","), 256).alias("items_sha256"), (F.size("leaks.spans") > 0).alias("contaminated"))
