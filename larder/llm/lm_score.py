"""Score texts with a word-pair language model learned from the corpus itself.

The probability of a word after another is smoothed towards the word's own
probability, as if ``PRIOR`` more occurrences of the context had been seen:
``(pairs + PRIOR * p(word)) / (context + PRIOR)``.  The numerator needs the
counts of the word only, and every word of a text is once a word and once a
context.  So the tokens are dealt out by word; each group of words gets a trie
of its own, built and read in one task, and texts add up what the groups
return.  The model is never in one place.  Tokens of very frequent words are
dealt by word and context; those words' counts, few by their definition, go to
every task.
"""

from __future__ import annotations

import mmap
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.frames import corpus_table, saved
from larder.llm.ngram_trie import Trie, write_trie
from larder.llm.words import BASE, SLICE_TEXTS, Texts, mix, slices

PRIOR = 200.0
ADDED = 0.1
# Tokens in one group of words, and the share of all tokens from which a word is frequent; more tokens than a group has always make it so.
GROUP_TOKENS = 2_500_000
FREQUENT = 1 / 4096
# Hashes that stand for the end of a text, and for its start as a context.
END = np.uint64(0x9D39247E33776D41)
START = np.uint64(0x2AF7398005AAA5C7)
# What a group of words adds to a text of a slice.  Single precision is finer than the trie's own steps.
SUMS = np.dtype([("text", "<u2"), ("known", "<u4"), ("base", "<f8"), ("score", "<f4")])


def held_out(doc_id: str = "doc_id") -> Column:
    """TRUE for the tenth of documents kept from training, drawn from their ids; null ids are among them."""
    return F.crc32(F.encode(F.coalesce(F.col(doc_id).cast("string"), F.lit("")), "UTF-8")) % 10 == 0


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Word hash, previous word's hash and text number of every token, each text's end included; the number of texts."""
    t = Texts(texts, lower=True)
    ends = np.cumsum(t.count(t.doc))
    word = np.insert(t.word_hashes(), ends, END)
    doc = np.insert(t.doc, ends, np.arange(t.n))
    before = np.concatenate([[START], word[:-1]])
    before[before == END] = START
    return word, before, doc, t.n


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): how often each token occurs in (text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def counted() -> pa.RecordBatch:
            word, n = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

        for batch in batches:
            for part in slices(batch.column(0)):
                waiting.append(tokens(part)[0])
                size += len(waiting[-1])
                if size >= GROUP_TOKENS:
                    yield counted()
                    waiting, size = [], 0
        if waiting:
            yield counted()

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def deal(docs: DataFrame, groups: int, frequent: np.ndarray) -> DataFrame:
    """Tokens of (doc_id, trains, text) by group of words: a row per group and slice of texts.

    What belongs to the texts themselves, their ids and numbers of tokens, goes with one row of the slice only.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slice_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            start = 0
            for part in slices(batch.column(2)):
                ids, trains = (batch.column(k).slice(start, len(part)).to_pylist() for k in (0, 1))
                start += len(part)
                word, before, doc, n = tokens(part)
                owner = (doc + SLICE_TEXTS * np.array(trains, np.int64)[doc]).astype("<u2")
                place = np.minimum(np.searchsorted(frequent, word), max(len(frequent) - 1, 0))
                often = frequent[place] == word if len(frequent) else np.zeros(len(word), bool)
                group = (mix(word + np.where(often, before * BASE, np.uint64(0)) + BASE) % np.uint64(groups)).astype(np.int64)
                order = np.lexsort((word, group))
                word, before, owner, group = word[order], before[order], owner[order], group[order]
                edges = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
                rows = []
                for a, b in zip(edges, edges[1:]):
                    runs = np.flatnonzero(np.diff(word[a:b], prepend=~word[a]))
                    rows.append({
                        "group": int(group[a]), "slice": slice_id,
                        "words": word[a:b][runs].tobytes(), "times": np.diff(runs, append=b - a).astype("<u4").tobytes(),
                        "contexts": (before[a:b] >> np.uint64(32)).astype("<u4").tobytes(), "owners": owner[a:b].tobytes()})
                rows[0] |= {"ids": ids, "tokens": np.bincount(doc, minlength=n).astype("<i8").tobytes()}
                slice_id += 1
                yield pa.RecordBatch.from_pylist(rows, layout)

    binary = ("tokens", "words", "times", "contexts", "owners")
    layout = pa.schema([("group", pa.int32()), ("slice", pa.int64()), ("ids", pa.list_(pa.string())), *((c, pa.binary()) for c in binary)])
    schema = "group int, slice long, ids array<string>, " + ", ".join(f"{c} binary" for c in binary)
    return docs.mapInArrow(run, schema)


def joined(column: pd.Series, kind: str | np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def score_group(rows: pd.DataFrame, total: int, distinct: int, frequent: np.ndarray, often: np.ndarray) -> pd.DataFrame:
    """Learn the trie of one group of words from its training texts and score all its tokens."""
    word = np.repeat(joined(rows["words"], "<u8"), joined(rows["times"], "<u4"))
    context, owner = joined(rows["contexts"], "<u4").astype(np.uint64), joined(rows["owners"], "<u2").astype(np.int64)
    trains = owner >= SLICE_TEXTS
    row = np.repeat(np.arange(len(rows)), rows["owners"].map(len).to_numpy() // 2)
    texts, owner = np.unique(row * SLICE_TEXTS + owner % SLICE_TEXTS, return_inverse=True)
    words, rank = np.unique(word, return_inverse=True)
    pair, which = np.unique(rank.astype(np.uint64) << np.uint64(32) | context, return_inverse=True)
    seen = np.bincount(rank[trains], minlength=len(words))
    place = np.minimum(np.searchsorted(frequent, words), max(len(frequent) - 1, 0))
    if len(frequent):
        seen = np.where(frequent[place] == words, often[place], seen)
    chance = (seen + ADDED) / (total + ADDED * (distinct + 1))

    pairs = np.bincount(which[trains], minlength=len(pair))
    kept, learned = np.flatnonzero(seen), np.flatnonzero(pairs)
    of = (pair >> np.uint64(32)).astype(np.int64)
    pointers = np.searchsorted(of[learned], np.append(kept, len(words))).astype(np.uint64)
    logs = np.log10(pairs[learned] + PRIOR * chance[of[learned]])
    image = write_trie(words[kept], np.log10(PRIOR * chance[kept]), pointers, pair[learned] & np.uint64(0xFFFFFFFF), logs)
    levels = mmap.mmap(-1, len(image))  # released with the trie that reads it
    levels.write(image)
    value, known = Trie(levels).read(words[of], pair & np.uint64(0xFFFFFFFF))
    value = np.where(known, value, np.log10(PRIOR * chance[of])) - np.log10(seen[of] + PRIOR)
    sums = np.empty(len(texts), SUMS)
    sums["text"] = texts % SLICE_TEXTS
    for name, x in (("known", known[which]), ("base", np.log10(chance)[rank]), ("score", value[which])):
        sums[name] = np.bincount(owner, x)
    edges = np.searchsorted(texts, np.arange(len(rows) + 1) * SLICE_TEXTS)
    parts = [sums[a:b].tobytes() for a, b in zip(edges, edges[1:])]
    return pd.DataFrame({"slice": rows["slice"], "ids": rows["ids"], "tokens": rows["tokens"], "sums": parts})


def add_groups(rows: pd.DataFrame) -> pd.DataFrame:
    """Add up what the groups of words returned for one slice of texts."""
    texts = rows[rows["tokens"].notna()].iloc[0]
    tokens, sums = np.frombuffer(texts["tokens"], "<i8"), joined(rows["sums"], SUMS)
    known, base, score = (np.bincount(sums["text"], sums[c], len(tokens)) for c in ("known", "base", "score"))
    return pd.DataFrame({
        "doc_id": list(texts["ids"]), "n_tokens": tokens, "n_known": known.astype(np.int64), "base_score": base, "score": score})


def language_scores(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its tokens and log10 probabilities under two models.

    ``base_score`` takes words alone, ``score`` pairs of words.  Letters A to Z
    count as lower case.  A null text counts as empty: one token, its end.
    Repeated rows are trained on and scored one by one.
    """
    rows = docs.select(F.col("doc_id").cast("long").cast("string").alias("doc_id"), (~held_out()).alias("trains"), "text")
    counts = saved(word_counts(rows.where("trains")))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = sorted((r.word % (1 << 64), r.n) for r in counts.where(F.col("n") > min(FREQUENT * total, GROUP_TOKENS)).collect())
    frequent, often = np.array([w for w, _ in top], np.uint64), np.array([n for _, n in top], np.int64)
    dealt = deal(rows, 1 + total // GROUP_TOKENS, frequent)
    scored = dealt.groupBy("group").applyInPandas(
        lambda group: score_group(group, total, distinct, frequent, often), "slice long, ids array<string>, tokens binary, sums binary")
    scores = scored.groupBy("slice").applyInPandas(add_groups, "doc_id string, n_tokens long, n_known long, base_score double, score double")
    return scores.select(F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """How probable every document is under models of the corpus, to spot odd text."""
    return language_scores(corpus_table(spark, root, "documents"))
