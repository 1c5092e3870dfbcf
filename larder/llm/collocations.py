"""Phrases whose words occur together far more often than apart, counted length by length.

A phrase can only be frequent if its parts are.  A round reads the texts and
counts the phrases of one length whose words are frequent and whose two
shorter parts may be, as far as a bitmap of the round before can tell.  The
bitmap has a bounded size: it lets some rare phrases through but holds back no
frequent one, and every phrase let through is counted exactly.

A task sums up its own phrases before they are shuffled.  They travel as
numbers of their words, packed, and are spelled only when they turn out to be
frequent.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.frames import corpus_table, saved, sent_if_small
from larder.llm.words import BASE, Texts, mix, slices

# Words or phrases a task sums up at once.
SLICE_WORDS = 1 << 20
# Phrases that are summed up across tasks in one group, at most about.
GROUP_PHRASES = 1 << 20
# The bitmap of frequent phrases has two to this power bits, 16 MB.
FILTER_BITS = 27
BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
APART = BREAKS.copy()
APART[[0x20, 0x09]] = True
EXACT = "decimal(38,0)"
# Parts in which each language's phrases are ranked before the best of all parts are.
RANK_PARTS = 64


def packed(numbers: np.ndarray) -> bytes:
    """32-bit integers compressed: their first bytes, then their second ones and so on."""
    return zstandard.ZstdCompressor(level=1).compress(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes())


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<i4").ravel()


def by_lang(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Texts, np.ndarray]]:
    """The texts of (lang, text) rows, a slice of one language at a time, and their words' hashes.

    Equal words of different languages have different hashes.
    """
    for batch in batches:
        for lang in batch.column(0).unique():
            salt = np.frombuffer(sha256(lang.as_py().encode()).digest()[:8], np.uint64)
            for part in slices(batch.column(1).filter(pc.equal(batch.column(0), lang))):
                texts = Texts(part, lower=True, space=APART)
                yield lang.as_py(), texts, mix(texts.word_hashes() + salt)


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, word, hash, n): how often each word occurs in a part of the texts; a null word has the part's total."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, spelled, total = [], {}, 0

        def summed() -> pa.RecordBatch:
            words, counts = np.unique(np.concatenate(seen), return_counts=True)
            langs, texts = zip(*[spelled[w] for w in words.tolist()])
            return pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array(texts, pa.string()), pa.array(words.view(np.int64)), pa.array(counts)],
                ["lang", "word", "hash", "n"])

        for lang, texts, hashes in by_lang(batches):
            if not len(hashes):
                continue
            distinct, first = np.unique(hashes, return_index=True)
            for word, k in zip(distinct.tolist(), first.tolist()):
                if word not in spelled:
                    spelled[word] = lang, texts.data[texts.starts[k] : texts.ends[k]].tobytes().decode()
            yield pa.RecordBatch.from_pydict({"lang": [lang], "word": pa.nulls(1, pa.string()), "hash": pa.nulls(1, pa.int64()), "n": [len(hashes)]})
            seen.append(hashes)
            total += len(hashes)
            if total >= SLICE_WORDS:
                yield summed()
                seen, spelled, total = [], {}, 0
        if seen:
            yield summed()

    return docs.mapInArrow(run, "lang string, word string, hash long, n long")


def phrase_hashes(words: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each column of word numbers."""
    run = np.zeros(words.shape[1], np.uint64)
    for row in words:
        run = run * BASE + (row + 1).astype(np.uint64)
    return mix(run)


def phrase_counts(docs: DataFrame, length: int, known: Broadcast, shorter: Broadcast | None, parts: int) -> DataFrame:
    """(part, words, n): phrases of ``length`` words in a part of the texts and how often each occurs, packed.

    ``known`` has the sorted hashes of frequent words, whose places there are
    the words' numbers, and ``shorter`` the bitmap of frequent phrases that are
    a word shorter.  The upper ``parts`` bits of a phrase's hash are its part.
    """

    def starting(texts: Texts, hashes: np.ndarray) -> np.ndarray:
        """The word numbers of the phrases that may be frequent, a column each."""
        numbers = np.minimum(np.searchsorted(known.value, hashes), len(known.value) - 1).astype(np.int32)
        piece = np.cumsum(BREAKS[texts.data])[texts.starts]
        n = max(len(hashes) - length + 1, 0)
        last = slice(length - 1, length - 1 + n)
        fits = (texts.doc[:n] == texts.doc[last]) & (piece[:n] == piece[last])
        frequent = known.value[numbers] == hashes
        for k in range(length):
            fits &= frequent[k : k + n]
        at = np.flatnonzero(fits)
        words = np.stack([numbers[at + k] for k in range(length)])
        if shorter:
            for part in (slice(0, -1), slice(1, None)):
                bit = phrase_hashes(words[part]) >> np.uint64(64 - FILTER_BITS)
                flags = shorter.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)
                words = words[:, (flags & 1).astype(bool)]
        return words

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, total = [], 0

        def summed() -> pa.RecordBatch:
            words = np.concatenate(waiting, axis=1)
            hashes, first, counts = np.unique(phrase_hashes(words), return_index=True, return_counts=True)
            part = (hashes >> np.uint64(1)) >> np.uint64(63 - parts)
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
            rows = [(int(part[a]), packed(words[:, first[a:b]].ravel()), packed(counts[a:b])) for a, b in zip(cuts, cuts[1:])]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["part", "words", "n"])

        for _, texts, hashes in by_lang(batches):
            words = starting(texts, hashes)
            if words.size:
                waiting.append(words)
                total += words.shape[1]
            if total >= SLICE_WORDS:
                yield summed()
                waiting, total = [], 0
        if waiting:
            yield summed()

    return docs.mapInArrow(run, "part long, words binary, n binary")


def frequent_in_part(counts: DataFrame, length: int, known: Broadcast, least: int) -> DataFrame:
    """(hash, words, f): the phrases with ``least`` occurrences or more, as hashes of their words."""

    def run(rows: pa.Table) -> pa.Table:
        words = np.concatenate([unpacked(w).reshape(length, -1) for w in rows["words"].to_pylist()], axis=1)
        n = np.concatenate([unpacked(c) for c in rows["n"].to_pylist()])
        hashes, first, place = np.unique(phrase_hashes(words), return_index=True, return_inverse=True)
        total = np.bincount(place, n).astype(np.int64)
        kept = np.flatnonzero(total >= least)
        spelled = known.value[words[:, first[kept]].T.ravel()].view(np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(kept) + 1) * length, pa.int32()), pa.array(spelled))
        return pa.table({"hash": pa.array(hashes[kept].view(np.int64)), "words": lists, "f": pa.array(total[kept])})

    return counts.groupBy("part").applyInArrow(run, "hash long, words array<long>, f long")


def bitmap(phrases: DataFrame) -> np.ndarray:
    """Flags for the upper bits of the phrases' hashes."""
    bit = F.shiftrightunsigned("hash", 64 - FILTER_BITS) + 1
    rows = phrases.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    flags = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    for bucket, bits in rows.toLocalIterator():
        flags[(bucket - 1) * len(bits) : bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    return flags


def frequent_phrases(docs: DataFrame, least: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, f, words) of all phrases with ``f`` >= ``least`` occurrences, and (lang, n), each language's words.

    Words and phrases are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts = word_counts(docs).groupBy("lang", "word").agg(F.first("hash").alias("hash"), F.sum("n").alias("f"))
    counts = saved(counts.where((F.col("f") >= least) | F.col("word").isNull()))
    sizes, words = counts.where("word IS NULL").select("lang", F.col("f").alias("n")), counts.where("word IS NOT NULL")
    counted = [words.select("lang", F.col("word").alias("phrase"), "f", F.lit(1).alias("words"))]
    hashes = np.sort(words.select("hash").toArrow()["hash"].to_numpy().view(np.uint64))
    if not len(hashes):
        return counted[0], sizes
    known, shorter = spark.sparkContext.broadcast(hashes), None
    parts = max(0, ceil(log2(sizes.agg(F.sum("n")).first()[0] / GROUP_PHRASES)))
    spelling = sent_if_small(words.select(F.col("hash").alias("one"), "lang", "word"))
    for length in range(2, longest + 1):
        found = saved(frequent_in_part(phrase_counts(docs, length, known, shorter, parts), length, known, least))
        spelled = found.select("hash", "f", F.posexplode("words").alias("k", "one")).join(spelling, "one").groupBy("hash").agg(
            F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("k", "word")))["word"].alias("w"), F.first("f").alias("f"))
        counted.append(spelled.select("lang", F.array_join("w", " ").alias("phrase"), "f", F.lit(length).alias("words")))
        if length < longest:
            shorter = spark.sparkContext.broadcast(bitmap(found))
    return saved(reduce(DataFrame.unionByName, counted)), sizes


def part_of(words: str, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, covered: int = 80, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language of ``docs`` (lang, text).

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line
    ends, pieces into words at blanks and tabs; a null text is empty, a null
    language ``und``.  Phrases of 2 to ``longest`` words with ``a`` >= ``least``
    occurrences take part; repeated rows count each time.  A phrase's weakest
    cut into two parts, with ``l`` and ``r`` occurrences, gives its score: two
    million times a / (l + r), rounded down; the first of equal cuts counts.
    Phrases that lie within a longer one that has ``covered`` percent of their
    occurrences or more are left out.  Ties in rank go by occurrences, then by
    the phrase's bytes.
    """
    counted, sizes = frequent_phrases(docs, least, longest)
    phrases = counted.where("words > 1").select("lang", "phrase", F.col("f").alias("a"), "words", F.split("phrase", " ").alias("w"))
    parts = counted.select(F.col("lang").alias("_lang"), F.col("phrase").alias("part"), "f")

    def occurring(cuts: DataFrame, part: str, name: str) -> DataFrame:
        found = sent_if_small(parts).withColumnRenamed("f", name)
        return cuts.join(found, (F.col("lang") == F.col("_lang")) & (F.col(part) == F.col("part"))).drop("_lang", "part")

    cuts = phrases.select("lang", "phrase", "a", "w", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"first": part_of("w", 1, F.col("k")), "rest": part_of("w", F.col("k") + 1, F.size("w"))}).drop("w")
    cuts = occurring(occurring(cuts, "first", "l"), "rest", "r")
    score = F.expr(f"(cast(2000000 as {EXACT}) * a) div (cast(l as {EXACT}) + r)")
    scored = cuts.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    sizes_within = F.sequence(F.lit(2), F.col("words") - 1)
    within = phrases.where("words > 2").select("lang", "w", "a", "words", F.explode(sizes_within).alias("size"))
    within = within.select("lang", "w", "a", "size", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("start"))
    within = within.select("lang", part_of("w", F.col("start"), F.col("size")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = scored.join(within, ["lang", "phrase"], "left").where(
        f"longer IS NULL OR cast(100 as {EXACT}) * longer < cast({covered} as {EXACT}) * a")

    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    best = free.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return best.join(F.broadcast(sizes), "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language in the corpus whose words belong together most."""
    return collocations(corpus_table(spark, root, "documents").select("lang", "text"))
