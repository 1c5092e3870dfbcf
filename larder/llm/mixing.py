"""Mix the documents of several sources to a budget of words per source.

The mix holds a share of all words; each source's part follows its weight, but
no source repeats more than a few times.  A source's budget is met by whole
passes over it plus a subset of its documents.  That subset is chosen by
length alone: documents are counted by exact length, near the same share of
every length is taken, and a bounded knapsack over the remaining counts fills
the rest of the budget to the word.  That rest is a few times the longest
document, however large the budget is.  Which documents of a length are taken is
drawn from a seed.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.frames import corpus_table, fresh_name, ranked, saved, sent_if_small

WORD = r"[^\x20\x09-\x0D]+"
# What the knapsack fills of a budget, as a multiple of the longest document: enough room for many combinations.
REST_LENGTHS = 4


def source_targets(sizes: Sequence[float], weights: Sequence[float], share: float, limit: float) -> list[float]:
    """Words per source: ``share`` of all words by weight, no source above ``limit`` times its size.

    What a source cannot take is shared again among the others by weight.
    """
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    targets = np.zeros(len(sizes))
    left, free = share * sizes.sum(), np.ones(len(sizes), bool)
    while free.any():
        part = left * weights / weights[free].sum()
        full = free & (part > limit * sizes)
        if not full.any():
            targets[free] = part[free]
            break
        targets[full] = limit * sizes[full]
        left -= targets[full].sum()
        free &= ~full
    return targets.tolist()


def even_share(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Documents of each length, the same share of every length up to rounding.

    What rounding leaves of one length is due from the next shorter ones, so
    all together stay below ``budget`` by less than the longest document.
    """
    total, taken, seen, words = int(lengths @ counts), np.zeros(len(lengths), np.int64), 0, 0
    for k in np.argsort(-lengths).tolist():
        size, n = int(lengths[k]), int(counts[k])
        seen += size * n
        taken[k] = min(n, (budget * seen // total - words) // size)
        words += size * int(taken[k])
    return taken


def knapsack(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length come closest to ``budget`` words without passing it.

    Bit ``s`` of ``sums`` says that some choice so far has ``s`` words.  Counts
    are split into powers of two, so each length costs a few shifts.  It ends
    as soon as the budget itself can be reached.
    """
    taken = np.zeros(len(lengths), np.int64)
    sums, steps, keep = 1, [], (1 << (budget + 1)) - 1
    for k in np.argsort(-lengths).tolist():
        # Plain integers, as the sums have far more than 64 bits.
        length = int(lengths[k])
        free, size = min(int(counts[k]), budget // length), 1
        while free > 0 and not sums >> budget & 1:
            n = min(size, free)
            steps.append((k, n, sums))
            sums |= sums << (n * length) & keep
            free, size = free - n, 2 * size
    reached = sums.bit_length() - 1
    for k, n, before in reversed(steps):
        if not before >> reached & 1:
            taken[k] += n
            reached -= n * int(lengths[k])
    return taken


def fill_exactly(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Documents of each length that fill ``budget`` words: an even share of all lengths, and a knapsack for the rest."""
    if not len(lengths):
        return np.zeros(0, np.int64)
    share = even_share(lengths, counts, max(0, budget - REST_LENGTHS * int(lengths.max())))
    return share + knapsack(lengths, counts - share, budget - int(lengths @ share))


def choose_counts(lengths: pd.DataFrame) -> pd.DataFrame:
    """For one source's counts by length: full passes over all documents, and how many get one pass more."""
    size, n = lengths["size"].to_numpy(), lengths["docs"].to_numpy()
    total = int((size * n).sum())
    target = int(lengths["target"].iloc[0])
    passes = target // total if total else 0
    budget = target - passes * total
    extra = np.floor(n * (budget / total if total else 0)).astype(np.int64)
    worth = size > 0
    extra[worth] = fill_exactly(size[worth], n[worth], budget)
    return lengths.assign(passes=passes, extra=extra)[["source", "size", "passes", "extra"]]


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, limit: int = 2, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """How often the mix takes each document.

    Returns ``docs`` with its columns as they came plus the structure
    ``_mix`` (size, times), and the sources with their size and target.
    Sources are weighted in code point order, ``weights`` repeating, null
    last.  A null text has no words.  Rows that repeat both doc_id and text are
    drawn together, which can pass the budget by their words.  Only per-source totals
    reach the driver: as many rows as the weights describe.
    """
    spark = docs.sparkSession
    name = fresh_name(docs, "_mix")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    draw = F.xxhash64("doc_id", "text", F.lit(seed))
    rows = saved(docs.select("source", size.alias("size"), draw.alias("draw")))
    lengths = saved(rows.groupBy("source", "size").agg(F.count("*").alias("docs")))
    totals = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size")).collect()
    totals.sort(key=lambda r: (r.source is None, (r.source or "").encode()))
    targets = source_targets([r.source_size for r in totals], [weights[k % len(weights)] for k in range(len(totals))], share, limit)
    sources = spark.createDataFrame(
        [(r.source, r.source_size, t) for r, t in zip(totals, targets)], "source string, source_size long, target double")
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    plan = saved(
        lengths.join(sources, same(lengths, sources)).select(lengths["source"], "size", "docs", "target")
        .groupBy("source").applyInPandas(choose_counts, "source string, size long, passes long, extra long"))
    # The extra pass takes the documents of a length with the lowest draws: find the last one's draw.
    at = ranked(rows, [F.col("source"), F.col("size"), F.col("draw")], "at")
    first = at.groupBy("source", "size").agg(F.min("at").alias("first"))
    picked = plan.join(first, same(plan, first) & (plan["size"] == first["size"])).select(
        plan["source"], plan["size"], "passes", (F.col("first") + F.col("extra") - 1).alias("last"), (F.col("extra") > 0).alias("some"))
    last = at.select("at", F.col("draw").alias("bar"))
    bars = saved(picked.join(last, picked["last"] == last["at"], "left").select(
        F.col("source").alias("_source"), F.col("size").alias("_size"), "passes", F.when(F.col("some"), F.col("bar")).alias("bar")))
    sized = docs.withColumn(name, size)
    times = F.col("passes") + F.when(draw <= F.col("bar"), 1).otherwise(0)
    taken = sized.join(sent_if_small(bars), sized["source"].eqNullSafe(bars["_source"]) & (sized[name] == bars["_size"])).select(
        *[docs[c] for c in docs.columns], F.struct(F.col(name).alias("size"), times.alias("times")).alias(name))
    return taken, sources


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its columns as they came."""
    taken, _ = mix(docs, **settings)
    times = F.col(f"{taken.columns[-1]}.times").cast("int")
    return taken.where(times > 0).withColumn(taken.columns[-1], F.explode(F.array_repeat(F.lit(0), times))).select(*docs.columns)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words the training mix takes of every document, next to its source's size and target."""
    taken, sources = mix(corpus_table(spark, root, "documents").select("doc_id", "text", "source"))
    return taken.join(F.broadcast(sources), taken["source"].eqNullSafe(sources["source"])).select(
        "doc_id", "_mix.size", "source_size", "target", (F.col("_mix.size") * F.col("_mix.times")).alias("taken"))
