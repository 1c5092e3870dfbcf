"""Near-duplicate vectors of equal label, found with spherical-cap filters.

The filters are directions on the sphere with a product structure: the
rotated vector is cut into blocks, each block has its own random code, and a
direction is one codeword per block.  A vector belongs to every direction
whose inner product with it exceeds a limit.  These are listed without trying
all directions: partial sums that cannot reach the limit any more are dropped
block by block.  Some vectors exceed few directions by bad luck, so this is done
under several rotations, more for larger tables, whose directions are narrower.
Close vectors then share a direction almost surely, others hardly ever.

Vectors that meet by chance are few in any one direction.  So small groups of
vectors under a direction list their pairs, which are compared one by one, and
only large groups, which close vectors form, are connected and then compared
in blocks.  Nothing links before its cosine is known.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.frames import corpus_table, saved
from larder.llm.links import blocks, components, local_roots
from larder.llm.words import mix

BLOCKS = 3
# Rotations at least, and directions an average vector belongs to under each.
ROTATIONS = 16
MEAN_FILTERS = 10
# The share of pairs just close enough to link that may have no direction in common; of closer ones fewer have none.
MISSED = 1e-3
BLOCK_ROWS = 1024
# Up to this many vectors of one direction are compared pair by pair.
SMALL_GROUP = 8
# Vectors of fewer components are compared with all of their label: caps miss links there, and links are many.
FEW_COMPONENTS = 16


def codewords(vectors: int) -> int:
    """Codewords per block, so that a vector meets few others by chance, however many there are."""
    return max(64, round((2000 * vectors) ** (1 / BLOCKS)))


@lru_cache(maxsize=4 * ROTATIONS)
def code(dimension: int, words: int, rotation: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """A random rotation and the codewords of each block."""
    rng = np.random.default_rng(rotation)
    turn = np.linalg.qr(rng.standard_normal((dimension, dimension)))[0]
    parts = min(BLOCKS, dimension)
    codes = [rng.standard_normal((words, len(p))) for p in np.array_split(np.arange(dimension), parts)]
    return turn, [c / np.linalg.norm(c, axis=1, keepdims=True) / np.sqrt(parts) for c in codes]


@lru_cache(maxsize=8)
def limit(dimension: int, words: int) -> float:
    """The inner product that a random unit vector exceeds for ``MEAN_FILTERS`` directions on average."""
    probe = np.random.default_rng(ROTATIONS).standard_normal((256, dimension))
    sums = np.zeros((len(probe), 1))
    for scores in block_scores(probe / np.linalg.norm(probe, axis=1, keepdims=True), code(dimension, words, 0)[1]):
        best = -np.sort(-scores, axis=1)[:, :32]
        sums = -np.sort(-(sums[:, :, None] + best[:, None, :]).reshape(len(probe), -1), axis=1)[:, :2048]
    every = np.sort(sums.ravel())
    return float(every[-min(MEAN_FILTERS * len(probe), len(every))])


def block_scores(vectors: np.ndarray, codes: list[np.ndarray]) -> list[np.ndarray]:
    edges = np.cumsum([0, *(c.shape[1] for c in codes)])
    return [vectors[:, a:b] @ c.T for a, b, c in zip(edges, edges[1:], codes)]


def filters(vectors: np.ndarray, words: int, rotation: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and filter numbers: every filter of a rotation that each unit vector exceeds."""
    turn, codes = code(vectors.shape[1], words, rotation)
    scores = block_scores(vectors @ turn, codes)
    best = np.cumsum([s.max(axis=1) for s in scores[::-1]], axis=0)[::-1]
    best = np.vstack([best[1:], np.zeros(len(vectors))])  # the most that later blocks can add
    row, number, need = np.arange(len(vectors)), np.full(len(vectors), rotation), np.full(len(vectors), limit(vectors.shape[1], words))
    for s, later in zip(scores, best):
        at, word = np.nonzero(s[row] >= (need - later[row])[:, None])
        need = need[at] - s[row[at], word]
        row, number = row[at], number[at] * words + word
    return row, number


def pairs_at(cosine: float, n: int, dimension: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Random unit vectors, and for each another one at this cosine."""
    x, away = np.random.default_rng(seed).standard_normal((2, n, dimension))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    away -= (away * x).sum(axis=1, keepdims=True) * x
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-9)
    y = cosine * x + np.sqrt(1 - cosine**2) * away
    return x, y / np.linalg.norm(y, axis=1, keepdims=True)


def meeting(x: np.ndarray, y: np.ndarray, words: int, rotation: int) -> np.ndarray:
    """Which rows of ``x`` share a filter of the rotation with the same row of ``y``."""
    a, b = (set(zip(*map(np.ndarray.tolist, filters(v, words, rotation)))) for v in (x, y))
    met = np.zeros(len(x), bool)
    met[[row for row, _ in a & b]] = True
    return met


@lru_cache(maxsize=8)
def rotations(dimension: int, words: int, cosine: float) -> int:
    """Rotations after which at most ``MISSED`` of the pairs at this cosine share no filter, judged by trial pairs."""
    trials = 1024
    x, y = pairs_at(cosine, trials, dimension, ROTATIONS)
    met = np.mean([meeting(x[k : k + 128], y[k : k + 128], words, k // 128) for k in range(0, trials, 128)])
    met = min(max(met - np.sqrt(met * (1 - met) / trials), 1 / trials), 1 - MISSED)  # less the trial's own error
    return max(ROTATIONS, int(np.ceil(np.log(MISSED) / np.log(1 - met))))


def unit_vectors(column: pd.Series) -> np.ndarray:
    x = np.array(column.tolist(), np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def filter_rows(vectors: DataFrame, words: int, cosine: float) -> DataFrame:
    """(bucket, id): a row for every filter of every vector of (id, label, size, vector), apart by label and size."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (kind, _), same in batch.groupby(["kind", "size"]):
                for k in range(0, len(same), 128):
                    part = same.iloc[k : k + 128]
                    unit, ids = unit_vectors(part["vector"]), part["id"].to_numpy()
                    for rotation in range(rotations(unit.shape[1], words, cosine)):
                        row, number = filters(unit, words, rotation)
                        yield pd.DataFrame({"bucket": mix(number.astype(np.uint64) + np.uint64(int(kind) % (1 << 64))).view(np.int64), "id": ids[row]})

    kind = F.xxhash64("label", "size").alias("kind")
    return vectors.select("id", kind, "size", "vector").mapInPandas(run, "bucket long, id long")


def meetings(found: DataFrame) -> DataFrame:
    """(a, b, crowd): what to compare among the rows (bucket, id).

    A bucket of at most ``SMALL_GROUP`` ids gives its pairs; a larger one, a
    crowd, gives each id with the smallest.  Buckets are read in order, so that
    a task holds a batch of rows and no whole bucket.
    """

    def pairs(bucket: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        start = np.searchsorted(bucket, bucket)
        crowd = np.searchsorted(bucket, bucket, "right") - start > SMALL_GROUP
        tied = np.flatnonzero(crowd & (ids != ids[start]))
        a, b = [ids[start[tied]]], [ids[tied]]
        for step in range(1, SMALL_GROUP):
            near = np.flatnonzero((bucket[step:] == bucket[:-step]) & ~crowd[step:])
            a.append(ids[near])
            b.append(ids[near + step])
        both = np.unique(np.rec.fromarrays([np.concatenate(a), np.concatenate(b), np.arange(sum(map(len, a))) < len(tied)]))
        return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(both[f])) for f in both.dtype.names], ["a", "b", "crowd"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, 0), np.int64)
        for batch in batches:
            rows = np.hstack([held, np.stack([c.to_numpy() for c in batch.columns])])
            if rows.shape[1]:
                last = int(np.searchsorted(rows[0], rows[0, -1]))
                whole = rows.shape[1] if rows.shape[1] - last > SMALL_GROUP else last
                yield pairs(*rows[:, :whole])
                # Of a crowd that may go on, enough rows stay to know it for one.
                held = rows[:, last : last + SMALL_GROUP + 1]
        yield pairs(*held)

    ordered = found.select("bucket", "id").repartition("bucket").sortWithinPartitions("bucket", "id")
    return ordered.mapInArrow(run, "a long, b long, crowd boolean").distinct()


def close_pairs(pairs: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """(a, b, copies_a, copies_b): the pairs (a, b) of ``classes`` whose cosine reaches the threshold."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby("size"):
                cosine = (unit_vectors(same["vector_a"]) * unit_vectors(same["vector_b"])).sum(axis=1)
                yield same.loc[cosine >= threshold, ["a", "b", "copies_a", "copies_b"]]

    for end in "ab":
        side = classes.select(F.col("id").alias(end), "label", "size", F.col("copies").alias(f"copies_{end}"), F.col("vector").alias(f"vector_{end}"))
        pairs = pairs.join(side, [end] if end == "a" else [end, "label", "size"])
    rows = pairs.select("a", "b", "size", "copies_a", "copies_b", "vector_a", "vector_b")
    return rows.mapInPandas(run, "a long, b long, copies_a long, copies_b long")


def linked_vectors(table: DataFrame, threshold: float = 0.93) -> DataFrame:
    """One row per row of (vec_id, embedding, label): vec_id, n_links, component_id, kept.

    Rows link when their labels are equal and not null and their cosine, in
    double precision, is ``threshold`` or more.  A vector that is null, empty,
    zero, or has null or non-finite components links with nothing.  Repeated
    rows are vectors of their own that link with each other.  Equal vectors are
    compared once and counted by their number, and dense groups in blocks.
    Vectors of different sizes never link.
    """
    x = F.col("embedding").cast("array<double>")
    sound = F.size(x) > 0
    sound &= F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    same = F.when(sound & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.sha2(F.concat_ws(",", F.col("label").cast("string"), x.cast("string")), 256))
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), x.alias("vector"), same.alias("same"))
    classes = saved(
        rows.where("same IS NOT NULL").groupBy("same")
        .agg(F.min("vec_id").alias("low"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"))
        .withColumn("id", F.xxhash64("same")).withColumn("size", F.size("vector")))
    long = classes.where(F.col("size") >= FEW_COMPONENTS)
    met = saved(meetings(filter_rows(long, codewords(classes.count()), threshold)))
    short = classes.where(F.col("size") < FEW_COMPONENTS).select("id", F.xxhash64("label", "size").alias("component"))
    groups = saved(components(met.where("crowd").select("a", "b")).unionByName(short))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        unit = unit_vectors(block["vector"])
        linked = unit @ unit.T >= threshold
        np.fill_diagonal(linked, False)
        if block["x"].iloc[0] != block["y"].iloc[0]:
            part = block["part"].to_numpy()
            linked &= part[:, None] != part[None, :]
        ids = block["id"].to_numpy()
        return pd.DataFrame({"id": ids, "root": ids[local_roots(linked)], "n": linked @ block["copies"].to_numpy()})

    dealt = blocks(groups, BLOCK_ROWS).join(classes.select("id", "label", "size", "copies", "vector"), "id")
    crowds = dealt.groupBy("component", "x", "y", "label", "size").applyInPandas(compare, "id long, root long, n long")
    pairs = close_pairs(met.where("NOT crowd").select("a", "b"), classes, threshold)
    for end in "ab":
        pairs = pairs.join(groups.select(F.col("id").alias(end), F.col("component").alias(f"group_{end}")), end, "left")
    # Pairs within one group are among its own links already.
    pairs = pairs.where("group_a IS NULL OR group_b IS NULL OR group_a <> group_b")
    links = saved(crowds.unionByName(pairs.selectExpr("inline(array(struct(a AS id, a AS root, copies_b AS n), struct(b AS id, a AS root, copies_a AS n)))")))
    near = links.groupBy("id").agg(F.sum("n").alias("n"))
    joined = components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    members = classes.select("id", "same", "low", "copies").join(near, "id", "left").join(joined, "id", "left")
    members = saved(members.withColumn("component", F.coalesce("component", "id")))
    lowest = members.groupBy("component").agg(F.min("low").alias("component_id"))
    verdicts = members.join(lowest, "component").select(
        "same", "component_id", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(verdicts, "same", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of near-equal embeddings, one vector kept per group."""
    return linked_vectors(corpus_table(spark, root, "embeddings").select("vec_id", "embedding", "label"))
