"""From candidate buckets to groups of linked rows, without listing all pairs.

Rows that share a bucket are candidates.  Each is tied to the bucket's smallest
id only, and the connected components of these ties are the candidate groups:
two rows of a common bucket are always in one group.  Groups are then compared
in blocks of bounded size inside tasks, which report what they found per row.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.frames import saved


def bucket_ties(buckets: DataFrame, keys: list[str]) -> DataFrame:
    """(a, b): every ``id`` of ``buckets`` with the smallest id of each of its buckets."""
    lead = buckets.groupBy(*keys).agg(F.min("id").alias("lead"), F.max("id").alias("other")).where("lead < other")
    return buckets.join(lead.drop("other"), keys).where("id > lead").select(F.col("id").alias("a"), F.col("lead").alias("b")).distinct()


def components(ties: DataFrame) -> DataFrame:
    """(id, component): for every id in ``ties`` (a, b), the smallest id it is connected to.

    Each round ties every node's larger neighbours to its smallest one, then
    every node and its smaller neighbours to the smallest of these, until each
    component is a star around its smallest id.  A node with many neighbours
    is only ever aggregated and joined, never gathered.
    """
    ties = saved(ties.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    total = (F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    state = ties.agg(*total).first()
    while True:
        both = ties.unionByName(ties.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("t"))
        ties = saved(small.select("t.a", "t.b").where("a <> b").distinct())
        before, state = state, ties.agg(*total).first()
        if before == state:
            tops = ties.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            return ties.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(tops)


def blocks(groups: DataFrame, rows: int) -> DataFrame:
    """Deal every group of (id, component) into parts of about ``rows`` rows, and give each pair of parts a block.

    Returns (component, x, y, part, id): ``part`` is x or y.  Any two rows of a
    group meet in one block where their parts are x and y.
    """
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / rows).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    return (
        groups.join(sizes, "component")
        .select("component", "id", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select("component", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"), "part", "id")
    )


def local_roots(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the first row each row is connected to."""
    root = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        low = np.where(linked, root[None, :], len(linked)).min(axis=1)
        low = low[low]
        if (low == root).all():
            return root
        root = low
