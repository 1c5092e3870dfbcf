"""Skew-safe operators checked against brute-force computations on made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from larder.operators import exact_percentiles, latest_per_key, sequence_steps
from larder.operators.topk import top_k_with_ties


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 else f"k{rng.randrange(40)}"
        rows.append((key, i, rng.choice(["a", "b", None]), rng.randrange(5)))
    return spark.createDataFrame(rows, "key STRING, pos INT, val STRING, n INT")


def test_sequence_steps_matches_window(skewed):
    got = sequence_steps(skewed, ["key"], ["pos"], lag=["val"], running=["n"], num_slices=6)
    w = Window.partitionBy("key").orderBy("pos")
    want = skewed.select("key", "pos", F.row_number().over(w).alias("seq_pos"), F.lag("val").over(w).alias("prev_val"),
                         F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run_n"))
    a = sorted(got.select("key", "pos", "seq_pos", "prev_val", "run_n").collect())
    b = sorted(want.collect())
    assert a == b


def test_sequence_steps_descending_gives_next_row(skewed):
    got = sequence_steps(skewed, ["key"], [F.col("pos").desc()], lag=["pos"], num_slices=5)
    w = Window.partitionBy("key").orderBy("pos")
    want = {(r.key, r.pos): r.nxt for r in skewed.select("key", "pos", F.lead("pos").over(w).alias("nxt")).collect()}
    assert {(r.key, r.pos): r.prev_pos for r in got.collect()} == want


def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(9)
    rows = [("g1" if i % 4 else "g2", float(rng.randrange(1000)) / 7) for i in range(2000)] + [("g3", 5.0)]
    df = spark.createDataFrame(rows + [("g2", None)], "g STRING, v DOUBLE")
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p95": 0.95, "p0": 0.0}).collect()}
    for g in ("g1", "g2", "g3"):
        vals = np.array([v for k, v in rows if k == g])
        assert got[g].p50 == pytest.approx(np.percentile(vals, 50))
        assert got[g].p95 == pytest.approx(np.percentile(vals, 95))
        assert got[g].p0 == pytest.approx(vals.min())


def test_top_k_with_ties_matches_rank(spark):
    rng = random.Random(3)
    rows = [(rng.choice("xyz"), f"u{i}", float(rng.randrange(30))) for i in range(600)]
    df = spark.createDataFrame(rows, "g STRING, u STRING, t DOUBLE")
    got = sorted((r.g, r.u, r.rank) for r in top_k_with_ties(df, ["g"], "t", 5).collect())
    w = Window.partitionBy("g").orderBy(F.col("t").desc())
    want = sorted((r.g, r.u, r.r) for r in df.select("g", "u", F.rank().over(w).alias("r")).where("r <= 5").collect())
    assert got == want


def test_latest_per_key_skips_null_keys(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), (None, 9, "z"), ("b", 1, None)],
                               "k STRING, o INT, v STRING")
    got = sorted((r.k, r.v, r.latest_o) for r in latest_per_key(df, ["k"], ["o"], ["v"]).collect())
    assert got == [("a", "y", 2), ("b", None, 1)]
