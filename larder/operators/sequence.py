"""Ordered steps along each key (previous row, position, running sums) that survive hot keys.

``lag(x) OVER (PARTITION BY key ORDER BY ...)`` sends every row of a key to
one task.  In the recipe archive one recipe holds a large share of all dump
rows and one feed partition a large share of all messages, so such windows
would leave one task with most of the data.

Instead the rows are range-partitioned on (key, order): Spark samples the
sort key, so a hot key is spread over many consecutive slices.  Each slice
computes its part with an ordinary window over (slice, key), whose groups are
bounded by the slice size.  A small summary per (slice, key) (its row count,
last row and totals) then says what came before each slice: a window over
that summary, partitioned by key, holds at most one row per slice the key
spans.  Joining the summary back fixes the first row of every slice and
offsets positions and running sums.

The slice a row lands in depends on the sampled range bounds, which depend
on the order rows arrive in, so the sliced rows are checkpointed once to the
session's shared checkpoint folder: every later use (and any recomputation
after a lost executor) then sees the same slices.

The sort key (key + order) must be unique per row; de-duplicate or
pre-aggregate first.  Key columns must not be NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.session import checkpoint_root


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sequence_steps(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    lag: Sequence[str] = (),
    running: Sequence[str] = (),
    num_slices: int | None = None,
) -> DataFrame:
    """Add per-key ordered columns to ``df``.

    * ``seq_pos``: 1-based position of the row within its key.
    * ``prev_<c>`` for each ``c`` in ``lag``: ``c`` on the previous row of the key.
    * ``run_<c>`` for each ``c`` in ``running``: sum of ``c`` over the key's rows up to this one.

    ``order`` may hold descending columns, which gives "next row" values.
    """
    key = list(key)
    orders = [_as_col(o) for o in order]
    spark = df.sparkSession
    n = num_slices or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)

    ranged = df.repartitionByRange(n, *[F.col(k) for k in key], *orders).withColumn(
        "_slice", F.spark_partition_id()
    )
    w = Window.partitionBy("_slice", *key).orderBy(*orders)
    local_cols = {"_pos": F.row_number().over(w)}
    for c in lag:
        local_cols[f"_lag_{c}"] = F.lag(c).over(w)
    for c in running:
        local_cols[f"_run_{c}"] = F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    checkpoint_root(spark)
    local = ranged.withColumns(local_cols).checkpoint(eager=True)

    summary_aggs = [F.max("_pos").alias("_n")]
    if lag:
        summary_aggs.append(F.max_by(F.struct(*[F.col(c) for c in lag]), F.col("_pos")).alias("_last"))
    summary_aggs += [F.sum(c).alias(f"_tot_{c}") for c in running]
    summary = local.groupBy("_slice", *key).agg(*summary_aggs)

    ws = Window.partitionBy(*key).orderBy("_slice")
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    offsets = [F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_pos_off")]
    if lag:
        offsets.append(F.lag("_last").over(ws).alias("_prev_last"))
    offsets += [F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in running]
    summary = summary.select("_slice", *key, *offsets)

    out = local.join(summary, on=["_slice", *key], how="inner")
    final = {"seq_pos": (F.col("_pos") + F.col("_pos_off")).cast("long")}
    for c in lag:
        final[f"prev_{c}"] = F.when(F.col("_pos") == 1, F.col(f"_prev_last.{c}")).otherwise(F.col(f"_lag_{c}"))
    for c in running:
        final[f"run_{c}"] = F.col(f"_run_{c}") + F.col(f"_off_{c}")
    out = out.withColumns(final)
    temps = ["_slice", "_pos", "_pos_off"] + [f"_lag_{c}" for c in lag] + [f"_run_{c}" for c in running]
    temps += [f"_off_{c}" for c in running] + (["_prev_last"] if lag else [])
    return out.drop(*temps)
