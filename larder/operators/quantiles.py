"""Exact percentiles per group without gathering a group into one task.

Values are first counted per (group, value) — partial aggregation shrinks a
hot group to its distinct values before anything moves.  Cumulative counts
come from :func:`larder.operators.sequence.sequence_steps`, so even a group
with a huge number of distinct values is spread over many tasks.  The value
at each needed rank is then picked by a join with one small row per group.

Interpolation is linear between order statistics at position p·(n−1),
counted from 0, which is what ``percentile`` in Spark SQL computes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.sequence import sequence_steps


def exact_percentiles(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """One row per group with a non-NULL value: one column per named probability."""
    group = list(group)
    for name, p in probabilities.items():
        if not 0.0 <= p <= 1.0:
            raise ValueError(f"probability {name}={p} is outside [0, 1]")
    vals = df.where(F.col(value).isNotNull()).select(*group, F.col(value).alias("_v"))
    counts = vals.groupBy(*group, "_v").agg(F.count(F.lit(1)).alias("_w"))
    ranked = sequence_steps(counts, group, ["_v"], running=["_w"])
    # Each distinct value covers the 0-based ranks [run_w - w, run_w - 1].
    ranked = ranked.select(*group, "_v", (F.col("run__w") - F.col("_w")).alias("_lo_rank"),
                           (F.col("run__w") - 1).alias("_hi_rank"))

    sizes = counts.groupBy(*group).agg(F.sum("_w").alias("_n"))
    targets = sizes.select(
        *group,
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("p_name"), F.lit(float(p)).alias("p"))
                      for name, p in probabilities.items()])
        ).alias("_t"),
        "_n",
    ).select(*group, "_t.p_name", (F.col("_t.p") * (F.col("_n") - 1)).alias("_pos"))
    targets = targets.withColumns({
        "_r_lo": F.floor("_pos").cast("long"),
        "_r_hi": F.ceil("_pos").cast("long"),
    })
    hits = ranked.join(targets, on=group, how="inner").where(
        ((F.col("_r_lo") >= F.col("_lo_rank")) & (F.col("_r_lo") <= F.col("_hi_rank")))
        | ((F.col("_r_hi") >= F.col("_lo_rank")) & (F.col("_r_hi") <= F.col("_hi_rank")))
    )
    picked = hits.groupBy(*group, "p_name", "_pos", "_r_lo").agg(
        F.max(F.when((F.col("_r_lo") >= F.col("_lo_rank")) & (F.col("_r_lo") <= F.col("_hi_rank")), F.col("_v"))).alias("_v_lo"),
        F.max(F.when((F.col("_r_hi") >= F.col("_lo_rank")) & (F.col("_r_hi") <= F.col("_hi_rank")), F.col("_v"))).alias("_v_hi"),
    )
    picked = picked.withColumn(
        "_q", F.col("_v_lo") + (F.col("_v_hi") - F.col("_v_lo")) * (F.col("_pos") - F.col("_r_lo"))
    )
    return picked.groupBy(*group).agg(
        *[F.max(F.when(F.col("p_name") == name, F.col("_q"))).alias(name) for name in probabilities]
    )
