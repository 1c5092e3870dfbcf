"""Top-k per group, ties included, without sending a whole group to one task.

Rows are counted per distinct value first, and only the ``k`` best values of a
group can hold a row of rank ``k`` or better.  These few values are ranked by
the counts of the better ones and joined back, so neither a large group nor a
value that most rows share is ever gathered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, group: Sequence[str], value: str, k: int, rank_column: str = "rank") -> DataFrame:
    """Rows whose ``rank()`` within their group, largest ``value`` first, is at most ``k``, with that rank."""
    if k < 1:
        raise ValueError("k must be at least 1")
    best = Window.partitionBy(*group).orderBy(F.col(value).desc())
    counts = df.groupBy(*group, value).agg(F.count("*").alias("_rows"))
    top = counts.withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= k)
    better = F.sum("_rows").over(best.rowsBetween(Window.unboundedPreceding, -1))
    ranked = top.withColumn(rank_column, (F.coalesce(better, F.lit(0)) + 1).cast("int")).where(F.col(rank_column) <= k)
    renamed = ranked.select(*[F.col(c).alias(f"_{c}") for c in [*group, value]], rank_column)
    same = [df[c].eqNullSafe(renamed[f"_{c}"]) for c in [*group, value]]
    return df.join(renamed, same).drop(*[f"_{c}" for c in [*group, value]])
