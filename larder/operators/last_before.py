"""Look up each row's last earlier event, without comparing rows with events.

Rows and events are merged in time order and the last event is carried
forward.  The merged table is range-partitioned on (key, time), so that a busy
key spreads over many slices; a short summary of every slice then says which
event was the last before it (the scheme of :mod:`larder.operators.sequence`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.session import checkpoint_root


def with_last_before(
    rows: DataFrame, events: DataFrame, key: str, moment: str, order: Sequence[str], carry: Sequence[str], name: str = "last",
    slices: int | None = None,
) -> DataFrame:
    """``rows`` with a struct ``name``: the ``order`` and ``carry`` columns of the last event of equal ``key`` before ``moment``.

    ``order`` starts with the events' time; its other columns decide between
    events of one time.  An event at ``moment`` itself comes too late.  The
    struct is NULL if there is no such event or if the row's key or moment is
    NULL; events without key or time are ignored.
    """
    spark = rows.sparkSession
    event = F.struct(*order, *carry)
    # Of events at one time only the greatest can be the last, and rows of one moment share their answer.
    seen = events.where(F.col(key).isNotNull() & F.col(order[0]).isNotNull()).groupBy(
        F.col(key).alias("_key"), F.col(order[0]).alias("_at")).agg(F.max(event).alias("_event"))
    asked = rows.where(F.col(key).isNotNull() & F.col(moment).isNotNull()).select(
        F.col(key).alias("_key"), F.col(moment).alias("_at")).distinct()
    merged = seen.withColumn("_asks", F.lit(False)).unionByName(asked.withColumn("_asks", F.lit(True)), allowMissingColumns=True)

    # The greatest event so far is the last one, because its time comes first in the struct.
    count = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = merged.repartitionByRange(count, "_key", "_at", F.col("_asks").desc()).withColumn("_slice", F.spark_partition_id())
    so_far = Window.partitionBy("_slice", "_key").orderBy("_at", F.col("_asks").desc()).rowsBetween(Window.unboundedPreceding, 0)
    checkpoint_root(spark)
    # Slices depend on sampled bounds, so they are stored before two readers use them.
    carried = sliced.withColumn("_event", F.max("_event").over(so_far)).checkpoint()
    earlier = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = carried.groupBy("_slice", "_key").agg(F.max("_event").alias("_event")).select(
        "_slice", "_key", F.max("_event").over(earlier).alias("_before"))
    answers = carried.where("_asks").join(starts, ["_slice", "_key"]).select(
        "_key", "_at", F.coalesce("_event", "_before").alias(name))
    return rows.join(answers, (rows[key] == answers["_key"]) & (rows[moment] == answers["_at"]), "left").drop("_key", "_at")
