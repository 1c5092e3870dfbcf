"""Join rows to the intervals that contain their moment, without comparing every row of a key with every interval.

Time is cut into buckets of equal width.  An interval is listed once per
bucket it touches, a row belongs to the bucket of its moment, and the two meet
in an ordinary equi join on key and bucket; only there are the bounds
compared.  A busy key is spread over its buckets, and so is one very long
interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_containing(
    rows: DataFrame, intervals: DataFrame, key: str, moment: str, start: str, end: str, days: int = 14, how: str = "left"
) -> DataFrame:
    """``rows`` with the columns of the ``intervals`` of equal ``key`` for which ``start`` <= ``moment`` < ``end``.

    A NULL ``end`` is open; a NULL ``start``, ``moment`` or key matches nothing.
    Each row appears once per interval that contains its moment, and with
    ``how="left"`` also if there is none.  ``days`` is the width of a bucket.
    """
    bucket = lambda t: F.floor(F.unix_seconds(t.cast("timestamp")) / (86400 * days))
    # Intervals are listed only over the time that has rows, so an open end adds no endless buckets.
    first, last = rows.agg(F.min(bucket(F.col(moment))), F.max(bucket(F.col(moment)))).first()
    low = F.greatest(bucket(F.col(start)), F.lit(first).cast("long"))
    high = F.least(F.coalesce(bucket(F.col(end)), F.lit(last).cast("long")), F.lit(last).cast("long"))
    listed = intervals.where(F.col(start).isNotNull() & (low <= high)).withColumn("_bucket", F.explode(F.sequence(low, high)))
    inside = F.col(f"i.{start}").cast("timestamp") <= F.col(f"r.{moment}")
    inside &= F.col(f"i.{end}").isNull() | (F.col(f"r.{moment}") < F.col(f"i.{end}").cast("timestamp"))
    meets = (F.col(f"r.{key}") == F.col(f"i.{key}")) & (F.col("r._bucket") == F.col("i._bucket")) & inside
    joined = rows.withColumn("_bucket", bucket(F.col(moment))).alias("r").join(listed.alias("i"), meets, how)
    return joined.select(*[f"r.{c}" for c in rows.columns], *[f"i.{c}" for c in intervals.columns if c != key])
