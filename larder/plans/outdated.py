"""Dump lines that were already outdated when they were dumped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.last_before import with_last_before
from larder.operators.latest import distinct_lines
from larder.plans.feed import DUCKDB_PARSED, valid_changes
from larder.sources.tables import change_feed, recipe_dump


def outdated_lines(dump: DataFrame, feed: DataFrame) -> DataFrame:
    """Every dump line of a recipe with the last change made before its dump day began (UTC), and whether that contradicts it.

    A line is outdated if the recipe had been deleted, or if the change set
    another cook time.  Changes count by when they were made, not by when they
    arrived.
    """
    day_start = F.timestamp_micros(F.unix_date("dump_date").cast("long") * 86_400_000_000)
    lines = distinct_lines(dump.where("url IS NOT NULL").select("file_id", "line_no", "url", "cookTime", day_start.alias("day_start")))
    order = ["changed_at", "msg_ts", "feed_partition", "msg_offset"]
    changes = valid_changes(feed).select("url", *order, "change_id", "op_kind", F.col("cookTime").alias("new_cook_time"))
    found = with_last_before(lines, changes, "url", "day_start", order, ["change_id", "op_kind", "new_cook_time"])
    differs = F.col("last.new_cook_time").isNotNull() & ~F.col("last.new_cook_time").eqNullSafe(F.col("cookTime"))
    outdated = F.coalesce((F.col("last.op_kind") == "delete") | differs, F.lit(False))
    return found.select("file_id", "line_no", "url", "last.change_id", "last.changed_at", outdated.alias("outdated"))


def dump_outdated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Which dump lines carried an old state of their recipe on the day they were dumped."""
    return outdated_lines(recipe_dump(spark, root), change_feed(spark, root))


DUMP_OUTDATED_LINES_SQL = f"""
WITH {DUCKDB_PARSED},
c AS (SELECT DISTINCT ON (url, changed_at) url, changed_at, change_id, lower(trim(op)) AS kind, cookTime AS new_cook_time FROM q
      WHERE change_id IS NOT NULL AND changed_at IS NOT NULL AND url IS NOT NULL
        AND lower(trim(op)) IN ('create', 'update', 'upsert', 'merge', 'delete')
      ORDER BY url, changed_at, msg_ts DESC, feed_partition DESC, msg_offset DESC),
l AS (SELECT DISTINCT ON (file_id, line_no) file_id, line_no, url, cookTime, dump_date::TIMESTAMP AS day_start
      FROM recipe_dump WHERE url IS NOT NULL)
SELECT file_id, line_no, l.url, change_id, changed_at,
       coalesce(kind = 'delete', false) OR (new_cook_time IS NOT NULL AND new_cook_time IS DISTINCT FROM cookTime) AS outdated
FROM l ASOF LEFT JOIN c ON l.url = c.url AND l.day_start > c.changed_at
"""
