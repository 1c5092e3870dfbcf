"""What the change feed's edits did to the dumped recipes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.intervals import join_containing
from larder.plans.feed import DUCKDB_PARSED, parsed_messages
from larder.plans.history import version_history
from larder.session import checkpoint_root
from larder.sources.tables import change_feed, recipe_dump


def first_deliveries(feed: DataFrame) -> DataFrame:
    """One row per complete change (id, time and url are given), as it was first delivered."""
    rows = parsed_messages(feed, distinct=False).where("change_id IS NOT NULL AND changed_at IS NOT NULL AND url IS NOT NULL")
    first = F.min(F.struct("msg_ts", "feed_partition", "msg_offset", "url", "changed_at", "cookTime")).alias("m")
    return rows.groupBy("change_id").agg(first).select("change_id", "m.url", "m.changed_at", F.col("m.cookTime").alias("new_cook_time"))


def change_effects(feed: DataFrame, dump: DataFrame) -> DataFrame:
    """Every change beside the recipe version that was valid when it was made; a change before the first version has none."""
    versions = version_history(dump).select("url", "version", "valid_from", "valid_to", F.col("cookTime").alias("old_cook_time"))
    checkpoint_root(feed.sparkSession)
    # Saved, as the join reads the changes twice and parsing them is most of the work.
    changes = first_deliveries(feed).checkpoint()
    found = join_containing(changes, versions, "url", "changed_at", "valid_from", "valid_to")
    return found.select("change_id", "url", "changed_at", "version", "valid_from", "old_cook_time", "new_cook_time")


def feed_change_effects(spark: SparkSession, root: str) -> DataFrame:
    """What each change in the feed edited: old and new cook time, by the version valid at that moment."""
    return change_effects(change_feed(spark, root), recipe_dump(spark, root))


FEED_CHANGE_EFFECTS_SQL = f"""
WITH {DUCKDB_PARSED},
c AS (SELECT DISTINCT ON (change_id) change_id, url, changed_at, cookTime AS new_cook_time FROM q
      WHERE change_id IS NOT NULL AND changed_at IS NOT NULL AND url IS NOT NULL
      ORDER BY change_id, msg_ts, feed_partition, msg_offset),
l AS (SELECT DISTINCT ON (file_id, line_no) *, row(name, ingredients, cookTime, prepTime, recipeYield, description) AS content
      FROM recipe_dump WHERE url IS NOT NULL),
s AS (SELECT *, row_number() OVER w AS rn, lag(content) OVER w AS before FROM l
      WINDOW w AS (PARTITION BY url ORDER BY dump_date, file_id, line_no)),
v AS (SELECT url, dump_date AS valid_from, cookTime AS old_cook_time, row_number() OVER w AS version, lead(dump_date) OVER w AS valid_to
      FROM s WHERE rn = 1 OR before IS DISTINCT FROM content WINDOW w AS (PARTITION BY url ORDER BY dump_date, file_id, line_no))
SELECT change_id, c.url, changed_at, version::INT AS version, valid_from, old_cook_time, new_cook_time
FROM c LEFT JOIN v ON c.url = v.url AND changed_at >= valid_from AND (valid_to IS NULL OR changed_at < valid_to)
"""
