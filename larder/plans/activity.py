"""How actively recipes are dumped and edited, from two stored tables laid out by recipe.

Both tables are bucketed by url into equally many buckets, so joining and
grouping them by recipe needs no shuffle, however often it is done.  They hold
counts per dump file and per day, not single lines: the most dumped recipe
then has as many rows as there are files, and its bucket stays readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.latest import distinct_lines
from larder.plans.feed import DUCKDB_PARSED, parsed_messages
from larder.session import work_dir
from larder.sources.tables import change_feed, recipe_dump


def lines_by_recipe(dump: DataFrame) -> DataFrame:
    """(url, file_id, dump_date, lines): the distinct dump lines of each recipe, counted per file and day."""
    lines = distinct_lines(dump.where("url IS NOT NULL").select("url", "dump_date", "file_id", "line_no"))
    return lines.groupBy("url", "file_id", "dump_date").agg(F.count("*").alias("lines"))


def changes_by_recipe(feed: DataFrame) -> DataFrame:
    """(url, day, changes, last_changed_at): each recipe's changes, counted once on the UTC day they were last said to be made."""
    told = parsed_messages(feed, distinct=False).where("change_id IS NOT NULL AND changed_at IS NOT NULL AND url IS NOT NULL")
    once = told.groupBy("url", "change_id").agg(F.max("changed_at").alias("changed_at"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("changed_at") / 86400).cast("int"))
    return once.groupBy("url", day.alias("day")).agg(F.count("*").alias("changes"), F.max("changed_at").alias("last_changed_at"))


def store_by_recipe(rows: DataFrame, table: str, path: str, buckets: int) -> None:
    """Save ``rows`` in ``path`` as the catalog's new table ``table``, in ``buckets`` files by url."""
    rows.repartition(buckets, "url").write.bucketBy(buckets, "url").sortBy("url").option("path", path).saveAsTable(table)


def activity(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per url in either of the two stored tables, with its lines, its changes and the last of each."""
    dumped = lines.groupBy("url").agg(F.sum("lines").alias("dumped_lines"), F.max("dump_date").alias("last_dump_date"))
    edited = changes.groupBy("url").agg(F.sum("changes").alias("changes"), F.max("last_changed_at").alias("last_changed_at"))
    return dumped.join(edited, "url", "full").select(
        "url", F.coalesce("dumped_lines", F.lit(0)).alias("dumped_lines"), "last_dump_date",
        F.coalesce("changes", F.lit(0)).alias("changes"), "last_changed_at")


def recipe_activity(spark: SparkSession, root: str) -> DataFrame:
    """Store dump lines and feed changes by recipe, then set them side by side without a shuffle."""
    folder = work_dir(spark, "activity")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = []
    for kind, rows in (("lines", lines_by_recipe(recipe_dump(spark, root))), ("changes", changes_by_recipe(change_feed(spark, root)))):
        table = f"recipe_{kind}_{folder[-12:]}"
        store_by_recipe(rows, table, f"{folder}/{kind}", buckets)
        stored.append(spark.table(table))
    return activity(*stored)


RECIPE_ACTIVITY_SQL = f"""
WITH {DUCKDB_PARSED},
d AS (SELECT url, count(DISTINCT (file_id, line_no)) AS dumped_lines, max(dump_date) AS last_dump_date
      FROM recipe_dump WHERE url IS NOT NULL GROUP BY url),
c AS (SELECT url, count(DISTINCT change_id) AS changes, max(changed_at) AS last_changed_at
      FROM q WHERE change_id IS NOT NULL AND changed_at IS NOT NULL AND url IS NOT NULL GROUP BY url)
SELECT url, coalesce(dumped_lines, 0) AS dumped_lines, last_dump_date, coalesce(changes, 0) AS changes, last_changed_at
FROM d FULL JOIN c USING (url)
"""
