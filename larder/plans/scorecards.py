"""Reports with several breakdowns in one table, each computed from the same single pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.durations import is_valid_duration
from larder.functions.text import is_blank
from larder.operators.latest import current_versions
from larder.plans.dump_quality import hours_after_midnight
from larder.plans.sqltext import DUCKDB_CURRENT, duckdb_valid
from larder.sources.tables import dump_files, recipe_dump

LATE_AFTER_HOURS = 48


def delivery_scores(manifest: DataFrame, dump: DataFrame) -> DataFrame:
    """Lost, truncated and late files by month, by weekday, by compression and overall; other columns are NULL."""
    found = dump.groupBy("file_id").agg(F.count_distinct("line_no").alias("found"))
    files = manifest.join(found, "file_id", "left").select(
        F.trunc("dump_date", "month").alias("month"), (F.weekday("dump_date") + 1).alias("weekday"),
        F.col("path").endswith(".gz").alias("compressed"), F.coalesce("found", F.lit(0)).alias("found"), "declared_lines",
        (F.floor(hours_after_midnight("dump_date", "delivered_at")) > LATE_AFTER_HOURS).alias("is_late"))
    by = [F.col(c) for c in ("month", "weekday", "compressed")]
    return files.groupingSets([[c] for c in by] + [[]], *by).agg(
        F.count("*").alias("files"), F.count_if(F.col("found") == 0).alias("lost"),
        F.count_if((F.col("found") > 0) & (F.col("found") < F.col("declared_lines"))).alias("truncated"),
        F.count_if("is_late").alias("late"))


def delivery_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """How well the dump service delivers, by month, weekday and compression, in one table."""
    return delivery_scores(dump_files(spark, root), recipe_dump(spark, root))


DELIVERY_SCORECARD_SQL = f"""
WITH n AS (SELECT file_id, count(DISTINCT line_no) AS found FROM recipe_dump GROUP BY file_id),
f AS (SELECT date_trunc('month', dump_date)::DATE AS month, isodow(dump_date)::INT AS weekday, path LIKE '%.gz' AS compressed,
             coalesce(found, 0) AS found, declared_lines,
             floor((epoch_us(delivered_at) - epoch_us(dump_date::TIMESTAMP)) / 3600000000) > {LATE_AFTER_HOURS} AS is_late
      FROM dump_files LEFT JOIN n USING (file_id))
SELECT month, weekday, compressed, count(*) AS files, count(*) FILTER (found = 0) AS lost,
       count(*) FILTER (found > 0 AND found < declared_lines) AS truncated, count(*) FILTER (is_late) AS late
FROM f GROUP BY GROUPING SETS ((month), (weekday), (compressed), ())
"""


def gap_combinations(dump: DataFrame) -> DataFrame:
    """How many current recipes lack picture, times, ingredients or description, in every combination; NULL is any."""
    cur = current_versions(dump, ["image", "cookTime", "prepTime", "ingredients", "description"])
    flags = cur.select(
        is_blank("image").alias("no_image"), (~(is_valid_duration("cookTime") & is_valid_duration("prepTime"))).alias("no_time"),
        is_blank("ingredients").alias("no_ingredients"), is_blank("description").alias("no_description"))
    return flags.cube(*flags.columns).agg(F.count("*").alias("recipes"))


def recipe_gap_combinations(spark: SparkSession, root: str) -> DataFrame:
    """Which gaps current recipes have together, with all subtotals, to fill the most common first."""
    return gap_combinations(recipe_dump(spark, root))


_BLANK = "coalesce(regexp_full_match({0}, '[\\s\\x0B\\x85\\p{{Z}}]*'), true) AS no_{0}"
RECIPE_GAP_COMBINATIONS_SQL = f"""
WITH {DUCKDB_CURRENT},
g AS (SELECT {_BLANK.format('image')}, NOT ({duckdb_valid('cookTime')} AND {duckdb_valid('prepTime')}) AS no_time,
             {_BLANK.format('ingredients')}, {_BLANK.format('description')} FROM current_version)
SELECT no_image, no_time, no_ingredients, no_description, count(*) AS recipes
FROM g GROUP BY CUBE (no_image, no_time, no_ingredients, no_description)
"""
