"""How many different recipes were dumped over any range of days, from one small stored summary per dump day.

A summary is a HyperLogLog sketch of the day's urls.  Sketches merge, so a
recipe dumped on several days of a range counts once, and the archive itself
is read only once per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import work_dir
from larder.sources.files import read_table, write_table
from larder.sources.tables import recipe_dump

SUMMARY_SCHEMA = "recipes BINARY, dump_date DATE"
# 2^14 registers: 16 KB a day and a standard error below one per cent.
REGISTERS_LOG2 = 14


def store_day_summaries(dump: DataFrame, table: str, source: str | None = None) -> None:
    """Write the summary of every dump day in ``dump``; the summaries of other days in ``table`` stay as they are.

    ``dump`` must hold all lines of its days: a day that is given again is summarised anew.
    """
    days = dump.groupBy("dump_date").agg(F.hll_sketch_agg("url", REGISTERS_LOG2).alias("recipes"))
    write_table(days, table, format="parquet", partition_by=["dump_date"], replace_partitions_only=True, source=source)


def seen_up_to_each_day(summaries: DataFrame, days: int = 28) -> DataFrame:
    """Per summarised day: the summarised days among the last ``days`` calendar days, itself included, and the recipes seen on them."""
    ends = summaries.select("dump_date").withColumn("day", F.explode(F.sequence(F.date_sub("dump_date", days - 1), F.col("dump_date"))))
    inside = ends.join(summaries.withColumnRenamed("dump_date", "day"), "day")
    return inside.groupBy("dump_date").agg(
        F.count("*").alias("dump_days"), F.hll_sketch_estimate(F.hll_union_agg("recipes")).alias("approx_recipes"))


def recipes_seen_rolling(spark: SparkSession, root: str, days: int = 28) -> DataFrame:
    """Different recipes dumped in the four weeks up to each dump day.

    The archive is summarised first and its newest day added to it, as a daily run does.
    """
    dump, table = recipe_dump(spark, root), work_dir(spark, "day-summaries")
    newest = dump.agg(F.max("dump_date")).first()[0]
    if newest is not None:
        store_day_summaries(dump.where(F.col("dump_date") < F.lit(newest)), table, source=root)
        store_day_summaries(dump.where(F.col("dump_date") == F.lit(newest)), table, source=root)
    else:
        store_day_summaries(dump, table, source=root)
    return seen_up_to_each_day(read_table(spark, table, "parquet", schema=SUMMARY_SCHEMA), days)


# The exact numbers that the estimates stand for.
RECIPES_SEEN_EXACTLY_SQL = """
SELECT d.dump_date, count(DISTINCT r.dump_date) AS dump_days, count(DISTINCT r.url) AS recipes
FROM (SELECT DISTINCT dump_date FROM recipe_dump) d
JOIN recipe_dump r ON r.dump_date BETWEEN d.dump_date - 27 AND d.dump_date GROUP BY d.dump_date
"""
