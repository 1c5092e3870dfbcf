"""How the archive of current recipes develops over its dump days and months.

The archive's state at the end of a period is each recipe's latest version so
far.  It is never built for every period: a recipe counts with what changed
when it was dumped again, as one recipe more at one level and one less at
another, and running totals over the periods give each state.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.durations import difficulty, total_minutes, with_minutes
from larder.functions.text import contains_any
from larder.operators.latest import latest_per_key
from larder.operators.sequence import sequence_steps
from larder.plans.sqltext import duckdb_difficulty, duckdb_gated_minutes
from larder.sources.tables import VERSION_ORDER, recipe_dump

LEVELS = ("easy", "medium", "hard")
# Seconds are summed as decimals, so that what is added and taken away again leaves nothing behind.
EXACT_SECONDS = "decimal(38,9)"
INGREDIENT_LISTS = {
    "beef": ("beef", "Beef"),
    "chicken": ("chicken", "Chicken"),
    "fish": ("salmon", "Salmon", "cod", "Cod"),
    "plant": ("tofu", "Tofu", "chickpea", "Chickpea", "lentil", "Lentil"),
}


def state_changes(dump: DataFrame, period: Column, fields: Iterable[str]) -> DataFrame:
    """One row per recipe and ``period`` it was dumped in: its latest ``fields`` then, and as ``prev_`` those before.

    ``seq_pos`` is 1 where the recipe is new to the archive.
    """
    fields = list(fields)
    rows = latest_per_key(dump.withColumn("period", period), ["url", "period"], list(VERSION_ORDER), fields)
    return sequence_steps(rows.select("url", "period", *fields), ["url"], ["period"], lag=fields)


def running(events: DataFrame, by: str, totals: Iterable[str]) -> DataFrame:
    """The sums of ``totals`` up to each period, per ``by``; there is one row per period and value."""
    so_far = Window.partitionBy(by).orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    return events.withColumns({c: F.sum(c).over(so_far) for c in totals})


def difficulty_trend(dump: DataFrame) -> DataFrame:
    """Recipes and their mean total time at each difficulty on every dump day, and how many entered or left the level."""
    rows = with_minutes(dump, {"_cook": "cookTime", "_prep": "prepTime"}).withColumn("total", total_minutes("_cook", "_prep"))
    rows = rows.withColumns({"level": difficulty("total"), "seconds": (F.col("total") * 60).cast(EXACT_SECONDS)})
    steps = state_changes(rows, F.col("dump_date"), ["level", "seconds"])
    change = lambda sign, level, seconds: F.struct(
        F.lit(sign).alias("sign"), F.col(level).alias("difficulty"), (sign * F.coalesce(seconds, F.lit(0))).cast(EXACT_SECONDS).alias("seconds"),
        F.when(F.col(seconds).isNotNull(), sign).otherwise(0).alias("timed"))
    both = F.array(change(1, "level", "seconds"), change(-1, "prev_level", "prev_seconds"))
    moved = (F.col("seq_pos") == 1) | (F.col("level") != F.col("prev_level"))
    events = steps.select("period", moved.alias("moved"), F.inline(both)).where("difficulty IS NOT NULL")
    days = dump.select(F.col("dump_date").alias("period")).distinct().select(
        "period", F.explode(F.array(*[F.lit(x) for x in LEVELS])).alias("difficulty"))
    none = lambda c: F.coalesce(c, F.lit(0))
    sums = events.groupBy("period", "difficulty").agg(
        F.count_if(F.expr("moved AND sign = 1")).alias("entered"), F.count_if(F.expr("moved AND sign = -1")).alias("left_level"),
        F.sum("sign").alias("recipes"), F.sum("timed").alias("timed"), F.sum("seconds").alias("seconds"))
    states = running(days.join(sums, ["period", "difficulty"], "left"), "difficulty", ["recipes", "timed", "seconds"])
    return states.select(
        F.col("period").alias("dump_date"), "difficulty", none("recipes").alias("recipes"),
        F.when(F.col("timed") > 0, F.col("seconds").cast("double") / 60 / F.col("timed")).alias("avg_total_minutes"),
        none("entered").alias("entered"), none("left_level").alias("left_level"))


def archive_difficulty_trend(spark: SparkSession, root: str) -> DataFrame:
    """How many available recipes are easy, medium and hard on every dump day, and how they move between levels."""
    return difficulty_trend(recipe_dump(spark, root))


ARCHIVE_DIFFICULTY_TREND_SQL = f"""
WITH d AS (SELECT DISTINCT dump_date AS day FROM recipe_dump),
s AS (SELECT day, url, max_by({duckdb_gated_minutes('cookTime')} + {duckdb_gated_minutes('prepTime')}, o) AS total FROM (
        SELECT d.day, r.*, row(dump_date, file_id, line_no) AS o,
               row_number() OVER (PARTITION BY day, url ORDER BY dump_date DESC, file_id DESC, line_no DESC) AS rn
        FROM d JOIN recipe_dump r ON r.dump_date <= d.day AND r.url IS NOT NULL) WHERE rn = 1 GROUP BY ALL),
t AS (SELECT *, {duckdb_difficulty('total')} AS difficulty FROM s),
n AS (SELECT day, lead(day) OVER (ORDER BY day) AS next_day, lag(day) OVER (ORDER BY day) AS last_day FROM d),
m AS (SELECT t.*, a.difficulty IS DISTINCT FROM t.difficulty AS entered FROM t JOIN n USING (day)
      LEFT JOIN t a ON a.day = n.last_day AND a.url = t.url),
g AS (SELECT n.next_day AS day, t.difficulty, count(*) AS gone FROM t JOIN n USING (day)
      JOIN t b ON b.day = n.next_day AND b.url = t.url AND b.difficulty <> t.difficulty GROUP BY ALL),
k AS (SELECT day, unnest(['easy', 'medium', 'hard']) AS difficulty FROM d)
SELECT k.day AS dump_date, k.difficulty, count(m.url) AS recipes, avg(m.total) AS avg_total_minutes,
       count(*) FILTER (m.entered) AS entered, coalesce(any_value(g.gone), 0)::BIGINT AS left_level
FROM k LEFT JOIN m ON m.day = k.day AND m.difficulty = k.difficulty LEFT JOIN g ON g.day = k.day AND g.difficulty = k.difficulty
GROUP BY k.day, k.difficulty
"""


def keyword_shares(dump: DataFrame, lists: Mapping[str, Iterable[str]]) -> DataFrame:
    """The share of current recipes that match each keyword list at the end of every month with a dump."""
    match = {f"in_{k}": F.coalesce(contains_any("ingredients", words).cast("int"), F.lit(0)) for k, words in enumerate(lists.values())}
    steps = state_changes(dump.withColumns(match), F.trunc("dump_date", "month"), match)
    matching = F.array(*[F.struct(F.lit(name).alias("keyword_list"), (F.col(c) - F.coalesce(f"prev_{c}", F.lit(0))).alias("matching"))
                         for name, c in zip(lists, match)])
    events = steps.select("period", (F.col("seq_pos") == 1).cast("int").alias("recipes"), F.inline(matching))
    months = dump.select(F.trunc("dump_date", "month").alias("period")).distinct().select(
        "period", F.explode(F.array(*[F.lit(x) for x in lists])).alias("keyword_list"))
    sums = events.groupBy("period", "keyword_list").agg(F.sum("recipes").alias("recipes"), F.sum("matching").alias("matching"))
    states = running(months.join(sums, ["period", "keyword_list"], "left").na.fill(0), "keyword_list", ["recipes", "matching"])
    return states.select(F.col("period").alias("month"), "keyword_list", "recipes", "matching",
                         F.try_divide(F.col("matching").cast("double"), "recipes").alias("share"))


def keyword_share_trend(spark: SparkSession, root: str, lists: Mapping[str, Iterable[str]] = INGREDIENT_LISTS) -> DataFrame:
    """How popular beef, chicken, fish and plant dishes are in the archive, month by month."""
    return keyword_shares(recipe_dump(spark, root), lists)


_MATCHES = " UNION ALL ".join(
    f"SELECT '{name}' AS keyword_list, " + " OR ".join(f"contains(ingredients, '{w}')" for w in words) + " AS hit, * FROM s"
    for name, words in INGREDIENT_LISTS.items())
KEYWORD_SHARE_TREND_SQL = f"""
WITH d AS (SELECT DISTINCT date_trunc('month', dump_date)::DATE AS month FROM recipe_dump),
s AS (SELECT * FROM (SELECT d.month, r.url, r.ingredients,
        row_number() OVER (PARTITION BY month, url ORDER BY dump_date DESC, file_id DESC, line_no DESC) AS rn
      FROM d LEFT JOIN recipe_dump r ON date_trunc('month', r.dump_date) <= d.month AND r.url IS NOT NULL) WHERE rn = 1 OR url IS NULL)
SELECT month, keyword_list, count(url) AS recipes, count(*) FILTER (hit) AS matching,
       CASE WHEN count(url) > 0 THEN count(*) FILTER (hit) / count(url) END AS share
FROM ({_MATCHES}) GROUP BY ALL
"""
