"""Per-line duration jobs and duration statistics over the dump.

Every dump line is counted once: rows sharing (file_id, line_no) are copies
of one line and are removed first with a partially aggregated
``dropDuplicates``, so even a heavily copied line leaves each task as one
row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from larder.functions.durations import (
    DURATION_FUNCTION_NAME,
    difficulty,
    duration_minutes,
    minutes_text,
    register_duration_function,
    total_minutes,
    with_minutes,
)
from larder.functions.text import year_prefix
from larder.operators.latest import distinct_lines
from larder.plans.sqltext import DUCKDB_LINES, duckdb_difficulty, duckdb_gated_minutes, duckdb_minutes
from larder.sources.tables import recipe_dump


def line_minutes(dump: DataFrame, on_invalid: str = "null") -> DataFrame:
    """cook_minutes and prep_minutes per distinct line, from full ISO-8601 parsing."""
    lines = distinct_lines(dump)
    return lines.select(
        "file_id",
        "line_no",
        duration_minutes("cookTime", on_invalid).alias("cook_minutes"),
        duration_minutes("prepTime", on_invalid).alias("prep_minutes"),
    )


def dump_duration_minutes(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Cook and prep minutes per dump line; ``strict`` fails the job on malformed text."""
    return line_minutes(recipe_dump(spark, root), "error" if strict else "null")


DUMP_DURATION_MINUTES_SQL = f"""
WITH {DUCKDB_LINES}
SELECT file_id, line_no, {duckdb_minutes('cookTime')} AS cook_minutes, {duckdb_minutes('prepTime')} AS prep_minutes
FROM lines
"""


def guarded_text(dump: DataFrame) -> DataFrame:
    """The preprocess rule per distinct line: minutes text or 'NA'."""
    lines = with_minutes(distinct_lines(dump), {"_cook": "cookTime", "_prep": "prepTime"})
    return lines.select("file_id", "line_no", minutes_text("_cook").alias("cook_text"),
                        minutes_text("_prep").alias("prep_text"))


def dump_duration_guarded_text(spark: SparkSession, root: str) -> DataFrame:
    """Minutes text where a digit precedes H or M and the value is valid, else 'NA'."""
    return guarded_text(recipe_dump(spark, root))


def line_totals(dump: DataFrame) -> DataFrame:
    """Gated cook + prep minutes and the difficulty label per distinct line."""
    lines = with_minutes(distinct_lines(dump), {"_cook": "cookTime", "_prep": "prepTime"})
    return lines.withColumn("total_minutes", total_minutes("_cook", "_prep")).select(
        "file_id", "line_no", "total_minutes", difficulty("total_minutes").alias("difficulty")
    )


def dump_total_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Total cooking time per dump line, NULL when either duration has no usable minutes."""
    return line_totals(recipe_dump(spark, root)).select("file_id", "line_no", "total_minutes")


def dump_difficulty_label(spark: SparkSession, root: str) -> DataFrame:
    """Difficulty label per dump line: easy under 30 minutes, hard over 60, medium otherwise."""
    return line_totals(recipe_dump(spark, root))


DUMP_TOTAL_MINUTES_SQL = f"""
WITH {DUCKDB_LINES}
SELECT file_id, line_no, {duckdb_gated_minutes('cookTime')} + {duckdb_gated_minutes('prepTime')} AS total_minutes
FROM lines
"""

DUMP_DIFFICULTY_LABEL_SQL = f"""
WITH {DUCKDB_LINES}, t AS (
  SELECT file_id, line_no, {duckdb_gated_minutes('cookTime')} + {duckdb_gated_minutes('prepTime')} AS total_minutes
  FROM lines)
SELECT file_id, line_no, total_minutes, {duckdb_difficulty('total_minutes')} AS difficulty FROM t
"""


def recipe_duration_struct(spark: SparkSession, root: str) -> DataFrame:
    """Durations per line packed as a struct and a map of the minutes that exist."""
    lines = with_minutes(distinct_lines(recipe_dump(spark, root)), {"_cook": "cookTime", "_prep": "prepTime"},
                         gated=False)
    minutes_map = F.map_filter(
        F.create_map(F.lit("cook"), F.col("_cook"), F.lit("prep"), F.col("_prep")),
        lambda k, v: v.isNotNull(),
    )
    times = F.struct(
        F.col("cookTime").alias("cook"),
        F.col("prepTime").alias("prep"),
        F.col("_cook").alias("cook_min"),
        F.col("_prep").alias("prep_min"),
    )
    return lines.select(
        "file_id",
        "line_no",
        times.alias("times"),
        minutes_map.alias("minutes"),
        (F.col("_cook") + F.col("_prep")).alias("total"),
    )


def long_cooks_by_day_sql(view: str, function_name: str = DURATION_FUNCTION_NAME) -> str:
    """Users' SQL over a dump view calling the registered duration function."""
    return f"""
        SELECT dump_date,
               count(*) FILTER (WHERE {function_name}(cookTime) > 120) AS long_cooks,
               max({function_name}(prepTime)) AS max_prep
        FROM {view}
        GROUP BY dump_date
    """


def duration_sql_function(spark: SparkSession, root: str) -> DataFrame:
    """Register the duration SQL function and use it from SQL text in a filter and aggregates."""
    name = register_duration_function(spark)
    return spark.sql(long_cooks_by_day_sql("{dump}", name), dump=recipe_dump(spark, root))


DURATION_SQL_FUNCTION_SQL = f"""
SELECT dump_date,
       count(*) FILTER (WHERE {duckdb_minutes('cookTime')} > 120) AS long_cooks,
       max({duckdb_minutes('prepTime')}) AS max_prep
FROM recipe_dump GROUP BY dump_date
"""


def cook_time_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Per dump month: count, mean, sample deviation, exact median and p90 of cook minutes, cook/prep correlation.

    Spark's exact ``percentile`` keeps one counter per distinct value and
    merges them after a partial aggregation; cook times take few distinct
    values, so each month's buffer stays small however many rows it has.
    """
    lines = with_minutes(distinct_lines(recipe_dump(spark, root)), {"cook": "cookTime", "prep": "prepTime"},
                         gated=False)
    return (
        lines.withColumn("month", F.trunc("dump_date", "month").cast("date"))
        .groupBy("month")
        .agg(
            F.count("cook").alias("n_cook"),
            F.avg("cook").alias("mean_cook"),
            F.stddev_samp("cook").alias("sd_cook"),
            F.percentile("cook", F.lit(0.5)).alias("median_cook"),
            F.percentile("cook", F.lit(0.9)).alias("p90_cook"),
            F.corr("cook", "prep").alias("corr_cook_prep"),
        )
    )


COOK_TIME_STATISTICS_SQL = f"""
WITH {DUCKDB_LINES}, m AS (
  SELECT date_trunc('month', dump_date)::DATE AS month, {duckdb_minutes('cookTime')} AS cook,
         {duckdb_minutes('prepTime')} AS prep FROM lines)
SELECT month, count(cook) AS n_cook, avg(cook) AS mean_cook, stddev_samp(cook) AS sd_cook,
       quantile_cont(cook, 0.5) AS median_cook, quantile_cont(cook, 0.9) AS p90_cook,
       corr(cook, prep) AS corr_cook_prep
FROM m GROUP BY month
"""


def approx_recipes_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct recipes and median cook minutes per dump day.

    HyperLogLog++ (1% relative error) and a quantile summary with accuracy
    10000 (rank error under 0.01%) keep a fixed-size state per day however
    large the day is.
    """
    dump = with_minutes(recipe_dump(spark, root), {"cook": "cookTime"}, gated=False)
    return dump.groupBy("dump_date").agg(
        F.approx_count_distinct("url", 0.01).alias("approx_recipes"),
        F.percentile_approx("cook", 0.5, 10000).alias("approx_median_cook"),
    )


def approx_total_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and 95th percentile of total time per difficulty (fixed-size state per group)."""
    dump = with_minutes(recipe_dump(spark, root), {"_cook": "cookTime", "_prep": "prepTime"})
    rows = dump.withColumn("total", total_minutes("_cook", "_prep")).where(F.col("total").isNotNull())
    q = F.percentile_approx("total", [0.25, 0.5, 0.75, 0.95], 10000)
    return (
        rows.select(difficulty("total").alias("difficulty"), "total")
        .groupBy("difficulty")
        .agg(q.alias("q"))
        .select("difficulty", *[F.col("q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75", "q95"])])
    )


def yearly_totals(dump: DataFrame) -> DataFrame:
    """(year, difficulty, total) of every distinct dump line."""
    lines = with_minutes(distinct_lines(dump), {"_cook": "cookTime", "_prep": "prepTime"}, gated=False)
    return lines.withColumn("total", total_minutes("_cook", "_prep")).select(
        year_prefix("datePublished").alias("year"), difficulty("total").alias("difficulty"), "total"
    )


def with_subtotals(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        (F.grouping("year") == 1).alias("year_total"),
        (F.grouping("difficulty") == 1).alias("difficulty_total"),
        F.count(F.lit(1)).alias("rows"),
        F.avg("total").alias("avg_total"),
    ).select("year", "difficulty", "year_total", "difficulty_total", "rows", "avg_total")


def difficulty_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Counts and average total time by publication year and difficulty, with year subtotals and a grand total."""
    return with_subtotals(yearly_totals(recipe_dump(spark, root)).rollup("year", "difficulty"))


def difficulty_cube(spark: SparkSession, root: str) -> DataFrame:
    """The figures of :func:`difficulty_rollup` with subtotals per difficulty over all years as well."""
    return with_subtotals(yearly_totals(recipe_dump(spark, root)).cube("year", "difficulty"))


DIFFICULTY_ROLLUP_SQL = f"""
WITH {DUCKDB_LINES}, t AS (
  SELECT CASE WHEN regexp_matches(datePublished, '^[0-9]{{4}}-') THEN substr(datePublished, 1, 4)::INT END AS year,
         {duckdb_minutes('cookTime')} + {duckdb_minutes('prepTime')} AS total
  FROM lines), d AS (SELECT year, {duckdb_difficulty('total')} AS difficulty, total FROM t)
SELECT year, difficulty, grouping(year) = 1 AS year_total, grouping(difficulty) = 1 AS difficulty_total,
       count(*) AS rows, avg(total) AS avg_total
FROM d GROUP BY ROLLUP (year, difficulty)
"""

DIFFICULTY_CUBE_SQL = DIFFICULTY_ROLLUP_SQL.replace("GROUP BY ROLLUP", "GROUP BY CUBE")


DUMP_DURATION_GUARDED_TEXT_SQL = f"""
WITH {DUCKDB_LINES}
SELECT file_id, line_no, coalesce(CAST({duckdb_gated_minutes('cookTime')} AS VARCHAR), 'NA') AS cook_text,
       coalesce(CAST({duckdb_gated_minutes('prepTime')} AS VARCHAR), 'NA') AS prep_text
FROM lines
"""
