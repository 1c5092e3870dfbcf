"""Data-quality reports over the dump and its file manifest.

All are aggregations, semi/anti joins or per-row checks.  Group keys such
as days and files may be hot, so every aggregate here is one Spark computes
partially in each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.durations import (
    is_missing_duration,
    is_valid_duration,
    minutes_text,
    passes_gate,
    with_minutes,
)
from larder.functions.text import contains_any, is_blank, strict_date, strip_blanks
from larder.operators.latest import distinct_lines
from larder.plans.sqltext import DUCKDB_LINES, duckdb_gated_minutes, duckdb_minutes, duckdb_strict_date, duckdb_valid
from larder.session import work_dir
from larder.sources.files import read_table, replace_days, write_table
from larder.sources.tables import dump_files, recipe_dump

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def dump_day_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per dump day: rows read, distinct lines, distinct recipes and files, rows without url."""
    dump = recipe_dump(spark, root)
    return dump.groupBy("dump_date").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_distinct("file_id", "line_no").alias("distinct_lines"),
        F.count_distinct("url").alias("recipes"),
        F.count_distinct("file_id").alias("files"),
        F.count_if(F.col("url").isNull()).alias("null_urls"),
    )


DUMP_DAY_VOLUME_SQL = """
SELECT dump_date, count(*) AS rows_read, count(DISTINCT (file_id, line_no)) AS distinct_lines,
       count(DISTINCT url) AS recipes, count(DISTINCT file_id) AS files,
       count(*) FILTER (WHERE url IS NULL) AS null_urls
FROM recipe_dump GROUP BY dump_date
"""


def recipes_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Per dump file: distinct recipes, distinct cook-time spellings, repeated lines, last line number."""
    dump = recipe_dump(spark, root)
    return dump.groupBy("file_id").agg(
        F.count_distinct("url").alias("recipes"),
        F.count_distinct("cookTime").alias("cook_spellings"),
        (F.count(F.lit(1)) - F.count_distinct("line_no")).alias("repeated_lines"),
        F.max("line_no").alias("max_line"),
    )


RECIPES_PER_FILE_SQL = """
SELECT file_id, count(DISTINCT url) AS recipes, count(DISTINCT cookTime) AS cook_spellings,
       count(*) - count(DISTINCT line_no) AS repeated_lines, max(line_no) AS max_line
FROM recipe_dump GROUP BY file_id
"""


def duration_values(dump: DataFrame) -> DataFrame:
    """Both duration columns as (column, raw_text) rows."""
    return dump.unpivot([], ["cookTime", "prepTime"], "column", "raw_text")


def duration_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Every duration text that is neither missing nor valid ISO-8601, with its row count."""
    values = duration_values(recipe_dump(spark, root).select("cookTime", "prepTime"))
    bad = values.where(~is_missing_duration("raw_text") & ~is_valid_duration("raw_text"))
    return bad.groupBy("column", "raw_text").agg(F.count(F.lit(1)).alias("rows"))


DURATION_PARSE_FAILURES_SQL = f"""
WITH v AS (
  SELECT 'cookTime' AS "column", cookTime AS raw_text FROM recipe_dump
  UNION ALL SELECT 'prepTime', prepTime FROM recipe_dump)
SELECT "column", raw_text, count(*) AS rows FROM v
WHERE raw_text IS NOT NULL AND raw_text NOT IN ('', 'PT') AND NOT {duckdb_valid('raw_text')}
GROUP BY ALL
"""


def duration_spelling_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per duration column and distinct spelling: rows, status, minutes, gate and preprocessed text.

    Spellings are counted first, so the parsing runs once per distinct
    spelling instead of once per row, and a very common spelling is reduced
    inside every task before the shuffle.
    """
    values = duration_values(recipe_dump(spark, root).select("cookTime", "prepTime"))
    counts = values.groupBy("column", "raw_text").agg(F.count(F.lit(1)).alias("rows"))
    parsed = with_minutes(counts, {"_minutes": "raw_text"}, gated=False)
    parsed = with_minutes(parsed, {"_gated": "raw_text"})
    status = (
        F.when(is_missing_duration("raw_text"), F.lit("missing"))
        .when(is_valid_duration("raw_text"), F.lit("valid"))
        .otherwise(F.lit("invalid"))
    )
    return parsed.select(
        "column", "raw_text", "rows", status.alias("status"), F.col("_minutes").alias("minutes"),
        passes_gate("raw_text").alias("passes_gate"), minutes_text("_gated").alias("preprocessed"),
    )


DURATION_SPELLING_OUTCOMES_SQL = f"""
WITH v AS (
  SELECT 'cookTime' AS "column", cookTime AS raw_text FROM recipe_dump
  UNION ALL SELECT 'prepTime', prepTime FROM recipe_dump),
c AS (SELECT "column", raw_text, count(*) AS rows FROM v GROUP BY ALL)
SELECT "column", raw_text, rows,
       CASE WHEN raw_text IS NULL OR raw_text IN ('', 'PT') THEN 'missing'
            WHEN {duckdb_valid('raw_text')} THEN 'valid' ELSE 'invalid' END AS status,
       {duckdb_minutes('raw_text')} AS minutes,
       coalesce(regexp_matches(raw_text, '[0-9][HM]'), false) AS passes_gate,
       coalesce(CAST({duckdb_gated_minutes('raw_text')} AS VARCHAR), 'NA') AS preprocessed
FROM c
"""


def beef_share_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly share of rows mentioning beef in any case, and rows with no cook time."""
    dump = recipe_dump(spark, root)
    return (
        dump.groupBy(F.trunc("dump_date", "month").cast("date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(contains_any("ingredients", ["beef"], ignore_case=True)).alias("beef_rows"),
            F.count_if(is_missing_duration("cookTime")).alias("missing_cook"),
        )
        .select("month", "rows", "beef_rows", (F.col("beef_rows") / F.col("rows")).alias("beef_share"),
                "missing_cook")
    )


BEEF_SHARE_BY_MONTH_SQL = """
SELECT date_trunc('month', dump_date)::DATE AS month, count(*) AS rows,
       count(*) FILTER (WHERE contains(lower(ingredients), 'beef')) AS beef_rows,
       (count(*) FILTER (WHERE contains(lower(ingredients), 'beef')))::DOUBLE / count(*) AS beef_share,
       count(*) FILTER (WHERE cookTime IS NULL OR cookTime IN ('', 'PT')) AS missing_cook
FROM recipe_dump GROUP BY 1
"""


def yield_text_counts(spark: SparkSession, root: str) -> DataFrame:
    """How servings are written: each trimmed recipeYield spelling with its line and recipe counts."""
    lines = distinct_lines(recipe_dump(spark, root))
    return lines.groupBy(strip_blanks("recipeYield").alias("yield_text")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("url").alias("recipes")
    )


YIELD_TEXT_COUNTS_SQL = f"""
WITH {DUCKDB_LINES}
SELECT regexp_replace(recipeYield, '^\\s+|\\s+$', '', 'g') AS yield_text, count(*) AS rows,
       count(DISTINCT url) AS recipes
FROM lines GROUP BY 1
"""


def most_dumped_recipes(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The recipes with the most dump rows and their share of all rows: the hot keys.

    The top-k is taken per task before merging (``TakeOrderedAndProject``);
    the share's denominator is a scalar subquery over all rows.
    """
    dump = recipe_dump(spark, root)
    all_rows = dump.select(F.count(F.lit(1))).scalar()
    counts = dump.where(F.col("url").isNotNull()).groupBy("url").agg(F.count(F.lit(1)).alias("rows"))
    leaders = counts.orderBy(F.col("rows").desc(), F.col("url").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("url").asc()))
    return leaders.select(rank.alias("rank"), "url", "rows", (F.col("rows") / all_rows).alias("share"))


MOST_DUMPED_RECIPES_SQL = """
WITH c AS (SELECT url, count(*) AS rows FROM recipe_dump WHERE url IS NOT NULL GROUP BY url)
SELECT row_number() OVER (ORDER BY rows DESC, url)::INT AS rank, url, rows,
       rows::DOUBLE / (SELECT count(*) FROM recipe_dump) AS share
FROM c ORDER BY rows DESC, url LIMIT 10
"""


def audit_sample(dump: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible random sample of distinct dump lines.

    Each line is kept when a seeded hash of its key falls below ``fraction``,
    so the decision depends only on the line (not on partitioning or row
    order), copies of a line agree, and the filter runs before the
    de-duplication shuffle.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    u = F.pmod(F.xxhash64(F.lit(seed), "file_id", "line_no"), F.lit(1 << 53)) / F.lit(float(1 << 53))
    kept = dump.where(u < fraction).select("file_id", "line_no", "url", "cookTime", "prepTime")
    return distinct_lines(kept)


def dump_audit_sample(spark: SparkSession, root: str) -> DataFrame:
    """A one-percent reproducible sample of dump lines for manual review."""
    return audit_sample(recipe_dump(spark, root))


def daily_rows_moving_sum(spark: SparkSession, root: str) -> DataFrame:
    """Rows per dump day with a trailing seven-calendar-day sum and mean, and a running total.

    The dump is first reduced to one row per day; the windows then run over
    that day list, whose length is bounded by the calendar, not the data.
    """
    days = recipe_dump(spark, root).groupBy("dump_date").agg(F.count(F.lit(1)).alias("rows"))
    day_no = F.unix_date("dump_date")
    week = Window.orderBy(day_no).rangeBetween(-6, 0)
    upto = Window.orderBy(day_no).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(
        "dump_date",
        "rows",
        F.sum("rows").over(week).alias("rows_7d"),
        (F.sum("rows").over(week) / F.count(F.lit(1)).over(week)).alias("avg_7d"),
        F.sum("rows").over(upto).alias("cumulative_rows"),
    )


DAILY_ROWS_MOVING_SUM_SQL = """
WITH d AS (SELECT dump_date, count(*) AS rows FROM recipe_dump GROUP BY dump_date)
SELECT dump_date, rows,
       sum(rows) OVER (ORDER BY dump_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)::BIGINT AS rows_7d,
       sum(rows) OVER (ORDER BY dump_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)::DOUBLE
         / count(*) OVER (ORDER BY dump_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS avg_7d,
       sum(rows) OVER (ORDER BY dump_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cumulative_rows
FROM d
"""


def files_with_lines(spark: SparkSession, root: str) -> DataFrame:
    """Manifest files with at least one line in the dump (semi join on distinct file ids)."""
    present = recipe_dump(spark, root).select("file_id").distinct()
    return dump_files(spark, root).join(present, "file_id", "left_semi").select("file_id", "path", "dump_date")


FILES_WITH_LINES_SQL = """
SELECT file_id, path, dump_date FROM dump_files
WHERE file_id IN (SELECT file_id FROM recipe_dump)
"""


def lost_dump_files(spark: SparkSession, root: str) -> DataFrame:
    """Manifest files of which no line arrived (anti join on distinct file ids)."""
    present = recipe_dump(spark, root).select("file_id").distinct()
    return dump_files(spark, root).join(present, "file_id", "left_anti").select(
        "file_id", "path", "dump_date", "declared_lines"
    )


LOST_DUMP_FILES_SQL = """
SELECT file_id, path, dump_date, declared_lines FROM dump_files f
WHERE NOT EXISTS (SELECT 1 FROM recipe_dump d WHERE d.file_id = f.file_id)
"""


def hours_after_midnight(day: str, ts: str) -> F.Column:
    """Hours from midnight UTC at the start of ``day`` to the instant ``ts``, as DOUBLE."""
    return (F.unix_micros(F.col(ts)) - F.unix_date(F.col(day)).cast("long") * MICROS_PER_DAY) / MICROS_PER_HOUR


def dump_lines_with_file(spark: SparkSession, root: str) -> DataFrame:
    """Each dump line with its manifest path and delivery delay, for lineage.

    The manifest is about 800 times smaller than the dump; Spark broadcasts
    it while it stays under the broadcast threshold and otherwise sort-merges,
    with adaptive skew-join splitting for an oversized file.
    """
    dump = recipe_dump(spark, root).select("file_id", "line_no", "url", "dump_date")
    manifest = dump_files(spark, root).select("file_id", "path", "delivered_at")
    joined = dump.join(manifest, "file_id", "inner")
    return joined.select("file_id", "line_no", "url", "path",
                         hours_after_midnight("dump_date", "delivered_at").alias("delay_hours"))


DUMP_LINES_WITH_FILE_SQL = """
SELECT d.file_id, d.line_no, d.url, f.path,
       (epoch_us(f.delivered_at) - epoch_us(d.dump_date::TIMESTAMP)) / 3600000000.0 AS delay_hours
FROM recipe_dump d JOIN dump_files f USING (file_id)
"""


def file_validation(dump: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per manifest file: lines found, repeats, delivery lag and a status."""
    found = dump.groupBy("file_id").agg(
        F.count_distinct("line_no").alias("lines_found"),
        F.count(F.lit(1)).alias("rows_found"),
    )
    report = manifest.join(found, "file_id", "left").select(
        "file_id",
        "path",
        "dump_date",
        "declared_lines",
        F.coalesce("lines_found", F.lit(0)).cast("long").alias("lines_found"),
        (F.coalesce("rows_found", F.lit(0)) - F.coalesce("lines_found", F.lit(0))).cast("long").alias("repeated_rows"),
        F.floor(hours_after_midnight("dump_date", "delivered_at")).cast("long").alias("lag_hours"),
    )
    status = (
        F.when(F.col("lines_found") == 0, F.lit("lost"))
        .when(F.col("lines_found") < F.col("declared_lines"), F.lit("truncated"))
        .when(F.col("lines_found") > F.col("declared_lines"), F.lit("excess"))
        .otherwise(F.lit("ok"))
    )
    return report.select(
        "file_id", "path", "dump_date", "declared_lines", "lines_found", "repeated_rows", "lag_hours",
        (F.col("lag_hours") > 48).alias("late"), status.alias("status"),
    )


class DumpValidationError(RuntimeError):
    """Raised after the validation report is written when files were lost or truncated."""


def validate_day(spark: SparkSession, dump: DataFrame, manifest: DataFrame, day, report_path: str,
                 fail_on_problem: bool = True) -> DataFrame:
    """Validate one arrival day's files, write the report into that day's partition, then gate.

    The report is written first (replacing only the day's partition) so it
    is available for inspection even when the run then fails.
    """
    day_col = F.lit(day).cast("date")
    report = file_validation(dump.where(F.col("dump_date") == day_col), manifest.where(F.col("dump_date") == day_col))
    replace_days(report, report_path, "dump_date", [day])
    written = read_table(spark, report_path, "parquet").where(F.col("dump_date") == day_col)
    problems = written.where(F.col("status").isin("lost", "truncated")).select(F.count(F.lit(1))).first()[0]
    if fail_on_problem and problems:
        raise DumpValidationError(f"{problems} file(s) of {day} were lost or truncated; see {report_path}")
    return written


def dump_file_validation(spark: SparkSession, root: str) -> DataFrame:
    """Validation report for every manifest file, written partitioned by dump day and read back."""
    out = work_dir(spark, "dump-file-validation")
    report = file_validation(recipe_dump(spark, root), dump_files(spark, root))
    write_table(report, out, format="parquet", mode="overwrite", partition_by=["dump_date"])
    return read_table(spark, out, "parquet").select(
        "file_id", "path", "dump_date", "declared_lines", "lines_found", "repeated_rows", "lag_hours", "late",
        "status",
    )


DUMP_FILE_VALIDATION_SQL = """
WITH found AS (SELECT file_id, count(DISTINCT line_no) AS lines_found, count(*) AS rows_found
               FROM recipe_dump GROUP BY file_id),
r AS (
  SELECT f.file_id, f.path, f.dump_date, f.declared_lines, coalesce(lines_found, 0) AS lines_found,
         coalesce(rows_found, 0) - coalesce(lines_found, 0) AS repeated_rows,
         floor((epoch_us(f.delivered_at) - epoch_us(f.dump_date::TIMESTAMP)) / 3600000000.0)::BIGINT AS lag_hours
  FROM dump_files f LEFT JOIN found USING (file_id))
SELECT *, lag_hours > 48 AS late,
       CASE WHEN lines_found = 0 THEN 'lost' WHEN lines_found < declared_lines THEN 'truncated'
            WHEN lines_found > declared_lines THEN 'excess' ELSE 'ok' END AS status
FROM r
"""


def quarantine_reason(df: DataFrame) -> F.Column:
    """The first check a dump row fails, or NULL for a clean row."""
    def bad_duration(c):
        return ~is_missing_duration(c) & ~is_valid_duration(c)

    return (
        F.when(is_blank("url"), F.lit("no_url"))
        .when(bad_duration("cookTime"), F.lit("bad_cook_time"))
        .when(bad_duration("prepTime"), F.lit("bad_prep_time"))
        .when(F.col("datePublished").isNotNull() & strict_date("datePublished").isNull(), F.lit("bad_date"))
        .when(is_blank("ingredients"), F.lit("no_ingredients"))
    )


def quarantine_job(dump: DataFrame, out_path: str, counts_path: str) -> None:
    """Write every row once, tagged, into ``outcome=clean`` and ``outcome=quarantine`` tables.

    One scan and one write serve both tables; quarantined rows keep all
    their fields plus the reason.  The run's rows per reason are written
    to ``counts_path``.
    """
    tagged = dump.withColumn("reason", quarantine_reason(dump)).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    write_table(tagged, out_path, format="parquet", mode="overwrite", partition_by=["outcome"])
    write_table(reason_counts(dump.sparkSession, out_path), counts_path, format="parquet", mode="overwrite")


def reason_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Rows per reason of one quarantine run (NULL reason = clean rows)."""
    return read_table(spark, out_path, "parquet").groupBy("outcome", "reason").agg(F.count(F.lit(1)).alias("rows"))


def dump_row_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Split dump rows into clean and quarantined tables and return each row's reason."""
    out = work_dir(spark, "dump-quarantine")
    quarantine_job(recipe_dump(spark, root), out, work_dir(spark, "dump-quarantine-counts"))
    return read_table(spark, out, "parquet").select("file_id", "line_no", "reason")


DUMP_ROW_QUARANTINE_SQL = f"""
SELECT file_id, line_no,
  CASE WHEN url IS NULL OR regexp_matches(url, '^\\s*$') THEN 'no_url'
       WHEN cookTime IS NOT NULL AND cookTime NOT IN ('', 'PT') AND NOT {duckdb_valid('cookTime')} THEN 'bad_cook_time'
       WHEN prepTime IS NOT NULL AND prepTime NOT IN ('', 'PT') AND NOT {duckdb_valid('prepTime')} THEN 'bad_prep_time'
       WHEN datePublished IS NOT NULL AND {duckdb_strict_date('datePublished')} IS NULL THEN 'bad_date'
       WHEN ingredients IS NULL OR regexp_matches(ingredients, '^\\s*$') THEN 'no_ingredients'
  END AS reason
FROM recipe_dump
"""
