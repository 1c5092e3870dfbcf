"""Recipe history: changes between dumps, version history, day diffs, per-day reports.

Ordered comparisons along a recipe's rows use
:func:`larder.operators.sequence.sequence_steps`, which spreads the most
dumped recipe over many tasks instead of one window partition.  The history,
snapshot and report tables take in one dump day after another, and re-running
a day leaves them unchanged.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.durations import difficulty, total_minutes, with_minutes
from larder.functions.text import contains_any
from larder.operators.latest import current_versions, distinct_lines, latest_per_key
from larder.operators.sequence import sequence_steps
from larder.plans.recipes import BEEF_KEYWORDS
from larder.plans.sqltext import duckdb_difficulty, duckdb_gated_minutes
from larder.session import work_dir
from larder.sources.files import path_exists, read_table, replace_days, write_table
from larder.sources.tables import RECIPE_FIELDS, VERSION_ORDER, recipe_dump

OTHER_FIELDS = [f for f in RECIPE_FIELDS if f != "url"]
# Fields whose change starts a new version in the version history.
VERSION_FIELDS = ("name", "ingredients", "cookTime", "prepTime", "recipeYield", "description")


def recipe_lines(dump: DataFrame, columns) -> DataFrame:
    """Distinct lines with a url, with the ordering columns and ``columns``."""
    lines = distinct_lines(dump.where(F.col("url").isNotNull()))
    return lines.select("url", *VERSION_ORDER, *[c for c in columns if c not in VERSION_ORDER])


def cook_time_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a recipe's cook-time text from one dumped line of it to the next."""
    lines = recipe_lines(recipe_dump(spark, root), ["cookTime"])
    seq = sequence_steps(lines, ["url"], list(VERSION_ORDER), lag=["cookTime"])
    changed = seq.where((F.col("seq_pos") > 1) & ~F.col("prev_cookTime").eqNullSafe(F.col("cookTime")))
    return changed.select("url", "dump_date", "file_id", "line_no",
                          F.col("prev_cookTime").alias("old_cook_time"), F.col("cookTime").alias("new_cook_time"))


COOK_TIME_CHANGES_SQL = """
WITH l AS (SELECT DISTINCT ON (file_id, line_no) * FROM recipe_dump WHERE url IS NOT NULL),
s AS (SELECT url, dump_date, file_id, line_no, cookTime,
             lag(cookTime) OVER w AS old_cook_time, row_number() OVER w AS rn
      FROM l WINDOW w AS (PARTITION BY url ORDER BY dump_date, file_id, line_no))
SELECT url, dump_date, file_id, line_no, old_cook_time, cookTime AS new_cook_time FROM s
WHERE rn > 1 AND old_cook_time IS DISTINCT FROM cookTime
"""


def merge_days(
    dump: DataFrame, table: str, schema: str, day: date, merge: Callable[[DataFrame, DataFrame | None], DataFrame]
) -> None:
    """Bring the table at ``table`` up to dump day ``day`` with the dump files it has not seen.

    Each run writes one ``as_of=<day>`` folder from the folder before it and
    the files since, so a repeated day gives the same table.  The files merged
    so far are listed beside the table; of older rows only the file is looked at.  Recipes in a file that comes late, for a day already
    merged, are built anew from all their dump rows; all others are not read
    again.  ``merge`` takes dump rows and the earlier folder's rows (None at
    first).  A day before the latest one is refused: later folders were built
    on what it held.
    """
    spark, day_column, listed = dump.sparkSession, F.col("dump_date"), f"{table.rstrip('/')}-files"
    dump = dump.where(day_column <= F.lit(day))
    rows, earlier, before, new = dump, None, None, dump.select("file_id").distinct()
    if path_exists(spark, table):
        stored = read_table(spark, table, "parquet", schema=f"{schema}, as_of DATE")
        before, latest = stored.agg(F.max(F.when(F.col("as_of") < F.lit(day), F.col("as_of"))), F.max("as_of")).first()
        if latest and latest > day:
            raise ValueError(f"{table} already holds {latest}; build a new table to correct {day}")
        if before:
            merged = read_table(spark, listed, "parquet", schema="file_id BIGINT, as_of DATE").where(F.col("as_of") <= F.lit(before))
            rows = dump.join(merged.select("file_id").distinct(), "file_id", "left_anti")
            earlier = read_table(spark, f"{table}/as_of={before}", "parquet", schema=schema)
            new = rows.select("file_id").distinct()
            late = rows.where((day_column <= F.lit(before)) & F.col("url").isNotNull()).select("url").distinct()
            if not late.isEmpty():
                rows = rows.join(late, "url", "left_anti").unionByName(dump.join(late, "url", "left_semi"))
                earlier = earlier.join(late, "url", "left_anti")
    write_table(merge(rows, earlier), f"{table}/as_of={day}", format="parquet", mode="overwrite")
    write_table(new, f"{listed}/as_of={day}", format="parquet", mode="overwrite", source=f"{listed}/as_of={before}")


def last_two_days(dump: DataFrame) -> list[date]:
    """The last two dump days in order; today for an empty archive, so that its tables exist."""
    days = dump.where("dump_date IS NOT NULL").select("dump_date").distinct().orderBy(F.desc("dump_date")).limit(2)
    return sorted(r.dump_date for r in days.collect()) or [date.today()]


HISTORY_SCHEMA = ("url STRING, version INT, valid_from DATE, valid_to DATE, cookTime STRING, prepTime STRING, "
                  "file_id BIGINT, line_no INT, content STRING")


def content_digest(fields) -> Column:
    """SHA-256 over ``fields``, each written with its length, so that different rows never read alike."""
    texts = [F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), F.col(f)), F.lit("-")) for f in fields]
    return F.sha2(F.concat(*texts), 256)


def merged_versions(dump: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Versions that ``dump`` opens or closes, and those still open, given the ``earlier`` ones.

    An open version takes part as the first line of its recipe and brings its
    number along; closed ones are not read again.
    """
    lines = distinct_lines(dump.where(F.col("url").isNotNull()).select(
        "url", *VERSION_ORDER, "cookTime", "prepTime", content_digest(VERSION_FIELDS).alias("content"), F.lit(1).alias("step")))
    if earlier is not None:
        lines = lines.unionByName(earlier.where("valid_to IS NULL").select(
            "url", F.col("valid_from").alias("dump_date"), "file_id", "line_no", "cookTime", "prepTime", "content",
            F.col("version").alias("step")))
    seq = sequence_steps(lines, ["url"], list(VERSION_ORDER), lag=["content"])
    starts = seq.where((F.col("seq_pos") == 1) | (F.col("prev_content") != F.col("content"))).drop("seq_pos", "prev_content")
    numbered = sequence_steps(starts, ["url"], list(VERSION_ORDER), running=["step"]).withColumn(
        "version", F.col("run_step").cast("int"))
    following = numbered.select("url", (F.col("version") - 1).alias("version"), F.col("dump_date").alias("valid_to"))
    return numbered.join(following, ["url", "version"], "left").select(
        "url", "version", F.col("dump_date").alias("valid_from"), "valid_to", "cookTime", "prepTime", "file_id", "line_no", "content")


def with_validity(versions: DataFrame) -> DataFrame:
    return versions.select("url", "version", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
                           "cookTime", "prepTime")


def version_history(dump: DataFrame) -> DataFrame:
    """Slowly changing history: one row per version with its validity days."""
    return with_validity(merged_versions(dump))


def merge_history(dump: DataFrame, table: str, day: date) -> None:
    """Merge the dump days up to ``day`` into the history at ``table``, closing replaced versions."""
    merge_days(dump, table, HISTORY_SCHEMA, day, merged_versions)


def stored_history(spark: SparkSession, table: str) -> DataFrame:
    """The history kept by :func:`merge_history`: all closed versions, and the open ones of the latest day.

    A recipe built anew after a late file starts again at version 1, which
    replaces what earlier days' folders say about it.
    """
    stored = read_table(spark, table, "parquet", schema=f"{HISTORY_SCHEMA}, as_of DATE")
    latest = stored.agg(F.max("as_of")).first()[0]
    begun = stored.where("version = 1").groupBy("url").agg(F.max("as_of").alias("begun"))
    rows = stored.where(F.col("valid_to").isNotNull() | (F.col("as_of") == F.lit(latest))).join(begun, "url")
    return with_validity(rows.where(F.col("as_of") >= F.col("begun")))


def recipe_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct version of every recipe with the days it was valid.

    The history table is built up to the last day but one, then the last day is merged into it.
    """
    dump, table = recipe_dump(spark, root), work_dir(spark, "recipe-version-history")
    for day in last_two_days(dump):
        merge_history(dump, table, day)
    return stored_history(spark, table)


RECIPE_VERSION_HISTORY_SQL = """
WITH l AS (SELECT DISTINCT ON (file_id, line_no) * FROM recipe_dump WHERE url IS NOT NULL),
s AS (SELECT *, row_number() OVER w AS rn,
             lag(row(name, ingredients, cookTime, prepTime, recipeYield, description)) OVER w AS prev_content
      FROM l WINDOW w AS (PARTITION BY url ORDER BY dump_date, file_id, line_no)),
starts AS (SELECT * FROM s
           WHERE rn = 1 OR prev_content IS DISTINCT FROM row(name, ingredients, cookTime, prepTime, recipeYield, description)),
v AS (SELECT url, dump_date, cookTime, prepTime,
             row_number() OVER (PARTITION BY url ORDER BY dump_date, file_id, line_no) AS version,
             lead(dump_date) OVER (PARTITION BY url ORDER BY dump_date, file_id, line_no) AS valid_to
      FROM starts)
SELECT url, version::INT AS version, dump_date AS valid_from, valid_to, valid_to IS NULL AS is_current, cookTime, prepTime
FROM v
"""


def state_at(dump: DataFrame, day: Column) -> DataFrame:
    """Archive state at one dump day: per url, its row of that day with the greatest (file_id, line_no)."""
    rows = dump.where(F.col("dump_date") == day)
    return latest_per_key(rows, ["url"], ["file_id", "line_no"], OTHER_FIELDS).select("url", *OTHER_FIELDS)


def archive_diff(dump: DataFrame, day_a: Column, day_b: Column) -> DataFrame:
    """Recipes added, removed and changed between two dump days, with the changed field names."""
    a = state_at(dump, day_a).select("url", F.lit(True).alias("_in_a"), *[F.col(f).alias(f"a_{f}") for f in OTHER_FIELDS])
    b = state_at(dump, day_b).select("url", F.lit(True).alias("_in_b"), *[F.col(f).alias(f"b_{f}") for f in OTHER_FIELDS])
    j = a.join(b, "url", "full_outer")
    differing = F.filter(
        F.array(*[F.when(~F.col(f"a_{f}").eqNullSafe(F.col(f"b_{f}")), F.lit(f)) for f in sorted(OTHER_FIELDS)]),
        lambda x: x.isNotNull(),
    )
    change = (
        F.when(F.col("_in_a").isNull(), F.lit("added"))
        .when(F.col("_in_b").isNull(), F.lit("removed"))
        .when(F.size(differing) > 0, F.lit("changed"))
    )
    out = j.select("url", change.alias("change"), differing.alias("_fields")).where(F.col("change").isNotNull())
    empty = F.array().cast("array<string>")
    return out.select("url", "change",
                      F.when(F.col("change") == "changed", F.col("_fields")).otherwise(empty).alias("changed_fields"))


def recipe_dump_diff(spark: SparkSession, root: str, day_a=None, day_b=None) -> DataFrame:
    """What changed between two dump days; by default the first and the last day of the archive."""
    dump = recipe_dump(spark, root)
    a = F.lit(day_a).cast("date") if day_a else dump.select(F.min("dump_date")).scalar()
    b = F.lit(day_b).cast("date") if day_b else dump.select(F.max("dump_date")).scalar()
    return archive_diff(dump, a, b)


def _duckdb_state(day_sql: str, alias: str) -> str:
    return f"""{alias} AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY file_id DESC, line_no DESC) AS rn
  FROM recipe_dump WHERE url IS NOT NULL AND dump_date = ({day_sql})) WHERE rn = 1)"""


RECIPE_DUMP_DIFF_SQL = (
    "WITH "
    + _duckdb_state("SELECT min(dump_date) FROM recipe_dump", "a")
    + ", "
    + _duckdb_state("SELECT max(dump_date) FROM recipe_dump", "b")
    + """,
j AS (SELECT coalesce(a.url, b.url) AS url, a.url IS NOT NULL AS in_a, b.url IS NOT NULL AS in_b,
  list_filter([""" + ", ".join(
        f"CASE WHEN a.{f} IS DISTINCT FROM b.{f} THEN '{f}' END" for f in sorted(OTHER_FIELDS)
    ) + """], lambda x: x IS NOT NULL) AS fields
  FROM a FULL OUTER JOIN b ON a.url = b.url)
SELECT url, CASE WHEN NOT in_a THEN 'added' WHEN NOT in_b THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN in_a AND in_b THEN fields ELSE []::VARCHAR[] END AS changed_fields
FROM j WHERE NOT in_a OR NOT in_b OR len(fields) > 0
"""
)


def dump_row_sets(spark: SparkSession, root: str) -> DataFrame:
    """Distinct whole recipe rows of the first and the last dump day: kept, gone or new between them."""
    dump = recipe_dump(spark, root)
    first, last = (
        dump.where(F.col("dump_date") == dump.select(edge("dump_date")).scalar()).select(*RECIPE_FIELDS) for edge in (F.min, F.max))
    sets = {"kept": first.intersect(last), "gone": first.subtract(last), "new": last.subtract(first)}
    kept, gone, new = (rows.select(F.lit(name).alias("set_name"), "*") for name, rows in sets.items())
    return kept.unionByName(gone).unionByName(new)


DUMP_ROW_SETS_SQL = f"""
WITH a AS (SELECT {", ".join(RECIPE_FIELDS)} FROM recipe_dump WHERE dump_date = (SELECT min(dump_date) FROM recipe_dump)),
b AS (SELECT {", ".join(RECIPE_FIELDS)} FROM recipe_dump WHERE dump_date = (SELECT max(dump_date) FROM recipe_dump))
SELECT 'kept' AS set_name, * FROM (FROM a INTERSECT FROM b)
UNION ALL SELECT 'gone', * FROM (FROM a EXCEPT FROM b)
UNION ALL SELECT 'new', * FROM (FROM b EXCEPT FROM a)
"""


def daily_difficulty_report(dump: DataFrame, keywords=BEEF_KEYWORDS) -> DataFrame:
    """The beef difficulty report per dump day, with row counts."""
    rows = with_minutes(dump.where(contains_any("ingredients", keywords)), {"_cook": "cookTime", "_prep": "prepTime"})
    rows = rows.withColumn("total", total_minutes("_cook", "_prep"))
    return rows.groupBy("dump_date", difficulty("total").alias("difficulty")).agg(
        F.avg("total").alias("avg_total_cooking_time"), F.count(F.lit(1)).alias("recipes")
    )


def report_history_job(dump: DataFrame, out_path: str, days=None) -> None:
    """Write the per-day report for ``days`` (all days when None) into their dump_date partitions.

    Only the partitions of the days written are replaced; every other day
    already in the table is kept, so a re-run of a day is idempotent.  A
    requested day without matching recipes loses its earlier report.
    """
    if days is not None:
        return replace_days(daily_difficulty_report(dump), out_path, "dump_date", days)
    write_table(daily_difficulty_report(dump), out_path, format="parquet", mode="overwrite",
                partition_by=["dump_date"], replace_partitions_only=True)


def difficulty_report_history(spark: SparkSession, root: str) -> DataFrame:
    """The beef report for every dump day, kept as a day-partitioned history table.

    The whole archive is written once, then the latest day is processed
    again to show that re-running a day replaces only that day.
    """
    out = work_dir(spark, "difficulty-report-history")
    dump = recipe_dump(spark, root)
    report_history_job(dump, out)
    last_day = dump.select(F.max("dump_date")).first()[0]
    report_history_job(dump, out, days=[last_day.isoformat()])
    return read_table(spark, out, "parquet").select("dump_date", "difficulty", "avg_total_cooking_time", "recipes")


DIFFICULTY_REPORT_HISTORY_SQL = f"""
WITH t AS (
  SELECT dump_date, {duckdb_gated_minutes('cookTime')} + {duckdb_gated_minutes('prepTime')} AS total
  FROM recipe_dump WHERE contains(ingredients, 'beef') OR contains(ingredients, 'Beef'))
SELECT dump_date, {duckdb_difficulty('total')} AS difficulty, avg(total) AS avg_total_cooking_time, count(*) AS recipes
FROM t GROUP BY ALL
"""


# --- snapshot of the current archive ---------------------------------------

def day_over_day(report: DataFrame) -> DataFrame:
    """Each day's average next to the previous dump day's average for the same difficulty.

    The per-day report holds one row per (day, difficulty), so a window
    partition holds at most one row per dump day, bounded by the calendar
    rather than by the number of recipes.
    """
    w = Window.partitionBy("difficulty").orderBy("dump_date")
    previous = F.lag("avg_total_cooking_time").over(w)
    return report.select(
        "dump_date", "difficulty", "avg_total_cooking_time",
        F.lag("dump_date").over(w).alias("previous_day"),
        previous.alias("previous_avg"),
        (F.col("avg_total_cooking_time") - previous).alias("change"),
    )


def report_day_over_day(spark: SparkSession, root: str) -> DataFrame:
    """How each difficulty's beef average moved from one dump day's report to the next."""
    return day_over_day(daily_difficulty_report(recipe_dump(spark, root)))


REPORT_DAY_OVER_DAY_SQL = f"""
WITH t AS (
  SELECT dump_date, {duckdb_gated_minutes('cookTime')} + {duckdb_gated_minutes('prepTime')} AS total
  FROM recipe_dump WHERE contains(ingredients, 'beef') OR contains(ingredients, 'Beef')),
r AS (SELECT dump_date, {duckdb_difficulty('total')} AS difficulty, avg(total) AS a FROM t GROUP BY ALL)
SELECT dump_date, difficulty, a AS avg_total_cooking_time, lag(dump_date) OVER w AS previous_day,
       lag(a) OVER w AS previous_avg, a - lag(a) OVER w AS change
FROM r WINDOW w AS (PARTITION BY difficulty ORDER BY dump_date)
"""


SNAPSHOT_SCHEMA = (", ".join(f"{f} STRING" for f in ("url", *OTHER_FIELDS))
                   + ", first_dump_date DATE, last_dump_date DATE, versions BIGINT")


def merged_snapshot(dump: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Per url: its latest version, first and last dump day and distinct lines, ``earlier`` days included."""
    fresh = current_versions(dump, OTHER_FIELDS, {
        "first_dump_date": F.min("dump_date"), "versions": F.count_distinct("file_id", "line_no")})
    fresh = fresh.withColumnRenamed("latest_dump_date", "last_dump_date").drop("latest_file_id", "latest_line_no")
    if earlier is None:
        return fresh
    return latest_per_key(earlier.unionByName(fresh), ["url"], ["last_dump_date"], OTHER_FIELDS, {
        "first_dump_date": F.min("first_dump_date"), "versions": F.sum("versions"),
    }).withColumnRenamed("latest_last_dump_date", "last_dump_date")


def merge_snapshot(dump: DataFrame, table: str, day: date) -> None:
    """Upsert the dump days up to ``day`` into the snapshot at ``table`` by url."""
    merge_days(dump, table, SNAPSHOT_SCHEMA, day, merged_snapshot)


def stored_snapshot(spark: SparkSession, table: str) -> DataFrame:
    """The snapshot kept by :func:`merge_snapshot`, as of its latest day."""
    stored = read_table(spark, table, "parquet", schema=f"{SNAPSHOT_SCHEMA}, as_of DATE")
    latest = stored.agg(F.max("as_of")).first()[0]
    return stored.where(F.col("as_of") == F.lit(latest)).drop("as_of")


def recipe_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of every recipe, kept in a table by url.

    The table is built up to the last day but one, then the last day's versions are merged into it.
    """
    dump, table = recipe_dump(spark, root), work_dir(spark, "recipe-snapshot")
    for day in last_two_days(dump):
        merge_snapshot(dump, table, day)
    return stored_snapshot(spark, table)


RECIPE_LATEST_SNAPSHOT_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY dump_date DESC, file_id DESC, line_no DESC) AS rn
           FROM recipe_dump WHERE url IS NOT NULL),
s AS (SELECT url, min(dump_date) AS first_dump_date, max(dump_date) AS last_dump_date,
             count(DISTINCT (file_id, line_no)) AS versions FROM recipe_dump WHERE url IS NOT NULL GROUP BY url)
SELECT r.url, name, ingredients, image, cookTime, recipeYield, datePublished, prepTime, description,
       first_dump_date, last_dump_date, versions
FROM r JOIN s USING (url) WHERE rn = 1
"""
