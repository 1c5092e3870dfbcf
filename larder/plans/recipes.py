"""The two recipe jobs: preprocess the dump, then report cooking time by difficulty.

Preprocess reads dump lines with the nine-field schema, turns ``cookTime``
and ``prepTime`` into minutes text ('15.0', or 'NA' where no usable minutes
exist) and the publication day into a DATE, and saves Parquet.  It is one
stage with no shuffle.

The report keeps beef recipes, adds cook and prep minutes, labels each row
easy / medium / hard and averages the total per label: scan (three columns)
→ filter → partial aggregate → shuffle of at most three rows per task →
final aggregate → CSV.

Run from the command line::

    python -m larder.plans.recipes preprocess --input DUMP --output PREPROCESSED [--format json]
    python -m larder.plans.recipes report --input PREPROCESSED --output REPORT
"""

from __future__ import annotations

import argparse
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.durations import difficulty, minutes_text, text_minutes, total_minutes, with_minutes
from larder.functions.text import contains_any, strict_date
from larder.plans.sqltext import duckdb_difficulty, duckdb_gated_minutes, duckdb_strict_date
from larder.session import build_session, work_dir
from larder.sources.files import has_files, read_table, write_table
from larder.sources.tables import PREPROCESSED_SCHEMA, RECIPE_SCHEMA, recipe_dump, table_path

# Ingredient spellings the standard report looks for (case-sensitive substrings).
BEEF_KEYWORDS = ("beef", "Beef")
REPORT_SCHEMA = "difficulty STRING, avg_total_cooking_time DOUBLE"


def preprocess(dump: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The nine recipe fields with minutes text for both durations and a DATE publication day.

    ``keep`` lists extra leading columns to carry along (such as the dump day).
    """
    minutes = with_minutes(dump, {"_cook_min": "cookTime", "_prep_min": "prepTime"})
    return minutes.select(
        *keep,
        "name",
        "ingredients",
        "url",
        "image",
        minutes_text("_cook_min").alias("cookTime"),
        "recipeYield",
        strict_date("datePublished").alias("datePublished"),
        minutes_text("_prep_min").alias("prepTime"),
        "description",
    )


def difficulty_report(
    preprocessed: DataFrame,
    keywords: Iterable[str] = BEEF_KEYWORDS,
    ignore_case: bool = False,
    null_label: str | None = "medium",
    with_counts: bool = False,
) -> DataFrame:
    """Average total cooking time per difficulty of recipes mentioning a keyword.

    Takes preprocessed rows (minutes as text).  Every row counts, repeats
    included.  A NULL total is labelled medium and skipped by the average.
    """
    rows = preprocessed.where(contains_any("ingredients", keywords, ignore_case)).withColumn(
        "total", total_minutes(text_minutes("cookTime"), text_minutes("prepTime"))
    ).select(difficulty("total", null_label).alias("difficulty"), "total")
    aggs = [F.avg("total").alias("avg_total_cooking_time")]
    if with_counts:
        aggs.append(F.count(F.lit(1)).alias("recipes"))
    return rows.groupBy("difficulty").agg(*aggs)


def difficulty_report_from_dump(
    dump: DataFrame,
    keywords: Iterable[str] = BEEF_KEYWORDS,
    ignore_case: bool = False,
    with_counts: bool = False,
) -> DataFrame:
    """The same report straight from raw dump lines, without the text round trip."""
    rows = with_minutes(dump.where(contains_any("ingredients", keywords, ignore_case)),
                        {"_cook": "cookTime", "_prep": "prepTime"})
    rows = rows.withColumn("total", total_minutes("_cook", "_prep")).select(
        difficulty("total").alias("difficulty"), "total"
    )
    aggs = [F.avg("total").alias("avg_total_cooking_time")]
    if with_counts:
        aggs.append(F.count(F.lit(1)).alias("recipes"))
    return rows.groupBy("difficulty").agg(*aggs)


def preprocess_job(spark: SparkSession, input_path: str, output_path: str, input_format: str = "json", options=None) -> None:
    """Read dump lines with the declared nine-field schema and save the preprocessed Parquet.

    Files are found at any depth, as the archive keeps them in YYYY/MM/DD
    folders.  An input without files fails and leaves earlier output as it is.
    """
    options = {"recursiveFileLookup": "true", **(options or {})}
    raw = read_table(spark, input_path, input_format, schema=RECIPE_SCHEMA, options=options)
    if not has_files(raw):
        raise FileNotFoundError(f"no files below {input_path}")
    write_table(preprocess(raw), output_path, format="parquet", mode="overwrite", source=input_path)


def report_job(spark: SparkSession, input_path: str, output_path: str, keywords: Iterable[str] = BEEF_KEYWORDS) -> None:
    """Read preprocessed Parquet and save the report as CSV with a header line."""
    pre = read_table(spark, input_path, "parquet", schema=PREPROCESSED_SCHEMA)
    write_table(difficulty_report(pre, keywords), output_path, format="csv", mode="overwrite",
                options={"header": "true"}, source=input_path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "csv", schema=REPORT_SCHEMA, options={"header": "true"})


def preprocess_and_report(spark: SparkSession, dump_path: str, preprocessed_path: str, report_path: str,
                          input_format: str = "parquet") -> DataFrame:
    """Both jobs in one run, reading the dump once.

    The preprocessed rows are written first; the report then reads its three
    columns back from that Parquet output instead of scanning the dump again
    or caching all rows in memory.  Neither sink stops the session.
    """
    preprocess_job(spark, dump_path, preprocessed_path, input_format)
    report_job(spark, preprocessed_path, report_path)
    return read_report(spark, report_path)


def recipes_preprocess(spark: SparkSession, root: str) -> DataFrame:
    """Preprocess the archive's recipe_dump table into a new Parquet folder and read it back."""
    out = work_dir(spark, "recipes-preprocessed")
    preprocess_job(spark, table_path(root, "recipe_dump"), out, "parquet")
    return read_table(spark, out, "parquet")


def recipes_difficulty_report(spark: SparkSession, root: str) -> DataFrame:
    """Preprocess, then write the beef difficulty report as headered CSV and read it back."""
    pre = work_dir(spark, "recipes-preprocessed")
    rep = work_dir(spark, "difficulty-report")
    preprocess_job(spark, table_path(root, "recipe_dump"), pre, "parquet")
    report_job(spark, pre, rep)
    return read_report(spark, rep)


def preprocess_and_report_fanout(spark: SparkSession, root: str) -> DataFrame:
    """One run feeding both the preprocessed Parquet and the report CSV."""
    return preprocess_and_report(
        spark,
        table_path(root, "recipe_dump"),
        work_dir(spark, "recipes-preprocessed"),
        work_dir(spark, "difficulty-report"),
    )


def avg_time_by_difficulty_all(spark: SparkSession, root: str) -> DataFrame:
    """Average total time per difficulty over every dumped recipe, with row counts."""
    dump = with_minutes(recipe_dump(spark, root), {"_cook": "cookTime", "_prep": "prepTime"})
    return (
        dump.withColumn("total", total_minutes("_cook", "_prep"))
        .select(difficulty("total").alias("difficulty"), "total")
        .groupBy("difficulty")
        .agg(
            F.count(F.lit(1)).alias("recipes"),
            F.count("total").alias("timed"),
            F.avg("total").alias("avg_total_cooking_time"),
        )
    )


# Keywords of the keyword report when run over the archive's tables: the
# standard beef spellings, matched case-sensitively.
def keyword_difficulty_report(spark: SparkSession, root: str, keywords: Iterable[str] = BEEF_KEYWORDS,
                              ignore_case: bool = False) -> DataFrame:
    """The difficulty report for any ingredient keywords, with row counts."""
    return difficulty_report_from_dump(recipe_dump(spark, root), keywords, ignore_case, with_counts=True)


def _duckdb_minutes_text(col: str) -> str:
    return f"coalesce(CAST({duckdb_gated_minutes(col)} AS VARCHAR), 'NA')"


RECIPES_PREPROCESS_SQL = f"""
SELECT name, ingredients, url, image, {_duckdb_minutes_text('cookTime')} AS cookTime, recipeYield,
       {duckdb_strict_date('datePublished')} AS datePublished, {_duckdb_minutes_text('prepTime')} AS prepTime, description
FROM recipe_dump
"""

RECIPES_DAILY_INGEST_SQL = f"""
SELECT dump_date, file_id, line_no, name, ingredients, url, image, {_duckdb_minutes_text('cookTime')} AS cookTime,
       recipeYield, {duckdb_strict_date('datePublished')} AS datePublished, {_duckdb_minutes_text('prepTime')} AS prepTime,
       description
FROM recipe_dump
"""

RECIPES_DIFFICULTY_REPORT_SQL = f"""
WITH t AS (SELECT {duckdb_gated_minutes('cookTime')} + {duckdb_gated_minutes('prepTime')} AS total
           FROM recipe_dump WHERE contains(ingredients, 'beef') OR contains(ingredients, 'Beef'))
SELECT {duckdb_difficulty('total')} AS difficulty, avg(total) AS avg_total_cooking_time FROM t GROUP BY 1
"""

AVG_TIME_BY_DIFFICULTY_ALL_SQL = f"""
WITH t AS (SELECT {duckdb_gated_minutes('cookTime')} + {duckdb_gated_minutes('prepTime')} AS total FROM recipe_dump)
SELECT {duckdb_difficulty('total')} AS difficulty, count(*) AS recipes, count(total) AS timed,
       avg(total) AS avg_total_cooking_time FROM t GROUP BY 1
"""

KEYWORD_DIFFICULTY_REPORT_SQL = f"""
WITH t AS (SELECT {duckdb_gated_minutes('cookTime')} + {duckdb_gated_minutes('prepTime')} AS total
           FROM recipe_dump WHERE contains(ingredients, 'beef') OR contains(ingredients, 'Beef'))
SELECT {duckdb_difficulty('total')} AS difficulty, avg(total) AS avg_total_cooking_time, count(*) AS recipes
FROM t GROUP BY 1
"""


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m larder.plans.recipes", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("preprocess", help="dump lines -> preprocessed Parquet")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--format", default="json", help="input file format (default json)")
    r = sub.add_parser("report", help="preprocessed Parquet -> difficulty report CSV")
    r.add_argument("--input", required=True)
    r.add_argument("--output", required=True)
    r.add_argument("--keyword", action="append", help="ingredient keyword (repeatable); default beef, Beef")
    args = parser.parse_args(argv)
    spark = build_session(f"recipes-{args.job}")
    if args.job == "preprocess":
        preprocess_job(spark, args.input, args.output, args.format)
    else:
        report_job(spark, args.input, args.output, tuple(args.keyword or BEEF_KEYWORDS))


if __name__ == "__main__":
    main()
