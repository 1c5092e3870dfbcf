"""Daily runs that take in dump files on the day they land, however late that is.

A run rebuilds the dump days of the files that landed since the run before it,
each from all its files so far, and leaves every other day of the preprocessed
table alone.  A ledger keeps what each run did; a run that is repeated finds
the same files new and writes the same days again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.plans.recipes import preprocess
from larder.session import work_dir
from larder.sources.files import clustered_for_partitions, path_exists, read_table, write_table
from larder.sources.tables import dump_files, recipe_dump

LEDGER_SCHEMA = "dump_date DATE, new_files BIGINT, files BIGINT, rows BIGINT, rebuilt BOOLEAN, run_date DATE"


def delivery_day() -> Column:
    """The UTC day a manifest file landed on, which is the run that takes it in."""
    return F.to_date(F.to_utc_timestamp("delivered_at", F.current_timezone())).alias("run_date")


def runs_of(files: DataFrame, dump: DataFrame) -> DataFrame:
    """One row per run and dump day it builds, from ``files`` (file_id, dump_date, run_date): files and lines so far."""
    lines = dump.groupBy("file_id").agg(F.count("*").alias("lines"))
    landed = files.join(lines, "file_id", "left").groupBy("dump_date", "run_date").agg(
        F.count("*").alias("new_files"), F.coalesce(F.sum("lines"), F.lit(0)).alias("new_rows"))
    # A dump day has at most one row per calendar day here.
    so_far = Window.partitionBy("dump_date").orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    return landed.select(
        "dump_date", "new_files", F.sum("new_files").over(so_far).alias("files"), F.sum("new_rows").over(so_far).alias("rows"),
        (F.count("*").over(so_far) > 1).alias("rebuilt"), "run_date")


def catch_up(dump: DataFrame, manifest: DataFrame, table: str, ledger: str, run_date: date) -> None:
    """Bring ``table`` up to the files delivered by the end of ``run_date`` (UTC).

    Every run since the last one in the ledger is made up for at once; without
    a ledger that is all of them.  Lines of files that the manifest does not
    list are left out, and a line's day is that of its file.
    """
    spark = dump.sparkSession
    files = manifest.select("file_id", "dump_date", delivery_day()).where(F.col("run_date") <= F.lit(run_date))
    fresh = F.lit(True)
    if path_exists(spark, ledger):
        done = read_table(spark, ledger, "parquet", schema=LEDGER_SCHEMA).where(F.col("run_date") < F.lit(run_date))
        last = done.agg(F.max("run_date")).first()[0]
        fresh = F.col("run_date") > F.lit(last) if last else fresh
    due = files.join(files.where(fresh).select("dump_date").distinct(), "dump_date", "left_semi")
    lines = dump.drop("dump_date").join(due.select("file_id", "dump_date"), "file_id")
    rows = clustered_for_partitions(preprocess(lines, keep=("dump_date", "file_id", "line_no")), ["dump_date"], "file_id", "line_no")
    write_table(rows, table, format="parquet", partition_by=["dump_date"], replace_partitions_only=True)
    # The ledger comes last: a run that stopped before is done again.
    write_table(runs_of(due, dump).where(fresh).coalesce(1), ledger, format="parquet", partition_by=["run_date"], replace_partitions_only=True)


def late_file_catch_up(spark: SparkSession, root: str) -> DataFrame:
    """What every daily run rebuilt: the table is built up to the last run but one, then the last run is done."""
    dump, manifest = recipe_dump(spark, root), dump_files(spark, root)
    table, ledger = work_dir(spark, "recipes-by-delivery"), work_dir(spark, "delivery-ledger")
    runs = manifest.select(delivery_day()).distinct().orderBy(F.desc("run_date")).limit(2).collect()
    for run in sorted(r.run_date for r in runs) or [date.today()]:
        catch_up(dump, manifest, table, ledger, run)
    return read_table(spark, ledger, "parquet", schema=LEDGER_SCHEMA).select(
        "run_date", "dump_date", "new_files", "files", "rows", "rebuilt")


LATE_FILE_CATCH_UP_SQL = """
WITH f AS (SELECT file_id, dump_date, (delivered_at AT TIME ZONE 'UTC')::DATE AS run_date,
                  (SELECT count(*) FROM recipe_dump r WHERE r.file_id = m.file_id) AS lines FROM dump_files m),
r AS (SELECT DISTINCT run_date, dump_date FROM f)
SELECT r.run_date, r.dump_date, count(*) FILTER (f.run_date = r.run_date) AS new_files, count(*) AS files,
       sum(lines)::BIGINT AS rows, bool_or(f.run_date < r.run_date) AS rebuilt
FROM r JOIN f ON f.dump_date = r.dump_date AND f.run_date <= r.run_date GROUP BY ALL
"""
