"""Merge the small files of a day-partitioned table into few large ones.

A day's merged files are written beside the table, compared with the old ones
and only then moved in.  The folders are moved, never copied or removed: a
day's old files end up in the run's own folder, whose name starts with an
underscore so that readers pass over it, and may be deleted when no reader
needs them any more.  A run that stops between two moves leaves a day's
folder missing; the next run, or :func:`finish_moves`, puts it in place first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import checkpoint_root
from larder.sources.files import child_names, path_exists, read_table, rename

TARGET_BYTES = 128 << 20
RUN_PREFIX = "_compaction-"


def day_files(spark: SparkSession, table: str, schema: str, day: str) -> DataFrame:
    """(day, rows, files, bytes) of each day folder that has rows."""
    rows = read_table(spark, table, "parquet", schema=schema).select(day, "_metadata.file_path", "_metadata.file_size")
    per_file = rows.groupBy(day, "file_path").agg(F.count("*").alias("rows"), F.first("file_size").alias("bytes"))
    return per_file.groupBy(day).agg(F.sum("rows").alias("rows"), F.count("*").alias("files"), F.sum("bytes").alias("bytes"))


def finish_moves(spark: SparkSession, table: str) -> None:
    """Put in place the days that a stopped run had moved out but not replaced yet."""
    for run in child_names(spark, table):
        if run.startswith(RUN_PREFIX) and path_exists(spark, f"{table}/{run}/old"):
            for day in child_names(spark, f"{table}/{run}/old"):
                if not path_exists(spark, f"{table}/{day}"):
                    rename(spark, f"{table}/{run}/new/{day}", f"{table}/{day}")


def digest(rows: DataFrame, day: str) -> DataFrame:
    """Per day the number of rows and a sum of row hashes, equal for equal rows in any order."""
    columns = [c for c in rows.columns if c != day]
    return rows.groupBy(day).agg(F.count("*").alias("n"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias("h"))


def compact(spark: SparkSession, table: str, schema: str, day: str = "dump_date", target: int = TARGET_BYTES) -> list[str]:
    """Rewrite each day that has more files than ``target`` bytes per file ask for; return the folders replaced.

    Rows stay as they are.  Days that need no merging are not touched, so a
    second run changes nothing.  No other job may write to the table meanwhile.
    """
    table = table.rstrip("/")
    finish_moves(spark, table)
    wanted = F.ceil(F.col("bytes") / target).alias("parts")
    due = day_files(spark, table, schema, day).where(F.col("files") > wanted).select(day, wanted)
    if due.isEmpty():
        return []
    run = f"{table}/{RUN_PREFIX}{uuid.uuid4().hex[:12]}"
    rows = read_table(spark, table, "parquet", schema=schema)
    columns = [c for c in rows.columns if c != day]
    old = rows.join(F.broadcast(due), day)  # one row per day
    dealt = old.repartition(day, F.pmod(F.xxhash64(*columns), "parts")).drop("parts")
    dealt.write.partitionBy(day).parquet(f"{run}/new")
    new = read_table(spark, f"{run}/new", "parquet", schema=schema)
    if not digest(old.drop("parts"), day).exceptAll(digest(new, day)).isEmpty():
        raise RuntimeError(f"the merged files in {run} differ from the table's; nothing was replaced")
    days = [name for name in child_names(spark, f"{run}/new") if name.startswith(f"{day}=")]
    for name in days:
        rename(spark, f"{table}/{name}", f"{run}/old/{name}")
        rename(spark, f"{run}/new/{name}", f"{table}/{name}")
    return days


def compaction_report(spark: SparkSession, table: str, schema: str, day: str = "dump_date") -> DataFrame:
    """Compact the table and tell each day's rows and its files before and after."""
    checkpoint_root(spark)
    before = day_files(spark, table, schema, day).select(day, F.col("files").alias("files_before")).checkpoint()
    compact(spark, table, schema, day)
    after = day_files(spark, table, schema, day).select(day, "rows", F.col("files").alias("files_after"))
    return after.join(before, day).select(day, "rows", "files_before", "files_after")
