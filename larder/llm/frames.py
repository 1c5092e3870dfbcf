"""Small DataFrame steps the corpus operators share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.session import checkpoint_root
from larder.sources.tables import table_path


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so lost executors lose nothing."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def sent_if_small(df: DataFrame, rows: int = 500_000) -> DataFrame:
    """A narrow, saved table marked for broadcast if it has at most ``rows`` rows; a larger one is joined by shuffling."""
    return F.broadcast(df) if df.count() <= rows else df


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def ranked(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """``df`` with each row's 0-based position in ``order`` over the whole table.

    Rows are range-partitioned and sorted in parallel; a row's position is its
    place in its partition plus the rows of the partitions before.  The sorted
    rows are saved first, because a second range partitioning could cut
    elsewhere.  Only one number per partition is gathered.
    """
    laid = saved(df.repartitionByRange(*order).sortWithinPartitions(*order)).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("_place"),
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = laid.groupBy("_part").agg(F.count("*").alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    return (
        laid.join(F.broadcast(starts), "_part")
        .withColumn(name, F.col("_start") + F.col("_place"))
        .drop("_part", "_place", "_start")
    )
