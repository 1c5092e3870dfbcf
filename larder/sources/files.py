"""Reading and writing file datasets.

Thin on purpose: Spark's ``DataFrameReader`` / ``DataFrameWriter`` already
speak every file format; these helpers add the defaults recipe jobs rely on
and the safety checks Spark does not make.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")


def read_table(
    spark: SparkSession,
    path: str | list[str],
    format: str = "parquet",
    schema: StructType | str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a file dataset; with ``schema`` no inference pass runs.

    Declaring the schema matters for JSON and CSV: inference reads the whole
    input once more before the job starts.
    """
    reader = spark.read.format(format)
    if schema is not None:
        reader = reader.schema(schema)
    if options:
        reader = reader.options(**{k: str(v) for k, v in options.items()})
    return reader.load(path)


def qualified_path(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (scheme and authority added)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(jpath).toString()


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as it takes it."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _file_system(spark, path)
    return fs.exists(jpath)


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders directly in ``folder``."""
    fs, jpath = _file_system(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def rename(spark: SparkSession, path: str, to: str) -> None:
    """Move a file or folder to a name that is not taken yet; missing folders above it are made."""
    fs, source = _file_system(spark, path)
    _, target = _file_system(spark, to)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"cannot move {path} to {to}")


def lies_under(path: str, folder: str) -> bool:
    """TRUE when the qualified ``path`` is ``folder`` or below it, by their text."""
    # The same local file is written file:/x or file:///x.
    path, folder = (p.replace("file:///", "file:/", 1).rstrip("/") + "/" for p in (path, folder))
    return path.startswith(folder)


def reads_from(df: DataFrame, path: str) -> bool:
    """TRUE when any input file of ``df`` lies under ``path``.

    Based on ``DataFrame.inputFiles()``, which is best-effort: inputs hidden
    behind a cached or checkpointed plan are not listed.
    """
    target = qualified_path(df.sparkSession, path)
    return any(lies_under(f, target) for f in df.inputFiles())


def has_files(df: DataFrame) -> bool:
    """FALSE when a file scan found nothing to read; looks at the planned splits, not at each file."""
    return df._jdf.queryExecution().toRdd().getNumPartitions() > 0


def write_table(
    df: DataFrame,
    path: str,
    format: str = "csv",
    mode: str = "overwrite",
    columns: Iterable[str] | None = None,
    options: Mapping[str, str] | None = None,
    partition_by: Iterable[str] | None = None,
    replace_partitions_only: bool = False,
    source: str | None = None,
) -> None:
    """Save ``df`` to ``path``.

    ``columns`` are SQL select expressions applied first.  Overwriting a
    folder the DataFrame itself reads from would empty it before the read
    finishes, so that is refused.  A job that knows its one input folder gives
    it as ``source``, which spares listing all input files.  ``replace_partitions_only`` overwrites just
    the partitions present in ``df`` and keeps all others.
    """
    mode = mode.lower()
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; use one of {SAVE_MODES}")
    if columns is not None:
        df = df.selectExpr(*columns)
    spark = df.sparkSession
    if mode == "overwrite" and (
        lies_under(qualified_path(spark, source), qualified_path(spark, path)) if source else reads_from(df, path)
    ):
        raise ValueError(f"refusing to overwrite {path}: the DataFrame reads from it")
    writer = df.write.format(format).mode(mode)
    if options:
        writer = writer.options(**{k: str(v) for k, v in options.items()})
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if replace_partitions_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def replace_days(df: DataFrame, path: str, day_column: str, days: Iterable[str], format: str = "parquet") -> None:
    """Write the rows of each of ``days`` (``YYYY-MM-DD``) as that day's partition, replacing what it held.

    Dynamic partition overwrite keeps the old rows of a day that has no new
    ones; here such a day ends up empty.  All other days stay.
    """
    for day in days:
        rows = df.where(F.col(day_column) == F.lit(day).cast("date")).drop(day_column)
        write_table(rows, f"{path.rstrip('/')}/{day_column}={day}", format=format, mode="overwrite")


def clustered_for_partitions(df: DataFrame, partition_by: Iterable[str], *then: str) -> DataFrame:
    """Range-partition rows on the output partition columns before a partitioned write.

    Each task then holds a contiguous run of partition values and writes
    files for only those, instead of every task writing a small file into
    every partition folder; a large partition value is still spread over
    several tasks because the range includes the ``then`` columns.
    """
    n = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    return df.repartitionByRange(n, *[F.col(c) for c in [*partition_by, *then]])


def read_day_range(spark: SparkSession, path: str, day_column: str, first, last, format: str = "parquet") -> DataFrame:
    """Rows of a day-partitioned table with ``first <= day <= last``.

    The filter is on the partition column, so only the folders of those days
    are listed and scanned.
    """
    df = spark.read.format(format).load(path)
    return df.where(F.col(day_column).between(F.lit(first).cast("date"), F.lit(last).cast("date")))


def read_nested_tree(
    spark: SparkSession,
    root: str,
    schema: StructType | str,
    format: str = "json",
    date_column: str = "folder_date",
) -> DataFrame:
    """Read every file below ``root`` and take each row's day from its YYYY/MM/DD folders.

    ``recursiveFileLookup`` is needed: with a declared schema the root of a
    date-folder layout otherwise reads as empty without an error.  Gzip files
    are decompressed by extension.  An empty tree raises instead of silently
    giving zero rows.
    """
    df = (
        spark.read.format(format)
        .schema(schema)
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    if not has_files(df):
        raise FileNotFoundError(f"no files below {root}")
    day = F.regexp_extract(F.input_file_name(), r"/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$", 0)
    folder_date = F.try_to_date(
        F.regexp_replace(F.regexp_extract(day, r"^/([0-9]{4}/[0-9]{2}/[0-9]{2})", 1), "/", "-"),
        "yyyy-MM-dd",
    )
    return df.withColumn(date_column, folder_date)
