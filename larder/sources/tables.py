"""The recipe archive's tables and their declared schemas.

Each table is a Parquet dataset named ``<name>.parquet`` under a root folder.
Declared schemas are used wherever the data arrives as text (JSON, CSV), so
readers never have to infer types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The nine recipe fields of a dump line, in dump order, as the dump carries them.
RECIPE_FIELDS = (
    "name",
    "ingredients",
    "url",
    "image",
    "cookTime",
    "recipeYield",
    "datePublished",
    "prepTime",
    "description",
)

RECIPE_SCHEMA = ", ".join(f"{f} STRING" for f in RECIPE_FIELDS)

# A dump line with where and when it was read.
DUMP_SCHEMA = "dump_date DATE, file_id BIGINT, line_no INT, " + RECIPE_SCHEMA

# The preprocessed dump: minutes as text, the publication day as a DATE.
PREPROCESSED_SCHEMA = (
    "name STRING, ingredients STRING, url STRING, image STRING, cookTime STRING, "
    "recipeYield STRING, datePublished DATE, prepTime STRING, description STRING"
)

FEED_SCHEMA = (
    "feed_partition INT, msg_offset BIGINT, msg_ts TIMESTAMP, arrival_date DATE, "
    "msg_key STRING, payload STRING"
)

MANIFEST_SCHEMA = (
    "file_id BIGINT, path STRING, dump_date DATE, declared_lines BIGINT, "
    "size_bytes BIGINT, checksum STRING, delivered_at TIMESTAMP"
)

LINE_KEY = ("file_id", "line_no")
FEED_KEY = ("feed_partition", "msg_offset")
# Order of a recipe's versions: later dump day first, then file, then line.
VERSION_ORDER = ("dump_date", "file_id", "line_no")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` stored under ``root``."""
    return spark.read.parquet(table_path(root, name))


def recipe_dump(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "recipe_dump")


def dump_files(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "dump_files")


def change_feed(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "change_feed")
