"""File sources and sinks, and the archive's tables."""

from larder.sources.files import (
    read_day_range,
    read_nested_tree,
    read_table,
    reads_from,
    write_table,
)
from larder.sources.tables import (
    DUMP_SCHEMA,
    FEED_SCHEMA,
    MANIFEST_SCHEMA,
    PREPROCESSED_SCHEMA,
    RECIPE_FIELDS,
    RECIPE_SCHEMA,
    change_feed,
    dump_files,
    load,
    recipe_dump,
)

__all__ = [
    "DUMP_SCHEMA",
    "FEED_SCHEMA",
    "MANIFEST_SCHEMA",
    "PREPROCESSED_SCHEMA",
    "RECIPE_FIELDS",
    "RECIPE_SCHEMA",
    "change_feed",
    "dump_files",
    "load",
    "read_day_range",
    "read_nested_tree",
    "read_table",
    "reads_from",
    "recipe_dump",
    "write_table",
]
