"""DuckDB SQL fragments for the expected-result statements that test the Spark jobs.

The jobs themselves never run this text; tests run it on DuckDB over the
same Parquet tables and compare.  The duration rule is spelled out here once
so every expected-result statement uses the same definition.
"""

from __future__ import annotations

from larder.functions.durations import DURATION_PATTERN, UNIT_SECONDS


def duckdb_minutes(col: str) -> str:
    """DuckDB expression: minutes of a valid ISO-8601 duration, else NULL."""
    pat = DURATION_PATTERN.replace("'", "''")
    parts = " + ".join(
        f"coalesce(try_cast(replace(regexp_extract({col}, '{pat}', {g}), ',', '.') AS DOUBLE), 0) * {unit}"
        for g, (_, unit) in enumerate(UNIT_SECONDS, start=2)
    )
    return (
        f"(CASE WHEN regexp_matches({col}, '{pat}') AND regexp_matches({col}, '[0-9]') THEN "
        f"(CASE WHEN regexp_extract({col}, '{pat}', 1) = '-' THEN -1.0::DOUBLE ELSE 1.0::DOUBLE END) "
        f"* ({parts}) / 60.0::DOUBLE END)"
    )


def duckdb_gated_minutes(col: str) -> str:
    """Minutes only where a digit is directly followed by H or M."""
    return f"(CASE WHEN regexp_matches({col}, '[0-9][HM]') THEN {duckdb_minutes(col)} END)"


def duckdb_difficulty(total: str) -> str:
    return f"(CASE WHEN {total} < 30 THEN 'easy' WHEN {total} > 60 THEN 'hard' ELSE 'medium' END)"


def duckdb_valid(col: str) -> str:
    pat = DURATION_PATTERN.replace("'", "''")
    return f"coalesce(regexp_matches({col}, '{pat}') AND regexp_matches({col}, '[0-9]'), false)"


def duckdb_strict_date(col: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({col}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\\z') "
        f"AND substr({col}, 1, 4) <> '0000' THEN try_strptime({col}, '%Y-%m-%d')::DATE END)"
    )


# Current version of each url: greatest (dump_date, file_id, line_no).
DUCKDB_CURRENT = """
current_version AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY dump_date DESC, file_id DESC, line_no DESC) AS rn
    FROM recipe_dump WHERE url IS NOT NULL) WHERE rn = 1
)"""

DUCKDB_LINES = """
lines AS (SELECT DISTINCT ON (file_id, line_no) * FROM recipe_dump)"""
