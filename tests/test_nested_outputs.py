"""Nested outputs checked against plain computations: duration struct and map, JSON lines for search."""

from __future__ import annotations

import json
import math
import re

from compare import duckdb_connection

from larder.functions.durations import DURATION_PATTERN, UNIT_SECONDS
from larder.plans import catalog, durations
from larder.plans.sqltext import DUCKDB_CURRENT, duckdb_gated_minutes

# The same grammar for Python's re, which spells end-of-text \Z.
PY_PATTERN = re.compile(DURATION_PATTERN.replace(r"\z", r"\Z"))


def py_minutes(text):
    """Minutes of a duration text, computed in plain Python; None when missing or invalid."""
    if text is None:
        return None
    m = PY_PATTERN.match(text)
    if not m or not re.search("[0-9]", text):
        return None
    seconds = sum(float(g.replace(",", ".")) * unit
                  for g, (_, unit) in zip(m.groups()[1:], UNIT_SECONDS) if g)
    return (-1.0 if m.group(1) == "-" else 1.0) * seconds / 60.0


def close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-12))


def test_duration_struct_matches_plain_python(spark, sf001):
    rows = durations.recipe_duration_struct(spark, sf001).collect()
    lines = spark.read.parquet(f"{sf001}/recipe_dump.parquet").dropDuplicates(["file_id", "line_no"]).count()
    assert len(rows) == lines
    for r in rows:
        cook, prep = py_minutes(r.times.cook), py_minutes(r.times.prep)
        assert close(r.times.cook_min, cook) and close(r.times.prep_min, prep)
        assert set(r.minutes) == {k for k, v in (("cook", cook), ("prep", prep)) if v is not None}
        assert all(close(r.minutes[k], {"cook": cook, "prep": prep}[k]) for k in r.minutes)
        assert close(r.total, None if cook is None or prep is None else cook + prep)


def test_json_lines_read_back_as_current_recipes(spark, sf001):
    rows = catalog.recipes_to_json_lines(spark, sf001).collect()
    con = duckdb_connection(sf001)
    want = dict(con.execute(
        f"WITH {DUCKDB_CURRENT} SELECT url, {duckdb_gated_minutes('cookTime')} FROM current_version").fetchall())
    assert len(rows) == len(want)
    for r in rows:
        doc = json.loads(r.json)
        assert doc["url"] == r.url
        assert None not in doc.values()
        assert close(doc.get("cook_minutes"), want[r.url])
        assert isinstance(doc.get("ingredients", []), list)
        assert doc.get("difficulty") in {"easy", "medium", "hard"}
