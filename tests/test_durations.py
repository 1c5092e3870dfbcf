"""Duration parsing, the preprocess gate, minutes text and difficulty labels."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from larder.functions import (
    difficulty,
    double_text,
    duration_minutes,
    gated_minutes,
    minutes_text,
    register_duration_function,
)

# (input, minutes, preprocess text): the documented edge cases.
CASES = [
    ("PT15M", 15.0, "15.0"),
    ("PT2H", 120.0, "120.0"),
    ("PT1H30M", 90.0, "90.0"),
    ("PT90M", 90.0, "90.0"),
    ("PT0M", 0.0, "0.0"),
    ("PT1M30S", 1.5, "1.5"),
    ("PT1.5H", 90.0, "90.0"),
    ("PT1,5H", 90.0, "90.0"),
    ("P1DT2H", 1560.0, "1560.0"),
    ("-PT5M", -5.0, "-5.0"),
    ("PT45S", 0.75, "NA"),
    ("P1D", 1440.0, "NA"),
    ("P1W", 10080.0, "NA"),
    ("", None, "NA"),
    ("PT", None, "NA"),
    (None, None, "NA"),
    ("P1M", None, "NA"),
    ("P1Y", None, "NA"),
    ("15M", None, "NA"),
    ("pt15m", None, "NA"),
    (" PT5M", None, "NA"),
    ("PT5M\n", None, "NA"),
    ("15 minutes", None, "NA"),
    ("PTM", None, "NA"),
    ("PT45M7S", 45 + 7 / 60, "45.11666666666667"),
]


@pytest.fixture(scope="module")
def cases(spark):
    return spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i INT, d STRING")


def test_minutes_and_text(cases):
    out = cases.select("i", duration_minutes("d").alias("m"), gated_minutes("d").alias("g")).withColumn(
        "t", minutes_text("g")
    ).orderBy("i").collect()
    for row, (text, minutes, pre) in zip(out, CASES):
        if minutes is None:
            assert row.m is None, text
        else:
            assert math.isclose(row.m, minutes, rel_tol=1e-12), text
        assert row.t == pre, text


def test_strict_mode_fails_on_malformed_text(spark):
    ok = spark.createDataFrame([("PT5M",), ("",), ("PT",), (None,)], "d STRING")
    assert ok.select(duration_minutes("d", on_invalid="error")).count() == 4
    bad = spark.createDataFrame([("PT5M",), ("15 minutes",)], "d STRING")
    with pytest.raises(Exception, match="invalid ISO-8601 duration"):
        bad.select(duration_minutes("d", on_invalid="error").alias("m")).collect()


def test_sql_function_matches_column(spark, cases):
    name = register_duration_function(spark, "test_minutes")
    cases.createOrReplaceTempView("duration_cases")
    rows = spark.sql(f"SELECT i, {name}(d) AS s FROM duration_cases WHERE {name}(d) IS NOT NULL OR d IS NULL").collect()
    by_col = {r.i: r.m for r in cases.select("i", duration_minutes("d").alias("m")).collect()}
    for r in rows:
        assert r.s == by_col[r.i]


def test_difficulty_boundaries(spark):
    df = spark.createDataFrame([(29.99,), (30.0,), (60.0,), (60.01,), (None,)], "t DOUBLE")
    labels = [r[0] for r in df.select(difficulty("t")).collect()]
    assert labels == ["easy", "medium", "medium", "hard", "medium"]
    assert df.select(difficulty("t", null_label=None)).collect()[-1][0] is None


number = st.one_of(st.none(), st.integers(0, 500).map(str),
                   st.tuples(st.integers(0, 99), st.integers(0, 999), st.sampled_from([".", ","]))
                   .map(lambda t: f"{t[0]}{t[2]}{t[1]}"))


@settings(max_examples=30, deadline=None)
@given(sign=st.sampled_from(["", "+", "-"]), w=number, d=number, h=number, m=number, s=number)
def test_property_parts_add_up(spark, sign, w, d, h, m, s):
    time_part = "".join(f"{v}{u}" for v, u in ((h, "H"), (m, "M"), (s, "S")) if v is not None)
    text = sign + "P" + "".join(f"{v}{u}" for v, u in ((w, "W"), (d, "D")) if v is not None)
    text += ("T" + time_part) if time_part else ""
    parts = [(v, k) for v, k in ((w, 604800), (d, 86400), (h, 3600), (m, 60), (s, 1)) if v is not None]
    got = spark.createDataFrame([(text,)], "d STRING").select(duration_minutes("d")).first()[0]
    if not parts:
        assert got is None
        return
    seconds = sum(float(v.replace(",", ".")) * k for v, k in parts)
    expected = (-1.0 if sign == "-" else 1.0) * seconds / 60.0
    assert math.isclose(got, expected, rel_tol=1e-12, abs_tol=1e-12)


def test_double_text_matches_python_for_minutes(spark):
    # Minutes as durations produce them: seconds with up to three decimals, over 60.
    import random

    rng = random.Random(11)
    values = [rng.randrange(0, 10**10) / 1000 / 60 * rng.choice([1, -1]) for _ in range(3000)]
    values += [v * 60.0 for v in range(-50, 5000)] + [0.0, -0.0, 1e7, 1.5e7, 1e-4, 1.5e-5, 1e16, 2.5e20, 1e-300]
    rows = spark.createDataFrame([(v,) for v in values], "x DOUBLE").select("x", double_text("x").alias("t")).collect()
    bad = [(r.x, r.t) for r in rows if r.t != repr(r.x)]
    assert not bad, bad[:10]


@settings(max_examples=30, deadline=None)
@given(st.floats(allow_nan=False, allow_infinity=False))
def test_double_text_reads_back_for_any_double(spark, x):
    got = spark.createDataFrame([(x,)], "x DOUBLE").select(double_text("x")).first()[0]
    assert float(got) == x
    assert len(got) <= len(repr(x)) + 1
