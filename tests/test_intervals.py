"""The interval join against a comparison of every row with every interval."""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from pyspark.sql import functions as F

from larder.operators.intervals import join_containing
from larder.plans.change_effects import change_effects
from larder.sources.tables import change_feed, recipe_dump

START = datetime(2020, 1, 1)


def test_equals_a_plain_interval_join(spark):
    rng = Random(5)
    moment = lambda: START + timedelta(hours=rng.randrange(24 * 400))
    rows = [(k, rng.choice("abc"), moment()) for k in range(300)] + [(900, None, START), (901, "a", None), (902, "d", START)]
    spans = [(rng.choice("abcd"), n, a := moment(), rng.choice([None, a, a + timedelta(hours=rng.randrange(3000))])) for n in range(60)]
    spans += [(None, 70, START, None), ("a", 71, None, None), ("b", 72, START - timedelta(days=5000), None)]
    points = spark.createDataFrame(rows, "id int, k string, at timestamp")
    intervals = spark.createDataFrame(spans, "k string, n int, a timestamp, b timestamp")
    want = []
    for i, key, at in rows:
        met = [n for k, n, a, b in spans if key and at and a and k == key and a <= at and (b is None or at < b)]
        want += [(i, n) for n in met] or [(i, None)]
    for days in (1, 14, 1000):
        got = [(r.id, r.n) for r in join_containing(points, intervals, "k", "at", "a", "b", days).collect()]
        assert sorted(got, key=str) == sorted(want, key=str)
    assert join_containing(points.where("false"), intervals, "k", "at", "a", "b").count() == 0


def test_one_long_interval_meets_its_rows_in_many_buckets(spark):
    points = spark.range(2000).select(F.lit("hot").alias("k"), F.timestamp_seconds(F.col("id") * 86400).alias("at"))
    interval = spark.createDataFrame([("hot", START.replace(year=1970), None)], "k string, a timestamp, b timestamp")
    joined = join_containing(points, interval.hint("shuffle_hash"), "k", "at", "a", "b")
    assert joined.count() == 2000 and joined.where("a IS NULL").count() == 0
    keys = points.select("k", F.floor(F.unix_seconds("at") / (86400 * 14))).distinct().count()
    assert keys > 100  # The join key has this many values, so the rows of one recipe and one interval spread over tasks.


def test_changes_are_parsed_once(spark, sf001):
    effects = change_effects(change_feed(spark, sf001), recipe_dump(spark, sf001))
    assert "parse_json" not in effects._jdf.queryExecution().toString()
