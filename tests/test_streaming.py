"""The feed stream: restarts neither lose nor repeat messages; results equal the batch answer."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from compare import diff
from pyspark.sql import functions as F

from larder.plans import feed
from larder.sources.files import write_table
from larder.sources.tables import FEED_SCHEMA, change_feed
from larder.functions.feed import dead_letter_reason, parse_payload


def test_dead_letter_reasons(spark):
    # Payload texts made up for the test: blank, scalars, arrays and broken JSON.
    cases = [
        ("", "empty"), ("  \n", "empty"), ("null", "not_object"), ("12", "not_object"),
        ('"text"', "not_object"), ("[1, 2]", "not_object"), ('{"change_id": "a"', "not_json"),
        ("not json", "not_json"), ("{} trailing", "not_json"), ("[1] trailing", "not_json"), ("nul", "not_json"),
    ]
    df = spark.createDataFrame(cases, "payload STRING, want STRING")
    got = df.select("want", dead_letter_reason("payload").alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


# Messages made up for the test.
def made_up(offset: int, payload: str, day: int = 1) -> tuple:
    return 0, offset, datetime(2020, 1, day, 10), date(2020, 1, day), "k", payload


def change(number: int, **fields) -> str:
    whole = {"change_id": f"c{number}", "op": "update", "changed_at": "2020-01-01T09:00:00Z", "recipe": {"url": "u"}}
    return json.dumps({k: v for k, v in (whole | fields).items() if v is not None})


def test_text_after_the_object_is_malformed(spark):
    cases = [('{"a":1}', False), (' {"a":{}}\n', False), ('{"a":1}}', True), ('{"a":1} {"b":2}', True), ('{"a":1} junk}', True),
             ('{"a":1},{"b":2}', True), ('{"a":1}],[{}', True), ('{"a":1},"b":{}', True), ('{"a":1,"a":2}', True)]
    rows = parse_payload(spark.createDataFrame(cases, "payload STRING, want BOOLEAN")).collect()
    assert [r.malformed for r in rows] == [r.want for r in rows]


def test_filters_on_parsed_fields_parse_payloads_once(spark, sf001):
    timed = parse_payload(change_feed(spark, sf001)).where(~F.col("malformed") & F.col("changed_at").isNotNull())
    plan = timed.select("changed_at", "op")._jdf.queryExecution().optimizedPlan().toString()
    assert [line.split()[1] for line in plan.splitlines() if "parseJson" in line] == ["Generate"]


def test_change_whose_first_copy_lacks_op_is_counted(spark, tmp_path):
    feed_rows = [made_up(1, change(1, op=None)), made_up(2, change(1), 2)]
    spark.createDataFrame(feed_rows, FEED_SCHEMA).write.parquet(str(tmp_path / "change_feed.parquet"))
    assert [tuple(r) for r in feed.daily_change_counts(spark, str(tmp_path)).collect()] == [(date(2020, 1, 2), "update", 1)]


def land(spark, landing, rows):
    write_table(spark.createDataFrame(rows, FEED_SCHEMA), landing, "parquet", "append", partition_by=["arrival_date"])
