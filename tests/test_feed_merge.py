"""Dump snapshot and change feed together: upsert and reconciliation on small hand-made tables."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from larder.plans import feed
from larder.sources.tables import DUMP_SCHEMA, FEED_SCHEMA

D = dt.date
T = dt.datetime


def _dump(day, file_id, line, url, name, cook):
    return (day, file_id, line, name, "beef, salt", url, None, cook, "4", "2019-01-01", "PT5M", "text")


def _msg(offset, ts, change_id, op, changed_at, url, name=None, cook=None, partition=0):
    recipe = {"url": url}
    if name is not None:
        recipe.update(name=name, cookTime=cook, prepTime="PT5M")
    payload = json.dumps({"change_id": change_id, "op": op, "changed_at": changed_at, "recipe": recipe})
    return (partition, offset, ts, ts.date(), url, payload)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    # Made-up recipes and messages for the test: a newer update, a replayed old change, a delete,
    # a late event older than the dump, an 'UPSERT ' spelling, a recipe only the feed knows,
    # a redelivered copy and a payload that is not JSON.
    root = tmp_path_factory.mktemp("merge")
    dump = [
        _dump(D(2019, 6, 1), 1, 1, "a", "A1", "PT10M"),
        _dump(D(2019, 6, 5), 2, 1, "a", "A2", "PT20M"),
        _dump(D(2019, 6, 5), 2, 1, "a", "A2", "PT20M"),
        _dump(D(2019, 6, 2), 3, 1, "b", "B", "PT5M"),
        _dump(D(2019, 6, 3), 4, 1, "c", "C", "PT7M"),
        _dump(D(2019, 6, 3), 4, 2, "d", "D", "PT9M"),
        _dump(D(2019, 6, 3), 4, 3, None, "no url", "PT1M"),
    ]
    msgs = [
        _msg(1, T(2019, 6, 6, 10, 0, 1), "a-3", "update", "2019-06-06T10:00:00.000Z", "a", "A3", "PT30M"),
        _msg(1, T(2019, 6, 6, 10, 0, 1), "a-3", "update", "2019-06-06T10:00:00.000Z", "a", "A3", "PT30M"),
        _msg(2, T(2019, 6, 7, 0, 0, 0), "a-0", "update", "2019-06-02T00:00:00.000Z", "a", "A0", "PT1M"),
        _msg(3, T(2019, 6, 4, 8, 0, 0), "b-1", "delete", "2019-06-04T08:00:00.000Z", "b"),
        _msg(4, T(2019, 6, 8, 0, 0, 0), "c-1", "update", "2019-06-01T00:00:00.000Z", "c", "C0", "PT3M"),
        _msg(5, T(2019, 6, 10, 0, 0, 1), "d-1", "UPSERT ", "2019-06-10T00:00:00.000Z", "d", "D2", "PT9M"),
        _msg(6, T(2019, 6, 5, 0, 0, 1), "e-1", "create", "2019-06-05T00:00:00.000Z", "e", "E", "PT15M"),
        (0, 7, T(2019, 6, 5, 0, 0, 2), D(2019, 6, 5), "f", "not json"),
    ]
    spark.createDataFrame(dump, DUMP_SCHEMA).write.parquet(str(root / "recipe_dump.parquet"))
    spark.createDataFrame(msgs, FEED_SCHEMA).write.parquet(str(root / "change_feed.parquet"))
    return str(root)


def test_upsert_keeps_the_newest_version_of_each_recipe(spark, tables):
    got = {r.url: (r.name, r.cookTime, r.source) for r in feed.recipe_feed_upsert(spark, tables).collect()}
    assert got == {
        "a": ("A3", "PT30M", "feed"),
        "c": ("C", "PT7M", "dump"),
        "d": ("D2", "PT9M", "feed"),
        "e": ("E", "PT15M", "feed"),
    }


def test_reconcile_reports_each_disagreement_once(spark, tables):
    got = {r.url: (r.issue, r.feed_is_newer) for r in feed.dump_feed_reconcile(spark, tables).collect()}
    assert got == {
        "a": ("cook_time", True),
        "b": ("deleted_in_feed", True),
        "c": ("cook_time", False),
        "d": ("name", True),
    }
