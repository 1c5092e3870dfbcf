"""Compaction of a day-partitioned table, also when it stops half-way."""

from __future__ import annotations

import pytest

from larder.plans import compaction
from larder.plans.compaction import compact, day_files

SCHEMA = "v STRING, day STRING"
ROWS = [("2020-01-01", str(k % 7)) for k in range(30)] + [("2020-01-02", None)] + [("2020-01-03", "x")] * 9


@pytest.fixture
def table(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.createDataFrame(ROWS, "day STRING, v STRING")
    rows.where("day <> '2020-01-02'").repartition(4).write.partitionBy("day").parquet(path)
    rows.where("day = '2020-01-02'").coalesce(1).write.mode("append").partitionBy("day").parquet(path)
    return path


def contents(spark, table):
    return sorted((str(r.day), r.v) for r in spark.read.schema(SCHEMA).parquet(table).collect())


WANT = sorted(ROWS, key=lambda r: (r[0], str(r[1])))


def test_merges_days_of_several_files_once(spark, table):
    assert compact(spark, table, SCHEMA, "day") == ["day=2020-01-01", "day=2020-01-03"]
    assert {r.day: r.files for r in day_files(spark, table, SCHEMA, "day").collect()} == dict.fromkeys(["2020-01-01", "2020-01-02", "2020-01-03"], 1)
    assert contents(spark, table) == WANT
    assert compact(spark, table, SCHEMA, "day") == []


@pytest.mark.parametrize("stop_at", range(4))
def test_a_stop_between_moves_loses_no_row(spark, table, monkeypatch, stop_at):
    moves, move = [], compaction.rename

    def stopping(spark, path, to):
        if len(moves) == stop_at:
            raise KeyboardInterrupt
        moves.append(to)
        move(spark, path, to)

    monkeypatch.setattr(compaction, "rename", stopping)
    with pytest.raises(KeyboardInterrupt):
        compact(spark, table, SCHEMA, "day")
    monkeypatch.setattr(compaction, "rename", move)
    compaction.finish_moves(spark, table)
    assert contents(spark, table) == WANT
    compact(spark, table, SCHEMA, "day")
    assert contents(spark, table) == WANT


def test_differing_files_replace_nothing(spark, table, monkeypatch):
    monkeypatch.setattr(compaction, "digest", lambda rows, day: rows.selectExpr("day", "uuid() AS h"))
    with pytest.raises(RuntimeError):
        compact(spark, table, SCHEMA, "day")
    assert contents(spark, table) == WANT
