"""Daily runs on made-up days: the file check that stops a run, reruns, and the counts of rejected rows."""

from __future__ import annotations

from datetime import date

import pytest

from larder.plans import history
from larder.plans.dump_quality import quarantine_job
from larder.plans.history import report_history_job
from larder.plans.late_files import catch_up
from larder.sources.tables import DUMP_SCHEMA

DAY, NEXT_DAY = "2019-06-01", "2019-06-02"


def dump(spark, lines):
    """Dump lines from (day, file_id, line_no, ingredients, cookTime); the other fields are made up."""
    rows = spark.createDataFrame(lines, "dump_date STRING, file_id BIGINT, line_no INT, ingredients STRING, cookTime STRING")
    given = {
        "dump_date": "CAST(dump_date AS DATE)", "file_id": "file_id", "line_no": "line_no", "ingredients": "ingredients",
        "cookTime": "cookTime", "prepTime": "'PT5M'", "url": "concat('u', line_no)", "datePublished": "'2019-01-01'"}
    names = [f.split(" ")[0] for f in DUMP_SCHEMA.split(", ")]
    return rows.selectExpr(*[f"{given.get(n, 'CAST(NULL AS STRING)')} AS {n}" for n in names])


def manifest(spark, files):
    """Manifest rows from (file_id, day, declared_lines)."""
    rows = spark.createDataFrame(files, "file_id BIGINT, day STRING, declared_lines BIGINT")
    return rows.selectExpr(
        "file_id", "concat('input/', file_id, '.json') AS path", "CAST(day AS DATE) AS dump_date", "declared_lines",
        "1L AS size_bytes", "CAST(NULL AS STRING) AS checksum", "CAST(day AS TIMESTAMP) AS delivered_at")


def test_rerun_clears_a_day_that_has_no_report_any_more(spark, tmp_path):
    out = str(tmp_path / "report")
    report_history_job(dump(spark, [(DAY, 1, 1, "beef", "PT10M"), (NEXT_DAY, 2, 1, "beef", "PT1H")]), out)
    report_history_job(dump(spark, [(DAY, 1, 1, "tofu", "PT10M"), (NEXT_DAY, 2, 1, "beef", "PT2H")]), out, days=[DAY])
    rows = spark.read.parquet(out).collect()
    assert [(str(r.dump_date), r.avg_total_cooking_time) for r in rows] == [(NEXT_DAY, 65.0)]


def test_quarantine_reports_rows_per_reason(spark, tmp_path):
    out, counts = str(tmp_path / "rows"), str(tmp_path / "counts")
    quarantine_job(dump(spark, [(DAY, 1, 1, "beef", "PT10M"), (DAY, 1, 2, "beef", "soon"), (DAY, 1, 3, " ", "PT1H")]), out, counts)
    found = {r.reason: r.rows for r in spark.read.parquet(counts).collect()}
    assert found == {None: 1, "bad_cook_time": 1, "no_ingredients": 1}


# Three dump days: recipe u1 changes twice on the second day and back on the third, u2 stays, u3 comes last.
MERGED_DAYS = [date(2019, 6, n) for n in (1, 2, 3)]
MERGED_LINES = [
    ("2019-06-01", 1, 1, "beef", "PT10M"), ("2019-06-01", 1, 2, None, None),
    ("2019-06-02", 2, 1, "beef", "PT20M"), ("2019-06-02", 3, 1, "beef", "PT30M"), ("2019-06-02", 3, 1, "beef", "PT30M"),
    ("2019-06-02", 2, 2, None, None), ("2019-06-03", 4, 1, "beef", "PT10M"), ("2019-06-03", 4, 3, "rice", ""),
]


@pytest.mark.parametrize("merge, stored, build", [
    (history.merge_history, history.stored_history, history.version_history),
    (history.merge_snapshot, history.stored_snapshot, history.merged_snapshot),
])
def test_days_merged_one_by_one_equal_a_full_build(spark, tmp_path, merge, stored, build):
    table, lines = str(tmp_path / "table"), dump(spark, MERGED_LINES)
    for day in MERGED_DAYS:
        full = build(lines.where(f"dump_date <= DATE'{day}'"))
        for _ in range(2):
            merge(lines, table, day)
            merged = stored(spark, table).select(*full.columns)
            assert sorted(map(repr, merged.collect())) == sorted(map(repr, full.collect()))
    with pytest.raises(ValueError):
        merge(lines, table, MERGED_DAYS[0])


def test_merge_closes_only_the_versions_a_day_replaces(spark, tmp_path):
    table, lines = str(tmp_path / "table"), dump(spark, MERGED_LINES)
    for day in MERGED_DAYS:
        history.merge_history(lines, table, day)
    found = sorted((r.url, r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.cookTime)
                   for r in history.stored_history(spark, table).collect())
    assert found == [("u1", 1, 1, 2, "PT10M"), ("u1", 2, 2, 2, "PT20M"), ("u1", 3, 2, 3, "PT30M"), ("u1", 4, 3, None, "PT10M"),
                     ("u2", 1, 1, None, None), ("u3", 1, 3, None, "")]


@pytest.mark.parametrize("merge, stored, build", [
    (history.merge_history, history.stored_history, history.version_history),
    (history.merge_snapshot, history.stored_snapshot, history.merged_snapshot),
])
def test_late_files_and_days_give_the_full_build(spark, tmp_path, merge, stored, build):
    lines = dump(spark, MERGED_LINES + [("2019-06-04", 6, 1, "beef", "PT10M"), ("2019-06-04", 6, 4, "tofu", "PT1M"), ("2019-06-05", 7, 4, "tofu", "PT2M")])
    table = str(tmp_path / "table")
    # File 3 of the second day and all of the third day come after the fourth.
    for arrived, day in (("1, 2", 2), ("1, 2, 6", 4), ("1, 2, 3, 6, 7", 5), ("1, 2, 3, 4, 6, 7", 6)):
        here = lines.where(f"file_id IN ({arrived})")
        merge(here, table, date(2019, 6, day))
        full = build(here)
        assert sorted(map(repr, stored(spark, table).select(*full.columns).collect())) == sorted(map(repr, full.collect()))


def test_a_run_takes_in_late_files_and_leaves_other_days(spark, tmp_path):
    table, ledger = str(tmp_path / "table"), str(tmp_path / "ledger")
    lines = dump(spark, [("2019-06-01", 1, 1, "beef", "PT10M"), ("2019-06-01", 2, 1, "rice", "PT5M"), ("2019-06-02", 3, 1, "tofu", None), ("2019-06-02", 9, 1, "x", None)])
    landed = {1: "2019-06-01 23:59:59", 2: "2019-06-04 00:00:00", 3: "2019-06-02 05:00:00", 4: "2019-06-04 10:00:00"}
    days = {1: "2019-06-01", 2: "2019-06-01", 3: "2019-06-02", 4: "2019-06-03"}
    files = manifest(spark, [(k, day, 1) for k, day in days.items()]).drop("delivered_at").join(
        spark.createDataFrame(list(landed.items()), "file_id BIGINT, t STRING").selectExpr("file_id", "CAST(t AS TIMESTAMP) AS delivered_at"), "file_id")
    contents = lambda: sorted((str(r.dump_date), r.file_id, r.cookTime) for r in spark.read.parquet(table).collect())
    modified = lambda: {r.p: r.t for r in spark.read.parquet(table).selectExpr("_metadata.file_path AS p", "_metadata.file_modification_time AS t").collect()}
    catch_up(lines, files, table, ledger, date(2019, 6, 2))
    assert contents() == [("2019-06-01", 1, "10.0"), ("2019-06-02", 3, "NA")]
    kept = {p: t for p, t in modified().items() if "2019-06-02" in p}
    for _ in range(2):
        catch_up(lines, files, table, ledger, date(2019, 6, 4))
        assert contents() == [("2019-06-01", 1, "10.0"), ("2019-06-01", 2, "5.0"), ("2019-06-02", 3, "NA")]
        assert kept.items() <= modified().items()
        told = sorted((r.run_date.day, r.dump_date.day, r.new_files, r.files, r.rows, r.rebuilt) for r in spark.read.parquet(ledger).collect())
        assert told == [(1, 1, 1, 1, 1, False), (2, 2, 1, 1, 1, False), (4, 1, 1, 2, 2, True), (4, 3, 1, 1, 0, False)]
