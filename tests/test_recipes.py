"""The preprocess and report jobs end to end through real JSON, Parquet and CSV files."""

from __future__ import annotations

import json
import math

import pytest

from larder.plans import recipes
from larder.sources.files import read_table, write_table

# Hand-written recipes (made up for the test): name, ingredients, cookTime, prepTime.
HAND_WRITTEN = [
    ("r01", "ground beef", "PT10M", "PT5M"),
    ("r02", "salt\nBeef stock", "PT20M", "PT9M"),
    ("r03", "beef", "PT20M", "PT10M"),
    ("r04", "beefsteak tomato", "PT1H", "PT0M"),
    ("r05", "beef", "PT1H", "PT1M"),
    ("r06", "beef shin", "PT2H30M", "PT10M"),
    ("r06", "beef shin", "PT2H30M", "PT10M"),
    ("r07", "beef", "", "PT5M"),
    ("r08", "beef", "P1D", "PT5M"),
    ("r09", "BEEF jerky", "PT5M", "PT5M"),
    ("r10", "tofu", "PT5M", "PT5M"),
    ("r11", None, "PT5M", "PT5M"),
]


def write_json_dump(path, rows):
    path.mkdir(parents=True, exist_ok=True)
    with open(path / "part-0.json", "w", encoding="utf-8") as f:
        for name, ingredients, cook, prep in rows:
            rec = {"name": name, "ingredients": ingredients, "url": f"https://example.org/{name}",
                   "cookTime": cook, "prepTime": prep, "datePublished": "2019-02-30" if name == "r01" else "2018-05-06",
                   "extra_field": 1}
            f.write(json.dumps(rec) + "\n")


def run_jobs(spark, tmp_path, rows):
    src, pre, rep = tmp_path / "dump", tmp_path / "pre", tmp_path / "report"
    write_json_dump(src, rows)
    recipes.preprocess_job(spark, str(src), str(pre), "json")
    recipes.report_job(spark, str(pre), str(rep))
    return pre, rep, {r.difficulty: r.avg_total_cooking_time for r in recipes.read_report(spark, str(rep)).collect()}


def test_all_hand_written_rows(spark, tmp_path):
    pre, rep, report = run_jobs(spark, tmp_path, HAND_WRITTEN)
    assert report == {"easy": 22.0, "medium": 45.0, "hard": 127.0}
    header = next(p for p in rep.iterdir() if p.name.endswith(".csv")).read_text().splitlines()[0]
    assert header == "difficulty,avg_total_cooking_time"
    rows = read_table(spark, str(pre), "parquet").orderBy("name").collect()
    assert len(rows) == len(HAND_WRITTEN)
    assert rows[0].datePublished is None and str(rows[1].datePublished) == "2018-05-06"
    assert [r.cookTime for r in rows if r.name == "r07"] == ["NA"]
    assert [r.cookTime for r in rows if r.name == "r08"] == ["NA"]
    assert rows[0].cookTime == "10.0" and rows[0].prepTime == "5.0"


def test_only_missing_totals_give_medium_null(spark, tmp_path):
    _, _, report = run_jobs(spark, tmp_path, [r for r in HAND_WRITTEN if r[0] in ("r07", "r08")])
    assert list(report) == ["medium"] and report["medium"] is None


def test_no_keyword_match_gives_no_rows(spark, tmp_path):
    _, _, report = run_jobs(spark, tmp_path, [r for r in HAND_WRITTEN if r[0] in ("r09", "r10", "r11")])
    assert report == {}


def test_refuses_to_overwrite_its_own_input(spark, tmp_path):
    src = tmp_path / "dump"
    write_json_dump(src, HAND_WRITTEN)
    df = read_table(spark, str(src), "json", schema="name STRING")
    with pytest.raises(ValueError, match="refusing to overwrite"):
        write_table(df, str(src), format="parquet", mode="overwrite")
    assert (src / "part-0.json").exists()


def test_command_line(spark, tmp_path):
    src, pre, rep = tmp_path / "dump", tmp_path / "pre", tmp_path / "rep"
    write_json_dump(src, HAND_WRITTEN)
    recipes.main(["preprocess", "--input", str(src), "--output", str(pre)])
    recipes.main(["report", "--input", str(pre), "--output", str(rep)])
    got = {r.difficulty: r.avg_total_cooking_time for r in recipes.read_report(spark, str(rep)).collect()}
    assert got == {"easy": 22.0, "medium": 45.0, "hard": 127.0}


def test_fanout_writes_both_outputs_in_one_run(spark, tmp_path):
    src = tmp_path / "dump"
    write_json_dump(src, HAND_WRITTEN)
    report = recipes.preprocess_and_report(spark, str(src), str(tmp_path / "pre"), str(tmp_path / "rep"), "json")
    assert {r.difficulty for r in report.collect()} == {"easy", "medium", "hard"}
    assert read_table(spark, str(tmp_path / "pre"), "parquet").count() == len(HAND_WRITTEN)
    assert not spark.sparkContext._jsc.sc().isStopped()


def test_keyword_report_with_ignore_case(spark):
    rows = [(n, i, c, p) for n, i, c, p in HAND_WRITTEN]
    df = spark.createDataFrame(rows, "name STRING, ingredients STRING, cookTime STRING, prepTime STRING")
    got = {r.difficulty: (r.avg_total_cooking_time, r.recipes)
           for r in recipes.difficulty_report_from_dump(df, ["beef"], ignore_case=True, with_counts=True).collect()}
    assert got["easy"] == (pytest.approx(18.0), 3)
    assert math.isclose(got["hard"][0], 127.0)


def test_preprocess_reads_dated_folders_and_refuses_an_empty_tree(spark, tmp_path):
    import gzip

    day = tmp_path / "input" / "2019" / "11" / "29"
    day.mkdir(parents=True)
    out = str(tmp_path / "out")
    # Recipe lines made up for the test.
    (day / "recipes-1.json").write_text('{"name": "a", "cookTime": "PT5M"}\n{"name": "b"}\n')
    with gzip.open(day / "recipes-2.json.gz", "wt") as f:
        f.write('{"name": "c"}\n')
    recipes.preprocess_job(spark, str(tmp_path / "input"), out)
    (tmp_path / "empty" / "2019").mkdir(parents=True)
    with pytest.raises(FileNotFoundError):
        recipes.preprocess_job(spark, str(tmp_path / "empty"), out)
    assert sorted(r.name for r in spark.read.parquet(out).collect()) == ["a", "b", "c"]
