"""Sources and sinks: round trips, save modes, day folders and nested trees."""

from __future__ import annotations

import gzip
import json

import pytest
from pyspark.errors import AnalysisException
from larder.sources.files import read_nested_tree, write_table

SCHEMA = "dump_date DATE, file_id BIGINT, line_no INT, url STRING, name STRING"

# Made-up rows with awkward text: quotes, newlines, commas, blanks, accents, '' and NULL.
ROWS = [
    ("2019-06-01", 1, 1, "u1", 'say "hi", then\nleave'),
    ("2019-06-01", 1, 2, "u2", "  padded  "),
    ("2019-06-02", 2, 1, "u3", "crème brûlée ☺"),
    ("2019-06-03", 3, 1, None, ""),
    ("2019-06-03", 3, 2, "u5", None),
]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, "d STRING, file_id BIGINT, line_no INT, url STRING, name STRING").selectExpr(
        "CAST(d AS DATE) AS dump_date", "file_id", "line_no", "url", "name")


def test_fail_if_exists_raises(spark, rows, tmp_path):
    write_table(rows, str(tmp_path / "t"), format="parquet")
    with pytest.raises(AnalysisException):
        write_table(rows, str(tmp_path / "t"), format="parquet", mode="errorifexists")


def test_nested_tree_reads_every_file(spark, tmp_path):
    root = tmp_path / "input"
    for day, name, opener in (("2019/06/01", "a.json", open), ("2019/06/02", "b.json.gz", gzip.open)):
        (root / day).mkdir(parents=True)
        with opener(root / day / name, "wt", encoding="utf-8") as f:
            for i in range(3):
                f.write(json.dumps({"file_id": 1, "line_no": i, "url": f"u{i}"}) + "\n")
    df = read_nested_tree(spark, str(root), "file_id BIGINT, line_no INT, url STRING")
    days = sorted(str(r.folder_date) for r in df.collect())
    assert days == ["2019-06-01"] * 3 + ["2019-06-02"] * 3
    (tmp_path / "empty").mkdir()
    with pytest.raises(FileNotFoundError):
        read_nested_tree(spark, str(tmp_path / "empty"), "url STRING")
