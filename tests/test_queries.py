"""Every job with a SQL statement of its result, compared with DuckDB over the same tables."""

from __future__ import annotations

import pytest
from compare import diff, duckdb_connection

from larder.plans import (
     dump_quality, durations, recipes,
    seen_recipes)

DATASETS = ("sf0.01", "odd")


@pytest.fixture(scope="module")
def connections(data_dir):
    return {name: duckdb_connection(f"{data_dir}/{name}") for name in DATASETS}


def _blank_to_null(rows):
    """CSV writes NULL and '' alike, so compare them as equal."""
    return [tuple(None if x == "" else x for x in r) for r in rows]


def test_sketches_stay_within_their_bounds(spark, data_dir, connections):
    root = f"{data_dir}/sf0.01"
    exact = dict(connections["sf0.01"].execute(
        "SELECT dump_date, count(DISTINCT url) FROM recipe_dump GROUP BY dump_date").fetchall())
    for r in durations.approx_recipes_per_day(spark, root).collect():
        n = exact[r.dump_date]
        assert abs(r.approx_recipes - n) <= max(0.05 * n, 2 if n < 40 else 0)
    quantiles = {r.difficulty: r for r in durations.approx_total_time_quantiles(spark, root).collect()}
    assert set(quantiles) <= {"easy", "medium", "hard"}
    for r in quantiles.values():
        assert r.q25 <= r.q50 <= r.q75 <= r.q95


@pytest.mark.parametrize("dataset", DATASETS)
def test_recipes_seen_stay_within_five_per_cent(spark, data_dir, connections, dataset):
    exact = {day: rest for day, *rest in connections[dataset].execute(seen_recipes.RECIPES_SEEN_EXACTLY_SQL).fetchall()}
    got = {day: rest for day, *rest in seen_recipes.recipes_seen_rolling(spark, f"{data_dir}/{dataset}").collect()}
    assert got.keys() == exact.keys()
    for day, (dump_days, recipes) in exact.items():
        assert got[day][0] == dump_days and abs(got[day][1] - recipes) <= (2 if recipes < 40 else 0.05 * recipes)


def test_audit_sample_is_reproducible_and_sized(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    a = dump_quality.dump_audit_sample(spark, root)
    rows = a.collect()
    assert sorted(rows) == sorted(dump_quality.dump_audit_sample(spark, root).collect())
    n = spark.read.parquet(f"{root}/recipe_dump.parquet").dropDuplicates(["file_id", "line_no"]).count()
    assert abs(len(rows) - 0.01 * n) <= 4 * (0.01 * n) ** 0.5 + 3
    assert len({(r.file_id, r.line_no) for r in rows}) == len(rows)
