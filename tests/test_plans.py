"""Physical plans: no Python in the hot path, pruning and pushdown reach the scan, few shuffles."""

from __future__ import annotations

from larder.operators.latest import current_versions
from larder.plans import recipes
from larder.sources.tables import recipe_dump


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_preprocess_is_one_stage_without_python(spark, sf001):
    raw = recipe_dump(spark, sf001)
    plan = physical(recipes.preprocess(raw))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Exchange" not in plan


def test_report_scans_three_columns_and_shuffles_once(spark, sf001, tmp_path):
    pre = str(tmp_path / "pre")
    recipes.preprocess_job(spark, f"{sf001}/recipe_dump.parquet", pre, "parquet")
    df = recipes.difficulty_report(spark.read.parquet(pre))
    plan = physical(df)
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema == "struct<ingredients:string,cookTime:string,prepTime:string>"
    assert "StringContains(ingredients,beef)" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_avg" in plan


def test_latest_version_aggregates_partially(spark, sf001):
    plan = physical(current_versions(recipe_dump(spark, sf001), ["name"]))
    assert "partial_max" in plan
    assert "Window" not in plan
