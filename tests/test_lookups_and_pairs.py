"""Last earlier event, similar sets, ingredient amounts, stored summaries and tables by recipe, against plain versions."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from larder.functions.amounts import register_ingredient_function
from larder.operators.last_before import with_last_before
from larder.operators.similar_sets import possible_pairs, similar_sets
from larder.plans.activity import recipe_activity
from larder.plans.seen_recipes import SUMMARY_SCHEMA, seen_up_to_each_day, store_day_summaries

START = datetime(2020, 1, 1)


@pytest.mark.parametrize("slices", [1, 7])
def test_last_event_equals_a_plain_lookup(spark, slices):
    rng = Random(3)
    hour = lambda: START + timedelta(hours=rng.randrange(60))
    # One key has most rows and events, and times are few, so there are many ties.
    keys = ["hot"] * 8 + ["a", "b", None]
    rows = [(n, rng.choice(keys), rng.choice([hour(), hour(), None])) for n in range(300)] + [(300, "no events", START)]
    events = [(rng.choice(keys), hour(), rng.randrange(3), n) for n in range(200)] + [("hot", None, 1, 900)]
    want = {}
    for n, key, at in rows:
        earlier = [(t, tie, e) for k, t, tie, e in events if key and at and t and k == key and t < at]
        want[n] = max(earlier)[2] if earlier else None
    asked = spark.createDataFrame(rows, "n int, k string, moment timestamp")
    told = spark.createDataFrame(events, "k string, at timestamp, tie int, e int")
    got = with_last_before(asked, told, "k", "moment", ["at", "tie"], ["e"], slices=slices)
    assert got.columns == ["n", "k", "moment", "last"]
    assert {r.n: r.last and r.last.e for r in got.collect()} == want
    assert with_last_before(asked, told.where("false"), "k", "moment", ["at"], ["e"]).where("last IS NULL").count() == len(rows)


@pytest.mark.parametrize("least", [0.3, 0.5, 0.75, 0.9])
def test_similar_sets_equal_all_pairs(spark, least):
    rng = Random(4)
    sets = {"".join(sorted(rng.sample("abcdefghijkl", rng.randint(1, 11)))) for _ in range(250)} | {"m"}
    rows = [(s, list(s)) for s in sets] + [("", []), ("none", None)]
    want = {}
    for a, b in combinations(sorted(sets), 2):
        similarity = len(set(a) & set(b)) / len(set(a) | set(b))
        if similarity >= least:
            want[a, b] = similarity
    got = similar_sets(spark.createDataFrame(rows, "s string, letters array<string>"), "s", "letters", least).collect()
    assert want and len(got) == len(want) and {(r.s_a, r.s_b): r.similarity for r in got} == want


def test_few_sets_of_common_items_are_compared(spark):
    rng = Random(6)
    sets = [rng.sample(range(150), rng.randint(30, 40)) for _ in range(600)]
    sets += [[*s[1:], 150] for s in sets[:5]]
    pairs = possible_pairs(spark.createDataFrame(list(enumerate(sets)), "id long, items array<int>"), 0.75).collect()
    assert {(n, 600 + n) for n in range(5)} <= {tuple(sorted(p)) for p in pairs}
    assert len(pairs) < 0.01 * len(sets) ** 2 / 2


def test_ingredient_function_in_a_users_query(spark):
    cases = {
        "2 cups Flour": (2.0, "cup", "flour"), "1 1/2 lbs  beef": (1.5, "lb", "beef"), "1/4 tsp salt": (0.25, "tsp", "salt"),
        "1.5 oz rum": (1.5, "oz", "rum"), "3 eggs": (3.0, "", "eggs"), "2 cups": (2.0, "", "cups"), "7": (None, "", "7"),
        "1/0 cup air": (None, "", "1/0 cup air"), "2 tbsps oil": (2.0, "", "tbsps oil"), "a pinch of Salt": (1.0, "pinch", "salt"),
        "a pinch of": (None, "", "a pinch of"), "cup cakes": (None, "", "cup cakes"), "2 1/0 x": (2.0, "", "1/0 x"),
    }
    name = register_ingredient_function(spark)
    texts = spark.createDataFrame([(1, "\n".join(cases)), (2, None), (3, " \n, "), (4, "salt, 1 g salt")], "id int, t string")
    got = spark.sql(f"SELECT r.id, i.* FROM {{r}} r, LATERAL {name}(r.t) i", r=texts)
    rows = [tuple(r) for r in got.collect()]
    assert [r[1:] for r in rows if r[0] == 1] == list(cases.values())
    assert [r for r in rows if r[0] != 1] == [(4, None, "", "salt"), (4, 1.0, "g", "salt")]
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString()


def test_a_new_day_leaves_other_summaries_alone(spark, tmp_path):
    day = lambda n: date(2020, 2, 1) + timedelta(days=n)
    dump = spark.createDataFrame(
        [(day(0), "a"), (day(0), "a"), (day(0), "b"), (day(2), "b"), (day(2), "c"), (day(5), None), (day(9), "d")], "dump_date date, url string")
    table = str(tmp_path / "days")
    files = lambda: {str(p): p.stat().st_mtime_ns for p in (tmp_path / "days").rglob("*.parquet")}
    store_day_summaries(dump.where(F.col("dump_date") < day(9)), table)
    before = files()
    store_day_summaries(dump.where(F.col("dump_date") == day(9)), table)
    assert before.items() < files().items() and len(files()) == 4
    summaries = spark.read.schema(SUMMARY_SCHEMA).parquet(table)
    seen = {r.dump_date: (r.dump_days, r.approx_recipes) for r in seen_up_to_each_day(summaries, days=4).collect()}
    assert seen == {day(0): (1, 2), day(2): (2, 3), day(5): (2, 2), day(9): (1, 1)}


def test_tables_by_recipe_are_joined_without_a_shuffle(spark, data_dir):
    result = recipe_activity(spark, f"{data_dir}/sf0.001")
    assert result.count() > 0
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and "Exchange" not in plan
