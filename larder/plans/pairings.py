"""Which ingredients are cooked together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.plans.catalog import current_ingredients, ingredient_terms
from larder.plans.sqltext import DUCKDB_CURRENT
from larder.sources.tables import recipe_dump

# How an ingredient line may begin: a pinch, or a number with or without a unit.
AMOUNT = r"^(a pinch of |[0-9][0-9./,]* ((cup|cups|tbsp|tsp|g|lb|lbs|oz|can|cans) )?)"


def pairings(recipes: DataFrame) -> DataFrame:
    """(ingredient_a, ingredient_b, recipes, lift) of all pairs that share a recipe, from each recipe's ``ingredients`` text.

    A pair's ``lift`` is how many more recipes use both than if cooks chose at
    random.  Pairs are listed recipe by recipe and counted in every task
    before the shuffle, so an ingredient of most recipes sends each task's
    count of a pair once, however many recipes it is in.
    """
    named = F.filter(F.transform(ingredient_terms(F.col("ingredients")), lambda t: F.regexp_replace(t, AMOUNT, "")), lambda t: t != "")
    used = recipes.select(F.array_sort(F.array_distinct(named)).alias("items")).where(F.size("items") > 0)
    following = lambda a, i: F.transform(F.slice("items", i + 2, F.size("items")), lambda b: F.struct(a.alias("ingredient_a"), b.alias("ingredient_b")))
    both = used.select(F.inline(F.flatten(F.transform("items", following)))).groupBy("ingredient_a", "ingredient_b").agg(F.count("*").alias("recipes"))
    single = used.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("n"))
    for side in "ab":
        both = both.join(single.select(F.col("item").alias(f"ingredient_{side}"), F.col("n").alias(f"n_{side}")), f"ingredient_{side}")
    chance = F.col("n_a").cast("double") * F.col("n_b") / used.select(F.count("*")).scalar()
    return both.select("ingredient_a", "ingredient_b", "recipes", (F.col("recipes") / chance).alias("lift"))


def ingredient_pairings(spark: SparkSession, root: str) -> DataFrame:
    """For every pair of ingredients: how many current recipes use both, and how much more often than by chance."""
    return pairings(current_ingredients(recipe_dump(spark, root)))


INGREDIENT_PAIRINGS_SQL = f"""
WITH {DUCKDB_CURRENT},
p AS (SELECT url, unnest(string_split_regex(ingredients, '\\n|, ')) AS part FROM current_version),
t AS (SELECT url, lower(trim(regexp_replace(part, '[\\s\\x0B\\x85\\p{{Z}}]+', ' ', 'g'))) AS term FROM p),
i AS (SELECT DISTINCT url, regexp_replace(term, '{AMOUNT}', '') AS item FROM t WHERE term <> ''),
u AS (SELECT * FROM i WHERE item <> ''),
n AS (SELECT item, count(*) AS n FROM u GROUP BY item)
SELECT a.item AS ingredient_a, b.item AS ingredient_b, count(*) AS recipes,
       count(*)::DOUBLE * (SELECT count(DISTINCT url) FROM u) / (any_value(x.n) * any_value(y.n)) AS lift
FROM u a JOIN u b ON a.url = b.url AND a.item < b.item JOIN n x ON x.item = a.item JOIN n y ON y.item = b.item GROUP BY ALL
"""
