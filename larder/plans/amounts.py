"""How much of each ingredient the current recipes call for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.functions.amounts import INGREDIENT_LINE, register_ingredient_function
from larder.plans.catalog import current_ingredients
from larder.plans.sqltext import DUCKDB_CURRENT
from larder.sources.tables import recipe_dump


def amount_totals(recipes: DataFrame) -> DataFrame:
    """Per ingredient and unit: the recipes (url) that use it so, and the sum of their amounts, NULL if none gives one."""
    spark = recipes.sparkSession
    # Lines are first added up within each recipe, where they already lie together.
    return spark.sql(f"""
        SELECT ingredient, unit, count(*) AS recipes, sum(amount) AS amount
        FROM (SELECT r.url, i.ingredient, i.unit, sum(i.amount) AS amount
              FROM {{recipes}} r, LATERAL {register_ingredient_function(spark)}(r.ingredients) i
              GROUP BY r.url, i.ingredient, i.unit)
        GROUP BY ingredient, unit""", recipes=recipes)


def ingredient_amount_totals(spark: SparkSession, root: str) -> DataFrame:
    """Amounts of every ingredient over all current recipes, by unit, for purchasing."""
    return amount_totals(current_ingredients(recipe_dump(spark, root)))


INGREDIENT_AMOUNT_TOTALS_SQL = f"""
WITH {DUCKDB_CURRENT},
p AS (SELECT url, unnest(string_split_regex(ingredients, '\\n|, ')) AS part FROM current_version),
t AS (SELECT url, lower(trim(regexp_replace(part, '[\\s\\x0B\\x85\\p{{Z}}]+', ' ', 'g'))) AS line FROM p),
g AS (SELECT url, regexp_extract(line, '{INGREDIENT_LINE}', ['pinch', 'whole', 'top', 'bottom', 'plain', 'unit_a', 'unit_b', 'ingredient']) AS m
      FROM t WHERE line <> ''),
a AS (SELECT url, m.ingredient AS ingredient, m.pinch || m.unit_a || m.unit_b AS unit,
             CASE WHEN m.pinch <> '' THEN 1 WHEN m.top <> '' THEN coalesce(try_cast(m.whole AS DOUBLE), 0) + try_cast(m.top AS DOUBLE) / try_cast(m.bottom AS DOUBLE)
                  ELSE try_cast(m.plain AS DOUBLE) END AS amount FROM g)
SELECT ingredient, unit, count(DISTINCT url) AS recipes, sum(amount) AS amount FROM a GROUP BY ALL
"""
