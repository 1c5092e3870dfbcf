"""Recipes that were published again under a slightly changed title."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.latest import current_versions
from larder.operators.similar_sets import similar_sets
from larder.plans.sqltext import DUCKDB_CURRENT
from larder.session import checkpoint_root
from larder.sources.tables import recipe_dump

# Letters, combining marks and decimal digits make up words.
TITLE_WORD = r"[\p{L}\p{M}\p{Nd}]+"


def similar_titles(recipes: DataFrame, least: float = 0.75) -> DataFrame:
    """Pairs of different titles that share at least ``least`` of their words, with the recipes that carry each.

    A title is the set of words in ``name``: letter case, order, repeats and
    punctuation don't matter.  Names without words are left out.
    """
    words = F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower("name"), F.lit(TITLE_WORD), F.lit(0))))
    titles = recipes.select(words.alias("words")).where(F.size("words") > 0).groupBy("words").agg(F.count("*").alias("recipes"))
    checkpoint_root(recipes.sparkSession)
    titles = titles.withColumn("title", F.array_join("words", " ")).checkpoint()
    pairs = similar_sets(titles, "title", "words", least)
    for side in "ab":
        pairs = pairs.join(titles.select(F.col("title").alias(f"title_{side}"), F.col("recipes").alias(f"recipes_{side}")), f"title_{side}")
    return pairs.select("title_a", "title_b", "similarity", "recipes_a", "recipes_b")


def similar_recipe_titles(spark: SparkSession, root: str) -> DataFrame:
    """Current recipes whose titles differ in few words."""
    return similar_titles(current_versions(recipe_dump(spark, root), ["name"]))


SIMILAR_RECIPE_TITLES_SQL = f"""
WITH {DUCKDB_CURRENT},
w AS (SELECT list_sort(list_distinct(regexp_extract_all(lower(name), '{TITLE_WORD}'))) AS words FROM current_version),
t AS (SELECT words, array_to_string(words, ' ') AS title, count(*) AS recipes FROM w WHERE len(words) > 0 GROUP BY ALL),
p AS (SELECT a.title AS title_a, b.title AS title_b, len(list_intersect(a.words, b.words)) AS shared, len(a.words) + len(b.words) AS both_sizes,
             a.recipes AS recipes_a, b.recipes AS recipes_b FROM t a JOIN t b ON a.title < b.title)
SELECT title_a, title_b, shared::DOUBLE / (both_sizes - shared) AS similarity, recipes_a, recipes_b
FROM p WHERE shared::DOUBLE / (both_sizes - shared) >= 0.75
"""
