"""A SQL function that turns a recipe's ingredients text into rows of amount, unit and ingredient."""

from __future__ import annotations

from pyspark.sql import SparkSession

INGREDIENT_FUNCTION_NAME = "ingredient_amounts"

# Groups: pinch; whole number, numerator and denominator of a fraction; plain number; unit that may
# have a plural s; other unit; ingredient.
INGREDIENT_LINE = (
    r"^(?:a (pinch) of |(?:(?:([0-9]+) )?([0-9]+)/(0*[1-9][0-9]*)|([0-9]+(?:\.[0-9]+)?)) (?:(?:(cup|lb|can)s?|(tbsp|tsp|g|oz)) )?)?(.+)$"
)


def register_ingredient_function(spark: SparkSession, name: str = INGREDIENT_FUNCTION_NAME) -> str:
    """Register ``name(text) -> TABLE (amount DOUBLE, unit STRING, ingredient STRING)`` and return its name.

    For use in SQL as ``FROM recipes r, LATERAL ingredient_amounts(r.ingredients)``.
    Text is split at newlines and ', '.  ``amount`` is NULL and ``unit`` ''
    where a line gives none; 'a pinch of' is amount 1 and unit 'pinch'.  NULL
    and blank text give no rows.  Spark puts the function's body into the
    calling query, so nothing is shuffled for it.
    """
    if not name.isidentifier():
        raise ValueError(f"not a valid function name: {name!r}")
    group = lambda n: f"regexp_extract(line, r'{INGREDIENT_LINE}', {n})"
    spark.sql(rf"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(ingredients STRING)
        RETURNS TABLE (amount DOUBLE, unit STRING, ingredient STRING)
        RETURN SELECT
            CASE WHEN {group(1)} <> '' THEN 1D
                 WHEN {group(3)} <> '' THEN coalesce(try_cast({group(2)} AS DOUBLE), 0D) + CAST({group(3)} AS DOUBLE) / CAST({group(4)} AS DOUBLE)
                 ELSE try_cast({group(5)} AS DOUBLE) END,
            concat({group(1)}, {group(6)}, {group(7)}),
            {group(8)}
        FROM explode(filter(
            transform(split(ingredients, r'\n|, '), part -> lower(trim(regexp_replace(part, r'(?U)\s+', ' ')))),
            part -> part <> '')) AS parts(line)""")
    return name
