"""The current archive: each recipe's latest version and what is built from it.

A recipe is identified by its url.  Its current version is the dump row with
the greatest (dump_date, file_id, line_no), found with a partially
aggregated ``max(struct(...))`` so the most dumped recipe never lands in one
task.  Per-line cleaning jobs (recipe cards, dates, servings) are here too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.durations import difficulty, gated_minutes, total_minutes, with_minutes
from larder.functions.text import (
    contains_any,
    has_text,
    is_blank,
    split_lines,
    squeeze_blanks,
    strict_date,
    strip_blanks,
    year_prefix,
)
from larder.operators.latest import current_versions, distinct_lines
from larder.operators.topk import top_k_with_ties
from larder.plans.recipes import BEEF_KEYWORDS
from larder.plans.sqltext import DUCKDB_CURRENT, DUCKDB_LINES, duckdb_gated_minutes, duckdb_minutes
from larder.session import work_dir
from larder.sources.files import read_table, write_table
from larder.sources.tables import DUMP_SCHEMA, RECIPE_FIELDS, recipe_dump, table_path

OTHER_FIELDS = [f for f in RECIPE_FIELDS if f != "url"]


# --- current versions -------------------------------------------------------

def current_recipe_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """Every recipe's latest version with its gated cook, prep and total minutes and difficulty."""
    cur = current_versions(recipe_dump(spark, root), ["cookTime", "prepTime"])
    cur = with_minutes(cur, {"cook_minutes": "cookTime", "prep_minutes": "prepTime"})
    cur = cur.withColumn("total_minutes", total_minutes("cook_minutes", "prep_minutes"))
    return cur.select(
        "url", "cook_minutes", "prep_minutes", "total_minutes", difficulty("total_minutes").alias("difficulty"),
        F.col("latest_dump_date").alias("last_dump_date"),
    )


CURRENT_RECIPE_DIFFICULTY_SQL = f"""
WITH {DUCKDB_CURRENT}, m AS (
  SELECT url, {duckdb_gated_minutes('cookTime')} AS cook_minutes, {duckdb_gated_minutes('prepTime')} AS prep_minutes,
         dump_date FROM current_version)
SELECT url, cook_minutes, prep_minutes, cook_minutes + prep_minutes AS total_minutes,
  CASE WHEN cook_minutes + prep_minutes < 30 THEN 'easy' WHEN cook_minutes + prep_minutes > 60 THEN 'hard'
       ELSE 'medium' END AS difficulty, dump_date AS last_dump_date
FROM m
"""


def recipe_dump_days(spark: SparkSession, root: str) -> DataFrame:
    """Per recipe: sorted days it was dumped, the title of its latest version, all titles seen.

    ``collect_set`` is de-duplicated in each task before the shuffle, so the
    arrays stay as small as the distinct days and titles.
    """
    dump = recipe_dump(spark, root).where(F.col("url").isNotNull())
    return dump.groupBy("url").agg(
        F.array_sort(F.collect_set("dump_date")).alias("dump_days"),
        F.max(F.struct("dump_date", "file_id", "line_no", "name"))["name"].alias("latest_name"),
        F.array_sort(F.collect_set("name")).alias("names_seen"),
    )


RECIPE_DUMP_DAYS_SQL = f"""
WITH {DUCKDB_CURRENT}
SELECT d.url, list_sort(list_distinct(list(d.dump_date))) AS dump_days, any_value(c.name) AS latest_name,
       coalesce(list_sort(list_distinct(list(d.name) FILTER (WHERE d.name IS NOT NULL))), []) AS names_seen
FROM recipe_dump d JOIN current_version c USING (url)
GROUP BY d.url
"""


def current_totals(dump: DataFrame, gated: bool = False) -> DataFrame:
    """url and total minutes of each recipe's latest version."""
    cur = current_versions(dump, ["cookTime", "prepTime"])
    cur = with_minutes(cur, {"_cook": "cookTime", "_prep": "prepTime"}, gated=gated)
    return cur.select("url", total_minutes("_cook", "_prep").alias("total_minutes"))


def longest_recipes_top(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The current recipes with the longest total time, longest first, ties by url."""
    totals = current_totals(recipe_dump(spark, root)).where(F.col("total_minutes").isNotNull())
    order = [F.col("total_minutes").desc(), F.col("url").asc()]
    leaders = totals.orderBy(*order).limit(top)
    return leaders.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "url", "total_minutes")


LONGEST_RECIPES_TOP_SQL = f"""
WITH {DUCKDB_CURRENT}, t AS (
  SELECT url, {duckdb_minutes('cookTime')} + {duckdb_minutes('prepTime')} AS total_minutes FROM current_version)
SELECT row_number() OVER (ORDER BY total_minutes DESC, url)::INT AS rank, url, total_minutes
FROM t WHERE total_minutes IS NOT NULL ORDER BY total_minutes DESC, url LIMIT 20
"""


def top_recipes_per_difficulty(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k longest current recipes per difficulty level; ties share a rank and all are kept."""
    totals = current_totals(recipe_dump(spark, root)).where(F.col("total_minutes").isNotNull())
    labelled = totals.withColumn("difficulty", difficulty("total_minutes"))
    top = top_k_with_ties(labelled, ["difficulty"], "total_minutes", k)
    return top.select("difficulty", F.col("rank").cast("int").alias("rank"), "url", "total_minutes")


TOP_RECIPES_PER_DIFFICULTY_SQL = f"""
WITH {DUCKDB_CURRENT}, t AS (
  SELECT url, {duckdb_minutes('cookTime')} + {duckdb_minutes('prepTime')} AS total_minutes FROM current_version),
r AS (
  SELECT CASE WHEN total_minutes < 30 THEN 'easy' WHEN total_minutes > 60 THEN 'hard' ELSE 'medium' END AS difficulty,
         url, total_minutes FROM t WHERE total_minutes IS NOT NULL)
SELECT difficulty, rank, url, total_minutes FROM (
  SELECT *, rank() OVER (PARTITION BY difficulty ORDER BY total_minutes DESC)::INT AS rank FROM r)
WHERE rank <= 5
"""


# --- ingredients ------------------------------------------------------------

def current_ingredients(dump: DataFrame) -> DataFrame:
    return current_versions(dump, ["ingredients"]).select("url", "ingredients")


def ingredient_lines_explode(spark: SparkSession, root: str) -> DataFrame:
    """One row per non-blank ingredient line of each current recipe, with its 1-based position."""
    cur = current_ingredients(recipe_dump(spark, root))
    return cur.select("url", F.posexplode(split_lines("ingredients")).alias("pos", "line")).select(
        "url", (F.col("pos") + 1).cast("int").alias("position"), "line"
    )


INGREDIENT_LINES_EXPLODE_SQL = f"""
WITH {DUCKDB_CURRENT}, parts AS (
  SELECT url, unnest(string_split(ingredients, chr(10))) AS part, generate_subscripts(string_split(ingredients, chr(10)), 1) AS i
  FROM current_version WHERE ingredients IS NOT NULL),
kept AS (SELECT url, i, regexp_replace(part, '^\\s+|\\s+$', '', 'g') AS line FROM parts)
SELECT url, row_number() OVER (PARTITION BY url ORDER BY i)::INT AS position, line FROM kept WHERE line <> ''
"""


def ingredient_terms(ingredients) -> F.Column:
    """Ingredient lines split at newlines and ', ', trimmed, lower-cased, blanks squeezed, '' dropped."""
    parts = F.split(ingredients, r"\n|, ")
    cleaned = F.transform(parts, lambda p: F.lower(squeeze_blanks(p)))
    return F.filter(cleaned, lambda p: p != "")


def ingredient_frequency(spark: SparkSession, root: str) -> DataFrame:
    """How many current recipes use each ingredient line, case-insensitively, most common first.

    Each recipe's terms are made distinct before exploding, so the count per
    ingredient is a plain partially aggregated count even for hot terms
    such as salt.
    """
    cur = current_ingredients(recipe_dump(spark, root))
    terms = cur.select(F.explode(F.array_distinct(ingredient_terms(F.col("ingredients")))).alias("ingredient"))
    counts = terms.groupBy("ingredient").agg(F.count(F.lit(1)).alias("recipes"))
    return counts.orderBy(F.col("recipes").desc(), F.col("ingredient").asc())


INGREDIENT_FREQUENCY_SQL = f"""
WITH {DUCKDB_CURRENT}, parts AS (
  SELECT url, unnest(regexp_split_to_array(ingredients, '\\n|, ')) AS part FROM current_version
  WHERE ingredients IS NOT NULL),
t AS (SELECT url, lower(regexp_replace(regexp_replace(part, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS ingredient
      FROM parts)
SELECT ingredient, count(DISTINCT url) AS recipes FROM t WHERE ingredient <> '' GROUP BY ingredient
"""


def ingredient_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Ingredients as an array per current recipe with its size, a beef flag and sorted distinct words."""
    cur = current_ingredients(recipe_dump(spark, root)).withColumn("items", split_lines("ingredients"))
    items = F.col("items")
    beef = F.exists(items, lambda x: contains_any(x, BEEF_KEYWORDS))
    words = F.array_sort(F.array_distinct(F.flatten(
        F.transform(items, lambda x: F.regexp_extract_all(F.lower(x), F.lit(r"\p{L}+"), 0))
    )))
    return cur.select(
        "url",
        "items",
        F.when(items.isNotNull(), F.size(items)).cast("int").alias("n_items"),
        F.when(items.isNotNull(), beef).alias("has_beef"),
        F.when(items.isNotNull(), words).alias("words"),
    )


def recipe_slug_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Normalized title, url slug and numeric recipe id per recipe."""
    cur = current_versions(recipe_dump(spark, root), ["name"])
    last = F.substring_index("url", "/", -1)
    return cur.select(
        "url",
        F.lower(squeeze_blanks("name")).alias("clean_name"),
        F.regexp_replace(last, r"-[0-9]+\z", "").alias("slug"),
        F.regexp_extract(last, r"-([0-9]+)\z", 1).try_cast("bigint").alias("rid"),
    )


RECIPE_SLUG_NORMALIZE_SQL = f"""
WITH {DUCKDB_CURRENT}, c AS (SELECT url, name, regexp_extract(url, '[^/]*$') AS last FROM current_version)
SELECT url, lower(regexp_replace(regexp_replace(name, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS clean_name,
       regexp_replace(last, '-[0-9]+$', '') AS slug, try_cast(regexp_extract(last, '-([0-9]+)$', 1) AS BIGINT) AS rid
FROM c
"""


def recipe_title_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Normalized titles carried by more than one url's current version: one recipe published twice.

    Per title: how many urls carry it, the earliest day any of them was
    first dumped and the day the latest of them first appeared.  Titles are
    counted after the per-url reduction, so a heavily dumped recipe counts
    once, and the per-title count combines inside every task.
    """
    cur = current_versions(recipe_dump(spark, root), ["name"], extra={"first_day": F.min("dump_date")})
    titled = cur.select("url", F.lower(squeeze_blanks("name")).alias("clean_name"), "first_day").where(
        F.col("clean_name").isNotNull() & (F.col("clean_name") != "")
    )
    return titled.groupBy("clean_name").agg(
        F.count(F.lit(1)).alias("urls"),
        F.min("first_day").alias("first_seen"),
        F.max("first_day").alias("duplicate_seen"),
    ).where(F.col("urls") > 1)


RECIPE_TITLE_COLLISIONS_SQL = f"""
WITH {DUCKDB_CURRENT},
f AS (SELECT url, min(dump_date) AS first_day FROM recipe_dump WHERE url IS NOT NULL GROUP BY url),
c AS (SELECT cv.url, lower(regexp_replace(regexp_replace(cv.name, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS clean_name,
             f.first_day
      FROM current_version cv JOIN f USING (url))
SELECT clean_name, count(*) AS urls, min(first_day) AS first_seen, max(first_day) AS duplicate_seen
FROM c WHERE clean_name IS NOT NULL AND clean_name <> '' GROUP BY clean_name HAVING count(*) > 1
"""


def recipe_index(dump: DataFrame) -> DataFrame:
    cur = current_versions(dump, ["name"])
    return cur.select("url", squeeze_blanks("name").alias("title"), F.col("latest_dump_date").alias("last_dump_date"))


def recipe_index_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the compact recipe index (url, title, last dump day) as gzip JSON lines and read it back."""
    out = work_dir(spark, "recipe-index")
    write_table(recipe_index(recipe_dump(spark, root)), out, format="json", mode="overwrite",
                options={"compression": "gzip"})
    return read_table(spark, out, "json", schema="url STRING, title STRING, last_dump_date DATE")


RECIPE_INDEX_EXPORT_SQL = f"""
WITH {DUCKDB_CURRENT}
SELECT url, regexp_replace(regexp_replace(name, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') AS title,
       dump_date AS last_dump_date FROM current_version
"""


def recipes_to_json_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each current recipe as one JSON text line for the search index.

    The line holds the url, a cleaned title, ingredient lines as an array,
    cook / prep / total minutes, the difficulty, the publication day and the
    day of the version.  NULL fields are left out of the JSON.
    """
    fields = ["name", "ingredients", "image", "cookTime", "prepTime", "recipeYield", "datePublished"]
    cur = current_versions(recipe_dump(spark, root), fields)
    cur = with_minutes(cur, {"cook_minutes": "cookTime", "prep_minutes": "prepTime"})
    cur = cur.withColumn("total_minutes", total_minutes("cook_minutes", "prep_minutes"))
    doc = F.struct(
        F.col("url"),
        squeeze_blanks("name").alias("title"),
        split_lines("ingredients").alias("ingredients"),
        F.col("image"),
        F.col("recipeYield").alias("yield"),
        F.col("cook_minutes"),
        F.col("prep_minutes"),
        F.col("total_minutes"),
        difficulty("total_minutes").alias("difficulty"),
        strict_date("datePublished").alias("published"),
        F.col("latest_dump_date").alias("version_day"),
    )
    return cur.select("url", F.to_json(doc).alias("json"))


# --- per line ---------------------------------------------------------------

def distinct_recipe_versions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct combinations of the nine recipe fields, ignoring where and when they were dumped."""
    return recipe_dump(spark, root).select(*RECIPE_FIELDS).distinct()


DISTINCT_RECIPE_VERSIONS_SQL = f"SELECT DISTINCT {', '.join(RECIPE_FIELDS)} FROM recipe_dump"


def recipe_card_projection(spark: SparkSession, root: str) -> DataFrame:
    """Per dump line: cleaned title, non-blank ingredient line count, picture flag and publication year."""
    lines = distinct_lines(recipe_dump(spark, root))
    non_blank = F.filter(F.split("ingredients", "\n"), lambda p: ~is_blank(p))
    return lines.select(
        "file_id",
        "line_no",
        "url",
        squeeze_blanks("name").alias("title"),
        F.when(F.col("ingredients").isNotNull(), F.size(non_blank)).cast("int").alias("ingredient_lines"),
        has_text("image").alias("has_image"),
        year_prefix("datePublished").alias("published_year"),
    )


RECIPE_CARD_PROJECTION_SQL = f"""
WITH {DUCKDB_LINES}
SELECT file_id, line_no, url,
  regexp_replace(regexp_replace(name, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') AS title,
  CASE WHEN ingredients IS NOT NULL THEN
    len(list_filter(string_split(ingredients, chr(10)), lambda x: NOT regexp_matches(x, '^\\s*$')))::INT END AS ingredient_lines,
  coalesce(image <> '', false) AS has_image,
  CASE WHEN regexp_matches(datePublished, '^[0-9]{{4}}-') THEN substr(datePublished, 1, 4)::INT END AS published_year
FROM lines
"""


def publish_date_parse(spark: SparkSession, root: str) -> DataFrame:
    """Publication date as a real DATE with its year, weekday and age in days at dump time."""
    lines = distinct_lines(recipe_dump(spark, root)).withColumn("published", strict_date("datePublished"))
    return lines.select(
        "file_id",
        "line_no",
        "published",
        F.year("published").alias("year"),
        F.date_format("published", "EEE").alias("weekday"),
        F.datediff("dump_date", "published").alias("age_days"),
    )


def servings(yield_text) -> F.Column:
    """Number of servings from free-text yield; NULL when the text says something else.

    '4' gives 4, '6-8' gives 7, 'Serves 4' and '4 servings' (any case) give 4.
    """
    y = strip_blanks(yield_text)
    rng = r"^([0-9]+)-([0-9]+)\z"
    serves = r"(?i)^serves\s+([0-9]+)\z"
    n_servings = r"(?i)^([0-9]+)\s+servings\z"
    return (
        F.when(y.rlike(r"^[0-9]+\z"), y.try_cast("double"))
        .when(y.rlike(rng), (F.regexp_extract(y, rng, 1).try_cast("double")
                             + F.regexp_extract(y, rng, 2).try_cast("double")) / 2.0)
        .when(y.rlike(serves), F.regexp_extract(y, serves, 1).try_cast("double"))
        .when(y.rlike(n_servings), F.regexp_extract(y, n_servings, 1).try_cast("double"))
    )


def servings_parse(spark: SparkSession, root: str) -> DataFrame:
    """Servings from the yield text and cook minutes per serving; odd text gives NULL, never an error."""
    lines = with_minutes(distinct_lines(recipe_dump(spark, root)), {"_cook": "cookTime"}, gated=False)
    lines = lines.withColumn("servings", servings("recipeYield"))
    per = F.when(F.col("servings") != 0, F.col("_cook") / F.col("servings"))
    return lines.select("file_id", "line_no", "servings", per.alias("minutes_per_serving"))


SERVINGS_PARSE_SQL = f"""
WITH {DUCKDB_LINES}, y AS (
  SELECT file_id, line_no, {duckdb_minutes('cookTime')} AS cook,
         regexp_replace(recipeYield, '^\\s+|\\s+$', '', 'g') AS t FROM lines),
s AS (
  SELECT file_id, line_no, cook, CASE
    WHEN regexp_matches(t, '^[0-9]+$') THEN t::DOUBLE
    WHEN regexp_matches(t, '^[0-9]+-[0-9]+$') THEN (split_part(t, '-', 1)::DOUBLE + split_part(t, '-', 2)::DOUBLE) / 2
    WHEN regexp_matches(t, '^(?i)serves\\s+[0-9]+$') THEN regexp_extract(t, '([0-9]+)$', 1)::DOUBLE
    WHEN regexp_matches(t, '^(?i)[0-9]+\\s+servings$') THEN regexp_extract(t, '^([0-9]+)', 1)::DOUBLE
  END AS servings FROM y)
SELECT file_id, line_no, servings, CASE WHEN servings <> 0 THEN cook / servings END AS minutes_per_serving FROM s
"""


PUBLISH_DATE_PARSE_SQL = f"""
WITH {DUCKDB_LINES}, p AS (
  SELECT file_id, line_no, dump_date,
    CASE WHEN regexp_matches(datePublished, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AND substr(datePublished, 1, 4) <> '0000'
         THEN try_strptime(datePublished, '%Y-%m-%d')::DATE END AS published FROM lines)
SELECT file_id, line_no, published, year(published)::INT AS year, strftime(published, '%a') AS weekday,
       (dump_date - published)::INT AS age_days FROM p
"""


def quick_dinner_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Quick, pictured dinners dumped in late 2019, by a compound predicate over several columns.

    The day range and the cook-time list are pushed down to the Parquet scan.
    """
    dump = recipe_dump(spark, root)
    cond = (
        F.col("dump_date").between(F.lit("2019-10-01").cast("date"), F.lit("2019-12-31").cast("date"))
        & F.col("cookTime").isin("PT10M", "PT15M", "PT20M", "PT25M")
        & F.col("prepTime").isNotNull() & (F.col("prepTime") != "PT")
        & has_text("image")
        & (F.col("recipeYield").isNull() | (F.col("recipeYield") != ""))
        & F.col("url").rlike(r"[0-9]\z")
    )
    return dump.where(cond).select("file_id", "line_no", "url").distinct()


QUICK_DINNER_CANDIDATES_SQL = """
SELECT DISTINCT file_id, line_no, url FROM recipe_dump
WHERE dump_date BETWEEN DATE '2019-10-01' AND DATE '2019-12-31'
  AND cookTime IN ('PT10M', 'PT15M', 'PT20M', 'PT25M')
  AND prepTime IS NOT NULL AND prepTime <> 'PT'
  AND image IS NOT NULL AND image <> ''
  AND (recipeYield IS NULL OR recipeYield <> '')
  AND regexp_matches(url, '[0-9]$')
"""


def beef_recipe_filter(spark: SparkSession, root: str) -> DataFrame:
    """Dump rows whose ingredients contain 'beef' or 'Beef' (the report's first step)."""
    dump = recipe_dump(spark, root)
    return dump.where(contains_any("ingredients", BEEF_KEYWORDS)).select("file_id", "line_no", "url", "ingredients")


BEEF_RECIPE_FILTER_SQL = """
SELECT file_id, line_no, url, ingredients FROM recipe_dump
WHERE contains(ingredients, 'beef') OR contains(ingredients, 'Beef')
"""


def typed_lines(dump: DataFrame) -> DataFrame:
    """Dump lines with the yield as an INT, the publication day as a DATE and a picture flag."""
    whole_number = r"^\s*[0-9]+\s*\z"
    return dump.select(
        "file_id",
        "line_no",
        "name",
        "url",
        "cookTime",
        "prepTime",
        F.when(F.col("recipeYield").rlike(whole_number), strip_blanks("recipeYield").try_cast("int")).alias("servings"),
        strict_date("datePublished").alias("published"),
        has_text("image").alias("has_image"),
    )


def dump_scan_typed(spark: SparkSession, root: str) -> DataFrame:
    """Read the dump under its declared schema and type the yield and the publication day."""
    dump = read_table(spark, table_path(root, "recipe_dump"), "parquet", schema=DUMP_SCHEMA)
    return typed_lines(dump)


DUMP_SCAN_TYPED_SQL = """
SELECT file_id, line_no, name, url, cookTime, prepTime,
  CASE WHEN regexp_matches(recipeYield, '^\\s*[0-9]+\\s*$') THEN try_cast(trim(recipeYield) AS INT) END AS servings,
  CASE WHEN regexp_matches(datePublished, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND substr(datePublished, 1, 4) <> '0000'
       THEN try_strptime(datePublished, '%Y-%m-%d')::DATE END AS published,
  coalesce(image <> '', false) AS has_image
FROM recipe_dump
"""


INGREDIENT_ARRAYS_SQL = f"""
WITH {DUCKDB_CURRENT}, i AS (
  SELECT url, CASE WHEN ingredients IS NOT NULL THEN
    list_filter(list_transform(string_split(ingredients, chr(10)), lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')),
                lambda x: x <> '') END AS items
  FROM current_version)
SELECT url, items, len(items)::INT AS n_items,
  CASE WHEN items IS NOT NULL THEN
    coalesce(list_bool_or(list_transform(items, lambda x: contains(x, 'beef') OR contains(x, 'Beef'))), false) END AS has_beef,
  CASE WHEN items IS NOT NULL THEN
    list_sort(list_distinct(flatten(list_transform(items, lambda x: regexp_extract_all(lower(x), '\\pL+'))))) END AS words
FROM i
"""
