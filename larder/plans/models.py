"""Learned estimates for recipes: missing cook times and difficulty from ingredients.

Both are Spark ML pipelines over each recipe's current version (one row per
url), so features are built and models fitted with distributed aggregations;
nothing is collected to one machine.  Text is tokenized and hashed into
sparse vectors, which keeps the feature space fixed however large the
vocabulary grows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.durations import difficulty, total_minutes, with_minutes
from larder.functions.text import squeeze_blanks
from larder.operators.latest import current_versions
from larder.plans.catalog import servings
from larder.sources.tables import recipe_dump

# Hashed text features per column; fixed, so model size does not grow with the vocabulary.
TEXT_FEATURES = 1 << 12


def recipe_features(dump: DataFrame) -> DataFrame:
    """Current recipes with their title, ingredients, servings and valid cook / total minutes."""
    cur = current_versions(dump, ["name", "ingredients", "recipeYield", "cookTime", "prepTime"])
    cur = with_minutes(cur, {"cook_minutes": "cookTime", "prep_minutes": "prepTime"}, gated=False)
    return cur.select(
        "url",
        squeeze_blanks("name").alias("title"),
        F.coalesce("ingredients", F.lit("")).alias("ingredients_text"),
        F.coalesce(servings("recipeYield"), F.lit(0.0)).alias("servings"),
        servings("recipeYield").isNull().cast("double").alias("servings_missing"),
        "cookTime",
        "cook_minutes",
        total_minutes("cook_minutes", "prep_minutes").alias("total_minutes"),
    ).withColumn("title", F.coalesce("title", F.lit("")))


def _text_stages(column: str, prefix: str, idf: bool = False):
    tokens = RegexTokenizer(inputCol=column, outputCol=f"{prefix}_tokens", pattern=r"[^\p{L}]+", toLowercase=True)
    tf = HashingTF(inputCol=f"{prefix}_tokens", outputCol=f"{prefix}_tf", numFeatures=TEXT_FEATURES)
    stages = [tokens, tf]
    if idf:
        stages.append(IDF(inputCol=f"{prefix}_tf", outputCol=f"{prefix}_vec", minDocFreq=2))
    return stages, (f"{prefix}_vec" if idf else f"{prefix}_tf")


def cook_time_pipeline() -> Pipeline:
    """Regression of log(1 + cook minutes) on title words, ingredient words and servings."""
    title_stages, title_vec = _text_stages("title", "title")
    ingr_stages, ingr_vec = _text_stages("ingredients_text", "ingr")
    assemble = VectorAssembler(inputCols=[title_vec, ingr_vec, "servings", "servings_missing"], outputCol="features")
    reg = LinearRegression(featuresCol="features", labelCol="log_cook", predictionCol="log_estimate",
                           regParam=0.5, elasticNetParam=0.0, maxIter=20)
    return Pipeline(stages=[*title_stages, *ingr_stages, assemble, reg])


def fit_cook_time_model(features: DataFrame) -> PipelineModel:
    """Fit on recipes with a valid, non-negative cook time."""
    known = features.where(F.col("cook_minutes").isNotNull() & (F.col("cook_minutes") >= 0))
    return cook_time_pipeline().fit(known.withColumn("log_cook", F.log1p("cook_minutes")))


def estimate_cook_minutes(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.withColumn("estimated_cook_minutes", F.greatest(F.expm1("log_estimate"), F.lit(0.0)))


def missing_cook_time_model(spark: SparkSession, root: str) -> DataFrame:
    """Estimated cook minutes for current recipes whose cook time is missing or invalid."""
    features = recipe_features(recipe_dump(spark, root))
    model = fit_cook_time_model(features)
    missing = features.where(F.col("cook_minutes").isNull())
    return estimate_cook_minutes(model, missing).select(
        "url", "title", "cookTime", F.col("estimated_cook_minutes").cast("double")
    )


def difficulty_pipeline() -> Pipeline:
    """Multinomial logistic regression of difficulty on TF-IDF ingredient words."""
    ingr_stages, ingr_vec = _text_stages("ingredients_text", "ingr", idf=True)
    label = StringIndexer(inputCol="difficulty", outputCol="label", handleInvalid="error")
    clf = LogisticRegression(featuresCol=ingr_vec, labelCol="label", family="multinomial", regParam=0.1,
                             maxIter=30)
    return Pipeline(stages=[label, *ingr_stages, clf])


def labelled_difficulty(features: DataFrame) -> DataFrame:
    """Recipes with a difficulty known from valid cook and prep times."""
    return features.where(F.col("total_minutes").isNotNull()).withColumn(
        "difficulty", difficulty("total_minutes")
    )


def fit_difficulty_model(features: DataFrame) -> PipelineModel:
    return difficulty_pipeline().fit(labelled_difficulty(features))


def predict_difficulty(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Predicted label and its probability; the label indexer is only needed for fitting."""
    labels = model.stages[0].labels
    scored = PipelineModel(stages=model.stages[1:]).transform(features)
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_difficulty", labels=labels)
    return to_label.transform(scored).withColumn("confidence", F.array_max(vector_to_array("probability")))


def difficulty_from_ingredients(spark: SparkSession, root: str) -> DataFrame:
    """Predicted difficulty of every current recipe from its ingredient text, with the known label if any."""
    features = recipe_features(recipe_dump(spark, root))
    model = fit_difficulty_model(features)
    known = F.when(F.col("total_minutes").isNotNull(), difficulty("total_minutes"))
    scored = predict_difficulty(model, features)
    return scored.select("url", known.alias("known_difficulty"), "predicted_difficulty",
                         F.col("confidence").cast("double"))
