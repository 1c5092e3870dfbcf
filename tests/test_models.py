"""Learned estimates, judged on held-out recipes against trivial baselines."""

from __future__ import annotations

from pyspark.sql import functions as F

from larder.plans import models
from larder.sources.tables import recipe_dump


def test_cook_time_estimates_not_worse_than_mean(spark, sf001):
    feats = models.recipe_features(recipe_dump(spark, sf001)).cache()
    known = feats.where(F.col("cook_minutes").isNotNull() & (F.col("cook_minutes") >= 0))
    train, test = known.randomSplit([0.8, 0.2], seed=3)
    model = models.fit_cook_time_model(train)
    mean = train.select(F.avg(F.log1p("cook_minutes"))).first()[0]
    err = models.estimate_cook_minutes(model, test).select(
        F.sqrt(F.avg((F.log1p("estimated_cook_minutes") - F.log1p("cook_minutes")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(mean) - F.log1p("cook_minutes")) ** 2)).alias("mean"),
    ).first()
    assert err.model <= 1.05 * err.mean
    out = models.missing_cook_time_model(spark, sf001)
    assert out.where(F.col("estimated_cook_minutes").isNull() | (F.col("estimated_cook_minutes") < 0)).count() == 0
    assert out.count() == feats.where(F.col("cook_minutes").isNull()).count()


def test_difficulty_classifier_not_worse_than_majority(spark, sf001):
    feats = models.recipe_features(recipe_dump(spark, sf001)).cache()
    labelled = models.labelled_difficulty(feats)
    train, test = labelled.randomSplit([0.8, 0.2], seed=3)
    model = models.fit_difficulty_model(train)
    majority = train.groupBy("difficulty").count().orderBy(F.desc("count")).first()[0]
    scores = models.predict_difficulty(model, test).select(
        F.avg((F.col("predicted_difficulty") == F.col("difficulty")).cast("double")).alias("acc"),
        F.avg((F.col("difficulty") == majority).cast("double")).alias("base"),
    ).first()
    assert scores.acc >= scores.base - 0.05
    out = models.difficulty_from_ingredients(spark, sf001)
    assert out.count() == feats.count()
    assert out.where(~F.col("predicted_difficulty").isin("easy", "medium", "hard")).count() == 0


def test_models_learn_a_clear_signal(spark):
    """Made-up recipes whose words tell their times: both models must be far better than the trivial guess."""
    feats = spark.range(300).selectExpr(
        "concat('u', id) AS url", "element_at(array('quick salad', 'baked pasta', 'slow roast'), CAST(id % 3 AS INT) + 1) AS title",
        "element_at(array('lettuce', 'noodles', 'brisket'), CAST(id % 3 AS INT) + 1) AS ingredients_text", "4.0D AS servings",
        "0.0D AS servings_missing", "element_at(array(5.0D, 45.0D, 240.0D), CAST(id % 3 AS INT) + 1) AS cook_minutes"
    ).withColumn("total_minutes", F.col("cook_minutes"))
    train, test = feats.where("substr(url, 2) < 200"), feats.where("substr(url, 2) >= 200")
    close = models.estimate_cook_minutes(models.fit_cook_time_model(train), test).where(
        F.abs(F.log1p("estimated_cook_minutes") - F.log1p("cook_minutes")) < 0.7)
    assert close.count() == test.count() == 100
    labels = models.predict_difficulty(models.fit_difficulty_model(train), models.labelled_difficulty(test))
    assert labels.where("predicted_difficulty <> difficulty").count() == 0
