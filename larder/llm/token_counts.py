"""Exact token length histogram of a corpus, and what it says about every context limit."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.frames import corpus_table, saved
from larder.llm.tokens import ENCODED_BYTES, default_vocabulary, encoded
from larder.llm.words import slices

# Lengths are summed in blocks first, so that no task holds the whole histogram.
BLOCK = 1024


def token_lengths(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """(tokens): the encoded length of each row's text; a null text has none."""

    @F.arrow_udf("long")
    def length(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([len(ids) // 4 for part in slices(texts, ENCODED_BYTES) for ids in encoded(part, vocabulary)], np.int64))

    return docs.select(length(text).alias("tokens"))


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per length that occurs, each read as a context limit.

    ``docs`` documents are exactly that long and ``docs_over`` longer;
    ``tokens_upto`` and ``tokens_over`` are the tokens of those up to the limit
    and above it; ``truncated_total`` is what is left when every document is
    cut at the limit; ``quantile`` is the share of documents that fit.  The
    longest length's row holds the corpus totals.  An empty table gives none.
    """
    counts = saved(lengths.groupBy("tokens").agg(F.count("*").alias("docs")).withColumn("block", F.floor(F.col("tokens") / BLOCK)))
    sums = [F.sum("docs").alias("d"), F.sum(F.col("docs") * F.col("tokens")).alias("t")]
    blocks = counts.groupBy("block").agg(*sums)
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    above = blocks.select(
        "block", *[F.coalesce(F.sum(c).over(later), F.lit(0)).alias(f"{c}_later") for c in "dt"],
        *[F.sum(c).over(every).alias(f"{c}_all") for c in "dt"])
    inside = Window.partitionBy("block").orderBy(F.desc("tokens")).rowsBetween(Window.unboundedPreceding, -1)
    over = lambda x, c: F.coalesce(F.sum(x).over(inside), F.lit(0)) + F.col(f"{c}_later")
    return (
        counts.join(above, "block")
        .withColumn("docs_over", over(F.col("docs"), "d"))
        .withColumn("tokens_over", over(F.col("docs") * F.col("tokens"), "t"))
        .select(
            "tokens", "docs", "docs_over", (F.col("t_all") - F.col("tokens_over")).alias("tokens_upto"), "tokens_over",
            (F.col("t_all") - F.col("tokens_over") + F.col("docs_over") * F.col("tokens")).alias("truncated_total"),
            (1 - F.col("docs_over") / F.col("d_all")).alias("quantile"))
    )


def context_limits(spark: SparkSession, root: str) -> DataFrame:
    """What each context limit keeps of the corpus, to choose one and to know the token total."""
    return length_histogram(token_lengths(corpus_table(spark, root, "documents"), default_vocabulary()))
