"""From raw documents to training sequences: the stages in order, and a function that runs them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.llm import mixing, packing, pii, quality, text_dedup
from larder.llm.frames import corpus_table
from larder.llm.tokens import default_vocabulary
from larder.session import work_dir

# Rows sent to Python at once.  Texts are long: Spark's default of 10,000 makes batches of tens of megabytes, of which
# every worker of an executor holds several copies.
BATCH_ROWS = 1000


def in_small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and whose host does; the others go."""
    in_small_batches(spark)
    return quality.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    in_small_batches(spark)
    return text_dedup.keep_one_copy(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data in their texts replaced by its kind."""
    in_small_batches(spark)
    return pii.mask_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that each source comes near its share of words; one drawn twice has two rows."""
    in_small_batches(spark)
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 4096 tokens."""
    in_small_batches(spark)
    return packing.pack_documents(docs, default_vocabulary())


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is saved and read by the next."""
    docs = corpus_table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
