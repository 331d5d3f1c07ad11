"""From raw documents to packed training sequences, in five stages.

``STAGES`` lists name and function of each stage. A function takes the session, the documents that
the stage before kept and the folder of tables, and returns a DataFrame. ``run`` writes each result
as Parquet to the shared folder and reads it again, so that no stage repeats the work of another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from multimodel.llm import mixing, near_duplicates, packing, quality_classifier, repeated_passages
from multimodel.session import new_location
from multimodel.sources.sinks import write_table
from multimodel.sources.tables import table_path

#: Documents with a lower probability of good quality go.
LEAST_QUALITY = 0.3
#: Percent of their shingles that near-duplicates share at least.
NEAR_PERCENT = 80
#: Texts that Spark hands to a Python worker at once. Both sides hold several copies of them.
BATCH_BYTES = "4m"


def _small_batches(spark: SparkSession) -> None:
    """Let the session bound Arrow batches by bytes, since ten thousand long texts fill an executor's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    _small_batches(spark)
    return quality_classifier.keep(docs, quality_classifier.fit_quality(spark, sf_dir, docs), LEAST_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    _small_batches(spark)
    return near_duplicates.keep_one(docs, percent=NEAR_PERCENT)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds too, and count the characters anew."""
    _small_batches(spark)
    return repeated_passages.remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop or repeat documents so that each source gets its share of words."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and fill sequences of 4096 tokens with their pieces."""
    _small_batches(spark)
    return packing.packed_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the last stage's rows."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), new_location(spark, f"corpus-{name.replace(' ', '-')}"))
    return docs
