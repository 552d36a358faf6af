"""Documents to training tokens: filter, de-duplicate, decontaminate, mix, encode.

Each stage takes ``(spark, docs, location)`` and returns what the next one works on. All but
the last return rows of ``documents`` with its columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txsentry.llm import contamination, mixing, quality, simhash, token_files
from txsentry.llm.encoding import vocabulary_path
from txsentry.llm.storage import fresh_path, stored


def good(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def unique(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_of_each(docs, shingle_words=3, max_bits=2)


def clean(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents without copies of benchmark items."""
    return contamination.keep_clean(docs, spark.read.parquet(f"{location}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents sampled to the sources' target weights; some appear twice."""
    return mixing.mixed(docs)


def encoded(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Write the documents' token ids to ORC files and return where each document lies."""
    path = fresh_path(spark, "training-tokens")
    token_files.write_orc(docs, path, vocabulary_path())
    return token_files.read_orc_index(spark, path)


STAGES = [("quality rules", good), ("near-duplicates", unique), ("benchmark leaks", clean), ("source mix", mixed), ("token files", encoded)]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each written before the next one reads it."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, location), name.replace(" ", "-"))
    return docs
