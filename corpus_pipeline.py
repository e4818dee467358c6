"""Prepare a corpus for training, from stored documents to a mix in training order.

Texts of poor quality go, one document of each group of near duplicates stays,
documents that give away benchmark items go, personal values are replaced by
pseudonyms, and what is left is mixed by source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm import benchmark_leaks, curriculum, near_duplicates, pseudonyms, quality
from stockroom.session import join_path, new_run_dir


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.keep_good(docs)


def without_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_duplicates.drop_duplicates(docs)


def without_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    benchmark = spark.read.parquet(join_path(folder, "benchmark.parquet"))
    return benchmark_leaks.drop_leaks(docs, benchmark_leaks.split_items(benchmark))


def with_pseudonyms(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pseudonyms.pseudonymize(docs, pseudonyms.session_key(spark))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row for each copy of a document that the mix takes, in training order, with its ``place`` in training.

    All columns are kept, but for one that is itself named ``place``.
    """
    key = F.xxhash64("doc_id", "text").alias("key")
    places = (curriculum.mix_by_schedule(docs.select(key, "text", "source"), curriculum.default_schedule(docs), id_column="key")
              .select(F.col("id").alias("key"), "places").dropDuplicates(["key"]))
    rows = docs.select(key, "doc_id", F.struct(*[c for c in docs.columns if c != "place"]).alias("row"))
    return curriculum.training_order(rows.join(places, "key"), "doc_id").select("row.*", "place")


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", without_duplicates),
    ("benchmark_leaks", without_leaks),
    ("pseudonyms", with_pseudonyms),
    ("mix", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents, each to what the one before wrote."""
    docs, out = spark.read.parquet(join_path(folder, "documents.parquet")), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(join_path(out, name))
        docs = spark.read.parquet(join_path(out, name))
    return docs
