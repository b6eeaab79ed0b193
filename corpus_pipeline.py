"""Turning raw documents into a training corpus.

Each stage takes the documents that the one before it kept and is written to the shared
folder before the next one reads it, so a lost executor never repeats a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from calibra.llm import contamination, mixing, personal_data, quality, similarity
from calibra.session import fresh_dir
from calibra.sources.tables import load


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules, weighted by their estimated accuracy, call good."""
    return quality.keep_good(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return similarity.keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a telling share of benchmark passages."""
    return contamination.drop_contaminated(docs, load(spark, data_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.sanitise(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The corpus with every source at its target weight; repeated documents are numbered."""
    return mixing.draw_mix(docs)


STAGES = [
    ("quality rules", good_quality),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmarks),
    ("personal data", without_personal_data),
    ("source weights", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the mixed corpus."""
    folder = fresh_dir(spark, "corpus")
    docs = load(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
