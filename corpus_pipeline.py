"""From raw documents to a weighted training corpus.

``STAGES`` run in order, each on the written result of the one before: documents
of poor quality go, one of each class of near copies stays, documents with
benchmark passages go, personal values get pseudonyms, and every document gets
the rate at which it enters a mix with target shares of languages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardbook.llm import contamination, mixing, near_copies, pseudonyms, quality
from wardbook.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near copies."""
    return near_copies.one_of_each_class(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any window of ten consecutive benchmark words."""
    return contamination.clean_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def hide_personal_values(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms in place of personal values."""
    return pseudonyms.with_pseudonyms(docs, pseudonyms.pseudonym_key(spark))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the rate and the copies at which they enter the mix."""
    return mixing.mix_languages(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_copy),
    ("benchmark decontamination", drop_contaminated),
    ("personal values", hide_personal_values),
    ("mixing to target weights", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each stage's result is a table in the shared scratch folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
