"""The corpus pipeline: from raw documents to token files for training.

Each stage takes (spark, docs, data folder) and returns a frame, which is written
as Parquet and read again as the next stage's documents. All stages but the last
keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pressledger.llm import decontamination, mixing, quality, simhash, token_files
from pressledger.llm.tables import read_table, stored
from pressledger.llm.tokens import default_tokenizer


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.good_documents(docs, read_table(spark, data_dir, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each near-duplicate group."""
    return simhash.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontamination.without_benchmark_items(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop and repeat documents so that sources meet their targets, in training order."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents in their stored order and return the token table: ``place``, ``doc_id``, ``start``, ``n_tokens``, ``tokens``.

    The stored order is the training order, in which a document may appear more than once.
    """
    return token_files.encode_in_stored_order(docs, default_tokenizer())


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token files", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
