"""From raw documents to token shards: the cleaning and mixing steps of a training corpus, in order.

Every stage is a function of (spark, docs, data_dir). It takes what the stage
before it kept and, but for the last, returns the columns of ``documents``. Each
result is stored as Parquet before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedlake.llm import contamination, mixture, near_duplicates, quality_classifier, token_store
from feedlake.session import materialize


def keep_clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality_classifier.drop_junk(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return contamination.drop_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw blocks of all sources by weight; text comes back in pieces, some of them more than once."""
    return mixture.mixed_documents(docs, mixture.repeating_weights(docs))


def write_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token ids to indexed shards, and list what each document became."""
    return token_store.store_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_clean),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", keep_unseen),
    ("source mixture", mix),
    ("token shards", write_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
