"""Prepares a corpus for training: from raw documents to token ids.

Each stage takes the documents its predecessor kept, as ``(spark, docs, folder)``, and
returns a DataFrame that is written and read again before the next one starts, so a lost
executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textgraph.llm import bpe, decontaminate, pii, quality, simhash
from textgraph.llm.queries import rank_file
from textgraph.session import work_dir
from textgraph.sources.tables import load_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from ``labels``."""
    return quality.keep_accepted(docs, quality.train_quality(docs, load_table(spark, folder, "labels")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of ``benchmark``."""
    return decontaminate.drop_contaminated(docs, load_table(spark, folder, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return pii.redact_personal_data(docs, pii.learn_patterns(docs))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, with the bytes that they decode to: ``doc_id, token_ids, decoded``."""
    return bpe.encode_texts(docs, bpe.read_ranks(spark, rank_file()), decoded=True)


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_passages),
    ("personal_data", hide_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``; intermediate tables go to the checkpoint folder."""
    docs = load_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
