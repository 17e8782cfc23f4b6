"""Each operator applied to a whole table of a folder, as ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgraph.llm import (bpe, decontaminate, hosts, language, licences, neighbours, pii, quality, sharding, simhash,
                           token_counts)
from textgraph.llm.batches import held_out
from textgraph.sources.tables import load_table

SHARDS = 40

#: Tokens that a training sequence holds.
CONTEXT = 4096

#: Hosts and paths that are allowed or blocked outright.
URL_RULES = (
    hosts.UrlRule("org", "/", True),
    hosts.UrlRule("example.org", "/es/", False),
    hosts.UrlRule("example.org", "/en/1", False),
    hosts.UrlRule("com", "/fr/", True),
    hosts.UrlRule("com", "/de/", False),
)


def rank_file() -> str:
    """The table of byte-pair ranks in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def piece_model() -> str:
    """The tokenizer of word pieces in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot, in 40 shards of near equal bytes that part no equal texts."""
    placed = sharding.shard_by_bytes(load_table(spark, folder, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: fixed-format personal data counted by kind, and the places of all that was found."""
    docs = load_table(spark, folder, "documents")
    found = pii.find_personal_data(docs, pii.learn_patterns(docs))
    fixed = F.filter("spans", lambda s: s["fixed"])
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(fixed, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(places(fixed), 256).alias("base_sha256"),
                        places(F.col("spans")).alias("spans"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents, and lines of documents, that are a known licence or licence notice."""
    return licences.find_licences(load_table(spark, folder, "documents"), licences.known_licences(spark))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, with the fifth that training never saw marked."""
    docs = load_table(spark, folder, "documents")
    model = quality.train_quality(docs, load_table(spark, folder, "labels"))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= quality.ACCEPTED_FROM).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    return neighbours.nearest_neighbours(load_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of tokens, and digests of its token ids and of the bytes they decode to."""
    ranks = bpe.read_ranks(spark, rank_file())
    tokens = bpe.encode_texts(load_table(spark, folder, "documents"), ranks, decoded=True)
    return tokens.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
                         F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest id of its group of near-duplicates."""
    found = simhash.near_duplicates(load_table(spark, folder, "documents"))
    return found.select("doc_id", "fingerprint", "component_id")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's verdict by url rules or, where none fits, by its host's trust."""
    return hosts.judge_pages(load_table(spark, folder, "pages"), URL_RULES)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in documents: which, where, and with how many edits."""
    return decontaminate.find_passages(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language, learned from the other four fifths."""
    docs = load_table(spark, folder, "documents")
    model = language.train_languages(docs.where(~held_out("doc_id")))
    return language.predict_languages(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def document_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's bytes and tokens, and whether it is longer than a training sequence."""
    return token_counts.count_tokens(load_table(spark, folder, "documents"), token_counts.read_model(spark, piece_model()), CONTEXT)
