"""The corpus operators applied to the tables of a folder, with the settings used in production.

Each job is ``job(spark, folder)``. Tokenizer files are looked up in the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.bpe import bpe_round_trip
from revlens.llm.clustering import cluster_vectors
from revlens.llm.jaccard_join import similar_documents
from revlens.llm.licenses import scan_licenses
from revlens.llm.near_duplicates import near_duplicates
from revlens.llm.nearest_neighbours import nearest_neighbours
from revlens.llm.packing import pack_documents
from revlens.llm.quality_classifier import score_quality
from revlens.llm.quality_rules import apply_quality_rules
from revlens.llm.sharding import assign_shards
from revlens.llm.storage import let_workers_import, work_folder
from revlens.llm.token_records import token_record_digest, write_token_records
from revlens.llm.toxicity import score_toxicity
from revlens.llm.whitening import whiten_vectors
from revlens.sources.tables import read_table


def byte_bpe_file() -> str:
    """The byte-level BPE vocabulary of 50,257 tokens."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    let_workers_import(spark)
    return read_table(spark, folder, name)


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize all documents into record files and describe each document as read back from them."""
    docs, target = _table(spark, folder, "documents"), work_folder(spark, "token-records")
    return token_record_digest(write_token_records(docs, target, byte_bpe_file()), target)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1,024 tokens."""
    return pack_documents(_table(spark, folder, "documents"), byte_bpe_file())


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(_table(spark, folder, "documents"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding."""
    return nearest_neighbours(_table(spark, folder, "embeddings"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and toxic passages of every document."""
    return score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded by the streaming transducer."""
    return bpe_round_trip(_table(spark, folder, "documents"), byte_bpe_file())


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document judged by risk-controlled quality rules."""
    return apply_quality_rules(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, with shard sizes at most one document apart."""
    placed = assign_shards(_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document states."""
    return scan_licenses(_table(spark, folder, "documents"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding after ten rounds around eight centroids."""
    return cluster_vectors(_table(spark, folder, "embeddings"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the eight leading principal components, scaled to variance 1."""
    return whiten_vectors(_table(spark, folder, "embeddings"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of documents at least 90 % alike that every document belongs to."""
    return similar_documents(_table(spark, folder, "documents"))
