"""Jobs over a folder of corpus tables: documents and embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import (
    byte_pairs,
    centroids,
    credentials,
    fingerprints,
    host_quality,
    languages,
    near_copies,
    near_vectors,
    packing,
    passages,
    shards,
    token_counts,
    whitening,
)
from tillroll.llm.vocabularies import tokenizer_file


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def owner_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, with owner-specific opaque strings."""
    return credentials.secret_report(documents(spark, root))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document in passages of 35 words that occur again."""
    return passages.repeated_passage_report(documents(spark, root), width=35)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document against a context of 2048 tokens."""
    return token_counts.token_count_report(documents(spark, root), tokenizer_file("word_bpe_49k.json"), limit=2048)


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose four-word shingles agree by 0.85."""
    return near_copies.near_copy_report(documents(spark, root))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document and its host."""
    return host_quality.quality_report(documents(spark, root))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    return shards.shard_report(documents(spark, root), shards=24)


def near_vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings whose cosine is 0.95 or more."""
    return near_vectors.link_near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), threshold=0.95)


def document_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's byte-pair tokens and of their decoding."""
    return byte_pairs.encoding_report(documents(spark, root), tokenizer_file("byte_bpe_50k.tiktoken"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    return languages.language_report(documents(spark, root))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packing.pack_documents(documents(spark, root), tokenizer_file("byte_bpe_50k.json"), capacity=1024, end=2)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of an edited version of each."""
    return fingerprints.fingerprint_report(documents(spark, root))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings of 64 numbers in 40 clusters after five rounds."""
    return centroids.cluster_report(spark.read.parquet(f"{root}/embeddings.parquet"), k=40, rounds=5)


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on their first eight principal components, scaled to equal variance."""
    return whitening.whitening_report(spark.read.parquet(f"{root}/embeddings.parquet"), components=8)
