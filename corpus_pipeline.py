"""Turn raw documents into packed training sequences, one written stage after the other."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.frames import join_dimension
from tillroll.llm import credentials, languages, near_copies, packing, passages
from tillroll.llm.vocabularies import tokenizer_file
from tillroll.plans.workspace import Workspace


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones show.

    Null texts, texts without a letter and noise go, such as dumps of digits, keys or random
    letters; so do texts in languages without a labelled document. The shorter a text, the
    less evidence it needs, so very short ones only go without a letter.
    """
    return languages.in_known_language(docs, languages.train_language_model(docs))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near-copies, the document with the smallest doc_id, null as largest.

    Rows are told apart by doc_id and text together, so a doc_id that stands for several
    texts loses only those that are copies. Rows that repeat both stay once.
    """
    docs = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    work = Workspace(spark, "near-copy-stage")
    groups = work.save(near_copies.link_near_copies(docs, key="_row"), "groups")
    named = groups.select("_row", "component_id").distinct().join(docs.select("_row", "doc_id").distinct(), "_row")
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    first = work.save(named.groupBy("component_id").agg(least.alias("least")).select("least._row"), "first")
    kept = join_dimension(docs, groups.select("_row").distinct().join(first, "_row", "left_anti"), "_row", "left_anti")
    again = groups.groupBy("_row").count().filter("count > 1").select("_row")
    if again.isEmpty():
        return kept.drop("_row")
    single = join_dimension(kept, again, "_row", "left_anti")
    return single.unionByName(join_dimension(kept, again, "_row", "left_semi").dropDuplicates(["_row"])).drop("_row")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document without the passages of 50 words that occur again; n_chars follows."""
    cut = passages.remove_repeated_passages(docs, width=50)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its secrets masked; n_chars follows."""
    masked = credentials.mask_secrets(docs, "source", "doc_id")
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their places in sequences of 1024 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("known_language", known_language),
    ("one_of_near_copies", one_of_near_copies),
    ("without_repeated_passages", without_repeated_passages),
    ("without_secrets", without_secrets),
    ("packed", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in sf_dir; each is written and read again."""
    work = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, sf_dir), name)
    return docs
