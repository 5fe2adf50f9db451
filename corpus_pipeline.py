"""From raw documents to a training mix: filter, deduplicate, decontaminate, mask and mix.

``run(spark, data_root)`` applies the stages in order.  Each stage's result is written to
the shared folder and read back as the next one's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.decontamination import benchmark_passages
from gridspark.llm.mixing import mix_sources
from gridspark.llm.near_duplicates import one_of_each_group
from gridspark.llm.quality import ACCEPT_FROM, fit_quality, quality_column
from gridspark.llm.secrets import mask_secrets
from gridspark.llm.tables import read_table, row_key, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    model = fit_quality(docs, read_table(spark, data_root, "labels"))
    return docs.where(quality_column(model)("text") >= ACCEPT_FROM)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates."""
    return one_of_each_group(docs, shingle_words=3, max_bits=3)


def drop_leaked_documents(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    named = docs.select(row_key().alias("doc_id"), "text")
    leaked = benchmark_passages(named, read_table(spark, data_root, "benchmark")).select(F.col("doc_id").alias("leaked")).distinct()
    return docs.join(leaked, row_key() == leaked["leaked"], "left_anti")


def mask_document_secrets(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Replaces secrets in the texts; every document stays, with its new length."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_documents(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """The documents that the mix takes; ``passes`` says how many times each is used.

    Equal rows, id included, are used equally often.  A column ``passes`` of ``docs`` is replaced.
    """
    mix = mix_sources(docs.select(row_key().alias("doc_id"), "source", "text")).where("taken > 0")
    passes = mix.groupBy(F.col("doc_id").alias("taken_key")).agg(
        F.max(F.col("taken") / F.col("size")).cast("int").alias("passes"))
    return docs.drop("passes").join(passes, row_key() == passes["taken_key"]).drop(passes["taken_key"])


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaked_documents),
    ("secrets", mask_document_secrets),
    ("source mix", mix_documents),
]


def run(spark: SparkSession, data_root: str) -> DataFrame:
    """All stages over the stored documents; returns the mixed documents."""
    docs = read_table(spark, data_root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_root), f"corpus-{name.replace(' ', '-')}")
    return docs
