"""Clean a document table for language-model training: each stage filters what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agrospark.llm import byte_bpe, contamination, exact_copies, jobs, near_copies, toxicity
from agrospark.session import materialize
from agrospark.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    labels = read_table(spark, sf_dir, "labels").where(jobs.in_training_part())
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_copies.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_copies.drop_near_copies(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    return contamination.drop_contaminated(docs, contamination.benchmark_blocks(read_table(spark, sf_dir, "benchmark")))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    found = byte_bpe.encode_texts(docs, jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return found.select("doc_id", "n_tokens", "ids", found["decoded"].cast("string").alias("text"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmark),
    ("token ids", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored and read again by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
