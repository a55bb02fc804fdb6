"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns those it keeps, with all their
columns; the last one returns sequences. Every result is written to the shared work folder and read
again, so a stage that fails is repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.llm import decontamination, packing, quality_rules, secret_scan, simhash
from feedlens.llm.documents import read_table
from feedlens.llm.text_encoder import tokenizer_path
from feedlens.session import fresh_dir


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that fail a quality rule."""
    return quality_rules.documents_kept(docs, policy="prose-1")


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates."""
    return simhash.one_of_each_group(docs, shingle_words=3, max_bits=2)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts out passages of benchmark items, and drops documents that are mostly made of them."""
    return decontamination.without_benchmark(docs, read_table(spark, tables_dir, "benchmark"), window=10, max_share=0.5)


def clean_of_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Masks credentials."""
    return secret_scan.without_secrets(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, in pieces with their places in sequences of 4,096 tokens."""
    return packing.pack(docs, tokenizer_path("word_bpe_49k.json"), end_id=2, capacity=4096, most_stems=300_000)


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("benchmark decontamination", clean_of_benchmarks),
    ("secret scan", clean_of_secrets),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the table of documents."""
    path = fresh_dir(spark, "corpus-pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, tables_dir)
        result.write.parquet(f"{path}/{number}")
        docs = spark.read.schema(result.schema).parquet(f"{path}/{number}")
    return docs
