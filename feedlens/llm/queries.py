"""The corpus jobs over a folder of tables, with the settings they run with in production.

Each takes (spark, tables_dir) and returns a DataFrame with a row for each document unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.llm import (
    decontamination,
    language_model,
    lexical_search,
    license_scan,
    line_dedup,
    merkle_manifest,
    packing,
    personal_data,
    quality_rules,
    secret_scan,
    simhash,
    token_counts,
    token_files,
)
from feedlens.llm.documents import read_table
from feedlens.llm.text_encoder import tokenizer_path
from feedlens.session import fresh_dir


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the corpus as token files and reads back each document's place, length and checksum."""
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_path("word_bpe_49k.json"), end_id=1)
    return token_files.token_digests(spark, path)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packs the corpus into sequences of 4,096 tokens: a row for each piece of a document, without its ids."""
    docs = read_table(spark, tables_dir, "documents")
    return packing.pack(docs, tokenizer_path("word_bpe_49k.json"), end_id=2, capacity=4096, with_token_ids=False)


def token_counts_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and which ones exceed a context of 4,096 tokens."""
    return token_counts.token_counts(read_table(spark, tables_dir, "documents"), tokenizer_path("piece_bpe_32k.model"), limit=4096)


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2, seed=42)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in runs of 10 words that a benchmark item has too."""
    return decontamination.contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), window=10)


def quality_verdicts(spark: SparkSession, tables_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Quality measurements, failed rules and verdict for every document.

    The ledger stays in ``ledger_path``, a new folder, where other policies and ``rule_ablation`` find it.
    """
    rows = quality_rules.stored_ledger(read_table(spark, tables_dir, "documents"), ledger_path or fresh_dir(spark, "quality-ledger"))
    return quality_rules.verdicts(rows, policy="prose-1")


def rule_ablation(spark: SparkSession, ledger_path: str, policy: str = "prose-1") -> DataFrame:
    """What each rule of a policy contributes, from a stored ledger: a row for each rule."""
    return quality_rules.ablation(spark.read.parquet(ledger_path), policy)


def secrets_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document, by pattern and by learned format."""
    return secret_scan.scan(read_table(spark, tables_dir, "documents"), most_examples=2000)


def licenses_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return license_scan.scan(read_table(spark, tables_dir, "documents"), least=0.8)


def personal_data_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses, card numbers and phone numbers in every document."""
    return personal_data.scan(read_table(spark, tables_dir, "documents"), most_documents=2000, least=0.9)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under a model of the corpus, which learns from six sevenths of it."""
    return language_model.score(read_table(spark, tables_dir, "documents"))


def line_dedup_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which lines every document loses because at least five documents share them and a later one keeps them."""
    return line_dedup.line_digests(read_table(spark, tables_dir, "documents"), min_chars=40, min_docs=5)


def manifest_verification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's proof in a Merkle manifest, checked after half of the texts lost their line breaks."""
    return merkle_manifest.verify_joined_lines(read_table(spark, tables_dir, "documents"), fanout=3)


def documents_for_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 documents that match the words of each benchmark item best."""
    return lexical_search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), top=10)
