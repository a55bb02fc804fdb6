"""Token files: a corpus as Parquet files of token ids in document order, read in parts.

Ids are dictionary-encoded lists, so a page holds them in as few bits as the vocabulary needs. Document
ids, positions and lengths are delta-encoded. Row groups are small and pages carry indexes: reading some
documents decodes their pages alone, and reading lengths or positions never touches the ids.

Repeated rows of a document are written one after the other, as documents of their own, and rows
without an id come first. A null text is an empty one. An empty table gives files without rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.documents import id_text_chunks, with_bytes
from feedlens.llm.text_encoder import text_encoder

#: ``start_in_part``: ids of the documents before it in the same part; ``part`` counts the files in order.
FILE_SCHEMA = "doc_id long, start_in_part long, n_tokens long, token_ids array<int>, part int"


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, row_group_mb: int = 32, page_kb: int = 256
) -> None:
    """Encodes every whole text, appends ``end_id``, and writes the ids in ascending order of doc_id."""
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for doc_ids, texts in id_text_chunks(batches):
            ids = [t + end for t in text_encoder(tokenizer.value).encode(texts)]
            ends = np.cumsum([0, *(len(t) // 4 for t in ids)])
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array(start + ends[:-1]), pa.array(np.diff(ends)), lists], ["doc_id", "start_in_part", "n_tokens", "token_ids"]
            )
            start += int(ends[-1])

    ordered = with_bytes(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    encoded = ordered.mapInArrow(encode, "doc_id long, start_in_part long, n_tokens long, token_ids array<int>")
    writer = encoded.withColumn("part", F.spark_partition_id()).write.option("parquet.writer.version", "PARQUET_2_0")
    for column in ("doc_id", "start_in_part", "n_tokens"):  # without a dictionary, this version writes deltas
        writer = writer.option(f"parquet.enable.dictionary#{column}", "false")
    writer.option("parquet.block.size", row_group_mb << 20).option("parquet.page.size", page_kb << 10).option("compression", "zstd").parquet(path)


def read_lengths(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it) and n_tokens, without reading any token ids."""
    rows = spark.read.schema(FILE_SCHEMA).parquet(path).select("doc_id", "start_in_part", "n_tokens", "part")
    return _with_start(rows, spark, path).select("doc_id", "start", "n_tokens")


def read_documents(spark: SparkSession, path: str, first_id: int, last_id: int) -> DataFrame:
    """Token ids of the documents from ``first_id`` to ``last_id``; other row groups and pages are skipped."""
    rows = spark.read.schema(FILE_SCHEMA).parquet(path)
    return rows.where(F.col("doc_id").between(first_id, last_id)).select("doc_id", "n_tokens", "token_ids")


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document its place, length, and the unsigned CRC-32 of its ids as little-endian 32-bit integers."""

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("token_ids")
            data, at = memoryview(lists.values.to_numpy().astype("<i4", copy=False)).cast("B"), lists.offsets.to_numpy() * 4
            crc = [zlib.crc32(data[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "start_in_part", "n_tokens", "part")), pa.array(crc, pa.int64())],
                ["doc_id", "start_in_part", "n_tokens", "part", "ids_crc32"],
            )

    rows = spark.read.schema(FILE_SCHEMA).parquet(path)
    digests = rows.mapInArrow(digest, "doc_id long, start_in_part long, n_tokens long, part int, ids_crc32 long")
    return _with_start(digests, spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def _with_start(rows: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    """Adds ``start``: the place in its part plus the sizes of all parts before it, one row for each part."""
    sizes = spark.read.schema(FILE_SCHEMA).parquet(path).groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    return rows.join(offsets, "part").withColumn("start", F.col("offset") + F.col("start_in_part"))
