"""Line deduplication: a line that many documents share stays in one of them.

Lines are known by the hashes of their keys: stripped of white space at both ends, A to Z in lower case.
Documents come in batches, latest ids first. Each batch adds a run of its line hashes, sorted and split into
buckets by hash, and is anti-joined with the runs before it. A line that no earlier run holds stays in the
batch's largest doc_id. Runs sit in levels: once a level is full, its runs are merged into one of the next.
All runs are bucketed alike, so these joins shuffle nothing.

A null or empty text has one empty line. Repeated rows count as documents of their own, and rows with the id
that keeps a line all keep it. Rows without an id count as one more document each and come last. An empty
table gives no rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.documents import id_text_chunks, with_bytes, with_text
from feedlens.session import fresh_dir

#: Bytes of a UTF-8 text that continue a character.
CONTINUATION = bytes(range(0x80, 0xC0))
RESULT_TYPE = pa.struct({"n_lines": pa.int64(), "n_dropped": pa.int64(), "text": pa.binary()})


def line_hashes(text: bytes, min_chars: int) -> list[bytes | None]:
    """For each line the 128-bit hash of its key, or None if the key has fewer than ``min_chars`` characters."""
    keys = (line.strip() for line in text.lower().split(b"\n"))
    return [
        xxhash.xxh3_128_digest(k) if len(k) >= min_chars and (k.isascii() or len(k.translate(None, CONTINUATION)) >= min_chars) else None
        for k in keys
    ]


def distinct_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, line): the hash of every long enough line, once for each document."""

    def hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in id_text_chunks(batches):
            found = [set(line_hashes(t, min_chars)) - {None} for t in texts]
            rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays([doc_ids.take(pa.array(rows)), pa.array([h for f in found for h in f], pa.binary())], ["doc_id", "line"])

    return with_bytes(docs).mapInArrow(hashes, "doc_id long, line binary")


class LineRuns:
    """Levelled runs of line hashes: (line, n_docs, last_doc), bucketed and sorted by line.

    Spark knows the buckets of catalogued tables only, so each run is one, with its files under ``path``.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int, fanout: int = 3):
        self.spark, self.path, self.buckets, self.fanout = spark, path, buckets, fanout
        self.levels: list[list[str]] = []
        self.tables: list[str] = []

    def add(self, lines: DataFrame) -> DataFrame:
        """Takes in a batch of (doc_id, line) and returns (line, keeper) for the lines that no earlier run holds."""
        counted = lines.groupBy("line").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        run = self._save(counted.repartition(self.buckets, "line"))
        new = self.spark.table(run)
        for name in self._names():
            new = new.join(self.spark.table(name), "line", "left_anti")
        path = f"{self.path}/new/{run}"
        new.select("line", F.col("last_doc").alias("keeper")).write.parquet(path)
        self._put(run, 0)
        return self.spark.read.schema("line binary, keeper long").parquet(path)

    def counts(self) -> DataFrame:
        """(line, n_docs) over all batches."""
        return self._merged(self._names()).select("line", "n_docs")

    def forget(self) -> None:
        """Takes the runs out of the catalogue; their files stay."""
        for name in self.tables:
            self.spark.sql(f"DROP TABLE {name}")

    def _names(self) -> list[str]:
        return [name for level in self.levels for name in level]

    def _merged(self, names: list[str]) -> DataFrame:
        # Read as plain files: Spark 4.1 takes a union of bucketed tables for bucketed, and would not bring equal lines together.
        rows = self.spark.read.schema("line binary, n_docs long, last_doc long").parquet(*(f"{self.path}/runs/{name}" for name in names))
        return rows.groupBy("line").agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def _save(self, run: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        run.write.bucketBy(self.buckets, "line").sortBy("line").option("path", f"{self.path}/runs/{name}").saveAsTable(name)
        self.tables.append(name)
        return name

    def _put(self, run: str, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._put(self._save(self._merged(full).repartition(self.buckets, "line")), level + 1)


def repeated_lines(docs: DataFrame, min_chars: int, min_docs: int, batches: int, bucket_lines: int = 2_000_000) -> DataFrame:
    """(doc_id, lines): the hashes of the lines that each document loses, for documents that lose any."""
    spark = docs.sparkSession
    path = fresh_dir(spark, "line-dedup")
    bounds = docs.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0] or []
    batch = sum((F.coalesce(F.col("doc_id") <= b, F.lit(True)).cast("int") for b in bounds), F.lit(0))
    distinct_lines(docs, min_chars).withColumn("batch", batch).write.partitionBy("batch").parquet(f"{path}/lines")
    lines = spark.read.schema("doc_id long, line binary, batch int").parquet(f"{path}/lines")
    runs = LineRuns(spark, path, buckets=lines.count() // bucket_lines + 1)
    keepers = reduce(DataFrame.union, [runs.add(lines.where(F.col("batch") == n)) for n in range(len(bounds) + 1)])
    runs.counts().where(F.col("n_docs") >= min_docs).join(keepers, "line").select("line", "keeper").write.parquet(f"{path}/shared")
    runs.forget()
    shared = spark.read.schema("line binary, keeper long").parquet(f"{path}/shared")
    lost = lines.join(shared, "line").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    return lost.groupBy("doc_id").agg(F.collect_set("line").alias("lines"))


def with_kept_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4) -> DataFrame:
    """``doc``, the row as it is, and ``kept``: its number of lines, how many of them go, and the text of the others.

    A line goes if its key has at least ``min_chars`` characters, at least ``min_docs`` documents have it, and
    the document isn't the one with the largest doc_id among them. The text is null where no line goes.
    """

    @F.arrow_udf("struct<n_lines: long, n_dropped: long, text: binary>")
    def kept(texts: pa.Array, lost: pa.Array) -> pa.Array:
        out = []
        for text, gone in zip(texts, lost, strict=True):
            text = text.as_py()
            if gone.is_valid:
                gone = set(gone.as_py())
                lines = text.split(b"\n")
                left = [line for line, key in zip(lines, line_hashes(text, min_chars), strict=True) if key not in gone]
                out.append({"n_lines": len(lines), "n_dropped": len(lines) - len(left), "text": b"\n".join(left)})
            else:
                out.append({"n_lines": text.count(b"\n") + 1, "n_dropped": 0, "text": None})
        return pa.array(out, RESULT_TYPE)

    lost = repeated_lines(docs, min_chars, min_docs, batches).withColumnRenamed("doc_id", "lost_by")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    rows = rows.join(lost, F.col("doc.doc_id").eqNullSafe(F.col("lost_by")), "left")
    rows = rows.withColumn("kept", kept(F.coalesce("doc.text", F.lit("")).cast("binary"), "lines"))
    return rows.select("doc", F.col("kept").withField("text", F.col("kept.text").cast("string")).alias("kept"))


def without_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4) -> DataFrame:
    """The documents without the lines that a document with a larger id keeps; ``n_chars`` follows the text."""
    rows = with_kept_lines(docs, min_chars, min_docs, batches)
    return with_text(rows, F.coalesce("kept.text", "doc.text"), docs.columns)


def line_digests(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4) -> DataFrame:
    """For each document its lines, how many of them go, and the SHA-256 of the text that stays."""
    return with_kept_lines(docs, min_chars, min_docs, batches).select(
        F.col("doc.doc_id").alias("doc_id"),
        F.col("kept.n_lines").alias("n_lines"),
        F.col("kept.n_dropped").alias("n_dropped"),
        F.sha2(F.coalesce("kept.text", "doc.text", F.lit("")).cast("binary"), 256).alias("kept_sha256"),
    )
