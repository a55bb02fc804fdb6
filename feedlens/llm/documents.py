"""Reading documents and handing their texts to Python tasks in small pieces."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def with_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the UTF-8 bytes of ``text``; a null text is an empty one. Other columns are left out."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def id_text_chunks(batches: Iterable[pa.RecordBatch], rows: int = 512) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """The ids and texts of Arrow batches, few rows at a time, so that what is derived from them stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            yield part.column(0), part.column(1).to_pylist()


def lowest_hashes(rows: DataFrame, most: int) -> list[Row]:
    """The rows with the ``most`` lowest values of ``hash``, from 0 to 2 ** 63, in order, one for each value.

    ``rows`` is read three times, so it should be a written table. A threshold first leaves hardly more than ``most``
    hashes, so what tasks hand over doesn't grow with their number or with the table. Should it leave too few, all count.
    """
    n = rows.select("hash").distinct().count()
    if n > most:
        few = rows.where(F.col("hash") <= min(2**63 - 1, int(2**63 * (most + 10 * most**0.5 + 10) / n)))
        if few.select("hash").distinct().count() >= most:
            rows = few
    return rows.dropDuplicates(["hash"]).orderBy("hash").limit(most).collect()


def code_points(text: bytes) -> np.ndarray:
    """For each byte offset of a UTF-8 text, its end included, the number of code points before it."""
    starts = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
    return np.concatenate([[0], np.cumsum(starts)])


def with_text(rows: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """The columns of documents held in the struct ``doc``, with another text and its number of characters."""
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.select(*(changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in columns))


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def n_of_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
