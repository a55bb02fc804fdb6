"""Ranked search: the documents that match the words of each query item best, by exact integer scores.

The index is split by term. Owners hold the terms of a range of weights, the rarest first. Items visit the owners
one after the other in bundles: at each stage a cogroup brings a bundle and its accumulators, the scores so far,
together with the postings of the stage's terms, and adds their contributions. Documents are indexed in blocks,
so a task holds the postings and accumulators of one bundle and one block, however common a term is.

An accumulator is let go only when the block's tenth best score is out of its reach even if every term still to come
counted in full, so results are exact. After the last owner the best documents of each block are ranked together.

A null text has no terms. Rows with the same item_id make one item with the terms of all of them, and items without
an id make one too. Repeated documents are ranked each on its own; documents without an id come first among equal
scores. Without items or without documents the result is empty.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.decontamination import words_of
from feedlens.llm.documents import id_text_chunks, with_bytes
from feedlens.session import fresh_dir

#: Owners by the least weight of their terms: those in under 1 %, 5 %, 20 % and all of the documents, roughly.
OWNERS = (4600, 3000, 1600, 1)
#: Bits of the filter that keeps most other terms out of the index; its size never changes.
FILTER_BITS = 1 << 23
#: A contribution is below a term's weight times this.
MOST_PER_WEIGHT = 1_000_000
NO_ID = -(1 << 63)
POSTINGS = "block long, term long, n_docs long, n_terms long, docs binary, counts binary, lengths binary"
STATES = "bundle int, block long, item_id long, docs binary, scores binary"


def term_id(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) - (1 << 63)


def item_terms(items: DataFrame) -> DataFrame:
    """(item_id, term), each once."""

    def terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in id_text_chunks(batches):
            found = [[term_id(w) for w in set(words_of(t))] for t in texts]
            rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), pa.array([t for f in found for t in f], pa.int64())], ["item_id", "term"])

    return with_bytes(items.withColumnRenamed("item_id", "doc_id")).mapInArrow(terms, "item_id long, term long").distinct()


def term_filter(terms: DataFrame) -> Broadcast:
    """A bit for each residue of the terms, as an array of bytes of fixed size."""
    bit = F.pmod("term", F.lit(FILTER_BITS))
    found = terms.groupBy((bit / 8).cast("int").alias("byte")).agg(F.bit_or(F.expr(f"shiftleft(1, int(pmod(term, {FILTER_BITS}) % 8))")).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in found.toLocalIterator():
        bits[row.byte] = row.bits
    return terms.sparkSession.sparkContext.broadcast(bits)


def index(docs: DataFrame, wanted: Broadcast, block_docs: int) -> DataFrame:
    """Postings of the terms that pass the filter: per block and term its documents (places in the block), counts and lengths.

    Each block also has a row without a term, with the ids of its documents and its part of the corpus totals.
    """

    def postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, parts, lengths = TaskContext.get().partitionId() << 32, [], [], []
        rows = min(512, block_docs)
        for doc_ids, texts in id_text_chunks(batches, rows):
            for text in texts:
                words = words_of(text)
                counts = Counter(words)
                terms = np.fromiter(map(term_id, counts), np.int64, len(counts))
                bit = terms % FILTER_BITS
                keep = wanted.value[bit >> 3] >> (bit & 7) & 1 == 1
                parts.append((terms[keep], np.fromiter(counts.values(), np.int32, len(counts))[keep]))
                lengths.append(len(words))
            ids.append(doc_ids.fill_null(NO_ID).to_numpy())
            if len(lengths) + rows > block_docs:
                yield packed(block, ids, parts, lengths)
                block, ids, parts, lengths = block + 1, [], [], []
        if lengths:
            yield packed(block, ids, parts, lengths)

    return with_bytes(docs).mapInArrow(postings, POSTINGS)


def packed(block: int, ids: list[np.ndarray], parts: list[tuple[np.ndarray, np.ndarray]], lengths: list[int]) -> pa.RecordBatch:
    terms, counts = (np.concatenate(p) for p in zip(*parts, strict=True))
    lengths = np.array(lengths, np.int32)
    docs = np.repeat(np.arange(len(parts), dtype=np.int32), [len(t) for t, _ in parts])
    order = np.argsort(terms, kind="stable")
    terms, docs, counts = terms[order], docs[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]])) if len(terms) else np.array([], int)
    ends = [*starts[1:], len(terms)]
    spans = list(zip(starts, ends, strict=False))
    columns = [
        [block] * (len(spans) + 1),
        [None, *terms[starts].tolist()],
        [int((lengths > 0).sum()), *(int(b - a) for a, b in spans)],
        [int(lengths.sum(dtype=np.int64)), *([None] * len(spans))],
        [np.concatenate(ids).tobytes(), *(docs[a:b].tobytes() for a, b in spans)],
        [b"", *(counts[a:b].tobytes() for a, b in spans)],
        [b"", *(lengths[docs[a:b]].tobytes() for a, b in spans)],
    ]
    types = [pa.int64()] * 4 + [pa.binary()] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["block", "term", "n_docs", "n_terms", "docs", "counts", "lengths"])


def search(docs: DataFrame, items: DataFrame, top: int = 10, block_docs: int = 16_384, bundle_items: int = 256) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the ``top`` documents with a score above 0 for each item."""
    spark, path = docs.sparkSession, fresh_dir(docs.sparkSession, "lexical-search")
    item_terms(items).write.parquet(f"{path}/items")
    terms = spark.read.schema("item_id long, term long").parquet(f"{path}/items")
    index(docs, term_filter(terms), block_docs).write.parquet(f"{path}/postings")
    postings = spark.read.schema(POSTINGS).parquet(f"{path}/postings")
    n_docs, n_terms = postings.where("term IS NULL").agg(F.sum("n_docs"), F.sum("n_terms")).first()
    n_docs, n_terms = n_docs or 0, n_terms or 1

    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1)))
    owner = sum(((F.col("weight") < least).cast("int") for least in OWNERS[:-1]), F.lit(0))
    weights = postings.where("term IS NOT NULL").groupBy("term").agg(F.sum("n_docs").alias("df")).withColumn("weight", weight)
    n_bundles = terms.select("item_id").distinct().count() // bundle_items + 1
    visits = terms.join(weights.where(F.col("weight") >= OWNERS[-1]), "term").withColumn("owner", owner)
    # What the owners after this one can still add to an item's scores.
    later = F.sum("weight").over(Window.partitionBy("item_id").orderBy("owner").rangeBetween(1, Window.unboundedFollowing))
    visits = visits.withColumn("later", F.coalesce(later, F.lit(0)) * MOST_PER_WEIGHT).withColumn("bundle", F.pmod(F.hash("item_id"), F.lit(n_bundles)))
    asked = visits.groupBy("owner", "bundle", "term", "weight").agg(F.collect_list(F.struct("item_id", "later")).alias("items"))
    asked.write.parquet(f"{path}/terms")
    asked = spark.read.schema("owner int, bundle int, term long, weight long, items array<struct<item_id: long, later: long>>").parquet(f"{path}/terms")

    states = spark.createDataFrame([], STATES)
    for stage in range(len(OWNERS)):
        owned = postings.join(asked.where(F.col("owner") == stage), "term").select("bundle", "block", "weight", "items", "docs", "counts", "lengths")
        visit = _visit(n_docs, n_terms, block_docs, top)
        states = states.groupBy("bundle", "block").cogroup(owned.groupBy("bundle", "block")).applyInArrow(visit, STATES)
    blocks = postings.where("term IS NULL").select("block", "docs")
    best = states.groupBy("block").cogroup(blocks.groupBy("block")).applyInArrow(_best_of_block(top), "item_id long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    ranked = best.withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def _visit(n_docs: int, n_terms: int, block_docs: int, top: int):
    """One stage: adds the contributions of an owner's terms to the accumulators of a bundle's items in a block."""

    def visit(key: tuple[pa.Scalar, pa.Scalar], states: pa.Table, owned: pa.Table) -> pa.Table:
        scores: dict[int | None, np.ndarray] = defaultdict(lambda: np.zeros(block_docs, np.int64))
        later: dict[int | None, int] = {}
        for row in states.to_pylist():
            scores[row["item_id"]][np.frombuffer(row["docs"], np.int32)] = np.frombuffer(row["scores"], np.int64)
        for batch in owned.to_batches(max_chunksize=1000):
            for row in batch.to_pylist():
                docs, count, length = (np.frombuffer(row[c], np.int32).astype(np.int64) for c in ("docs", "counts", "lengths"))
                size = 10 + 90 * length * n_docs // n_terms
                gain = row["weight"] * (1_000_000_000 * count // (1000 * count + 8 * size))
                for item in row["items"]:
                    scores[item["item_id"]][docs] += gain
                    later[item["item_id"]] = item["later"]
        out = {name: [] for name in ("bundle", "block", "item_id", "docs", "scores")}
        for item_id, total in scores.items():
            docs = np.flatnonzero(total)
            if item_id in later and len(docs) > top:
                least = np.partition(total[docs], -top)[-top]
                docs = docs[total[docs] + later[item_id] >= least]
            for name, value in zip(out, (key[0].as_py(), key[1].as_py(), item_id, docs.astype(np.int32).tobytes(), total[docs].tobytes()), strict=True):
                out[name].append(value)
        return pa.table(out, pa.schema({"bundle": pa.int32(), "block": pa.int64(), "item_id": pa.int64(), "docs": pa.binary(), "scores": pa.binary()}))

    return visit


def _best_of_block(top: int):
    def best(states: pa.Table, blocks: pa.Table) -> pa.Table:
        doc_ids = np.frombuffer(blocks.column("docs")[0].as_py(), np.int64)
        found = []
        for row in states.to_pylist():
            ids, scores = doc_ids[np.frombuffer(row["docs"], np.int32)], np.frombuffer(row["scores"], np.int64)
            first = np.lexsort((ids, -scores))[:top]
            found += zip([row["item_id"]] * len(first), ids[first].tolist(), scores[first].tolist(), strict=True)
        columns = zip(*found, strict=True) if found else ([], [], [])
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    return best
