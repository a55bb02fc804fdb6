"""Near-duplicate documents by SimHash: fingerprints a few bits apart, found by a trie joined with itself.

Two fingerprints at most d bits apart agree in at least one of d + 1 blocks of bits. Each distinct
fingerprint therefore goes to d + 1 tries, every time with another block in front, and only subtrees
below the same leading block are traversed together. Copies share a fingerprint and are joined once.
A fingerprint has few possible neighbours, so links grow with the documents and not with their pairs.

A text without words, and so a null one, has fingerprint zero. Rows without a doc_id join groups but
never name one. Repeated rows of a document share its group. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from feedlens.llm.components import component_roots
from feedlens.llm.documents import id_text_chunks, with_bytes
from feedlens.session import fresh_dir

BITS = 64


def text_fingerprint(text: bytes, shingle_words: int, seed: int, at_once: int = 100_000) -> int:
    """A bit is set if it is set in more than half of the XXH64 values of the word shingles, repeats included."""
    words = text.lower().split()  # bytes change A to Z alone and split at ASCII white space alone
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    size = min(shingle_words, len(words))
    begins, ends = (ends - lengths)[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(begins), at_once):
        shingles = map(joined.__getitem__, map(slice, begins[at : at + at_once], ends[at : at + at_once]))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(begins), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, seed: int = 42) -> DataFrame:
    """doc_id and the fingerprint's 64 bits as a long."""

    def per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in id_text_chunks(batches):
            prints = np.array([text_fingerprint(t, shingle_words, seed) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(prints.view(np.int64))], ["doc_id", "bits"])

    return with_bytes(docs).mapInArrow(per_batch, "doc_id long, bits long")


def close_pairs(codes: np.ndarray, shared: int, most: int, at_once: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs in ``codes`` that agree in their first ``shared`` bits and differ in ``most`` at most.

    ``codes`` are distinct and ascending, so a node of their binary trie is a range of positions. Pairs of
    nodes go down together, a bit at a time; a pair that has used up its differing bits is dropped.
    """
    tops = codes >> np.uint64(BITS - shared)
    edges = np.concatenate([[0], np.flatnonzero(tops[1:] != tops[:-1]) + 1, [len(codes)]])
    several = np.diff(edges) > 1
    low, high = edges[:-1][several], edges[1:][several]
    stack = [(shared, np.stack([low, high, low, high, np.zeros_like(low)]))]
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > at_once:
            half = pairs.shape[1] // 2
            stack += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        a_low, a_high, b_low, b_high, used = pairs
        single = (a_high - a_low == 1) & (b_high - b_low == 1)
        a, b = a_low[single], b_low[single]
        near = np.bitwise_count(codes[a] ^ codes[b]) <= most
        if near.any():
            yield a[near], b[near]
        a_low, a_high, b_low, b_high, used = pairs[:, ~single]
        if not len(a_low):
            continue
        bit = np.uint64(BITS - 1 - depth)
        a_mid, b_mid = (np.searchsorted(codes, ((codes[x] >> bit) | np.uint64(1)) << bit) for x in (a_low, b_low))
        a_mid, b_mid = np.minimum(a_mid, a_high), np.minimum(b_mid, b_high)
        same = a_low == b_low  # a node with itself: its two halves meet once
        below = [
            np.stack([a_low, a_mid, b_low, b_mid, used]),
            np.stack([a_mid, a_high, b_mid, b_high, used]),
            np.stack([a_low, a_mid, b_mid, b_high, used + 1]),
            np.stack([a_mid, a_high, b_low, b_mid, used + 1])[:, ~same],
        ]
        pairs = np.concatenate(below, axis=1)
        alone = (pairs[0] == pairs[2]) & (pairs[1] - pairs[0] == 1)
        pairs = pairs[:, (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (pairs[4] <= most) & ~alone]
        if pairs.shape[1]:
            stack.append((depth + 1, pairs))


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Joins the groups of each pair; ``root`` holds the lowest position of every position's group."""
    while True:
        joined = root.copy()
        low = np.minimum(root[a], root[b])
        for side in (a, b):
            np.minimum.at(joined, root[side], low)
        while not np.array_equal(joined, joined[joined]):
            joined = joined[joined]
        joined = joined[root]
        if np.array_equal(joined, root):
            return root
        root = joined


def links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``bits`` with ``max_bits`` or fewer differing bits.

    Each trie gives every fingerprint one link to the first of its group at most, and drops what follows from these.
    """
    blocks = max_bits + 1
    shared = BITS // blocks
    turns = [shared * i for i in range(blocks)]

    def turned(bits, turn: int):
        return F.shiftleft(bits, turn).bitwiseOR(F.shiftrightunsigned(bits, BITS - turn)) if turn else bits

    copies = F.explode(F.array(*(F.struct(F.lit(t).alias("turn"), turned(F.col("bits"), t).alias("code")) for t in turns))).alias("c")
    tries = prints.select(copies).select("c.*").repartition("turn", F.shiftrightunsigned("code", BITS - shared))

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        for turn in turns:
            codes = np.sort(np.concatenate([np.empty(0, np.int64), *(c[t == turn] for t, c in rows)]).view(np.uint64))
            root = np.arange(len(codes))
            for a, b in close_pairs(codes, shared, max_bits):
                root = join_roots(root, a, b)
            linked = np.flatnonzero(root != np.arange(len(codes)))
            back = (codes << np.uint64(BITS - turn)) | (codes >> np.uint64(turn)) if turn else codes
            columns = [pa.array(back[x].view(np.int64)) for x in (linked, root[linked])]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b"])

    return tries.mapInArrow(join, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, seed: int = 42) -> DataFrame:
    """doc_id, fingerprint in hexadecimal, and component_id: the smallest doc_id reachable over links."""
    spark = docs.sparkSession
    path = fresh_dir(spark, "fingerprints")
    fingerprints(docs, shingle_words, seed).write.parquet(path)
    prints = spark.read.schema("doc_id long, bits long").parquet(path)
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = component_roots(links(distinct, max_bits))
    grouped = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = grouped.join(smallest, "root").select("bits", "component_id")
    return prints.join(components, "bits").select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Exactly one row of each group of near-duplicates: one with the smallest doc_id, or without any if no row has one.

    Ids may repeat or be missing, so rows are told apart by a number that is written beside them.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "numbered-documents")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    rows.write.parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"), shingle_words, max_bits)
    ids = rows.select("row", F.col("doc.doc_id").alias("doc_id"))
    members = groups.select(F.col("doc_id").alias("row"), "component_id").join(ids, "row")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row")).alias("first"))
    others = ids.select("row").join(first.select("first.row"), "row", "left_anti")
    return rows.join(others, "row", "left_anti").select("doc.*")
