"""Language-model scores by deleted interpolation of word pairs, single words and a uniform share.

The mixture's weights depend on how often the context was seen. They are learned by expectation-
maximisation on held-out counts: each training word is predicted by the counts without itself.

Counting moves arrays, not rows. A block of documents sends its distinct words and word pairs, as
hashes with its own counts, to the tasks that own these hashes, and gets back the counts of the corpus. So a
frequent word or pair is one entry for each block, and nothing that grows with the corpus is broadcast.

A null or empty text has the end token alone. A row without a doc_id is used for training. Repeated rows
count as often as they occur, and an empty table, or one without training rows, gives uniform scores.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from feedlens.llm.documents import id_text_chunks, with_bytes
from feedlens.session import fresh_dir

BLOCK_SCHEMA = "block long, doc_ids array<long>, held_out array<boolean>, lengths array<int>, words binary, tokens binary, n_train long"
COUNTED_SCHEMA = "doc_ids array<long>, held_out array<boolean>, lengths array<int>, words binary, tokens binary, pairs binary"
END = b" "  # stands for the end of a text; no word is a space
STEPS = 4  # ratios of probabilities are counted in steps of a quarter of a power of two
LEAST_SHARE = 0.001  # of each part in every mixture, so that an unknown word is never impossible
WIDTH = 1024  # steps between the smallest and the largest ratio; 0 is a ratio of zero


def is_held_out(doc_id: int | None) -> bool:
    """A seventh of the documents, by their ids alone."""
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2


def word_blocks(docs: DataFrame, block_tokens: int) -> DataFrame:
    """Documents in blocks of about ``block_tokens`` tokens: the hashes of a block's words, and each token's place among them."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        number = count(first)
        ids: list = []
        tokens: list[np.ndarray] = []
        places: defaultdict[bytes, int] = defaultdict(count().__next__)

        def block() -> pa.RecordBatch:
            held = [is_held_out(i) for i in ids]
            words = np.fromiter(map(xxh64_intdigest, places), np.uint64, len(places))
            n_train = sum(len(t) for t, h in zip(tokens, held, strict=True) if not h)
            values = [next(number), ids, held, [len(t) for t in tokens], words.tobytes(), np.concatenate(tokens).tobytes(), n_train]
            types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.int64()]
            arrays = [pa.array([v], t) for v, t in zip(values, types, strict=True)]
            return pa.RecordBatch.from_arrays(arrays, [c.split()[0] for c in BLOCK_SCHEMA.split(", ")])

        size = 0
        for doc_ids, texts in id_text_chunks(batches):
            for doc_id, text in zip(doc_ids.to_pylist(), texts, strict=True):
                if not size:
                    places[END]  # place 0 in every block
                words = text.lower().split()  # bytes change A to Z alone and split at ASCII white space alone
                words.append(END)
                tokens.append(np.fromiter(map(places.__getitem__, words), np.uint32, len(words)))
                ids.append(doc_id)
                size += len(words)
                if size >= block_tokens:
                    yield block()
                    ids, tokens, size = [], [], 0
                    places.clear()
                    places.default_factory = count().__next__
        if ids:
            yield block()

    return with_bytes(docs).mapInArrow(encode, BLOCK_SCHEMA)


class Block:
    """A block's tokens with the word before each, and its distinct words and pairs as hashes.

    Every text ends with the end token, so the one before a text's first word is the end of the last text.
    """

    def __init__(self, words: bytes, tokens: bytes, lengths: np.ndarray, held_out: np.ndarray):
        self.hashes = np.frombuffer(words, np.uint64)
        self.tokens = np.frombuffer(tokens, np.uint32).astype(np.int64)
        self.before = np.concatenate([[0], self.tokens[:-1]])
        self.trains = np.repeat(~held_out, lengths)
        pairs, self.pair_of = np.unique(self.before * len(self.hashes) + self.tokens, return_inverse=True)
        first, second = self.hashes[pairs // len(self.hashes)], self.hashes[pairs % len(self.hashes)]
        mixed = (first * np.uint64(0x9E3779B97F4A7C15) ^ (second >> np.uint64(32))) + second * np.uint64(0xBF58476D1CE4E5B9)
        self.pair_hashes = mixed ^ (mixed >> np.uint64(31))

    def keys(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Length, hashes, and counts in the block's training texts, of words and of pairs."""
        yield 1, self.hashes, np.bincount(self.tokens[self.trains], minlength=len(self.hashes))
        yield 2, self.pair_hashes, np.bincount(self.pair_of[self.trains], minlength=len(self.pair_hashes))


def in_order(hashes: np.ndarray, owners: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of hashes by owner and then by value, and where each owner's part begins and ends. An owner has a range of hashes."""
    order = np.argsort(hashes)
    limits = (np.arange(1, owners, dtype=np.float64) / owners * 2.0**64).astype(np.uint64)
    return order, np.concatenate([[0], np.searchsorted(hashes[order], limits), [len(hashes)]])


def planes(values: np.ndarray) -> bytes:
    """Ascending values byte by byte, the highest bytes first together: these hardly change and take no room when compressed."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def one_by_one(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Rows as dictionaries; each holds a whole block, so only one is taken out of its batch at a time."""
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1).to_pylist()[0]


def block_of(row: dict) -> Block:
    return Block(row["words"], row["tokens"], np.array(row["lengths"]), np.array(row["held_out"]))


def corpus_counts(blocks: DataFrame, owners: int) -> DataFrame:
    """For each block and owner of its hashes the counts in all training texts, in the order of the hashes that the block sent.

    ``n_distinct`` has the owner's number of known words or pairs, in one row for each owner.
    """

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in one_by_one(batches):
            for length, hashes, counts in block_of(row).keys():
                order, cuts = in_order(hashes, owners)
                # Owners without a hash in this block get no row, so rows grow with the hashes and not with all pairs of block and owner.
                to = np.flatnonzero(np.diff(cuts))
                parts = [order[cuts[owner] : cuts[owner + 1]] for owner in to]
                arrays = [
                    pa.array([row["block"]] * len(to), pa.int64()),
                    pa.array([length] * len(to), pa.int32()),
                    pa.array(to, pa.int32()),
                    pa.array([planes(hashes[p]) for p in parts], pa.binary()),
                    pa.array([planes(counts[p].astype(np.uint32)) for p in parts], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(arrays, ["block", "length", "owner", "hashes", "counts"])

    def add_up(table: pa.Table) -> pa.Table:
        hashes = [from_planes(h, np.uint64) for h in table["hashes"].to_pylist()]
        counts = [from_planes(c, np.uint32) for c in table["counts"].to_pylist()]
        _, place = np.unique(np.concatenate(hashes), return_inverse=True)
        totals = np.bincount(place, weights=np.concatenate(counts)).astype(np.int64)
        back = np.split(totals[place], np.cumsum([len(h) for h in hashes])[:-1])
        distinct = [int((totals > 0).sum()), *[0] * (len(hashes) - 1)]
        return pa.table(
            {"block": table["block"], "length": table["length"], "owner": table["owner"], "totals": pa.array([planes(t) for t in back], pa.binary()), "n_distinct": pa.array(distinct, pa.int64())}
        )

    sent = blocks.select("block", "held_out", "lengths", "words", "tokens").mapInArrow(
        send, "block long, length int, owner int, hashes binary, counts binary"
    )
    return sent.groupBy("length", "owner").applyInArrow(add_up, "block long, length int, owner int, totals binary, n_distinct long")


def counted_blocks(blocks: DataFrame, counts: DataFrame, owners: int) -> DataFrame:
    """Per document the corpus counts of each token, of the word before it, and of both as a pair."""

    def bring_together(own: pa.Table, totals: pa.Table) -> pa.Table:
        row = own.to_pylist()[0]
        block = block_of(row)
        by_length = {}
        for length, hashes, _ in block.keys():
            order, cuts = in_order(hashes, owners)
            mine = totals.filter(pa.compute.equal(totals["length"], length)).sort_by("owner")["totals"].to_pylist()
            found = np.empty(len(hashes), np.int64)
            found[order] = np.concatenate([from_planes(t, np.int64) for t in mine])
            by_length[length] = found
        columns = {k: own[k] for k in ("doc_ids", "held_out", "lengths")}
        columns["words"] = pa.array([by_length[1].tobytes()], pa.binary())
        columns["tokens"] = own["tokens"]
        columns["pairs"] = pa.array([by_length[2][block.pair_of].astype(np.uint32).tobytes()], pa.binary())
        return pa.table(columns)

    return blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(bring_together, COUNTED_SCHEMA)


def token_counts(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts of each token, of the word before it, and of the pair."""
    words, tokens = np.frombuffer(row["words"], np.int64), np.frombuffer(row["tokens"], np.uint32)
    own = words[tokens]
    return own, np.concatenate([[words[0]], own[:-1]]), np.frombuffer(row["pairs"], np.uint32).astype(np.int64)


def bucket(context_count: np.ndarray) -> np.ndarray:
    """0 for a context never seen, then one bucket for each power of two."""
    return np.frexp(context_count.astype(np.float64))[1].astype(np.int64)


def mixture_weights(counted: DataFrame, n_train: int, n_words: int, rounds: int = 100) -> np.ndarray:
    """Weights of pair, word and uniform probability for each bucket of context counts.

    What expectation-maximisation needs of a token is how its pair and word probabilities compare with
    the uniform one. These ratios are counted over all training tokens, in a table of bounded size.

    Where a corpus repeats itself, pairs explain nearly every token, and nothing would be left for words never seen.
    So each part keeps ``LEAST_SHARE``, but for pairs after a context never seen, which have no counts at all.
    """

    def step(ratio: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore"):
            return np.where(ratio > 0, np.round(STEPS * np.log2(ratio)) + WIDTH // 2, 0).astype(np.int64)

    def ratios(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in one_by_one(batches):
            trains = np.repeat(~np.array(row["held_out"]), row["lengths"])
            own, context, pair = (c[trains] - 1 for c in token_counts(row))  # without the token itself
            pair_ratio, word_ratio = pair / np.maximum(context, 1) * (n_words + 1), own / max(n_train - 1, 1) * (n_words + 1)
            cells, n = np.unique((bucket(context) * WIDTH + step(pair_ratio)) * WIDTH + step(word_ratio), return_counts=True)
            places = cells // WIDTH**2, cells // WIDTH % WIDTH, cells % WIDTH
            yield pa.RecordBatch.from_arrays([*map(pa.array, places), pa.array(n)], ["bucket", "pair", "word", "n"])

    cells = counted.mapInArrow(ratios, "bucket long, pair long, word long, n long").groupBy("bucket", "pair", "word").agg(F.sum("n")).collect()
    weights = np.tile([0.0, 0.5, 0.5], (65, 1))
    table = np.array([tuple(c) for c in cells], np.float64).reshape(-1, 4)
    for b in np.unique(table[:, 0]).astype(int):
        rows = table[table[:, 0] == b]
        odds = np.concatenate([np.where(rows[:, 1:3] == 0, 0, 2 ** ((rows[:, 1:3] - WIDTH // 2) / STEPS)), np.ones((len(rows), 1))], axis=1)
        least = np.array([LEAST_SHARE * (b > 0), LEAST_SHARE, LEAST_SHARE])
        w = np.full(3, 1 / 3)
        for _ in range(rounds):
            shares = odds * w
            w = (shares / shares.sum(axis=1, keepdims=True) * rows[:, 3:]).sum(axis=0) / rows[:, 3].sum()
            w = least + (1 - least.sum()) * w
        weights[b] = w
    return weights


def score(docs: DataFrame, block_tokens: int = 1_000_000) -> DataFrame:
    """For each document its tokens, known ones, and log10 probabilities by added-one word counts and by the mixture."""
    spark = docs.sparkSession
    path = fresh_dir(spark, "language-model")
    word_blocks(docs, block_tokens).write.option("compression", "zstd").parquet(f"{path}/blocks")
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    n_train, n_blocks = blocks.agg(F.coalesce(F.sum("n_train"), F.lit(0)), F.count("*")).first()
    owners = max(1, n_blocks)
    corpus_counts(blocks, owners).write.option("compression", "zstd").parquet(f"{path}/counts")
    counts = spark.read.schema("block long, length int, owner int, totals binary, n_distinct long").parquet(f"{path}/counts")
    n_words = counts.where("length = 1").agg(F.coalesce(F.sum("n_distinct"), F.lit(0))).first()[0]
    counted_blocks(blocks, counts, owners).write.option("compression", "zstd").parquet(f"{path}/counted")
    counted = spark.read.schema(COUNTED_SCHEMA).parquet(f"{path}/counted")
    weights = mixture_weights(counted, n_train, n_words)

    def scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in one_by_one(batches):
            own, context, pair = token_counts(row)
            w = weights[bucket(context)]
            chance = w[:, 0] * pair / np.maximum(context, 1) + w[:, 1] * own / max(n_train, 1) + w[:, 2] / (n_words + 1)
            starts = np.cumsum([0, *row["lengths"][:-1]])
            sums = [np.add.reduceat(x, starts) for x in ((own > 0).astype(np.int64), np.log10((own + 1) / (n_train + n_words + 1)), np.log10(chance))]
            arrays = [pa.array(row["doc_ids"], pa.int64()), pa.array(row["held_out"]), pa.array(row["lengths"], pa.int64()), *map(pa.array, sums)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    scored = counted.mapInArrow(scores, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(n_train).cast("long").alias("train_tokens"), "base_score", "score")
