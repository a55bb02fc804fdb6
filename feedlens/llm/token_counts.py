"""Token counts of whole texts by a two-tier lookup of pre-token lengths, without moving pre-tokens.

A pre-token is a word with the spaces before it. Most occurrences belong to frequent ones, whose
lengths every task gets in one small table; the rest is encoded once in each worker and remembered.
Pre-tokens add up only if no piece of the vocabulary reaches over a space into the next word. That is
tried out first, and any other model gets the whole texts.

A null text is an empty one, with no tokens. Every row is counted by itself, repeated ones too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from feedlens.llm.documents import id_text_chunks, with_bytes

SPACE = "▁".encode()  # what the model writes for a space; in a text it counts as one
SPACED_WORD = re.compile(b" +[^ ]*")
LONGEST_KEPT = 64  # bytes; longer pre-tokens, such as texts without spaces, are encoded where they occur


def pretokens(text: bytes) -> list[bytes]:
    """The words of a text, each without one of the spaces that the model sees before it."""
    text = text.replace(SPACE, b" ")
    if not text:
        return []
    if b"  " in text or text[0] == 32 or text[-1] == 32:
        return [p[1:] for p in SPACED_WORD.findall(b" " + text)]
    return text.split(b" ")


class PretokenLengths(dict):
    """Tokens of each pre-token seen so far by this worker; the model is asked for new ones."""

    def __init__(self, model: bytes, most: int = 1_000_000):
        self.model = SentencePieceProcessor(model_proto=model)
        self.most = most
        pieces = map(self.model.id_to_piece, range(self.model.vocab_size()))
        probe = " two  spaces,\nand a\ttab "
        counts = [self[p] for p in pretokens(probe.encode())]
        self.additive = self.whole(probe.encode()) == sum(counts) and not any("▁" in p.lstrip("▁") for p in pieces)

    def whole(self, text: bytes) -> int:
        return len(self.model.encode(text.decode()))

    def __missing__(self, pretoken: bytes) -> int:
        if len(pretoken) > LONGEST_KEPT:
            return self.whole(pretoken)
        if len(self) >= self.most:
            self.clear()
        self[pretoken] = n = self.whole(pretoken) if pretoken else 1  # a last space alone
        return n


@lru_cache(maxsize=2)
def pretoken_lengths(model: bytes) -> PretokenLengths:
    """The lengths that this Python worker remembers from task to task."""
    return PretokenLengths(model)


def frequent_pretokens(docs: DataFrame, share: float = 1 / 20_000, most: int = 50_000) -> list[bytes]:
    """Pre-tokens that make up at least ``share`` of all in some part of the corpus, the ``most`` frequent ones.

    Long ones are left out, which bounds the bytes that are collected and shared.
    Each task counts its whole part and returns no more than 1 / share of them. One that is frequent in
    the corpus is frequent in some part of it, so none is missed.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = Counter(), 0
        for _, texts in id_text_chunks(batches):
            for text in texts:
                words = pretokens(text)
                counts.update(w for w in words if len(w) <= LONGEST_KEPT)
                total += len(words)
            if len(counts) > 20 / share:  # keeps every pre-token that can still reach the share
                counts = Counter({w: n for w, n in counts.items() if n > share * total / 20})
        kept = [(w, n) for w, n in counts.items() if n >= share * total]
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.binary()), pa.array([n for _, n in kept], pa.int64())], ["word", "n"])

    counted = with_bytes(docs).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [bytes(r.word) for r in counted.orderBy(F.desc("n"), "word").limit(most).collect()]


def token_counts(docs: DataFrame, model_file: str, limit: int) -> DataFrame:
    """doc_id, n_bytes, n_tokens, and whether a document has more than ``limit`` tokens."""
    spark = docs.sparkSession
    with open(model_file, "rb") as f:
        content = f.read()
    model = spark.sparkContext.broadcast(content)
    lengths = PretokenLengths(content)
    frequent = spark.sparkContext.broadcast({w: lengths[w] for w in frequent_pretokens(docs)} if lengths.additive else {})

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rare, table = pretoken_lengths(model.value), frequent.value.get
        for doc_ids, texts in id_text_chunks(batches):
            counts = []
            for text in texts:
                if not rare.additive:
                    counts.append(rare.whole(text))
                    continue
                words = pretokens(text)
                found = list(map(table, words))
                n = sum(filter(None, found))
                if None in found:
                    n += sum(rare[w] for w, known in zip(words, found, strict=True) if known is None)
                counts.append(n)
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(map(len, texts), pa.int64()), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    counted = with_bytes(docs).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
