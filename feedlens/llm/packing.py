"""Packing documents into sequences of equal capacity by the harmonic method.

A document belongs to class k if k such documents fit into a sequence and k + 1 don't, and each class fills its
sequences with exactly k whole documents. The last class takes all short ones, as many as fit. A worker packs the
documents of its partition alone, so nothing is shuffled.
The room that is left in a full sequence goes to a donor, a document that is cut to fill such gaps one after another.
Documents over the capacity are cut too, and their rests are the first donors. So at most one document that would fit
whole is cut for each sequence. What is left in open sequences at the end of a partition is poured together, and the
last of it makes sequences of a power of two.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from feedlens.llm.documents import id_text_chunks, with_bytes
from feedlens.llm.text_encoder import text_encoder

PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Piece(NamedTuple):
    """Some consecutive ids of a document; ``ids`` are little-endian unsigned 32-bit integers."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[: 4 * length]), self._replace(start=self.start + length, ids=self.ids[4 * length :])


def pack_documents(docs: Iterable[Piece], capacity: int, classes: int = 64) -> Iterator[list[Piece]]:
    """The pieces of each sequence. Holds one open sequence for each class."""
    waiting: list[list[Piece]] = [[] for _ in range(classes + 1)]
    filled = [0] * (classes + 1)
    short: list[Piece] = []  # a sequence with all documents of its class, which waits for a donor
    room = 0
    donor = Piece(None, 0, b"", 0)
    for doc in docs:
        while doc.length > capacity:
            piece, doc = doc.cut(capacity)
            yield [piece]
        if not donor.ids and (short or doc.start):
            donor = doc
        else:
            k = min(capacity // doc.length, classes)
            waiting[k].append(doc)
            filled[k] += doc.length
            if len(waiting[k]) == k if k < classes else capacity - filled[k] < capacity // classes:
                short, room = waiting[k], capacity - filled[k]
                waiting[k], filled[k] = [], 0
        if short and room and donor.ids:
            head, donor = donor.cut(room)
            short.append(head)
            room -= head.length
        if short and not room:
            yield short
            short = []
    yield from pour([p for pieces in [short, *waiting, [donor]] for p in pieces if p.ids], capacity)


def pour(pieces: list[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Full sequences of pieces one after another, then sequences of ever smaller powers of two for the rest."""
    left = sum(p.length for p in pieces)
    pieces = pieces[::-1]
    while left:
        room = capacity if left >= capacity else 1 << (left.bit_length() - 1)
        left -= room
        sequence = []
        while room:
            head, rest = pieces.pop().cut(room)
            if rest.ids:
                pieces.append(rest)
            sequence.append(head)
            room -= head.length
        yield sequence


def pack(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 4096, with_token_ids: bool = True, most_stems: int = 1_000_000
) -> DataFrame:
    """One row for each piece: its place in its document and in its sequence, and its token ids if wanted.

    Every text is encoded whole and ended with ``end_id``; a null text is an empty one, which leaves that
    id alone. Repeated rows are packed as often as they occur. An empty table gives no rows. A worker
    remembers ``most_stems`` words, at some 250 bytes each; with fewer it asks the tokenizer more often.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        for doc_ids, texts in id_text_chunks(batches):
            for doc_id, ids in zip(doc_ids.to_pylist(), text_encoder(tokenizer.value, most_stems).encode(texts), strict=True):
                yield Piece(doc_id, 0, ids + end, len(ids) // 4 + 1)

    def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << 32  # sequences of other partitions have other ids
        rows: list[tuple] = []
        for n, pieces in enumerate(pack_documents(documents(batches), capacity)):
            offset = 0
            for p in pieces:
                rows.append((p.doc_id, p.start, p.length, zlib.crc32(p.ids), p.doc_tokens, first_id + n, offset, p.ids))
                offset += p.length
            if len(rows) >= 2000:
                yield to_batch(rows)
                rows = []
        if rows:
            yield to_batch(rows)

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        *columns, ids = zip(*rows, strict=True)
        arrays = [pa.array(c, pa.int64()) for c in columns]
        if with_token_ids:
            offsets = pa.array(np.cumsum([0, *columns[2]]), pa.int32())
            arrays.append(pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(ids), "<i4"))))
        return pa.RecordBatch.from_arrays(arrays, names)

    schema = PIECE_SCHEMA + ", token_ids array<int>" * with_token_ids
    names = [c.split()[0] for c in schema.split(", ")]
    return with_bytes(docs).mapInArrow(rows_of, schema)
