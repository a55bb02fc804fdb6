"""Benchmark decontamination: finds passages of test items in documents and removes them.

Test items go into a suffix automaton, and the words of each text run through it. A large benchmark becomes
several automata of a bounded number of words. Each task builds one at a time and runs its texts through all of
them, so the documents are read once, however many there are.

A null text has no words. Items without an item_id mark words but are not counted. Repeated documents
and items change nothing for others, and without items nothing is found.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.documents import with_text
from feedlens.llm.suffix_automaton import SuffixAutomaton
from feedlens.session import ensure_checkpoint_dir

#: Keeps digits, a to z and everything outside ASCII; makes A to Z small and all else a space.
NORMAL = bytes(c if c > 127 or chr(c).isdigit() or chr(c).islower() else ord(chr(c).lower()) if chr(c).isupper() else 32 for c in range(256))
MATCH_TYPE = "struct<n_words: long, ranges: array<struct<first: int, last: int>>, items: array<long>>"

RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "ranges": pa.list_(pa.struct({"first": pa.int32(), "last": pa.int32()})), "items": pa.list_(pa.int64())}
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(NORMAL).split()


def item_pieces(benchmark: DataFrame, window: int, most_words: int) -> Iterator[tuple[tuple[int | None, bytes], int]]:
    """The items as normalised texts with their number of words.

    A long item comes in pieces that overlap, so that each of its windows lies whole in one of them.
    """
    for item_id, text in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        words = words_of((text or "").encode())
        for at in range(0, max(1, len(words) - window + 1), most_words):
            piece = words[at : at + most_words + window - 1]
            yield (item_id, b" ".join(piece)), len(piece)


def grouped(sized: Iterable[tuple[object, int]], most: int) -> Iterator[tuple]:
    """Consecutive things in groups whose sizes add up to at most ``most``, or of one larger thing."""
    group, total = [], 0
    for thing, size in sized:
        if group and total + size > most:
            yield tuple(group)
            group, total = [], 0
        group.append(thing)
        total += size
    yield tuple(group)


@lru_cache(maxsize=1)
def automaton_of(block: tuple[tuple[int | None, bytes], ...], window: int) -> SuffixAutomaton:
    """The automaton of some items, kept by a worker until it needs another."""
    return SuffixAutomaton([(item_id, text.split()) for item_id, text in block], window)


def with_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, block_words: int = 200_000, most_bytes: int = 64 << 20
) -> DataFrame:
    """``doc``, the row as it is, and ``match``: its number of words, and the matched ranges of words and items.

    An automaton holds ``block_words`` words. Tasks get ``most_bytes`` of item texts, some ten million words; only a
    benchmark beyond that takes another pass over the documents.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), F.lit(None).cast(MATCH_TYPE).alias("match"))
    blocks = grouped(item_pieces(benchmark, window, block_words), block_words)
    for n, part in enumerate(grouped(((block, sum(len(text) for _, text in block)) for block in blocks), most_bytes)):
        if n:
            ensure_checkpoint_dir(spark)
            rows = rows.checkpoint()
        rows = rows.withColumn("match", _matcher(spark.sparkContext.broadcast(part), window)(F.col("doc.text").cast("binary"), "match"))
    return rows


def _matcher(blocks, window: int) -> object:
    @F.arrow_udf(MATCH_TYPE)
    def match(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        out = [before or {"n_words": 0, "ranges": [], "items": []} for before in earlier.to_pylist()]
        for block in blocks.value:
            automaton = automaton_of(block, window)
            for text, found in zip(texts, out, strict=True):
                words = words_of(text.as_py() or b"")
                ranges, items = automaton.matches(words)
                found["n_words"] = len(words)
                if ranges:
                    ranges = merged(ranges + [(r["first"], r["last"]) for r in found["ranges"]])
                    found["ranges"] = [{"first": a, "last": b} for a, b in ranges]
                    found["items"] = sorted((items - {None}).union(found["items"]))
        return pa.array(out, RESULT_TYPE)

    return match.asNondeterministic()  # so that a filter on its result doesn't run it again


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def n_hit(match: str = "match") -> Column:
    """Words that lie in a matched window."""
    return F.aggregate(f"{match}.ranges", F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"])


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """For each document its words, those in windows that test items share with it, and these items."""
    items = F.array_sort(F.transform("match.items", lambda i: i.cast("string")))
    return with_matches(docs, benchmark, window).select(
        F.col("doc.doc_id").alias("doc_id"),
        F.col("match.n_words").alias("n_words"),
        n_hit().alias("n_hit"),
        F.size("match.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items).cast("binary"), 256).alias("items_sha256"),
        (F.size("match.ranges") > 0).alias("contaminated"),
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_share: float = 0.5) -> DataFrame:
    """The documents with matched passages cut out of their texts.

    A document goes if more than ``max_share`` of its words are matched. ``n_chars`` follows the text.
    """

    @F.arrow_udf("string")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        return pa.array([None if t is None else without_ranges(t, r).decode() for t, r in zip(texts.to_pylist(), ranges.to_pylist(), strict=True)])

    hit = F.size("match.ranges") > 0
    rows = with_matches(docs, benchmark, window).where(n_hit() <= max_share * F.col("match.n_words"))
    rows = rows.withColumn("clean_text", cut(F.when(hit, F.col("doc.text").cast("binary")), "match.ranges"))
    return with_text(rows, F.when(hit, F.col("clean_text")).otherwise(F.col("doc.text")), docs.columns)


def without_ranges(text: bytes, ranges: list[dict[str, int]]) -> bytes:
    """The text without some ranges of its words, each cut from its first word's start to its last word's end."""
    places = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(NORMAL))]
    kept, at = [], 0
    for r in ranges:
        kept.append(text[at : places[r["first"]][0]])
        at = places[r["last"] - 1][1]
    return b"".join([*kept, text[at:]])
