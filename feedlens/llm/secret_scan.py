"""Secret scans: credentials by pattern, and further ones by the format that credentials were found to have.

Three patterns find assigned values, access keys and long hexadecimal strings. Values they find in the
corpus are the labelled examples of a probabilistic automaton. Every other string of credential
characters is then scored by it, and one that is far more likely as a credential than as
an ordinary string is reported as ``format``, however many of them the corpus holds.

A null or empty text has no secrets, repeated rows have the same ones, and a corpus without any
labelled example is scanned by the patterns alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from heapq import nsmallest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from feedlens.llm.character_model import CharacterPairs
from feedlens.llm.documents import code_points, id_text_chunks, lowest_hashes, n_of_kind, spans_text, with_bytes, with_text
from feedlens.llm.format_automaton import FormatAutomaton
from feedlens.session import fresh_dir

KINDS = ("assign", "access", "hex", "format")
ASSIGN = re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_KEYS = (b"passw", b"secret", b"token", b"api")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"(?<![0-9a-f])[0-9a-f]{24,}")
CANDIDATE = re.compile(rb"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{6,}")
PLAIN_WORD = re.compile(rb"[A-Za-z][a-z]+[0-9]{0,2}")
NUMBERS = [b"%02d" % n * 4 for n in range(100)]
LEAST_LENGTH = 6
LAST_MARKS = b".=-/"  # after a string these mostly belong to the sentence
SPAN_TYPE = "array<struct<kind: string, start: int, end: int, value_start: int>>"
ARROW_SPANS = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "value_start": pa.int32()}))


class Span(NamedTuple):
    """Byte offsets of a secret, and where its value begins behind the name it is assigned to."""

    start: int
    kind: int
    end: int
    value_start: int


def pattern_spans(text: bytes) -> list[Span]:
    """What the three patterns find, in order of start and kind."""
    spans = []
    lower = text.lower()
    if any(key in lower for key in ASSIGN_KEYS):
        spans += [Span(m.start(), 0, m.end(), m.start(1)) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= LEAST_LENGTH]
    if b"AKIA" in text:
        spans += [Span(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [Span(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    return sorted(spans)


def candidates(text: bytes, spans: list[Span]) -> Iterator[tuple[int, int]]:
    """Strings of credential characters, as long as the shortest assigned value or longer, outside the spans."""
    at, covered = 0, 0
    for m in CANDIDATE.finditer(text):
        begin, end = m.start(), m.start() + len(m[0].rstrip(LAST_MARKS))
        while at < len(spans) and spans[at].start < end:
            covered = max(covered, spans[at].end)
            at += 1
        if end - begin >= LEAST_LENGTH and covered <= begin:
            yield begin, end


class CredentialFormat:
    """Tells credentials from ordinary strings by the format of the former and the characters of the latter.

    A string passes if the automaton gives it at least ``least_score``, and if it is more likely under the
    automaton than among ordinary strings by a factor of 2 ** ``least_ratio``.
    """

    def __init__(self, automaton: FormatAutomaton, least_score: float, ordinary: np.ndarray, least_ratio: float):
        self.automaton, self.least_score = automaton, least_score
        self.ordinary, self.least_ratio = ordinary, least_ratio
        self.seen: dict[bytes, bool] = {}

    def passes(self, value: bytes) -> bool:
        score = self.automaton.score(value)
        if score < self.least_score:
            return False
        return (len(value) + 1) * score - CharacterPairs([value]).log_chances(self.ordinary)[0] >= self.least_ratio

    def remembered(self, value: bytes, most: int = 200_000) -> bool:
        """Most strings of a text are words that come again; long ones are not kept."""
        known = self.seen.get(value)
        if known is None:
            known = self.passes(value)
            if len(value) <= 64:
                if len(self.seen) >= most:
                    self.seen.clear()
                self.seen[value] = known
        return known

    def spans(self, text: bytes, found: list[Span]) -> list[Span]:
        return [Span(a, 3, b, a) for a, b in candidates(text, found) if self.remembered(text[a:b])]


def format_of(secrets: list[bytes], others: list[bytes], rounds: int = 20, sure: float = 0.99, in_capitals: float = 0.05) -> CredentialFormat:
    """Learns from labelled credentials and from other strings, any share of which may be credentials too.

    The least score is one that 99 % of credentials reach in an automaton that hasn't seen them. The other
    strings are a mixture: in each round the ordinary ones are described by those not taken for credentials
    so far, at first by plain words and by what doesn't have the format. Plain words also count as written
    ``in_capitals``, by that weight, and numbers of any digits are ordinary. A string passes if it is a credential with probability ``sure`` or more.
    """
    automaton = FormatAutomaton(secrets)
    halves = [secrets[::2], secrets[1::2] or secrets]
    scores = [a.score(s) for a, half in zip(map(FormatAutomaton, halves), halves[::-1], strict=True) for s in half]
    least_score = float(np.quantile(scores, 0.01))
    pairs = CharacterPairs([*others, *map(bytes.upper, others), *NUMBERS])
    words = np.array([PLAIN_WORD.fullmatch(s) is not None for s in others], bool)
    by_format = np.array([automaton.score(s) for s in others])
    total = by_format * np.array([len(s) + 1 for s in others])
    fits = by_format >= least_score
    chance, share = np.where(fits & ~words, 1.0, 0.0), 0.5

    def ordinary() -> np.ndarray:
        return pairs.table(np.concatenate([1 - chance, (1 - chance) * words * in_capitals, np.ones(len(NUMBERS))]))

    for _ in range(rounds if others else 0):
        ratio = total - pairs.log_chances(ordinary())[: len(others)] + np.log2(share / (1 - share))
        chance = np.where(fits, 1 / (1 + np.exp2(-np.clip(ratio, -500, 500))), 0.0)
        share = float(np.clip(chance.mean(), 1 / (len(others) + 2), 0.5))
    return CredentialFormat(automaton, least_score, ordinary(), float(np.log2((1 - share) / share * sure / (1 - sure))))


def learn_format(docs: DataFrame, most_examples: int = 2000) -> CredentialFormat | None:
    """Learns from at most ``most_examples`` distinct credentials and as many other strings, those of lowest hash.

    A string that is labelled anywhere in the corpus is a credential, also where it stands alone.
    """

    def rows(secret: bool, hashed: Iterable[tuple[int, bytes]]) -> pa.RecordBatch:
        hashes, values = zip(*hashed, strict=True) if hashed else ((), ())
        return pa.RecordBatch.from_arrays([pa.array([secret] * len(values), pa.bool_()), pa.array(hashes, pa.int64()), pa.array(values, pa.binary())], ["secret", "hash", "value"])

    def examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lowest: list[tuple[int, bytes]] = []
        for _, texts in id_text_chunks(batches):
            secrets, others = set(), set()
            for text in texts:
                spans = pattern_spans(text)
                secrets.update(text[s.value_start : s.end].rstrip(LAST_MARKS) for s in spans)
                others.update(text[a:b] for a, b in candidates(text, spans))
            yield rows(True, [(xxh64_intdigest(v) >> 1, v) for v in secrets if v])
            lowest = nsmallest(most_examples, {*lowest, *((xxh64_intdigest(v) >> 1, v) for v in others - secrets)})
        yield rows(False, lowest)

    found = with_bytes(docs).mapInArrow(examples, "secret boolean, hash long, value binary")
    path = fresh_dir(docs.sparkSession, "credential-examples")
    found.groupBy("hash", "value").agg(F.max("secret").alias("secret")).write.parquet(path)
    distinct = docs.sparkSession.read.schema("hash long, value binary, secret boolean").parquet(path)
    secrets, others = ([bytes(r.value) for r in lowest_hashes(distinct.where(F.col("secret") == is_secret), most_examples)] for is_secret in (True, False))
    return format_of(secrets, others) if secrets else None


def with_secrets(docs: DataFrame, learned: CredentialFormat | None) -> DataFrame:
    """``doc``, the row as it is, and ``secrets``: kind and code points of each, by start and then kind."""
    shared = docs.sparkSession.sparkContext.broadcast(learned)

    @F.arrow_udf(SPAN_TYPE)
    def find(texts: pa.Array) -> pa.Array:
        out = []
        for scalar in texts:
            text = scalar.as_py() or b""
            spans = pattern_spans(text)
            if shared.value:
                spans = sorted(spans + shared.value.spans(text, spans))
            at = code_points(text) if spans else None
            out.append([{"kind": KINDS[s.kind], "start": at[s.start], "end": at[s.end], "value_start": at[s.value_start]} for s in spans])
        return pa.array(out, ARROW_SPANS)

    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")
    return docs.select(row).withColumn("secrets", find.asNondeterministic()(F.col("doc.text").cast("binary")))


def scan(docs: DataFrame, most_examples: int = 2000) -> DataFrame:
    """For each document the number of secrets of each pattern, a digest of these, and all secrets as text."""
    rows = with_secrets(docs, learn_format(docs, most_examples))
    by_pattern = F.filter("secrets", lambda s: s["kind"] != "format")
    return rows.select(
        F.col("doc.doc_id").alias("doc_id"),
        *(n_of_kind("secrets", kind) for kind in KINDS[:3]),
        F.sha2(spans_text(by_pattern).cast("binary"), 256).alias("base_sha256"),
        spans_text(F.col("secrets")).alias("spans"),
    )


def without_secrets(docs: DataFrame, most_examples: int = 2000, mask: str = "[secret]") -> DataFrame:
    """All documents, with the value of each secret replaced in their texts. ``n_chars`` follows the text."""

    @F.arrow_udf("string")
    def masked(texts: pa.Array, secrets: pa.Array) -> pa.Array:
        return pa.array([t and with_mask(t, s, mask) for t, s in zip(texts.to_pylist(), secrets.to_pylist(), strict=True)], pa.string())

    found = F.size("secrets") > 0
    rows = with_secrets(docs, learn_format(docs, most_examples)).withColumn("masked", masked(F.when(found, F.col("doc.text")), "secrets"))
    return with_text(rows, F.when(found, F.col("masked")).otherwise(F.col("doc.text")), docs.columns)


def with_mask(text: str, secrets: list[dict], mask: str) -> str:
    """Secrets that overlap get one mask."""
    out, at = [], 0
    for start, end in sorted((s["value_start"], s["end"]) for s in secrets):
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]])
