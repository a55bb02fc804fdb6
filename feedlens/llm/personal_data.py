"""Personal data in documents: four patterns, and a skip-chain random field that finds further mentions.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers. Each word with a digit or
an @ is a token of the random field. Tokens inside a pattern's span have its label for certain. The others
are linked to their neighbours and to the last token alike before them in the document, such as the same
number without its country code, and loopy message passing carries labels over these links.

The field is trained on what the patterns find; other tokens alike to these have no label there. A null or empty text has no personal data, repeated
rows have the same, and a corpus without tokens is scanned by the patterns alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.documents import code_points, id_text_chunks, lowest_hashes, n_of_kind, spans_text, with_bytes
from feedlens.llm.skip_chain_crf import Graph, SkipChainCrf
from feedlens.session import fresh_dir

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(rb"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(rb"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(rb"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]")
NUMBER_OR_AT = re.compile(rb"[0-9@]")
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
NOT_DIGITS = bytes(set(range(256)) - set(b"0123456789"))
EDGES = b".,;:!?()[]{}<>\"'|*#$%&"

Span = tuple[int, int, int]  # kind, start and end as byte offsets


def passes_luhn(digits: bytes) -> bool:
    values = [c - 48 for c in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def digits_of(text: bytes) -> bytes:
    return text.translate(None, NOT_DIGITS)


def emails(text: bytes) -> Iterator[tuple[int, int]]:
    """Looks around each @, so that long texts without spaces take no longer than others."""
    free, at = 0, text.find(b"@")
    while at >= 0:
        name = text[free:at]
        start = free + len(name.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1)
        free = at + 1
        if domain and start < at:
            yield start, domain.end()
            free = domain.end()
        at = text.find(b"@", free)


def pattern_spans(text: bytes) -> list[Span]:
    """What the four patterns find, in order of kind and start."""
    if not NUMBER_OR_AT.search(text):
        return []
    spans = [(0, *span) for span in emails(text)]
    spans += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip(b"0")) <= 3 and int(p[-3:]) <= 255 for p in m.groups())]
    cards = ((m.span(), digits_of(m[0])) for m in CARD.finditer(text))
    spans += [(2, *span) for span, digits in cards if 16 <= len(digits) <= 19 and passes_luhn(digits)]
    return spans + [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits_of(m[0])) <= 15]


def features_of(word: bytes) -> list[bool]:
    digits = digits_of(word)
    n = len(digits)
    parts = word.strip(EDGES).split(b".")
    return [
        True,
        b"@" in word,
        b"@" in word and b"." in word.partition(b"@")[2],
        *(low <= n <= high for low, high in ((1, 3), (4, 6), (7, 11), (12, 15), (16, 19), (20, n))),
        word.strip(EDGES).isdigit(),
        len(parts) == 4 and all(p.isdigit() and len(p) <= 3 for p in parts),
        16 <= n <= 19 and passes_luhn(digits),
        word.startswith(b"+"),
        word.startswith(b"(") and b")" in word,
        b"-" in word,
        any(c > 57 and c != 64 for c in word),
    ]


def likeness(word: bytes) -> bytes | None:
    """Tokens with the same likeness are linked: the name and host of an address, or a number's last 7 digits."""
    if b"@" in word:
        name, _, domain = word.strip(EDGES).lower().partition(b"@")
        return name + b"@" + domain.split(b".")[0]
    digits = digits_of(word)
    return digits[-7:] if len(digits) >= 7 else None


class Tokens:
    """The tokens of several texts as one graph, which has no link between different texts."""

    def __init__(self) -> None:
        self.places: list[tuple[int, int, int]] = []  # text, start, end
        self.features: list[list[bool]] = []
        self.labels: list[int] = []
        self.chain: list[tuple[int, int]] = []
        self.skip: list[tuple[int, int]] = []

    def add(self, number: int, text: bytes, spans: list[Span]) -> None:
        """Adds a text's tokens; a label is 0 outside the spans and else the span's kind + 1."""
        if not NUMBER_OR_AT.search(text):
            return
        last_alike: dict[bytes, int] = {}
        ordered, at = sorted((start, end, kind) for kind, start, end in spans), 0
        last_place = -2
        for place, m in enumerate(WORD.finditer(text)):
            word = m[0]
            if not NUMBER_OR_AT.search(word):
                continue
            token = len(self.places)
            while at < len(ordered) and ordered[at][1] <= m.start():
                at += 1
            self.labels.append(ordered[at][2] + 1 if at < len(ordered) and ordered[at][0] < m.end() else 0)
            self.places.append((number, m.start(), m.end()))
            self.features.append(features_of(word))
            if last_place == place - 1:
                self.chain.append((token - 1, token))
            last_place = place
            if key := likeness(word):
                if key in last_alike:
                    self.skip.append((last_alike[key], token))
                last_alike[key] = token

    def labels_to_learn(self) -> list[int]:
        """The labels, but -1 for tokens outside the spans that are alike to one inside: these may be personal data too."""
        alike = [label > 0 for label in self.labels]
        for a, b in self.skip:
            alike[b] |= alike[a]
        for a, b in reversed(self.skip):
            alike[a] |= alike[b]
        return [-1 if linked and not label else label for label, linked in zip(self.labels, alike, strict=True)]

    def graph(self) -> Graph:
        pairs = (np.array(p, np.int64).reshape(-1, 2) for p in (self.chain, self.skip))
        return Graph(np.array(self.features, float), *pairs)


def learn(docs: DataFrame, most_documents: int = 2000, most_tokens: int = 1000) -> SkipChainCrf | None:
    """Trains on the tokens of at most ``most_documents`` different documents with personal data, those of lowest hash.

    Documents with over ``most_tokens`` tokens are left out of the sample, which bounds its size.
    """

    def sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in id_text_chunks(batches):
            rows = []
            for text in texts:
                if spans := pattern_spans(text):
                    tokens = Tokens()
                    tokens.add(0, text, spans)
                    if len(tokens.places) <= most_tokens:
                        rows.append((tokens.features, tokens.labels_to_learn(), tokens.chain, tokens.skip))
            features, labels, chain, skip = zip(*rows, strict=True) if rows else ((), (), (), ())
            pairs = pa.list_(pa.list_(pa.int32()))
            arrays = [pa.array(features, pa.list_(pa.list_(pa.bool_()))), pa.array(labels, pa.list_(pa.int32())), pa.array(chain, pairs), pa.array(skip, pairs)]
            yield pa.RecordBatch.from_arrays(arrays, ["features", "labels", "chain", "skip"])

    schema = "features array<array<boolean>>, labels array<int>, chain array<array<int>>, skip array<array<int>>"
    path = fresh_dir(docs.sparkSession, "personal-data-sample")
    rows = with_bytes(docs).mapInArrow(sample, schema)
    rows.withColumn("hash", F.shiftrightunsigned(F.xxhash64("features", "labels", "chain", "skip"), 1)).write.parquet(path)
    both = Tokens()
    for row in lowest_hashes(docs.sparkSession.read.schema(f"{schema}, hash long").parquet(path), most_documents):
        first = len(both.labels)
        both.features += row.features
        both.labels += row.labels
        both.chain += [(first + a, first + b) for a, b in row.chain]
        both.skip += [(first + a, first + b) for a, b in row.skip]
    if not both.labels:
        return None
    field = SkipChainCrf(len(both.features[0]), len(KINDS) + 1)
    field.fit(both.graph(), np.array(both.labels))
    return field


def further_spans(field: SkipChainCrf, texts: list[bytes], found: list[list[Span]], least: float) -> list[list[Span]]:
    """For each text the tokens outside its spans that have one kind with probability ``least`` or more; neighbours are one span."""
    tokens = Tokens()
    for number, (text, spans) in enumerate(zip(texts, found, strict=True)):
        tokens.add(number, text, spans)
    out: list[list[Span]] = [[] for _ in texts]
    if not tokens.labels:
        return out
    labels = np.array(tokens.labels)
    chances = field.marginals(tokens.graph(), np.where(labels > 0, labels, -1))
    neighbours = {b for _, b in tokens.chain}
    last = -2
    for token in np.flatnonzero((labels == 0) & (chances[:, 1:].max(axis=1) >= least)).tolist():
        kind = int(chances[token, 1:].argmax())
        number, start, end = tokens.places[token]
        word = texts[number][start:end]
        start, end = end - len(word.lstrip(EDGES)), start + len(word.rstrip(EDGES))
        if last == token - 1 and token in neighbours and out[number] and out[number][-1][0] == kind:
            start = out[number].pop()[1]
        out[number].append((kind, start, end))
        last = token
    return out


def scan(docs: DataFrame, most_documents: int = 2000, least: float = 0.9) -> DataFrame:
    """For each document the matches of each pattern, a digest of these, and all spans, in code points."""
    field = docs.sparkSession.sparkContext.broadcast(learn(docs, most_documents))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in id_text_chunks(batches):
            base = [pattern_spans(t) for t in texts]
            more = further_spans(field.value, texts, base, least) if field.value else [[] for _ in texts]
            columns = []
            for spans in (base, [sorted(a + b) for a, b in zip(base, more, strict=True)]):
                rows = []
                for text, own in zip(texts, spans, strict=True):
                    at = code_points(text) if own else None
                    rows.append([{"kind": KINDS[kind], "start": at[start], "end": at[end]} for kind, start, end in own])
                columns.append(pa.array(rows, pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}))))
            yield pa.RecordBatch.from_arrays([doc_ids, *columns], ["doc_id", "base", "found"])

    spans = "array<struct<kind: string, start: int, end: int>>"
    rows = with_bytes(docs).mapInArrow(find, f"doc_id long, base {spans}, found {spans}")
    return rows.select(
        "doc_id",
        *(n_of_kind("base", kind) for kind in KINDS),
        F.sha2(spans_text(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        spans_text(F.col("found")).alias("spans"),
    )
