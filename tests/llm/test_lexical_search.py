"""Ranked search against scores computed for every pair in plain Python."""

import math
import re
from collections import Counter, defaultdict

from feedlens.llm import lexical_search
from tests.llm.rows import documents, odd_documents, prose


def terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(c.lower() if c.isascii() else c for c in w) for w in found]


def plain(docs, items, top):
    counts = [(r.doc_id, Counter(terms(r.text))) for r in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(w for _, c in counts for w in c)
    weight = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for w, n in df.items()}
    words = defaultdict(set)
    for r in items:
        words[r.item_id].update(terms(r.text))
    for item_id, wanted in words.items():
        scored = []
        for doc_id, c in counts:
            size = 10 + 90 * sum(c.values()) * n_docs // n_terms
            score = sum(weight[w] * (10**9 * c[w] // (1000 * c[w] + 8 * size)) for w in wanted if w in c)
            scored += [(-score, doc_id is not None, doc_id)] * (score > 0)
        for rank, (score, _, doc_id) in enumerate(sorted(scored, key=lambda s: (s[:2], s[2] or 0))[:top], 1):
            yield item_id, rank, doc_id, -score


def test_ranks_are_those_of_all_pairs(spark):
    texts = [prose(i, 5 + i % 90) for i in range(700)] + [prose(5, 10)] * 30
    docs = documents(spark, texts).union(odd_documents(spark)).repartition(3)
    items = [(i, prose(1000 + i, 3 + i)) for i in range(20)] + [(3, prose(7, 9)), (3, prose(7, 9)), (None, "mill river"), (50, None), (51, "unseenword"), (52, "")]
    items = spark.createDataFrame(items, "item_id long, text string")
    expected = sorted(plain(docs.collect(), items.collect(), 10), key=str)
    assert len(expected) > 200
    for settings in ({}, {"block_docs": 40, "bundle_items": 4}):
        found = lexical_search.search(docs, items, top=10, **settings).collect()
        assert sorted(map(tuple, found), key=str) == expected


def test_without_items_or_documents_nothing_is_found(spark):
    docs, items = documents(spark, ["some words"]), spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert lexical_search.search(docs, items.limit(0)).collect() == []
    assert lexical_search.search(docs.limit(0), items).collect() == []
