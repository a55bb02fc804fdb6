"""Near-duplicates, benchmark passages and the language model against plain Python versions."""

import math
import random
import re
from collections import Counter

import numpy as np
from xxhash import xxh64_intdigest

from feedlens.llm import decontamination, language_model, simhash
from feedlens.llm.components import component_roots
from feedlens.llm.suffix_automaton import SuffixAutomaton
from tests.llm.rows import ODD_TEXTS, documents, prose


def groups_of(prints, most):
    codes = np.array(prints, np.uint64)
    root = list(range(len(codes)))
    for _ in range(len(codes)):
        new = [min(root[j] for j in np.flatnonzero(np.bitwise_count(codes ^ c) <= most)) for c in codes]
        if new == root:
            return root
        root = new
    return root


def plain_print(text):
    words = text.lower().split(" ")
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_of_texts(spark):
    texts = [prose(i // 3, 120).replace("mill", "hill", i % 3) for i in range(60)]
    rows = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = [plain_print(t) for t in texts]
    assert [rows[i].fingerprint for i in range(60)] == [f"{p:016x}" for p in prints]
    assert [rows[i].component_id for i in range(60)] == groups_of(prints, 2)
    assert {r.doc_id for r in simhash.one_of_each_group(documents(spark, texts)).collect()} == set(groups_of(prints, 2))


def test_one_row_of_each_group_stays_when_ids_repeat_or_are_missing(spark):
    texts = [prose(1, 80), prose(2, 80), prose(3, 80), prose(2, 80), prose(3, 80), prose(4, 80)]
    ids = [1, 1, None, 0, None, 1]
    docs = documents(spark, texts).drop("doc_id")
    numbers = spark.createDataFrame(list(enumerate(ids)), "start long, doc_id long")
    rows = numbers.join(docs, "start")
    kept = simhash.one_of_each_group(rows.union(rows)).collect()
    assert sorted((r.text, r.doc_id or 0) for r in kept) == sorted([(texts[0], 1), (texts[1], 0), (texts[2], 0), (texts[5], 1)])


def test_links_connect_what_is_close(spark):
    r = random.Random(8)
    prints = set()
    for _ in range(20):
        code = r.getrandbits(64)
        for _ in range(40):
            code ^= (1 << r.randrange(64)) | (1 << r.randrange(64))
            prints.add(code)
            prints.add(code ^ (1 << r.randrange(64)) ^ (7 << r.randrange(60)))
    prints = sorted(prints)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = simhash.links(spark.createDataFrame([(p,) for p in signed], "bits long"), 2)
    roots = {r.node: r.root for r in component_roots(links).collect()}
    found = [roots.get(p, p) for p in signed]
    expected = groups_of(prints, 2)
    assert len(set(zip(found, expected, strict=True))) == len(set(found)) == len(set(expected))


def test_components_of_a_long_path(spark):
    order = random.Random(9).sample(range(500), 500)
    links = spark.createDataFrame(list(zip(order[:-1], order[1:], strict=True)), "a long, b long")
    assert {(r.node, r.root) for r in component_roots(links).collect()} == {(i, 0) for i in range(1, 500)}


def plain_matches(items, words, window):
    hit, found = set(), set()
    for item, own in items:
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for at in range(len(words) - size + 1):
                if words[at : at + size] == own[i : i + size]:
                    hit.update(range(at, at + size))
                    found.add(item)
    return hit, found


def test_suffix_automaton_finds_all_windows():
    r = random.Random(10)
    for _ in range(1500):
        items = [(i, r.choices([b"a", b"b", b"c"], k=r.randrange(9))) for i in range(r.randrange(5))]
        window, words = r.randrange(1, 6), r.choices([b"a", b"b", b"c", b"d"], k=r.randrange(25))
        ranges, found = SuffixAutomaton(items, window).matches(words)
        assert ({i for a, b in ranges for i in range(a, b)}, found) == plain_matches(items, words, window)


def test_benchmark_in_blocks_gives_the_same(spark):
    items = [(i, prose(100 + i, 12)) for i in range(6)]
    benchmark = spark.createDataFrame([*items, (7, None), (8, ""), (None, "no id here")], "item_id long, text string")
    texts = [*ODD_TEXTS, *(prose(i, 30) + ". " + items[i][1].encode().upper().decode() + "! " + items[i - 1][1] for i in range(6)), "no id here"]
    docs = documents(spark, texts)
    whole = decontamination.with_matches(docs, benchmark, 10).select("doc.doc_id", "match.*").orderBy("doc_id").collect()
    for few in ({"block_words": 20}, {"block_words": 3}, {"block_words": 20, "most_bytes": 200}):  # several automata, cut items, several passes
        assert whole == decontamination.with_matches(docs, benchmark, 10, **few).select("doc.doc_id", "match.*").orderBy("doc_id").collect()
    assert [len(r["items"]) for r in whole] == [0] * len(ODD_TEXTS) + [2] * 6 + [0]
    clean = decontamination.without_benchmark(docs, benchmark, max_share=1.0)
    assert decontamination.contamination(clean, benchmark).where("contaminated").count() == 0


def test_large_benchmark_takes_one_pass(spark, tmp_path):
    items = [(i, prose(i, 400)) for i in range(100)]
    documents(spark, [text for _, text in items[::10]]).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    rows = decontamination.with_matches(docs, spark.createDataFrame(items, "item_id long, text string"), 10, block_words=5000)
    assert rows.inputFiles() == docs.inputFiles() != []  # the files themselves, not a copy written between the blocks
    assert sorted(tuple(r["items"]) for r in rows.select("match.items").collect()) == [(i,) for i in range(0, 100, 10)]


def test_language_model_counts_and_held_out_likelihood(spark):
    texts = [*ODD_TEXTS[:7], *(prose(i, 60) for i in range(200))]
    words = {i: [*re.findall("[^\x20\x09-\x0d]+", (t or "").lower()), None] for i, t in enumerate(texts)}
    counts = Counter(w for i, own in words.items() if not language_model.is_held_out(i) for w in own)
    total, distinct = sum(counts.values()), len(counts)
    rows = language_model.score(documents(spark, texts), block_tokens=700).collect()
    for r in rows:
        own = words[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own), rel_tol=1e-9)
    held_out = [r for r in rows if r.held_out]
    assert len(held_out) > 10 and sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    again = {r.doc_id: r.score for r in language_model.score(documents(spark, texts).repartition(3)).collect()}
    assert all(math.isclose(again[r.doc_id], r.score, rel_tol=1e-6) for r in rows)  # the same in other blocks


def test_mixture_of_a_repetitive_corpus_equals_a_plain_one(spark, monkeypatch):
    learned = []

    def keep(*args, learn=language_model.mixture_weights):
        learned.append(learn(*args))
        return learned[-1]

    monkeypatch.setattr(language_model, "mixture_weights", keep)
    copies = [prose(1, 50)] * 80 + ["alpha beta gamma " * 30] * 80  # pairs explain nearly every token of these
    held_out = [i for i in range(1000, 1100) if language_model.is_held_out(i)]
    texts = dict(enumerate(copies)) | {i: t for i, t in zip(held_out, ["alpha zzz beta", "zzz", "", "beta beta alpha", prose(1, 50), "zzz zzz zzz"], strict=False)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = language_model.score(docs, block_tokens=900).collect()

    words = {i: ["<end>", *t.lower().split(), "<end>"] for i, t in texts.items()}
    training = [w for i, w in words.items() if not language_model.is_held_out(i)]
    single = Counter(w for own in training for w in own[1:])
    pairs = Counter(p for own in training for p in zip(own, own[1:]))
    total = sum(single.values())

    def chance(before, word):
        by_pair, by_word, uniform = learned[0][single[before].bit_length()]
        return by_pair * pairs[before, word] / max(single[before], 1) + by_word * single[word] / total + uniform / (len(single) + 1)

    for r in rows:
        own = words[r.doc_id]
        assert math.isfinite(r.score)
        assert math.isclose(r.score, sum(math.log10(chance(a, b)) for a, b in zip(own, own[1:])), rel_tol=1e-6)
    for before in [*single, "zzz"]:
        assert math.isclose(sum(chance(before, w) for w in [*single, "zzz"]), 1)
