"""Quality rules, personal data, secrets and licences against plain Python versions."""

import random
import re
from collections import Counter

import numpy as np

from feedlens.llm import license_scan, personal_data, quality_rules, queries, secret_scan
from feedlens.llm.documents import code_points, lowest_hashes
from feedlens.llm.format_automaton import FormatAutomaton
from feedlens.llm.license_templates import TEMPLATES
from feedlens.llm.skip_chain_crf import Graph, SkipChainCrf
from tests.llm.rows import ODD_TEXTS, documents, prose

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain_quality(text):
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_measurements_and_ablation(spark):
    texts = [*ODD_TEXTS, "a b\na b\n\n#x |\nc a b c a b", *(prose(i, 90) for i in range(10)), prose(1, 60) + " ###" * 30]
    rows = quality_rules.ledger(documents(spark, texts))
    for r in rows.collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_quality(texts[r.doc_id] or "")
    verdicts = {r.doc_id: r.kept for r in quality_rules.verdicts(rows, "prose-1").collect()}
    assert [i for i, kept in verdicts.items() if kept] == list(range(len(ODD_TEXTS) + 1, len(texts) - 1))
    ablation = {r.rule: (r.n_failed, r.n_only_this_rule) for r in quality_rules.ablation(rows, "prose-1").collect()}
    assert ablation["many_symbols"] == (3, 1)


def test_policies_and_ablations_read_the_stored_ledger(spark, tmp_path):
    texts = [*ODD_TEXTS, *(prose(i, 90) for i in range(5)), prose(1, 60) + " ###" * 30]
    docs, ledger = documents(spark, texts), str(tmp_path / "ledger")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    verdicts = queries.quality_verdicts(spark, str(tmp_path), ledger)
    assert all(name.startswith(f"file://{ledger}/") for name in verdicts.inputFiles())
    assert verdicts.exceptAll(quality_rules.verdicts(quality_rules.ledger(docs), "prose-1")).isEmpty() and verdicts.count() == len(texts)
    contributions = {r.rule: r.n_only_this_rule for r in queries.rule_ablation(spark, ledger).collect()}
    failed = [r.failed for r in verdicts.collect()]
    assert contributions == {rule.name: failed.count(1 << bit) for bit, rule in enumerate(quality_rules.RULES)}


def luhn(number):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(number))) % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


PERSONAL = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m[0])) <= 15),
]
SECRETS = [
    (r"""(?:[pP][aA][sS][sS][wW][dD]|[tT][oO][kK][eE][nN])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 6),
    (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
]


def plain_spans(patterns, text):
    return [(kind, *m.span()) for kind, (p, fits) in enumerate(patterns) for m in re.finditer(p, text) if fits(m)]


def test_personal_data_patterns():
    r = random.Random(3)
    for _ in range(20_000):
        text = "".join(r.choice("1234567890.@+- ()aé_") for _ in range(r.randrange(40)))
        at = code_points(text.encode())
        assert [(k, at[a], at[b]) for k, a, b in personal_data.pattern_spans(text.encode())] == plain_spans(PERSONAL, text), repr(text)
    assert personal_data.pattern_spans(b"0" * 5000 + b"1.2.3.4") == [(1, 0, 5007)]


def test_secret_patterns():
    r = random.Random(4)
    parts = ["token", "Passwd", ' = "', ":", " ", "'", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "abc", "é", "=", "xyz-12", "\n"]  # made up
    for _ in range(20_000):
        text = "".join(r.choice(parts) for _ in range(r.randrange(12)))
        at = code_points(text.encode())
        found = [(int(at[s.start]), s.kind, int(at[s.end])) for s in secret_scan.pattern_spans(text.encode())]
        assert found == sorted((a, k, b) for k, a, b in plain_spans(SECRETS, text)), repr(text)


def test_an_address_is_recognised_again_without_its_domain(spark):
    """All addresses are made up."""
    texts = [f"write to ann.lee{i}@mail{i}.example.com or 10.0.0.{i} on day {i}" for i in range(60)]
    field = personal_data.learn(documents(spark, texts))
    chances = []
    for text in (b"write to bo.ray@mail7.example.com now , bo.ray@mail7 too", b"write to al.kim@mail7.example.com now , bo.ray@mail7 too"):
        tokens = personal_data.Tokens()
        tokens.add(0, text, personal_data.pattern_spans(text))
        chances.append(field.marginals(tokens.graph(), np.array([1, -1]))[1, 1])
    assert chances[0] > chances[1]
    rows = personal_data.scan(documents(spark, texts)).collect()
    assert all(r.n_email == r.n_ip == 1 and r.spans.count(":") == 4 for r in rows)


def test_shortened_repeats_are_reported_where_they_are_common(spark):
    """All numbers and addresses are made up."""
    r = random.Random(10)
    texts, repeats = [], []
    for i in range(200):
        a, b, c = r.randrange(200, 999), r.randrange(200, 999), r.randrange(1000, 9999)
        repeats.append((f"{a}-{b}-{c}", f"ann.lee{i}@mail{i}"))
        texts.append(f"call +1 ({a}) {b}-{c} on day {i} or {repeats[i][0]} at home , write to {repeats[i][1]}.example.com in week {i % 50} or {repeats[i][1]} too")
    rows = personal_data.scan(documents(spark, texts)).collect()
    for r in rows:
        text = texts[r.doc_id]
        number, address = repeats[r.doc_id]
        for kind, repeat, start in (("phone", number, text.index(number)), ("email", address, text.rindex(address))):
            assert f"{kind}:{start}:{start + len(repeat)}" in r.spans.split(",")
        assert r.spans.count(",") == 3


def test_belief_propagation_is_exact_on_a_chain():
    r = np.random.default_rng(5)
    field = SkipChainCrf(2, 3)
    field.state, field.step = r.normal(size=(2, 3)), r.normal(size=(3, 3))
    features = r.normal(size=(4, 2))
    graph = Graph(features, np.array([[0, 1], [1, 2]]), np.array([[2, 3]]))
    weights = np.zeros((4, 3))
    scores = features @ field.state
    for y in np.ndindex(3, 3, 3, 3):
        chance = np.exp(sum(scores[i, y[i]] for i in range(4)) + field.step[y[0], y[1]] + field.step[y[1], y[2]] + field.agree * (y[2] == y[3]))
        for i in range(4):
            weights[i, y[i]] += chance
    got = field.marginals(graph, np.full(4, -1), rounds=60)
    np.testing.assert_allclose(got, weights / weights.sum(axis=1, keepdims=True), atol=1e-6)


def test_automaton_prefers_the_learned_format():
    """Invented keys: two capitals, then 12 hexadecimal digits."""
    r = random.Random(6)
    keys = ["".join(r.choices("XYZ", k=2) + r.choices("0123456789abcdef", k=12)).encode() for _ in range(1500)]
    automaton = FormatAutomaton(keys[:1000])
    least = min(automaton.score(k) for k in keys[1000:])
    assert all(automaton.score(w) < least for w in (b"0123456789abcd", b"XY0123", b"mail7.example.com", b"XYZ123456789ab"))


def test_bare_keys_are_found_where_they_are_common(spark):
    """Invented keys of 20 small letters and digits: some are assigned to a name, as many stand alone."""
    r = random.Random(8)
    keys = ["".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=10) + r.choices("0123456789", k=10)) for _ in range(600)]
    keys = ["".join(r.sample(k, 20)) for k in keys]
    texts = [f"{prose(i, 30)} {'token = ' * (i % 2)}{key} {prose(-i, 30)} version-2.{i}.17-beta" for i, key in enumerate(keys)]
    rows = secret_scan.scan(documents(spark, texts)).collect()
    found = {r.doc_id: [texts[r.doc_id][int(a) : int(b)] for _, a, b in (s.split(":") for s in r.spans.split(",") if s)] for r in rows}
    assert sum(found[i] == [keys[i]] for i in range(0, 600, 2)) >= 290
    assert all(found[i] == [f"token = {keys[i]}"] for i in range(1, 600, 2))


def test_bare_keys_are_found_without_digits_and_when_short(spark):
    """Invented keys of 10 capitals and digits. Some have no digit."""
    r = random.Random(9)
    keys = ["".join(r.choices("BCDFGHJKLMNPQRSTVWXZ0123456789", k=10)) for _ in range(600)]
    texts = [f"{prose(i, 60)} {'token = ' * (i % 2)}{key} {prose(-i, 60)} required" for i, key in enumerate(keys)]
    rows = secret_scan.scan(documents(spark, texts)).collect()
    found = {r.doc_id for r in rows if f"format:{texts[r.doc_id].index(keys[r.doc_id])}:" in r.spans}
    plain = {i for i in range(0, 600, 2) if keys[i].isalpha()}
    assert plain and plain <= found and len(found) >= 290
    assert all(r.spans.count(":") == 2 for r in rows if r.doc_id in found or r.doc_id % 2)


def test_licences_are_found_in_longer_texts():
    matcher = license_scan.LicenseMatcher()
    for name, text in TEMPLATES:
        assert matcher.find(f"{prose(1, 40)}\n{text}\n{prose(2, 40)}".encode()) == {name: 1.0}
    pairs = [license_scan.pairs_of(license_scan.words_of(t.encode())) for _, t in TEMPLATES]
    for size in range(2, 40):  # size bounds leave out no template that reaches the coefficient
        words = license_scan.words_of(TEMPLATES[0][1].encode())[:size]
        best = max(license_scan.dice(license_scan.pairs_of(words), p) for p in pairs)
        assert (matcher.best(words) or (None,))[0] == (best if best >= 0.8 else None)


def test_licences_are_found_beside_other_text():
    matcher = license_scan.LicenseMatcher()
    assert matcher.find(b"Copyright 2021 Jane Doe. Licensed under the MIT License. See LICENSE.").keys() == {"MIT"}
    notices = {name: text for name, text in TEMPLATES if len(text) > 200}
    assert matcher.find(f"{notices['MIT']}\n\n{notices['Apache-2.0']}".encode()).keys() == {"MIT", "Apache-2.0"}
    assert matcher.find(" ".join([prose(1, 3000), *notices["MIT"].split(), prose(2, 3000)]).encode()) == {"MIT": 1.0}


def test_licences_are_told_from_their_neighbours():
    find = license_scan.LicenseMatcher().find
    assert find(b"This work is licensed under the GNU General Public License, version 2.").keys() == {"GPL-2.0"}
    assert find(b"This work is licensed under the GNU Lesser General Public License, version 3.").keys() == {"LGPL-3.0"}
    assert find(b"This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.").keys() == {"CC-BY-SA-4.0"}
    assert {name for name, _ in TEMPLATES} >= {"AGPL-3.0", "CC-BY-ND-4.0", "CC-BY-NC-SA-4.0", "CC0-1.0", "Unlicense"}
    assert find(next(text for name, text in TEMPLATES if name == "BSD-3-Clause").encode()) == {"BSD-3-Clause": 1.0}


def test_versions_and_short_forms_of_licences():
    def find(text):
        return set(license_scan.LicenseMatcher().find(f"{prose(1, 30)}. {text} {prose(2, 30)}".encode()))

    assert find("Licensed under the Apache License, Version 1.1.") == set()
    assert find("This work is licensed under the GNU General Public License, version 1.") == set()
    assert find("Licensed under the Mozilla Public License, version 1.1.") == set()
    assert find("The MIT License (MIT)") == {"MIT"} and find("unlike the MIT license") == set()
    assert find("Apache License 2.0") == find("Apache License, Version 2.0") == {"Apache-2.0"}
    for name in ("MIT", "GPL-2.0", "GPL-3.0", "CC-BY-SA-3.0", "BSD-3-Clause"):
        assert find(f"SPDX-License-Identifier: {name}") == {name}
    assert find("SPDX-License-Identifier: Zlib") == set()
    lesser = "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    assert find(lesser.format("2.1")) == {"LGPL-2.1"} and find(lesser.format("3")) == {"LGPL-3.0"}


def test_the_lowest_hashes_are_found_through_a_threshold(spark):
    values = [random.Random(i).randrange(2**63) for i in range(5000)]
    rows = spark.createDataFrame([(v, i) for i, v in enumerate(values)] + [(min(values), 0)] * 3000, "hash long, place long")
    for most in (1, 50, 4999, 9000):
        assert [r.hash for r in lowest_hashes(rows, most)] == sorted(values)[:most]
    close = spark.createDataFrame([(2**62 + i, i) for i in range(500)], "hash long, place long")  # none below the threshold
    assert [r.place for r in lowest_hashes(close, 20)] == list(range(20))
