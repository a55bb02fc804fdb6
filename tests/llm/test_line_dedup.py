"""Line dedup against a plain version."""

import hashlib
from collections import defaultdict

from feedlens.llm import line_dedup
from feedlens.session import fresh_dir
from tests.llm.rows import documents, odd_documents, prose

LONG = "é" * 40
SPACE = " \t\n\v\f\r"


def key_of(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))


def plain(rows, min_chars, min_docs):
    holders = defaultdict(list)
    for r in rows:
        for key in {key_of(line) for line in (r.text or "").split("\n")}:
            holders[key].append(r.doc_id)
    keeper = {k: max((i for i in ids if i is not None), default=None) for k, ids in holders.items() if len(k) >= min_chars and len(ids) >= min_docs}
    out = []
    for r in rows:
        lines = (r.text or "").split("\n")
        left = [line for line in lines if keeper.get(key_of(line), r.doc_id) == r.doc_id]
        out.append((r.doc_id, len(lines), len(lines) - len(left), "\n".join(left)))
    return out


def test_shared_lines_stay_in_the_largest_id(spark):
    shared = [prose(i, 12) for i in range(6)]
    texts = [f"{prose(100 + i, 9)}\n  {shared[i % 6].upper() if i % 3 else shared[i % 6]}\t\r\n\nshort\n{LONG}{'É' * (i % 2)}\n{shared[i % 5]}" for i in range(60)]
    docs = documents(spark, texts).union(odd_documents(spark)).repartition(7)
    expected = sorted(((i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, n, d, t in plain(docs.collect(), 40, 5)), key=str)
    for batches in (1, 4, 7):  # with 7 batches, runs are merged twice
        rows = line_dedup.line_digests(docs, min_chars=40, min_docs=5, batches=batches).collect()
        assert sorted(map(tuple, rows), key=str) == expected
    assert sum(e[2] for e in expected) > 100


def test_texts_lose_lines_and_nothing_else(spark):
    docs = documents(spark, [f"{LONG}\nline {i}" for i in range(5)] + [None, LONG[1:]])
    rows = {r.doc_id: r for r in line_dedup.without_repeated_lines(docs).collect()}
    assert [rows[i].text for i in range(7)] == ["line 0", "line 1", "line 2", "line 3", f"{LONG}\nline 4", None, LONG[1:]]
    assert rows[0].n_chars == 6 and rows[0].bits == "x"


def test_a_batch_brings_only_lines_that_no_run_holds(spark):
    runs = line_dedup.LineRuns(spark, fresh_dir(spark, "test-line-runs"), buckets=3, fanout=2)
    batches = [[(9, b"a"), (8, b"a"), (8, b"b")], [(5, b"a"), (5, b"c")], [(3, b"c"), (2, b"d")]]
    new = [runs.add(spark.createDataFrame(b, "doc_id long, line binary")) for b in batches]
    assert [{(bytes(r.line), r.keeper) for r in n.collect()} for n in new] == [{(b"a", 9), (b"b", 8)}, {(b"c", 5)}, {(b"d", 2)}]
    assert [len(level) for level in runs.levels] == [1, 1]
    assert {(bytes(r.line), r.n_docs) for r in runs.counts().collect()} == {(b"a", 3), (b"b", 1), (b"c", 2), (b"d", 1)}
    runs.forget()


def test_runs_are_joined_without_a_shuffle(spark):
    runs = line_dedup.LineRuns(spark, fresh_dir(spark, "test-line-runs"), buckets=3)
    for first in (0, 500):
        runs.add(spark.range(first, first + 1000).selectExpr("id as doc_id", "cast(string(id) as binary) as line"))
    a, b = map(spark.table, runs.levels[0])
    plan = a.hint("merge").join(b, "line", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    runs.forget()
