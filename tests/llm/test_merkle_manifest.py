"""The manifest against a tree built in plain Python."""

import hashlib
import zlib
from itertools import groupby

import pytest

from feedlens.llm import merkle_manifest
from tests.llm.rows import documents, odd_documents, prose


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(r, text):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r.doc_id, r.source, r.lang, r.n_chars, text)))


def tree(leaves, fanout):
    """The root, and each leaf's siblings before and after it, level by level."""
    proofs, nodes = [[] for _ in leaves], [(h, [i]) for i, h in enumerate(leaves)]
    while len(nodes) > 1:
        parents = []
        for at in range(0, len(nodes), fanout):
            run = nodes[at : at + fanout]
            hashes = [h for h, _ in run]
            for place, (_, below) in enumerate(run):
                for i in below:
                    proofs[i].append((hashes[:place], hashes[place + 1 :]))
            parents.append((digest(*hashes), [i for _, below in run for i in below]))
        nodes = parents
    return nodes[0][0], proofs


def plain(rows, fanout):
    by_source = lambda r: (r.source is not None, (r.source or "").encode())
    rows = sorted(rows, key=lambda r: (by_source(r), r.doc_id is not None, r.doc_id or 0, leaf(r, r.text)))
    sources = [list(g) for _, g in groupby(rows, by_source)]
    trees = [tree([leaf(r, r.text) for r in g], fanout) for g in sources]
    root, upper = tree([subroot for subroot, _ in trees], fanout)
    for group, (subroot, proofs), above in zip(sources, trees, upper, strict=True):
        for r, proof in zip(group, proofs, strict=True):
            changed = r.doc_id is not None and r.text is not None and zlib.crc32(str(r.doc_id).encode()) % 2 == 0
            node = leaf(r, r.text.replace("\n", "") if changed else r.text)
            for left, right in proof + above:
                node = digest(*left, node, *right)
            siblings = digest(*(h for left, right in proof + above for h in left + right))
            yield r.doc_id, leaf(r, r.text), subroot, root, siblings, node, node == root


@pytest.mark.parametrize("fanout", [2, 3])
def test_proofs_are_those_of_a_plain_tree(spark, fanout):
    docs = documents(spark, [prose(i, 8) + "\n" * (i % 3) for i in range(400)])
    sources = "case when doc_id < 300 then 'hot' when doc_id < 310 then null when doc_id = 310 then 'é' else string(doc_id % 40) end"
    docs = docs.selectExpr("doc_id", "text", "lang", f"{sources} as source", "n_chars").union(odd_documents(spark).select("doc_id", "text", "lang", "source", "n_chars"))
    rows = merkle_manifest.verify_joined_lines(docs.repartition(5), fanout).collect()
    expected = list(plain(docs.collect(), fanout))
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)
    assert 100 < sum(r.verified for r in rows) < 400


def test_one_document_is_its_own_root(spark):
    row = merkle_manifest.manifest(documents(spark, ["alone"])).first()
    assert row.leaf == row.subroot == row.root and row.proof == []


def test_blocks_do_not_change_the_tree(spark):
    leaves = spark.range(50).selectExpr("string(id % 2) as tree", "id as place", "sha2(string(id), 256) as node")
    results = [sorted(map(str, merkle_manifest.with_proofs(leaves, 3, levels).select("place", "subroot", "root", "proof").collect())) for levels in (1, 2, 5)]
    assert results[0] == results[1] == results[2]
