"""Small document tables for the tests. All texts, names, numbers and credentials in them are made up."""

from __future__ import annotations

import random

WORDS = "the of and mill river stone lamp quiet green letter seven early window Garden über café".split()
ODD_TEXTS = [None, "", " ", "\n\n", "one", "Two words", "a " * 30_000, "x" * 50_000, "it's 1/2 ½ 中文。 <|endoftext|> é", "tab\tand  two spaces "]


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(40)) * (r.random() < 0.2) for _ in range(n))


def documents(spark, texts):
    """One document for each text, with columns whose names operators might use themselves."""
    rows = [(i, t, "en", "src", None if t is None else len(t), i, "x", -1.5) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, start long, bits string, score double"
    return spark.createDataFrame(rows, schema)


def odd_documents(spark):
    """Odd texts, a repeated row, and rows without an id."""
    docs = documents(spark, [*ODD_TEXTS, prose(1, 80), prose(1, 80)])
    return docs.union(docs.where("doc_id = 10")).union(docs.where("doc_id in (1, 10)").withColumn("doc_id", docs.doc_id * None))
