"""Every corpus operator on odd rows and an empty table, and the pipeline from end to end."""

import pytest

import corpus_pipeline
from feedlens.llm import (
    decontamination,
    language_model,
    license_scan,
    line_dedup,
    merkle_manifest,
    packing,
    personal_data,
    quality_rules,
    secret_scan,
    simhash,
    token_counts,
    token_files,
)
from feedlens.llm.text_encoder import tokenizer_path
from feedlens.session import fresh_dir
from tests.llm.rows import documents, odd_documents, prose

WORD_BPE, PIECES = "word_bpe_49k.json", "piece_bpe_32k.model"


def written_and_read(docs):
    path = fresh_dir(docs.sparkSession, "test-token-files")
    token_files.write_token_files(docs, path, tokenizer_path(WORD_BPE), end_id=1)
    return token_files.token_digests(docs.sparkSession, path)


OPERATORS = {
    "token files": written_and_read,
    "quality rules": quality_rules.ledger,
    "personal data": personal_data.scan,
    "licences": license_scan.scan,
    "secrets": secret_scan.scan,
    "token counts": lambda docs: token_counts.token_counts(docs, tokenizer_path(PIECES), limit=100),
    "language model": language_model.score,
    "near-duplicates": simhash.near_duplicates,
    "benchmark": lambda docs: decontamination.contamination(docs, docs.selectExpr("doc_id as item_id", "text")),
    "line dedup": line_dedup.without_repeated_lines,
    "manifest": merkle_manifest.verify_joined_lines,
    "packing": lambda docs: packing.pack(docs, tokenizer_path(WORD_BPE), end_id=2).select("doc_id", "doc_tokens").distinct(),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(spark, name):
    docs = odd_documents(spark)
    ids = [r.doc_id for r in OPERATORS[name](docs).collect()]
    if name == "packing":  # one row for each kind of piece here
        assert set(ids) == {r.doc_id for r in docs.collect()}
    else:
        assert sorted(ids, key=str) == sorted((r.doc_id for r in docs.collect()), key=str)
    assert OPERATORS[name](docs.limit(0)).collect() == []


def test_pipeline_keeps_clean_documents_and_drops_or_mends_the_others(spark, tmp_path):
    item = prose(99, 15)
    secret = "0123456789abcdef0123456789abcdef01234567"  # made up
    texts = [prose(i, 200) for i in range(12)]
    texts[3] = texts[2]  # a copy
    texts[4] = "too short"
    texts[5] += " " + item
    texts[6] += f' token = "{secret}"'
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "start", "bits", "score"]
    kept = {r.doc_id: r for r in docs.collect()}
    assert set(kept) == set(range(12)) - {3, 4}
    assert all(kept[i].text == texts[i] for i in kept if i not in (5, 6))
    assert kept[5].text == texts[5].removesuffix(item) and kept[5].n_chars == len(kept[5].text)
    assert kept[6].text.endswith('token = "[secret]"')
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(kept)


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_pipeline_on_odd_rows_and_an_empty_table(spark, tmp_path, rows):
    docs = odd_documents(spark)
    (docs if rows == "odd" else docs.limit(0)).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, None), (None, "two words")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.selectExpr("collect_set(doc_id)").first()[0] == ([10] if rows == "odd" else [])
