"""Token files, packing and token counts against the tokenizers themselves."""

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedlens.llm import packing, token_counts, token_files
from feedlens.llm.text_encoder import TextEncoder, tokenizer_path
from feedlens.session import fresh_dir
from tests.llm.rows import ODD_TEXTS, documents, prose

TEXTS = [*ODD_TEXTS, *(prose(i, 40 * i) for i in range(30))]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def random_texts(marks, n=3000):
    r = random.Random(7)
    return ["".join(r.choice(marks) for _ in range(r.randrange(14))) for _ in range(n)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_remembered_words_give_the_tokenizers_ids(name):
    with open(tokenizer_path(name), encoding="utf-8") as f:
        encoder = TextEncoder(f.read(), most_words=50, most_stems=50)
    texts = random_texts("\x00aB'.,!sSrREé<|>1½ ́≠中 \n\t-")
    for text, ids in zip(texts, encoder.encode([t.encode() for t in texts]), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == ids_of(encoder.tokenizer, text), repr(text)


def test_words_of_small_latin_letters_go_straight_to_the_model(tokenizer, monkeypatch):
    with open(tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = TextEncoder(f.read())
    whole, joined = [], encoder._encode_joined
    monkeypatch.setattr(encoder, "_encode_joined", lambda words: (whole.extend(words), joined(words)))
    texts = [*random_texts("abeinorstzéßñçżŉªµ  .,"), *random_texts("aeÉΣσ\u0301中1 .")]  # invented words
    for text, ids in zip(texts, encoder.encode([t.encode() for t in texts]), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == ids_of(tokenizer, text), repr(text)
    assert whole and not [w for w in whole if w.isalpha() and w.islower()]


def test_token_files_hold_the_corpus_in_order(spark, tokenizer):
    path = fresh_dir(spark, "test-token-files")
    token_files.write_token_files(documents(spark, TEXTS).repartition(5), path, tokenizer_path("word_bpe_49k.json"), end_id=1)
    expected = [[*ids_of(tokenizer, t), 1] for t in TEXTS]
    starts = np.cumsum([0, *map(len, expected)])
    digests = token_files.token_digests(spark, path).orderBy("doc_id").collect()
    assert [tuple(r) for r in digests] == [(i, starts[i], len(e), crc(e)) for i, e in enumerate(expected)]
    assert [r.start for r in token_files.read_lengths(spark, path).orderBy("doc_id").collect()] == starts[:-1].tolist()
    some = token_files.read_documents(spark, path, 20, 22).orderBy("doc_id").collect()
    assert [r.token_ids for r in some] == expected[20:23]
    jvm_files = spark.read.parquet(path).inputFiles()
    column = pq.ParquetFile(jvm_files[0].removeprefix("file://")).metadata.row_group(0)
    encodings = {column.column(i).path_in_schema: column.column(i) for i in range(column.num_columns)}
    assert "DELTA_BINARY_PACKED" in encodings["doc_id"].encodings
    assert "RLE_DICTIONARY" in encodings["token_ids.list.element"].encodings and encodings["doc_id"].has_offset_index


def test_packing_is_complete_gapless_and_tight(spark, tokenizer):
    pieces = packing.pack(documents(spark, TEXTS), tokenizer_path("word_bpe_49k.json"), end_id=2, capacity=256).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
        assert p.ids_crc32 == crc(p.token_ids) and p.length == len(p.token_ids)
    for i, text in enumerate(TEXTS):
        parts = sorted(by_doc[i], key=lambda p: p.start)
        assert [t for p in parts for t in p.token_ids] == [*ids_of(tokenizer, text), 2]
        assert [p.start for p in parts] == np.cumsum([0, *(p.length for p in parts)])[:-1].tolist()
    padding = 0
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == np.cumsum([0, *(p.length for p in parts)])[:-1].tolist()
        used = sum(p.length for p in parts)
        assert used <= 256
        padding += 0 if used & (used - 1) == 0 else 256 - used
    assert padding < 0.02 * sum(p.length for p in pieces)


def piece(doc_id, length):
    return packing.Piece(doc_id, 0, b"\0" * 4 * length, length)


def test_classes_fill_with_a_fixed_number_of_documents():
    assert [len(s) for s in packing.pack_documents([piece(i, 25) for i in range(40)], capacity=100)] == [4] * 10


@pytest.mark.parametrize("longest", [3, 40, 300, 1500])
def test_at_most_one_document_that_would_fit_is_cut_for_each_sequence(longest):
    r = random.Random(longest)
    docs = [piece(i, r.randint(1, longest)) for i in range(3000)]
    sequences = list(packing.pack_documents(docs, capacity=256))
    lengths = [sum(p.length for p in s) for s in sequences]
    assert sum(lengths) == sum(d.length for d in docs)
    assert all(n == 256 or n & (n - 1) == 0 for n in lengths) and sum(n < 256 for n in lengths) <= 8
    pieces = sorted((p for s in sequences for p in s), key=lambda p: (p.doc_id, p.start))
    cut = {p.doc_id for p in pieces if p.length < p.doc_tokens <= 256}
    assert len(cut) <= len(sequences)
    ends = {}
    for p in pieces:
        assert p.start == ends.get(p.doc_id, 0)
        ends[p.doc_id] = p.start + p.length
    assert ends == {d.doc_id: d.length for d in docs}


def test_token_counts_are_the_models(spark):
    model = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    texts = [*TEXTS, *random_texts("aB é  \n\t▁\r)ñ\x00.<s>　", 2000)]
    rows = token_counts.token_counts(documents(spark, texts), tokenizer_path("piece_bpe_32k.model"), limit=100).collect()
    for r in rows:
        text = texts[r.doc_id] or ""
        n = len(model.encode(text))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 100), repr(text[:50])


def test_frequent_words_are_found_in_any_part(spark):
    docs = documents(spark, ["common " * 50 + prose(i, 50) for i in range(20)])
    assert b"common" in token_counts.frequent_pretokens(docs, share=0.2)


def test_texts_without_spaces_are_not_remembered(spark):
    texts = [f"{i}中文没有空格" * 50 for i in range(40)] + ["a few words"]
    assert all(len(w) <= 64 for w in token_counts.frequent_pretokens(documents(spark, texts)))
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as f:
        lengths = token_counts.PretokenLengths(f.read())
    assert [lengths[t.encode()] for t in texts[:40]] == [lengths.whole(t.encode()) for t in texts[:40]]
    with open(tokenizer_path("word_bpe_49k.json")) as f:
        encoder = TextEncoder(f.read())
    assert encoder.encode([t.encode() for t in texts]) == encoder.encode([t.encode() for t in texts])
    assert max(map(len, [*lengths, *encoder.words, *encoder.stems])) <= 64
