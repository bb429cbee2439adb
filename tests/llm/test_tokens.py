"""Token counts and byte-level BPE against the libraries that define them."""

import hashlib
import random

import numpy as np
import pytest

from trendscore.llm import byte_bpe, token_counts
from trendscore.llm.pretokens import SPLIT_PATTERN, read_file, tokenizer_file

_rng = random.Random(5)
TEXTS = [None, "", " ", "\n\n a  b", "don't we'll 'S", "x" * 3000, " " * 700, "<|endoftext|> in <|endoftext|>text", "Élan ½² 漢字かな\x1c\x85\u3000 🙂‍👩", "the the the"]
TEXTS += ["".join(_rng.choice("abcdetnio é漢ß\U0001F600\x1c\u2028 \n'sS01!?-_|") for _ in range(300)) for _ in range(150)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, -1) for i, t in enumerate(TEXTS)] + [(1, "", -1)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens long").repartition(3)


def test_counts_equal_the_tokenizer(docs, monkeypatch):
    from tokenizers import Tokenizer

    path = tokenizer_file(token_counts.VOCABULARY)
    reference = Tokenizer.from_file(path)
    got = token_counts.count_tokens(docs, path).collect()
    assert len(got) == len(TEXTS) + 1
    assert all(r.n_tokens == len(reference.encode(r.text or "", add_special_tokens=False).ids) for r in got)


def test_counts_when_the_table_starts_afresh(monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED", 3)
    counts = token_counts.PieceCounts(read_file(tokenizer_file(token_counts.VOCABULARY)).decode())
    assert [counts.count([t])[0] for t in ("a b c d e", "a b c", "", "f a")] == [5, 3, 0, 2]


def test_ids_equal_the_library_and_decode_to_the_text(docs):
    import tiktoken

    path = tokenizer_file(byte_bpe.VOCABULARY)
    bpe = byte_bpe.ByteBpe(read_file(path))
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    for r in byte_bpe.decode(byte_bpe.encode(docs, path), path).collect():
        assert np.frombuffer(r.token_ids, "<u4").tolist() == library.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()


def test_empty_table(docs):
    path = tokenizer_file(byte_bpe.VOCABULARY)
    assert byte_bpe.encode(docs.limit(0), path).count() == 0
    assert token_counts.count_tokens(docs.limit(0), tokenizer_file(token_counts.VOCABULARY)).count() == 0


def test_document_digests(spark, small_tables):
    rows = byte_bpe.document_tokens(spark, small_tables).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_tables}/documents.parquet").collect()}
    assert {r.doc_id: r.decoded_sha256 for r in rows} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in texts.items()}
    counts = token_counts.document_token_counts(spark, small_tables).collect()
    assert {r.doc_id: r.n_bytes for r in counts} == {i: len(t.encode()) for i, t in texts.items()}
