"""Tokens are compared with those of the tokenizers library on odd and ordinary texts."""

import os

import numpy as np
import pytest

from tickerscope.llm import bpe

tokenizers = pytest.importorskip("tokenizers")

#: Texts made up for the test: odd white space, marks, letters and special tokens.
ODD = ["", None, " ", "Hello, World's END!!", "aaaa aaaaaaa", "ä Ä İstanbul ἨΣ Σ",
       "x y z\x1cq\x85w", "<|endoftext|>a<|startoftext|> b <|endoftext", "it's we'll 1234 ٤٥",
       "\U0001f600\U0001f468‍\U0001f469 café 你好", "%%%&&&*** ½Ⅷ a_b-c", "\x00 \x01\x1f.",
       "ab" * 3000, "́ ́a é", "'S 'T don'T", "ǅ ﬁ ß ẞ"]


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))


def same(library, rows):
    for row in rows:
        want = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == want, row["text"]
        assert row["decoded"] == library.decode(want, skip_special_tokens=False)


def test_odd_texts(spark, library):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)],
                                 "doc_id long, text string, word string")
    same(library, bpe.encode_texts(docs, bpe.read_vocabulary()).collect())
    assert bpe.encode_texts(docs.limit(0), bpe.read_vocabulary()).count() == 0


def test_documents(spark, library, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").select("text")
    same(library, bpe.encode_texts(docs, bpe.read_vocabulary()).collect())


def test_starting_over(spark, library, monkeypatch):
    monkeypatch.setattr(bpe, "MOST_CHUNKS", 5)
    encoder = bpe.Encoder(bpe.Vocabulary(bpe.read_vocabulary()))
    for text in ("a b c d", "e f <|endoftext|> a", "a b c d e f g h i j", "k a"):
        ids, = encoder.encode([text])
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_a_task_remembers_a_bounded_number_of_chunks():
    encoder = bpe.Encoder(bpe.Vocabulary(bpe.read_vocabulary()))
    for start in range(0, 200_000, 20_000):
        encoder.encode([" ".join(f"x{i}" for i in range(start, start + 20_000))])
    assert len(encoder.known) <= 100_000 + len(encoder.vocabulary.special)
