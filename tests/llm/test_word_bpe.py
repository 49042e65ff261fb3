"""Encoding and decoding against the tokenizers library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from orderlens.llm.word_bpe import Encoder, Vocabulary, decode_ids, encode_texts
from orderlens.llm.word_lexicon import WordLexicon, compile_lexicon


@pytest.fixture(scope="session")
def path():
    return os.path.join(os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set"), "word_bpe_49k.json")


def made_up_texts():
    """Invented texts from awkward pieces."""
    rng = random.Random(9)
    pieces = ["the ", "The", "don't", "I'll", "'S", " ", "\t\n", "\xa0", "\u2003", "\u2028", "\x1c", "\x1f", "\x85", "\u00e9", "e\u0301", "\u0130", "\u0391\u03a3", "\u03c2", "\u00df"]
    pieces += ["\ufb01", "\u00bd", "\u00b2", "123", "\u4e2d\u6587", "\U0001f642", "\u200d", "\u0300", "!!", "...", "_", "<|endoftext|>", "<|endoftext", "<|startoftext|>", "\x00"]
    pieces += ["ing", "tion", "\u01c5", "\u2167", "\ufeff", "\u180e", "\u200b", "\u3000", "\uac00", "\u1112\u1161"]
    return [None, "", " ", "a" * 3000, "ab" * 400, "thereabouts " * 30] + ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 40))) for _ in range(1500)]


def test_same_as_the_library(spark, path):
    texts = made_up_texts()
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as id", "2 as ids").repartition(3)
    got = {r.id: (list(r.ids), r.decoded) for r in decode_ids(encode_texts(docs, path, lexicon_size=60), path).collect()}
    for number, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[number] == (ids, library.decode(ids, skip_special_tokens=False)), repr(text)


def test_empty_table(spark, path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode_ids(encode_texts(docs, path), path).count() == 0


def test_lexicon_shares_endings_and_finds_all_words():
    rng = random.Random(2)
    words = {("".join(rng.choice("abc") for _ in range(rng.randint(1, 6))) + "tion").encode(): [n, n + 1][: n % 3] for n in range(300)}
    arrays = compile_lexicon(words)
    assert len(arrays["final"]) < sum(map(len, words)) / 4
    lexicon = WordLexicon(arrays)
    asked = [*words, b"", b"tion", b"abction", b"zz", *(w[:-1] for w in words)]
    for word, rank in zip(asked, lexicon.find(asked)):
        assert (rank >= 0) == (word in words)
        if rank >= 0:
            assert lexicon.ids[lexicon.starts[rank] : lexicon.starts[rank + 1]].tolist() == words[word]


def test_memory_is_bounded(path, monkeypatch):
    monkeypatch.setattr("orderlens.llm.word_bpe.REMEMBERED", 2)
    encoder = Encoder(Vocabulary(path), None)
    first = encoder.encode(["one two three four"]).to_pylist()
    assert encoder.encode(["one two three four"]).to_pylist() == first and len(encoder.number) == 4
