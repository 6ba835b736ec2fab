import hashlib
import json
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedlake.llm import batched_bpe

ODD = [None, "", " ", "  \n\n a", "It's 12 o'clock!!", "naïve Ünïcode 漢字 😀‍", "x y\x1cz\x85", " ́e", "Don't 'RE 're",
       "<|endoftext|> and <|startoftext|>  <|endoftext|><|endoftext|> ", "aᲉb 12", "é" * 50]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], batched_bpe.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encoder(path):
    with open(path, encoding="utf-8") as file:
        return batched_bpe.BatchEncoder(file.read())


def assert_as_the_library(encoder, texts):
    library = Tokenizer.from_str(encoder.description)
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert encoder.decode(ids) == library.decode(want, skip_special_tokens=False)


def test_ids_match_the_library(encoder, monkeypatch):
    rng = random.Random(1)
    parts = ["the", "ing", " ", "  ", "Ü", "ß", "12", "!", "\n", "é", "ther", "漢", "==", "'s", "<|endoftext|>"]
    texts = ODD + ["".join(rng.choice(parts) for _ in range(n)) for n in (5, 50, 500, 5000)]
    for chunk in (10, 1000, 10**6):
        monkeypatch.setattr(batched_bpe, "CHUNK", chunk)
        monkeypatch.setattr(batched_bpe, "BLOCK_WORDS", chunk)
        assert_as_the_library(encoder, texts)


def test_long_words_match_the_library(encoder, monkeypatch):
    rng = random.Random(2)
    words = ["".join(rng.choice(letters) for _ in range(n)) for letters in ("ab", "aaaab", "etaoinshrdlu") for n in (1001, 3000)]
    assert_as_the_library(encoder, ["a" * 5000, "=" * 4001, *words])
    monkeypatch.setattr(batched_bpe, "LONG_WORD", 0)
    encoder.known = dict(encoder.added)
    assert_as_the_library(encoder, ODD + ["These are some ordinary words, aaaaaaa bbbbbbb " * 3])


def test_unordered_merges_are_refused():
    vocabulary = batched_bpe.byte_letters() | {"ab": 256, "abc": 257}
    model = {"vocab": vocabulary, "merges": ["ab c", "a b"]}
    with pytest.raises(ValueError):
        batched_bpe.BatchEncoder(json.dumps({"model": model, "added_tokens": []}))


def test_digests_of_every_row(spark, path):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(ODD)] + [(0, None, 7)], "doc_id long, text string, ids int")
    rows = batched_bpe.batch_encoded_digests(docs, path).collect()
    assert len(rows) == len(ODD) + 1
    assert all(r.decoded_sha256 == hashlib.sha256((ODD[r.doc_id] or "").encode()).hexdigest() for r in rows)
    assert batched_bpe.batch_encoded_digests(docs.limit(0), path).count() == 0
