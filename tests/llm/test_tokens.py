import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from feedlake.llm import byte_bpe, token_counts

ODD = [None, "", " ", "  \n\n a", "It's 12 o'clock!!", "naïve Ünïcode 漢字 😀‍", "a" * 3000, "x y\x1cz\x85",
       "<|endoftext|> and <|startoftext|>", " ́e", "tab\tand  two  spaces ", "é" * 50, "Don't 'RE 're"]


def random_text(rng, words):
    return "".join(rng.choice(["the", "ing", "Ü", "ß", "12", "!", " ", " ", "\n", "é", "ther", "漢"]) for _ in range(words))


@pytest.fixture(scope="module")
def encoder():
    with open(byte_bpe.rank_file(), "rb") as file:
        return byte_bpe.encoder(file.read())


def test_ids_match_the_library(encoder, monkeypatch):
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=encoder.ranks, special_tokens={})
    rng = random.Random(1)
    texts = ODD + [random_text(rng, n) for n in (5, 50, 500, 5000)]
    for chunk in (7, 1000, 10**6):
        monkeypatch.setattr(byte_bpe, "CHUNK", chunk)
        for text in texts:
            ids = encoder.encode(text)
            assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text or "")
            assert encoder.decode(ids) == (text or "").encode()


def test_a_cut_inside_a_contraction_changes_nothing(encoder, monkeypatch):
    text = "they're sure we've said you'll see what's  left ''re"
    whole = encoder.split.findall(text)
    for size in range(1, len(text)):
        monkeypatch.setattr(byte_bpe, "CHUNK", size)
        assert [piece for part in encoder.pieces(text) for piece in part] == whole


def test_perfect_hash_is_minimal(encoder):
    assert sorted(map(encoder.table.find, encoder.ranks)) == list(range(len(encoder.ranks)))
    assert encoder.table.find(b"not a word of the vocabulary") == -1
    assert byte_bpe.PerfectHash([]).find(b"a") == -1


def test_digests_of_every_row(spark):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(ODD)] + [(0, None, 7)], "doc_id long, text string, ids int")
    rows = byte_bpe.encoded_digests(docs, byte_bpe.rank_file()).collect()
    assert len(rows) == len(ODD) + 1
    assert all(r.decoded_sha256 == hashlib.sha256((ODD[r.doc_id] or "").encode()).hexdigest() for r in rows)
    assert byte_bpe.encoded_digests(docs.limit(0), byte_bpe.rank_file()).count() == 0
    coded = byte_bpe.encode_corpus(spark, docs, "")
    assert coded.columns == ["doc_id", "ids", "token_ids", "n_tokens"] and coded.count() == len(ODD) + 1


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)


def test_chunked_counts_match_whole_texts(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rng = random.Random(2)
    texts = [t for t in ODD if t] + [random_text(rng, n) for n in (300, 3000)] + ["a " * 900 + "b" * 900 + " c" * 900]
    for text in texts:
        want = len(tokenizer.encode(text, add_special_tokens=False))
        for size, overlap in ((60, 5), (100, 40), (5000, 10)):
            assert token_counts.count_in_chunks(tokenizer, text, size, overlap) == want


def test_counts_of_every_row(spark, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    texts = ODD + ["word and more " * 3000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    rows = {r.doc_id: r for r in token_counts.token_counts(docs, tokenizer_path).collect()}
    for i, text in enumerate(texts):
        assert rows[i].n_tokens == len(tokenizer.encode(text or "", add_special_tokens=False))
        assert rows[i].n_bytes == len((text or "").encode())
    assert rows[len(ODD)].over_limit and not rows[0].over_limit
