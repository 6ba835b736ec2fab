"""Byte-level BPE that merges many words at once, in rounds over one flat array.

The symbols of all new words of a block stand side by side in one array. Each round looks up the ranks of changed
pairs by binary search over the sorted pair keys, then merges the lowest pair of every word in all of its places. As a
merge only makes pairs of higher rank, this equals merging one pair after the other. Words recur, so each
worker remembers the ids of those it has met.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedlake.llm.tables import in_small_batches, read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Byte-level tokenizers split texts by this pattern.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Places where a match always ends, so that a long text may be cut there.
ENDS = regex.compile(r"(?<=\S)(?=\s)|(?<=[A-Za-z])(?=[\x21-\x40])|(?<=[0-9])(?=[A-Za-z])")
CHUNK = 1_000_000
BLOCK_WORDS = 300_000
REMEMBERED = 250_000
#: Longer words, in bytes, merge in many places at once.
LONG_WORD = 1_000
NO_PAIR = np.iinfo(np.int32).max


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if it is visible, else one from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(others)}


@lru_cache(maxsize=1)
def recent_characters() -> np.ndarray:
    """For every code point whether it is a letter or number newer than Python's tables: libraries disagree about these."""
    known = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)])))
    recent = np.zeros(0x110000, bool)
    recent[[ord(c) for c in known if unicodedata.category(c) == "Cn"]] = True
    return recent


def has_recent(text: str) -> bool:
    return not text.isascii() and bool(recent_characters()[np.frombuffer(text.encode("utf-32-le"), "<u4")].any())


def lowest_nearby(ranks: np.ndarray, reach: int) -> np.ndarray:
    """The lowest of the ranks within ``reach`` places on both sides."""
    low, radius = ranks.copy(), 0
    while radius < reach:
        step = 2 * radius + 1
        wider = low.copy()
        np.minimum(wider[step:], low[:-step], out=wider[step:])
        np.minimum(wider[:-step], low[step:], out=wider[:-step])
        low, radius = wider, radius + step
    return low


class BatchEncoder:
    """Encodes lists of texts like the tokenizers library with the tokenizer that ``description`` (JSON) defines."""

    def __init__(self, description: str):
        found = json.loads(description)
        vocabulary, letters = found["model"]["vocab"], byte_letters()
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in found["model"]["merges"]]
        self.description, self.size = description, len(vocabulary)
        self.tokens = {i: bytes(map(letters.__getitem__, token)) for token, i in vocabulary.items() if letters.keys() >= set(token)}
        self.byte_ids = np.array([vocabulary[letter] for letter, _ in sorted(letters.items(), key=lambda x: x[1])], np.int64)
        parts = np.array([[vocabulary[a], vocabulary[b]] for a, b in pairs], np.int64).reshape(-1, 2)
        self.made = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        made_at = np.full(self.size, -1)
        made_at[self.made] = np.arange(len(pairs))
        if len(np.unique(self.made)) < len(pairs) or (made_at[parts].max(axis=1, initial=-1) >= np.arange(len(pairs))).any():
            raise ValueError("A merge must come after those that make its parts, and each make a token of its own")
        keys = parts[:, 0] * self.size + parts[:, 1]
        self.ranks = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.ranks]
        self.reach = max(map(len, self.tokens.values()))
        added = found["added_tokens"]
        if any(token[rule] for token in added for rule in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError("Added tokens must stand for exactly their own text")
        self.added = {token["content"]: np.array([token["id"]], "<u4").tobytes() for token in added}
        self.tokens |= {token["id"]: token["content"].encode() for token in added}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_texts = regex.compile(f"({'|'.join(map(regex.escape, longest_first))})") if added else None
        self.known = dict(self.added)

    def pair_ranks(self, symbols: np.ndarray, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rank of the pair that starts at each place ``at``; ``NO_PAIR`` if it never merges or leaves its word."""
        after = np.minimum(at + 1, len(symbols) - 1)
        keys = symbols[at] * self.size + symbols[after]
        slot = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        real = (self.keys[slot] == keys) & (words[after] == words[at]) & (after > at)
        return np.where(real, self.ranks[slot], NO_PAIR)

    def merge(self, texts: list[bytes], long: bool = False) -> list[bytes]:
        """The ids of each word as little-endian unsigned 32-bit integers.

        With ``long``, a pair also merges if none of lower rank stands within reach of the longest token: no token that
        forms before could take one of its symbols. So a long word needs few rounds.
        """
        words = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
        symbols = self.byte_ids[np.frombuffer(b"".join(texts), np.uint8)]
        ranks = self.pair_ranks(symbols, words, np.arange(len(symbols))) if len(self.keys) else np.full(len(symbols), NO_PAIR)
        done = [(words[:0], symbols[:0])]
        while len(symbols):
            starts = np.flatnonzero(np.diff(words, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(words)))
            ended = lowest == NO_PAIR
            if ended.any():
                done.append((words[ended], symbols[ended]))
                words, symbols, ranks, lowest = words[~ended], symbols[~ended], ranks[~ended], lowest[~ended]
                if not len(symbols):
                    break
            ready = ranks == lowest
            if long:
                ready = (ranks == lowest_nearby(ranks, self.reach)) & (ranks < NO_PAIR)
                # Equal pairs that overlap wait for each other, as they merge from the left.
                runs = np.flatnonzero(np.diff(ranks, prepend=-1))
                ready = np.repeat(np.logical_and.reduceat(ready, runs), np.diff(runs, append=len(ranks)))
            at = np.flatnonzero(ready)
            number = np.arange(len(at))
            first = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, number, 0))
            at = at[(number - first) % 2 == 0]
            symbols[at] = self.made[ranks[at]]
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            words, symbols, ranks = words[stays], symbols[stays], ranks[stays]
            at -= np.arange(len(at))
            at = np.concatenate([at, at[at > 0] - 1])
            ranks[at] = self.pair_ranks(symbols, words, at)
        words, symbols = (np.concatenate(part) for part in zip(*done))
        order = np.argsort(words, kind="stable")
        ids, ends = symbols[order].astype("<u4").tobytes(), 4 * np.cumsum(np.bincount(words, minlength=len(texts)))
        return [ids[start:end] for start, end in zip([0, *ends.tolist()], ends.tolist())]

    def words(self, text: str) -> Iterator[list[str]]:
        """The words and added tokens of a text, in lists of bounded length where the text allows it."""
        for part in self.added_texts.split(text) if self.added_texts else [text]:
            if part in self.added:
                yield [part]
                continue
            start = 0
            while start < len(part):
                cut = ENDS.search(part, start + CHUNK) if len(part) - start > CHUNK else None
                end = cut.start() if cut else len(part)
                piece = part[start:end]
                if has_recent(piece):
                    library = Tokenizer.from_str(self.description).pre_tokenizer
                    yield [piece[a:b] for _, (a, b) in library.pre_tokenize_str(piece)]
                else:
                    yield SPLIT.findall(piece)
                start = end

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        found: list[list[bytes]] = [[] for _ in texts]
        block, size = [], 0
        for i, text in enumerate(texts):
            for words in self.words(text or ""):
                block.append((i, words))
                size += len(words)
                if size > BLOCK_WORDS:
                    self.look_up(block, found)
                    block, size = [], 0
        self.look_up(block, found)
        return [b"".join(parts) for parts in found]

    def look_up(self, block: list[tuple[int, list[str]]], found: list[list[bytes]]) -> None:
        """Merge the words not met before, then add each list's ids to those of its text."""
        if len(self.known) > REMEMBERED:
            self.known = dict(self.added)
        new = list(set().union(*(words for _, words in block)) - self.known.keys())
        raw = [word.encode() for word in new]
        for long in (False, True):
            chosen = [i for i, word in enumerate(raw) if (len(word) > LONG_WORD) == long]
            self.known.update(zip([new[i] for i in chosen], self.merge([raw[i] for i in chosen], long)))
        for i, words in block:
            found[i].append(b"".join(map(self.known.__getitem__, words)))

    def decode(self, ids: bytes | None) -> str:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(description: str) -> BatchEncoder:
    """One encoder for each worker process and tokenizer."""
    return BatchEncoder(description)


def codec(spark: SparkSession, path: str):
    """Two column functions for the tokenizer file at ``path``: text to ids, and ids to text.

    Ids are a binary column of little-endian unsigned 32-bit integers. Null and empty values give empty ones.
    """
    with open(path, encoding="utf-8") as file:
        description = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("binary")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = encoder(description.value)
        for batch in texts:
            yield pd.Series(own.encode(batch.tolist()), dtype=object)

    @F.pandas_udf("string")
    def decode(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = encoder(description.value)
        for batch in ids:
            yield pd.Series([own.decode(i) for i in batch], dtype=object)

    return encode, decode


def batch_encoded_digests(docs: DataFrame, path: str) -> DataFrame:
    """Encode and decode every text; return counts and digests of both.

    One row per input row: ``doc_id, n_tokens, ids_sha256, decoded_sha256``. A null text counts as empty, an empty table
    gives an empty result, and columns other than ``doc_id`` and ``text`` are ignored. Added tokens that a
    text spells out get their own ids, as the library does it.
    """
    encode, decode = codec(docs.sparkSession, path)
    coded = in_small_batches(docs).select("doc_id", encode("text").alias("ids")).select(
        "doc_id", "ids", decode("ids").alias("decoded"))
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_batch_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all documents, encoded in merge rounds and decoded again."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return batch_encoded_digests(read_table(spark, folder, "documents"), path)
