"""Byte-level BPE over whole texts: a perfect hash for known words, a heap merge for the rest.

A text is split into pre-tokens, each encoded by itself. Most of them are in the vocabulary as they are:
a minimal perfect hash over the vocabulary answers those in one probe. A miss is merged from its bytes: the
bytes form a linked list, and a heap yields the pair of lowest rank next. Pre-tokens recur, so each worker
remembers the ids of those it has met.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.tables import in_small_batches, read_table

#: The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
CHUNK = 1_000_000
REMEMBERED = 250_000


class PerfectHash:
    """A minimal perfect hash: ``n`` keys take the slots 0 to ``n - 1``, one each.

    Keys share buckets by one part of their hash. A bucket stores the first shift that sends all of its keys to
    free slots; a bucket of one key, placed last, stores its slot as a negative number.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.shifts = [0] * (self.size // 4 + 1)
        self.keys: list[bytes | None] = [None] * self.size
        buckets: dict[int, list[bytes]] = {}
        for key in keys:
            buckets.setdefault(xxhash.xxh64_intdigest(key) % len(self.shifts), []).append(key)
        free = None
        for bucket, members in sorted(buckets.items(), key=lambda b: -len(b[1])):
            if len(members) == 1:
                free = free or iter([s for s, k in enumerate(self.keys) if k is None])
                slot = next(free)
                self.shifts[bucket] = -slot - 1
                self.keys[slot] = members[0]
                continue
            shift, slots = 0, self._slots(members, 0)
            while len(set(slots)) < len(slots) or any(self.keys[s] is not None for s in slots):
                shift += 1
                slots = self._slots(members, shift)
            self.shifts[bucket] = shift
            for slot, key in zip(slots, members):
                self.keys[slot] = key

    def _slots(self, keys: list[bytes], shift: int) -> list[int]:
        return [xxhash.xxh64_intdigest(key, shift + 1) % self.size for key in keys]

    def find(self, key: bytes) -> int:
        """The slot of ``key``, or -1 if it is not one of the keys."""
        if not self.size:
            return -1
        shift = self.shifts[xxhash.xxh64_intdigest(key) % len(self.shifts)]
        slot = -shift - 1 if shift < 0 else xxhash.xxh64_intdigest(key, shift + 1) % self.size
        return slot if self.keys[slot] == key else -1


class Encoder(dict):
    """Maps a pre-token to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, rank_lines: bytes):
        super().__init__()
        pairs = (line.split() for line in rank_lines.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.table = PerfectHash(list(self.ranks))
        self.slot_ids = [self.ranks[key] for key in self.table.keys]
        self.split = regex.compile(SPLIT)

    def __missing__(self, piece: str) -> bytes:
        raw = piece.encode("utf-8", "replace")
        slot = self.table.find(raw)
        ids = [self.slot_ids[slot]] if slot >= 0 else self.merge(raw)
        self[piece] = found = np.array(ids, "<u4").tobytes()
        return found

    def merge(self, raw: bytes) -> list[int]:
        """Merge neighbours from single bytes on, lowest rank first, leftmost among equals."""
        ranks, end = self.ranks, len(raw)
        after = list(range(1, end + 1))  # where the part that starts here ends
        before = list(range(-1, end))
        alive = [True] * end
        heap = [(ranks[raw[i:i + 2]], i, i + 2) for i in range(end - 1) if raw[i:i + 2] in ranks]
        heapify(heap)
        while heap:
            _, left, stop = heappop(heap)
            if not alive[left] or after[left] == end or after[after[left]] != stop:
                continue
            alive[after[left]] = False
            after[left] = stop
            if stop < end:
                before[stop] = left
                joined = ranks.get(raw[left:after[stop]])
                if joined is not None:
                    heappush(heap, (joined, left, after[stop]))
            if left:
                joined = ranks.get(raw[before[left]:stop])
                if joined is not None:
                    heappush(heap, (joined, before[left], stop))
        return [ranks[raw[i:after[i]]] for i in range(end) if alive[i]]

    def pieces(self, text: str) -> Iterator[list[str]]:
        """The pre-tokens in lists of bounded length.

        A long text is cut anywhere and matched again from its last two pre-tokens on, the only ones that the cut
        can have changed: inside a contraction it leaves an apostrophe and a letter. The pattern matches every character, so lengths add up to positions.
        """
        at, size = 0, CHUNK
        while len(text) - at > size:
            found = self.split.findall(text, at, at + size)
            if len(found) <= 2:
                size *= 2
                continue
            yield found[:-2]
            at, size = at + size - len(found[-2]) - len(found[-1]), CHUNK
        yield self.split.findall(text, at)

    def encode(self, text: str | None) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(b"".join(map(self.__getitem__, part)) for part in self.pieces(text or ""))

    def decode(self, ids: bytes | None) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


@lru_cache(maxsize=2)
def encoder(rank_lines: bytes) -> Encoder:
    """One encoder for each worker process and vocabulary."""
    return Encoder(rank_lines)


def codec(spark: SparkSession, rank_path: str):
    """Two column functions for the vocabulary at ``rank_path``: text to ids, and ids to bytes.

    Ids are a binary column of little-endian unsigned 32-bit integers. Null and empty values give empty ones.
    """
    with open(rank_path, "rb") as file:
        lines = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("binary")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = encoder(lines.value)
        for batch in texts:
            yield pd.Series([own.encode(t) for t in batch], dtype=object)

    @F.pandas_udf("binary")
    def decode(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = encoder(lines.value)
        for batch in ids:
            yield pd.Series([own.decode(i) for i in batch], dtype=object)

    return encode, decode


def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def encoded_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """Encode and decode every text; return counts and digests of both.

    One row per input row: ``doc_id, n_tokens, ids_sha256, decoded_sha256``. A null text counts as empty, an
    empty table gives an empty result, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    encode, decode = codec(docs.sparkSession, rank_path)
    coded = in_small_batches(docs).select("doc_id", encode("text").alias("ids")).select("doc_id", "ids", decode("ids").alias("decoded"))
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again."""
    return encoded_digests(read_table(spark, folder, "documents"), rank_file())


def encode_corpus(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace the texts by their token ids, ready for training.

    Returns every column of ``docs`` but ``text``, then ``token_ids`` (binary, little-endian unsigned 32-bit
    integers) and ``n_tokens``; columns of those names in ``docs`` are replaced.
    """
    encode, _ = codec(spark, rank_file())
    return in_small_batches(docs).withColumn("token_ids", encode("text")).withColumn(
        "n_tokens", (F.octet_length("token_ids") / 4).cast("long")).drop("text")
