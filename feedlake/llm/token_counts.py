"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

The tokenizer's cost and memory for one call grow with the text, so a huge text is encoded in chunks that
overlap. Both encodings of an overlap carry offsets. A word that stands between two spaces inside the overlap
and has the same tokens in both shows where they run alike again; the count is spliced at the space before
it. If no word does, the overlap is widened and the next chunk encoded again.

The tokenizers served drop white space before merging, so no token crosses a space. A shorter text is
therefore the sum of its space-separated words, and each worker remembers the counts of words it has met.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedlake.llm.tables import in_small_batches, read_table

TOKENIZER_FILE = "word_bpe_49k.json"
CHUNK = 20_000
OVERLAP = 200
REMEMBERED = 300_000


class Chunk:
    """The tokens of ``text[first:last]``: ids, and positions in the whole text."""

    def __init__(self, tokenizer: Tokenizer, text: str, first: int, last: int):
        found = tokenizer.encode(text[first:last], add_special_tokens=False)
        self.first, self.last, self.ids = first, min(last, len(text)), np.array(found.ids, np.int64)
        self.spans = np.array(found.offsets, np.int64).reshape(-1, 2) + first

    def count(self, start: int, stop: int) -> int:
        """Tokens that start in ``start`` to ``stop``, in order of the text."""
        return int(np.diff(np.searchsorted(self.spans[:, 0], [start, stop]))[0])

    def tokens(self, start: int, stop: int) -> list:
        a, b = np.searchsorted(self.spans[:, 0], [start, stop])
        return [self.ids[a:b].tolist(), self.spans[a:b].tolist()]


def common_boundary(text: str, left: Chunk, right: Chunk) -> int | None:
    """A space in the overlap after which a whole word has the same tokens in both chunks, if any."""
    space = text.find(" ", right.first, left.last)
    while space >= 0:
        after = text.find(" ", space + 1, left.last)
        if after < 0:
            return None
        found = left.tokens(space, after)
        if found[0] and found == right.tokens(space, after):
            return space
        space = after
    return None


def count_in_chunks(tokenizer: Tokenizer, text: str, size: int, overlap: int) -> int:
    """The number of tokens of ``text``, from chunks of ``size`` characters."""
    total, start = 0, 0
    left = Chunk(tokenizer, text, 0, size)
    while left.last < len(text):
        wide = overlap
        while True:
            right = Chunk(tokenizer, text, max(start, left.last - wide), left.last + size)
            boundary = common_boundary(text, left, right)
            if boundary is not None:
                total += left.count(start, boundary)
                start, left = boundary, right
                break
            if right.first == start:  # the overlap is all there is: go on with the longer chunk
                left = right
                break
            wide *= 2
    return total + left.count(start, len(text) + 1)


class Counter(dict):
    """Maps a word without spaces to its number of tokens."""

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self]
        self.update(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if len(text) > CHUNK:
            return count_in_chunks(self.tokenizer, text, CHUNK, OVERLAP)
        if len(self) > REMEMBERED:
            self.clear()
        words = text.split(" ")
        self.learn(set(words))
        return sum(map(self.__getitem__, words))


@lru_cache(maxsize=2)
def counter(definition: str) -> Counter:
    """One counter for each worker process and tokenizer."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker for each core
    return Counter(definition)


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs`` (``doc_id, text``).

    Counts are those of the tokenizer for the whole text, without special tokens around it. A null text counts
    as empty, an empty table gives an empty result, and other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = counter(definition.value)
        for batch in texts:
            yield pd.Series([own.count(t) for t in batch], dtype="int64")

    return in_small_batches(docs).select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        count("text").alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, marking those over 2,048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return token_counts(read_table(spark, folder, "documents"), path)
