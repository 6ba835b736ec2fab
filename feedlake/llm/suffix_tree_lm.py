"""Scores of texts under a probabilistic suffix tree of words, beside a smoothed word-count baseline.

The tree predicts the next word of a text from its longest known context of up to ``CONTEXT`` words. A context is
eligible from ``LEAST_PLACES`` occurrences on, whatever the size of the corpus, and stays if it saves enough bits over
the next shorter one, each of its places being predicted from the others. So the tree grows with the corpus. Each
distribution is smoothed by its parent's, more so the more different words follow the context.

Below the shortest contexts are the word counts. New words are spelled by a suffix tree of bytes, learned from the
distinct words. It is small enough for every task: a context of bytes makes up at least ``LEAST_SHARE`` of all places.
As an automaton whose state is the longest context, it steps through many words side by side.

All places of the texts are dealt out once, by the word before them, in compressed packs. So each bucket holds whole
branches of the tree: it learns them from its places and scores these at once. The branches of very frequent words are
dealt out by one more word; what their first level needs is counted before. Frequent words, a bounded number, are known
to every task, and each bucket is told of its other ones. The scores go back to the texts as sums.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedlake.fs import delete_own
from feedlake.llm.tables import in_small_batches, read_table
from feedlake.session import work_dir

#: Longest context in words; buckets hold these two levels of the tree.
CONTEXT = 2
#: Occurrences that a context of words needs.
LEAST_PLACES = 4
#: Bits that a context of words must save over the next shorter one.
LEAST_SAVING = 2.0
#: Longest context in bytes, for spelling.
DEPTH = 5
#: A context of bytes has at least this share of all places, so there are at most ``DEPTH / LEAST_SHARE`` of them.
LEAST_SHARE = 1e-4
#: Bits that a context of bytes must save on the distinct words, compared with the next shorter one.
LEAST_GAIN = 12.0
#: Weight of the shorter context's distribution, in counts.
PRIOR = 5.0
#: Words with at least this share of all tokens count as frequent, but no more than ``FREQUENT_WORDS``.
FREQUENT_SHARE = 1e-7
FREQUENT_WORDS = 250_000
#: The places after a word are dealt out by the word before it too if there are more of them than this.
SPLIT_PLACES = 1_000_000
#: Bytes of text that a task handles at once.
PIECE = 4_000_000
STRETCH = 512
END = b"\n"
NO_WORD = -1
#: Parts of a score are kept in whole numbers of this unit: they are short, and their order doesn't change the sum.
UNIT = 2.0 ** -24
#: Packs of numbers, and what they hold.
PACKS = "bucket long, chunk long, kind int, size int, data binary"
TEXTS, PLACES, WORDS, GRAMS, SCORES = range(5)


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written once and read back, without leaving the shuffle files of the writing on the executors' disks."""
    conf, setting = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(setting)
    conf.set(setting, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(setting, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words_of(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case; all ASCII white space separates them."""
    return (text or "").encode("utf-8", "replace").lower().split()


def pieces(texts: Iterator[str | None]) -> Iterator[list[bytes]]:
    """Texts as byte sequences, each word closed by a space and the text by ``END``, in lists of bounded size."""
    found, size = [], 0
    for text in texts:
        found.append(b" ".join([*words_of(text), END]))
        size += len(found[-1])
        if size > PIECE:
            yield found
            found, size = [], 0
    if found:
        yield found


def gram_counts(sequences: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams of a context and the byte after it, as numbers, with their counts."""
    raw = np.frombuffer(b"".join(END * DEPTH + s for s in sequences), np.uint8)
    codes = np.zeros(len(raw) - DEPTH, np.int64)
    for shift in range(DEPTH + 1):
        codes = codes << 8 | raw[shift:len(raw) - DEPTH + shift]
    # Places whose next byte belongs to the padding before the following text are no places.
    sizes = np.array([len(s) for s in sequences])
    starts = np.cumsum(sizes + DEPTH)[:-1] - DEPTH
    real = np.ones(len(codes), bool)
    real[(starts[:, None] + np.arange(DEPTH)).ravel()] = False
    return np.unique(codes[real], return_counts=True)


def added(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    codes, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return codes, np.bincount(at, np.concatenate([p[1] for p in parts])).astype(np.int64)


def count_grams(texts: DataFrame) -> DataFrame:
    """``gram, n`` over all texts, added up in each task first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: list = []
        for sequences in pieces(text for batch in batches for text in batch["text"]):
            parts.append(gram_counts(sequences))
            if len(parts) > 1 and sum(len(p[0]) for p in parts) > 2_000_000:
                parts = [added(parts)]
                if len(parts[0][0]) > 4_000_000:
                    yield pd.DataFrame(dict(zip(("gram", "n"), parts.pop())))
        if parts:
            yield pd.DataFrame(dict(zip(("gram", "n"), added(parts))))

    return texts.select("text").mapInPandas(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n`` over all texts; the empty word is the end of a text."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(words_of(text))
                found[b""] += 1
                if len(found) > 1_000_000:
                    yield pd.DataFrame({"word": list(found), "n": list(found.values())})
                    found.clear()
        yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    return texts.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Automaton:
    """``step[state, symbol]`` is the next state, ``cost[state, symbol]`` the log10 probability of the symbol.

    ``symbols`` maps bytes to columns; bytes never seen share the last one.
    """

    symbols: np.ndarray
    step: np.ndarray
    cost: np.ndarray

    @classmethod
    def build(cls, levels: list[tuple[np.ndarray, np.ndarray]]) -> Automaton:
        """From ``levels[k]``, the grams with a context of ``k`` bytes and their counts."""
        seen = np.unique(levels[0][0])
        unseen, columns = 256 - len(seen), len(seen) + 1
        symbols = np.full(256, len(seen), np.int16)
        symbols[seen] = np.arange(len(seen))
        counts: dict[tuple[int, int], np.ndarray] = {}
        for depth, (grams, n) in enumerate(levels):
            order = np.argsort(grams, kind="stable")
            contexts, first = np.unique(grams[order] >> 8, return_index=True)
            for context, own in zip(contexts.tolist(), np.split(order, first[1:])):
                row = counts[depth, context] = np.zeros(columns)
                row[symbols[grams[own] & 255]] = n[own]
        root = counts.get((0, 0), np.zeros(columns)) + 0.5
        root[-1] = 0.5 * unseen
        chance = {(0, 0): root / root.sum()}
        shorter = lambda state: (state[0] - 1, state[1] & ((1 << 8 * (state[0] - 1)) - 1))
        kept_states = {(0, 0)}
        for state in sorted(counts):
            if state[0]:
                row, parent = counts[state], chance[shorter(state)]
                chance[state] = (row + PRIOR * parent) / (row.sum() + PRIOR)
                own = row > 0
                gain = (row[own] * np.log2(row[own] / row.sum() / parent[own])).sum()
                if gain >= LEAST_GAIN:
                    # With a context all of its parts stay, so that one state always leads to the next.
                    depth, context = state
                    kept_states |= {(size, context >> 8 * end & ((1 << 8 * size) - 1))
                                    for size in range(1, depth + 1) for end in range(depth - size + 1)}
        states = sorted(kept_states)
        number = {state: i for i, state in enumerate(states)}
        longer: dict[int, list[tuple[int, int]]] = {}
        for i, (depth, context) in enumerate(states[1:], 1):
            longer.setdefault(number[depth - 1, context >> 8], []).append((symbols[context & 255], i))
        step, cost = np.zeros((len(states), columns), np.int32), np.zeros((len(states), columns), np.float32)
        for i, state in enumerate(states):
            # Where the context with the next byte is none of the states, the next shorter one decides.
            if state[0]:
                step[i] = step[number[shorter(state)]]
            for symbol, following in longer.get(i, ()):
                step[i, symbol] = following
            cost[i] = np.log10(np.maximum(chance[state], 1e-300))
        cost[:, -1] -= np.log10(max(unseen, 1))
        return cls(symbols, step, cost)

    def costs(self, sequences: list[bytes]) -> np.ndarray:
        """The log10 probability of every byte of the sequences, one after the other."""
        sizes = np.array([len(s) for s in sequences])
        starts = np.cumsum(sizes + DEPTH) - sizes - DEPTH
        parts = -(-sizes // STRETCH)
        of = np.repeat(np.arange(len(sequences)), parts)
        offset = (np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts)) * STRETCH
        length = np.minimum(STRETCH, sizes[of] - offset)
        raw = self.symbols[np.frombuffer(b"".join(END * DEPTH + s for s in sequences) + bytes(STRETCH + DEPTH), np.uint8)]
        # Longest first: the stretches still running are always the first ones.
        order = np.argsort(-length, kind="stable")
        begin, length = (starts[of] + offset)[order], length[order]
        place = begin - DEPTH * of[order]
        state, costs = np.zeros(len(of), np.int32), np.zeros(sizes.sum(), np.float32)
        for at in range(DEPTH + int(length.max(initial=0))):
            running = len(of) if at < DEPTH else int(np.searchsorted(-length, DEPTH - at, side="left"))
            symbol = raw[begin[:running] + at]
            if at >= DEPTH:
                costs[place[:running] + at - DEPTH] = self.cost[state[:running], symbol]
            state[:running] = self.step[state[:running], symbol]
        return costs

    def spelled(self, words: list[bytes]) -> np.ndarray:
        """The log10 probability of each word by itself, with its end."""
        if not words:
            return np.zeros(0)
        sequences = [(word and word + b" ") + END for word in words]
        sizes = np.array([len(s) for s in sequences])
        return np.add.reduceat(self.costs(sequences), np.cumsum(sizes) - sizes, dtype=np.float64)


def train_speller(words: DataFrame, folder: str) -> Automaton:
    """The automaton of the suffix tree of bytes over the column ``text`` of ``words``; ``folder`` takes its counts."""
    grams = written(count_grams(words), f"{folder}/grams")
    least = LEAST_SHARE * (grams.agg(F.sum("n")).first()[0] or 0)
    context = F.sum("n").over(Window.partitionBy(F.shiftright("gram", 8)))  # at most 256 rows for each
    levels = []
    for depth in range(DEPTH + 1):
        part = grams.groupBy(F.col("gram").bitwiseAND((1 << 8 * (depth + 1)) - 1).alias("gram")).agg(F.sum("n").alias("n"))
        found = part.withColumn("places", context).where(F.col("places") >= least).select("gram", "n").toArrow()
        levels.append((found["gram"].to_numpy().astype(np.int64), found["n"].to_numpy().astype(np.int64)))
    return Automaton.build(levels)


class WordKeys(dict):
    """Maps frequent words to their rank, others to a 64-bit key that is the same as Spark's ``xxhash64``."""

    def __missing__(self, word: bytes) -> int:
        return xxhash.xxh64_intdigest(word, 42)


def joined(context: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """The keys of the grams that begin with a context and end with a shorter gram."""
    key = context.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + gram.view(np.uint64)
    key = (key ^ key >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (key ^ key >> np.uint64(29)).view(np.int64)


def packed(*columns: np.ndarray) -> dict[str, int | bytes]:
    """Columns of 8-byte numbers as ``size, data``. Equal bytes of neighbouring numbers lie together, which compresses well."""
    table = np.stack([column.view(np.int64) for column in columns])
    planes = table.view(np.uint8).reshape(*table.shape, 8).transpose(0, 2, 1)
    return {"size": table.shape[1], "data": pa.compress(planes.tobytes(), codec="zstd", asbytes=True)}


def unpacked(rows: pd.DataFrame, columns: int) -> np.ndarray:
    """The columns of all ``rows`` of ``size, data``, one row after the other."""
    parts = [np.zeros((columns, 0), np.int64)]
    for size, data in zip(rows["size"].tolist(), rows["data"]):
        planes = np.frombuffer(pa.decompress(data, 8 * columns * size, codec="zstd"), np.uint8).reshape(columns, 8, size)
        parts.append(np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.int64)[..., 0])
    return np.concatenate(parts, axis=1)


@dataclass
class Frequent:
    """What every task knows of the frequent words, the most frequent first. The first ``split`` ones are contexts of so
    many places that these are dealt out by the word before them too."""

    words: list[bytes]
    key: np.ndarray
    n: np.ndarray
    chance: np.ndarray
    split: int

    def keys(self) -> WordKeys:
        return WordKeys(zip(self.words, range(len(self.words))))

    def has(self, word: np.ndarray) -> np.ndarray:
        return (word >= 0) & (word < len(self.words))

    def is_split(self, word: np.ndarray) -> np.ndarray:
        return (word >= 0) & (word < self.split)


@dataclass
class Places:
    """The places of some texts: the text's number, the word there, the ones before it, and the bucket of this context.

    The empty word stands before and after each text. ``before`` is ``NO_WORD`` where the context is the text's beginning.
    """

    words: list[bytes]
    text: np.ndarray
    word: np.ndarray
    context: np.ndarray
    before: np.ndarray
    dealt: np.ndarray
    bucket: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None], keys: WordKeys, frequent: Frequent, buckets: int) -> Places:
        found = [[b"", *words_of(text), b""] for text in texts]
        sizes = np.array([len(words) for words in found], int)
        words = list(chain.from_iterable(found))
        key = np.fromiter(map(keys.__getitem__, words), np.uint64, len(words)).view(np.int64)
        first = np.cumsum(sizes) - sizes
        before = np.roll(key, 2)
        before[first + 1] = NO_WORD
        real = np.ones(len(key), bool)
        real[first] = False
        word, context, before = key[real], np.roll(key, 1)[real], before[real]
        dealt = joined(context, np.where(frequent.is_split(context), before, 0)).view(np.uint64)
        return cls([words[i] for i in np.flatnonzero(real)], np.repeat(np.arange(len(found)), sizes - 1), word, context, before, dealt,
                   ((dealt >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64))

    def in_buckets(self) -> list[np.ndarray]:
        """The numbers of the places of each bucket, those of a context together and in the order of the texts."""
        low = np.uint64((1 << len(self.word).bit_length()) - 1)
        order = (np.sort(self.dealt & ~low | np.arange(len(self.word), dtype=np.uint64)) & low).astype(np.int64)
        return np.split(order, np.flatnonzero(np.diff(self.bucket[order])) + 1)


def in_chunks(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Batches with a column ``text`` put together until they have about ``size`` bytes."""
    parts, total = [], 0
    for batch in batches:
        parts.append(batch)
        total += int(batch["text"].str.len().sum())
        if total > size:
            yield pd.concat(parts, ignore_index=True)
            parts, total = [], 0
    if sum(map(len, parts)):
        yield pd.concat(parts, ignore_index=True)


def looked_up(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    """For each key the columns of ``table`` after its first one, which has the keys; zeros where it is missing."""
    table = table[:, np.argsort(table[0], kind="stable")]
    found = np.zeros((len(table) - 1, len(keys)), np.int64)
    if table.shape[1]:
        at = np.minimum(np.searchsorted(table[0], keys), table.shape[1] - 1)
        own = table[0, at] == keys
        found[:, own] = table[1:, at[own]]
    return found


def saved_bits(n, below, places, followers):
    """Bits that a context saves on one of its followers, in numpy or Spark.

    One place is left out: its word may then be no follower any more.
    """
    log2 = F.log2 if isinstance(n, Column) else np.log2
    others = followers - (n == 1).cast("int") if isinstance(n, Column) else followers - (n == 1)
    return n * log2(((n - 1) / below + others) / (places - 1 + others))


def with_context(context: np.ndarray, gram: np.ndarray, below: np.ndarray, learned: np.ndarray) -> np.ndarray:
    """The probability of the word at each place by the context, if that is in the tree, or else ``below``.

    All places of these contexts must be there. The tree learns from the ``learned`` ones.
    """
    _, first, at = np.unique(gram, return_index=True, return_inverse=True)
    n, below = np.bincount(at, learned, len(first)), below[first]
    contexts, of = np.unique(context[first], return_inverse=True)
    places, followers = np.bincount(of, n, len(contexts)), np.bincount(of, n > 0, len(contexts))
    able = np.flatnonzero((n > 0) & (places[of] >= LEAST_PLACES))
    saved = np.bincount(of[able], saved_bits(n[able], below[able], places[of[able]], followers[of[able]]), len(contexts))
    stays = (places >= LEAST_PLACES) & (saved >= LEAST_SAVING)
    places, followers = np.where(stays, places, 0)[of], np.where(stays, followers, 1)[of]
    return ((n * stays[of] + followers * below) / (places + followers))[at]


def split_contexts(asked: DataFrame, roots: DataFrame, folder: str) -> tuple[dict, DataFrame]:
    """For contexts whose places are in several buckets: ``places, followers`` of those in the tree, and their grams.

    ``asked`` has the grams of each bucket with partial counts. The result has packs of each bucket's grams with all counts.
    """
    grams = written(asked.groupBy("context", "gram", "key").agg(F.sum("n").alias("n")).where("n > 0").join(
        roots.select("key", "chance"), "key").select("context", "gram", "n", "chance"), f"{folder}/split-grams")
    contexts = grams.groupBy("context").agg(F.sum("n").alias("places"), F.count("*").alias("followers"))
    saved = saved_bits(F.col("n"), F.col("chance"), F.col("places"), F.col("followers"))
    stay = grams.join(F.broadcast(contexts), "context").groupBy("context", "places", "followers").agg(F.sum(saved).alias("saved")).where(
        (F.col("places") >= LEAST_PLACES) & (F.col("saved") >= LEAST_SAVING)).collect()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from packed_by_bucket(batches, GRAMS, lambda rows: (rows["gram"].to_numpy(), rows["n"].to_numpy()))

    answers = asked.select("bucket", "gram").join(grams.select("gram", "n"), "gram").mapInPandas(pack, PACKS)
    return {row.context: (row.places, row.followers) for row in stay}, answers


def packed_by_bucket(batches: Iterator[pd.DataFrame], kind: int, columns: Callable) -> Iterator[pd.DataFrame]:
    """Rows with a ``bucket`` as a few packs for each bucket."""

    def packs(parts: list[pd.DataFrame]) -> pd.DataFrame:
        return pd.DataFrame([{"bucket": bucket, "chunk": 0, "kind": kind} | packed(*columns(rows))
                             for bucket, rows in pd.concat(parts).groupby("bucket")])

    parts: list[pd.DataFrame] = []
    for batch in batches:
        if len(batch):
            parts.append(batch)
        if sum(map(len, parts)) > 300_000:
            yield packs(parts)
            parts = []
    if parts:
        yield packs(parts)


def least_frequent(counts: DataFrame, tokens: int) -> int:
    """The count from which on words are frequent."""
    found = counts.where(F.col("n") >= max(1, FREQUENT_SHARE * tokens)).groupBy("n").count().toPandas().sort_values("n", ascending=False)
    return int(found["n"][found["count"].cumsum() <= FREQUENT_WORDS].min() if found["count"].head(1).le(FREQUENT_WORDS).any() else tokens + 1)


def scored(docs: DataFrame, held_out=None) -> DataFrame:
    """Return ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    ``held_out`` is a boolean column; rows where it is true are scored but not learned from. Tokens are the words
    and one end. ``base_score`` adds log10((c + 0.5) / (N + 0.5 (V + 1))) over the tokens, with the training
    count ``c``, all training tokens ``N`` and distinct ones ``V``; ``score`` is the log10 probability by the suffix tree.
    Null texts count as empty. An empty table gives an empty result; columns other than ``doc_id`` and ``text``
    are ignored.
    """
    spark = in_small_batches(docs).sparkSession
    held_out = F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    docs = docs.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), "text")
    folder = work_dir(spark, "suffix-tree")
    counts = written(count_words(docs.where(~F.col("held_out"))), f"{folder}/words")
    tokens, distinct, once = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1)).first()
    new = (once + 1) / (tokens + 2)
    unit = 1 / (tokens + 0.5 * (distinct + 1))
    speller = spark.sparkContext.broadcast(train_speller(counts.select(F.col("word").cast("string").alias("text")), folder))

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The probability of a word without context: drawn from the counts, or spelled as a new one."""
        for batch in batches:
            spelled = 10.0 ** speller.value.spelled(batch["word"].tolist())
            yield batch.assign(chance=(1 - new) * (batch["n"] + 0.5) * unit + new * spelled)

    roots = written(counts.mapInPandas(spell, "word binary, n long, chance double").withColumn("key", F.xxhash64("word")), f"{folder}/roots")
    often = roots.where(F.col("n") >= least_frequent(counts, tokens)).toPandas().sort_values(["n", "word"], ascending=False)
    frequent = spark.sparkContext.broadcast(Frequent(
        often["word"].map(bytes).tolist(), often["key"].to_numpy(np.int64), often["n"].to_numpy(np.int64), often["chance"].to_numpy(float), int((often["n"] > SPLIT_PLACES).sum())))
    chunk = PIECE
    buckets = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // chunk

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """What each bucket must be told of: words that are not frequent, and grams of contexts in several buckets."""
        known = frequent.value
        keys = known.keys()
        for batch in in_chunks(batches, chunk):
            found = Places.of(batch["text"].tolist(), keys, known, buckets)
            rare = np.flatnonzero(~known.has(found.word))
            own = rare[np.unique(joined(found.bucket[rare], found.word[rare]), return_index=True)[1]]
            yield pd.DataFrame({"bucket": found.bucket[own], "context": NO_WORD, "gram": 0, "key": found.word[own],
                                "word": [found.words[i] for i in own], "n": 0})
            apart = np.flatnonzero(known.is_split(found.context))
            gram = joined(found.context[apart], found.word[apart])
            _, first, at = np.unique(joined(found.bucket[apart], gram), return_index=True, return_inverse=True)
            learned = ~batch["held_out"].to_numpy(bool)[found.text[apart]]
            own, n = apart[first], np.bincount(at, learned, len(first)).astype(np.int64)
            key = found.word[own]
            often = known.has(key)
            key[often] = known.key[key[often]]
            yield pd.DataFrame({"bucket": found.bucket[own], "context": found.context[own], "gram": gram[first], "key": key,
                                "word": None, "n": n})

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def columns(rows: pd.DataFrame) -> tuple[np.ndarray, ...]:
            return rows["key"].to_numpy(), rows["n"].to_numpy(), rows["chance"].to_numpy()

        def complete() -> Iterator[pd.DataFrame]:
            for batch in batches:
                unseen = batch["chance"].isna()
                if unseen.any():
                    batch.loc[unseen, "chance"] = next(spell(iter([batch[unseen]])))["chance"]
                yield batch

        yield from packed_by_bucket(complete(), WORDS, columns)

    asked = docs.select("held_out", "text").mapInPandas(ask, "bucket long, context long, gram long, key long, word binary, n long")
    split, stay = frequent.value.split > 0, {}
    if split:
        asked = written(asked, f"{folder}/asked")
    answers = asked.where(F.col("context") == NO_WORD).select("bucket", "key", "word").join(
        roots.select("key", "n", "chance"), "key", "left").withColumn("n", F.coalesce("n", F.lit(0))).mapInPandas(answer, PACKS)
    if split:
        stay, grams = split_contexts(asked.where(F.col("context") != NO_WORD), roots, folder)
        answers = answers.unionAll(grams)
    answers = written(answers, work_dir(spark, "suffix-tree-answers"))
    delete_own(spark, folder)  # made above; only the answers are read from here on

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each chunk of texts as a pack of places for each bucket, and one of the texts themselves."""
        known = frequent.value
        keys, number = known.keys(), TaskContext.get().partitionId() << 32
        for number, batch in enumerate(in_chunks(batches, chunk), number):
            found, held = Places.of(batch["text"].tolist(), keys, known, buckets), batch["held_out"].to_numpy(bool)
            often = known.has(found.word)
            n = known.n[found.word[often]]
            sums = lambda *values: np.bincount(*values, minlength=len(batch))
            ids = batch["doc_id"].astype("Int64")
            packs = [{"bucket": -1 - number, "chunk": number, "kind": TEXTS} | packed(
                ids.fillna(0).to_numpy(np.int64), 2 * ids.isna().to_numpy(np.int64) + held, sums(found.text),
                sums(found.text[often]), sums(found.text[often], np.log10((n + 0.5) * unit)))]
            for own in found.in_buckets():
                packs.append({"bucket": found.bucket[own[0]], "chunk": number, "kind": PLACES} | packed(
                    2 * found.text[own] + held[found.text[own]], found.word[own], found.context[own], found.before[own]))
            yield pd.DataFrame(packs)

    def judge(rows: pd.DataFrame) -> pd.DataFrame:
        """The scores of a bucket's places, added up for each text, and the counts of its words that are not frequent."""
        places = rows[rows["kind"] == PLACES]
        if places.empty:
            return rows.loc[rows["kind"] == TEXTS, ["chunk", "kind", "size", "data"]]
        known = frequent.value
        text, word, context, before = unpacked(places, 4)
        learned, text = text % 2 == 0, text >> 1
        rare = np.flatnonzero(~known.has(word))
        n, chances = looked_up(word[rare], unpacked(rows[rows["kind"] == WORDS], 3))
        chance = np.empty(len(word))
        chance[rare] = chances.view(float)
        often = known.has(word)
        chance[often] = known.chance[word[often]]
        gram, apart = joined(context, word), known.is_split(context)
        whole = np.flatnonzero(~apart)
        chance[whole] = with_context(context[whole], gram[whole], chance[whole], learned[whole])
        if apart.any():
            all_places, followers = np.array([stay.get(i, (0, 1)) for i in range(known.split)], float).T
            seen = looked_up(gram[apart], unpacked(rows[rows["kind"] == GRAMS], 2))[0]
            all_places, followers = all_places[context[apart]], followers[context[apart]]
            chance[apart] = (seen * (all_places > 0) + followers * chance[apart]) / (all_places + followers)
        longer = np.flatnonzero(before != NO_WORD)
        pair = joined(before[longer], context[longer])
        chance[longer] = with_context(pair, joined(pair, gram[longer]), chance[longer], learned[longer])
        score, found, end = np.log10(chance), [], np.cumsum(places["size"].to_numpy())
        for number, first, last in zip(places["chunk"].tolist(), end - places["size"].to_numpy(), end):
            texts, at = np.unique(text[first:last], return_inverse=True)
            found.append({"chunk": number, "kind": SCORES} | packed(texts, np.rint(np.bincount(at, score[first:last]) / UNIT).astype(np.int64)))
            own = slice(*np.searchsorted(rare, [first, last]))
            found.append({"chunk": number, "kind": WORDS} | packed(text[rare[own]], n[own]))
        return pd.DataFrame(found)

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        part = lambda kind, columns: unpacked(rows[rows["kind"] == kind], columns)
        ids, flags, n_tokens, n_known, base = part(TEXTS, 5)
        (rare, n), (text, score) = part(WORDS, 2), part(SCORES, 2)
        sums = lambda *values: np.bincount(*values, minlength=len(ids))
        return pd.DataFrame({
            "doc_id": pd.Series(ids, dtype="Int64").mask(flags >= 2), "held_out": flags % 2 == 1, "n_tokens": n_tokens,
            "n_known": n_known + sums(rare[n > 0]), "train_tokens": int(tokens),
            "base_score": base.view(float) + sums(rare, np.log10((n + 0.5) * unit)), "score": sums(text, score) * UNIT})

    return docs.mapInPandas(deal, PACKS).unionAll(answers).groupBy("bucket").applyInPandas(
        judge, "chunk long, kind int, size int, data binary").groupBy("chunk").applyInPandas(
        add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents, learned from four fifths of them, chosen by a checksum of the id."""
    return scored(read_table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
