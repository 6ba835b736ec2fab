"""Near-duplicate documents by SimHash fingerprints, linked through vantage-point trees.

Every text becomes a 64-bit fingerprint: a bit is set when over half of the text's word shingles have it
set in their hash. Two documents are linked when their fingerprints differ in few bits, and the connected
documents form a group.

Links are found exactly. The 64 bits are cut into ranges; fingerprints that differ in at most ``d`` bits
differ in at most ``d // ranges`` bits of some range. A vantage-point tree for each range splits the
fingerprints by their Hamming distance to a vantage fingerprint. Its leaves are the shards of the search:
a fingerprint lives in one shard and is looked up in every other shard that its search ball reaches. Inside a
shard a deeper tree of the same kind prunes the comparisons. Equal fingerprints are one node, and a shard
returns a spanning forest instead of its pairs, so a group of many thousand copies stays cheap.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.components import component_roots
from feedlake.llm.tables import in_small_batches, kept, read_table

ALL_BITS = np.uint64(2**64 - 1)
SEED = 42
SHARD_SIZE = 16_000
SAMPLE = 20_000
BUCKET = 64
#: Ids of dropped documents that are sent to every executor, at most; more of them are joined by a shuffle.
SENT_IDS = 2_000_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit SimHash of ``text``: A-Z in lower case, hashed in shingles with repeats.

    A text of fewer words is one shingle; a text without words, or null, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    lasts = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, lasts)], np.uint64)
    # Eight counters share a word: bit s of every byte is added up in that byte, for 255 rows at most.
    lanes = (hashes[:, None] >> np.arange(8, dtype=np.uint64)) & np.uint64(0x0101010101010101)
    sums = np.add.reduceat(lanes, np.arange(0, len(hashes), 255), axis=0)
    counts = sums.view(np.uint8).reshape(-1, 8, 8).sum(axis=0, dtype=np.int64).T
    bits = np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little")
    return int(bits.view(np.int64)[0])


@dataclass
class Split:
    """Inner side: at most ``limit`` of the bits in ``mask`` differ from ``vantage``."""

    vantage: np.uint64
    mask: np.uint64
    radius: int
    limit: int
    inner: Split | int | np.ndarray
    outer: Split | int | np.ndarray

    def distance(self, codes: np.ndarray) -> np.ndarray:
        return np.bitwise_count((codes ^ self.vantage) & self.mask).astype(np.int16)


def choose_split(codes: np.ndarray, mask: np.uint64, radius: int, max_bits: int) -> tuple[Split, np.ndarray] | None:
    """Split near the median distance to one of ``codes``; None if nearly all are equally far.

    Where a range of bits does not tell the codes apart, as among near copies, all bits are compared, with
    the full search radius.
    """
    vantage = codes[len(codes) // 2]
    for bits, reach in ((mask, radius), (ALL_BITS, max_bits)):
        split = Split(vantage, bits, reach, 0, 0, 0)
        far = split.distance(codes)
        within = np.cumsum(np.bincount(far))
        split.limit = int(np.argmin(np.abs(within * 2 - len(codes))))
        inner = far <= split.limit
        if min(inner.mean(), 1 - inner.mean()) > 0.1:
            return split, inner
    return None


def build(codes: np.ndarray, rows: np.ndarray, mask: np.uint64, radius: int, max_bits: int, size: int) -> Split | np.ndarray:
    """A tree over ``codes[rows]`` whose leaves hold at most about ``size`` of the rows."""
    chosen = choose_split(codes[rows], mask, radius, max_bits) if len(rows) > size else None
    if chosen is None:
        return rows
    split, inner = chosen
    split.inner = build(codes, rows[inner], mask, radius, max_bits, size)
    split.outer = build(codes, rows[~inner], mask, radius, max_bits, size)
    return split


def visits(tree: Split | int | np.ndarray, codes: np.ndarray, rows: np.ndarray, home: np.ndarray) -> Iterator[tuple]:
    """Yield each leaf with the rows whose search ball reaches it, and which of them live there."""
    if not len(rows):
        return
    if not isinstance(tree, Split):
        yield tree, rows, home
        return
    far = tree.distance(codes[rows])
    for side, near, own in (
        (tree.inner, far - tree.radius <= tree.limit, far <= tree.limit),
        (tree.outer, far + tree.radius > tree.limit, far > tree.limit),
    ):
        yield from visits(side, codes, rows[near], (home & own)[near])


def number_leaves(tree: Split | np.ndarray, first: int = 0) -> tuple[Split | int, int]:
    """Replace the leaves by numbers from ``first`` on; also return the next free number."""
    if not isinstance(tree, Split):
        return first, first + 1
    tree.inner, first = number_leaves(tree.inner, first)
    tree.outer, first = number_leaves(tree.outer, first)
    return tree, first


class Forest:
    """Groups of rows, joined by links; a root is the smallest row of its group."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def roots(self, rows: np.ndarray) -> np.ndarray:
        up = self.parent[rows]
        while True:
            higher = self.parent[up]
            if np.array_equal(higher, up):
                return up
            up = higher

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.roots(a), self.roots(b)
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.parent, np.maximum(a, b), np.minimum(a, b))


def link_within(codes: np.ndarray, home: np.ndarray, mask: np.uint64, radius: int, max_bits: int) -> np.ndarray:
    """For every row the smallest row of its group, linking rows to home rows within ``max_bits``."""
    forest = Forest(len(codes))
    tree = build(codes, np.flatnonzero(home), mask, radius, max_bits, BUCKET)
    for points, rows, _ in visits(tree, codes, np.arange(len(codes)), home):
        for at in range(0, len(points), BUCKET):
            part = points[at:at + BUCKET]
            for start in range(0, len(rows), 8192):
                asked = rows[start:start + 8192]
                near = np.bitwise_count(codes[asked][:, None] ^ codes[part][None, :]) <= max_bits
                some = near.any(axis=1)
                forest.link(asked[some], part[near[some].argmax(axis=1)])
                near &= forest.roots(asked)[:, None] != forest.roots(part)[None, :]
                i, j = np.nonzero(near)
                forest.link(asked[i], part[j])
    return forest.roots(np.arange(len(codes)))


def link_fingerprints(nodes: DataFrame, max_bits: int, ranges: int = 3) -> DataFrame:
    """Links ``high, low`` that connect the ``node`` ids of all fingerprints ``code`` within ``max_bits``.

    ``nodes`` has one row per fingerprint. The trees over shards come from at most ``SAMPLE`` fingerprints;
    every fingerprint is then placed and looked up.
    """
    size, radius = nodes.count(), max_bits // ranges
    sample = np.array([r[0] for r in nodes.select("code").orderBy(F.xxhash64("code")).limit(SAMPLE).collect()], np.int64)
    sample = sample.view(np.uint64)
    edges = np.linspace(0, 64, ranges + 1).astype(int).tolist()
    masks = [np.uint64((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    leaf = max(BUCKET, len(sample) * SHARD_SIZE // max(size, 1))
    trees = [
        number_leaves(build(sample, np.arange(len(sample)), mask, radius, max_bits, leaf))[0] for mask in masks
    ]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = batch["code"].to_numpy(np.int64).view(np.uint64)
            every = np.arange(len(codes))
            for part, tree in enumerate(trees):
                for shard, rows, home in visits(tree, codes, every, np.ones(len(codes), bool)):
                    yield batch.iloc[rows].assign(part=part, shard=shard, home=home)

    def search(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node")
        codes, node = rows["code"].to_numpy(np.int64).view(np.uint64), rows["node"].to_numpy()
        root = link_within(codes, rows["home"].to_numpy(bool), masks[key[0]], radius, max_bits)
        linked = root != np.arange(len(root))
        return pd.DataFrame({"high": node[linked], "low": node[root[linked]]})

    placed = nodes.mapInPandas(place, "code long, node long, part int, shard int, home boolean")
    return placed.groupBy("part", "shard").applyInPandas(search, "high long, low long")


def simhash_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row of ``docs`` (``doc_id, text``).

    ``fingerprint`` has 16 lower-case hex digits; ``component_id`` is the smallest ``doc_id`` reachable over
    links of at most ``max_bits`` differing bits. Null and empty texts have fingerprint 0 and are linked
    like any other. A repeated row comes back as often as it occurs. A row without ``doc_id`` links nothing;
    its ``component_id`` is that of other documents with the same fingerprint, else null. An empty table
    gives an empty result, and columns other than the two named are ignored.
    """

    @F.pandas_udf("long")
    def code_of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    codes = kept(in_small_batches(docs).select("doc_id", code_of("text").alias("code")), "fingerprints")
    nodes = kept(codes.groupBy("code").agg(F.min("doc_id").alias("node")), "nodes")
    roots = component_roots(link_fingerprints(nodes.where("node is not null"), max_bits))
    groups = kept(
        nodes.join(roots, nodes["node"] == roots["high"], "left")
        .select("code", F.coalesce("low", "node").alias("component_id")), "groups")
    return codes.join(groups, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash groups over all documents: four-word shingles, at most four differing bits."""
    return simhash_groups(read_table(spark, folder, "documents"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop near duplicates: of each SimHash group the document with the smallest id stays.

    Rows that share an id count as one document. Rows without an id are kept.
    """
    groups = simhash_groups(docs)
    rows = groups.where("doc_id is not null").groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.min("component_id").alias("first"))
    rows = kept(rows.select(F.col("doc_id").alias("_id"), "rows", "first"), "survivors")
    dropped = rows.where("first < _id").select("_id")
    if dropped.count() <= SENT_IDS:
        dropped = F.broadcast(dropped)
    repeated = rows.where("first = _id and rows > 1")
    left = docs.join(dropped, docs["doc_id"] == dropped["_id"], "left_anti")
    if repeated.isEmpty():
        return left
    once = left.join(repeated, left["doc_id"] == repeated["_id"], "left_anti")
    again = left.join(repeated, left["doc_id"] == repeated["_id"], "left_semi")
    return once.unionByName(again.dropDuplicates(["doc_id"]))
