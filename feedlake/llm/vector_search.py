"""Approximate nearest neighbours with an inverted multi-index.

Vectors are scaled to length one and cut in half; each half is quantised by its own codebook, so two codes name a
cell. A query walks the pairs of centroids in order of their summed distance, with a heap, until the cells
hold the wanted share of all vectors. These entries are ranked by the cosine of the original vectors.

The share needed depends on the data: vectors without any clusters, the hardest case, need about four tenths for
nineteen of twenty true neighbours to be found, clustered ones far less.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedlake.llm.tables import kept, read_table

#: Vectors that the codebooks are trained on, at most.
TRAINING_VECTORS = 20_000
CODES = 64
SHARD_SIZE = 16_000
#: Queries that a task ranks against a shard, about.
BLOCK_SIZE = 8_000


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector has finite components, not all of them zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def squared(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (rows**2).sum(axis=1)[:, None] - 2 * rows @ centres.T + (centres**2).sum(axis=1)


def train_codebook(rows: np.ndarray, size: int, steps: int = 12) -> np.ndarray:
    """Centroids by Lloyd's algorithm; a centroid that loses all of its rows stays where it is."""
    centres = np.unique(rows, axis=0)
    centres = centres[np.random.default_rng(0).permutation(len(centres))[:size]]
    for _ in range(steps):
        nearest = squared(rows, centres).argmin(axis=1)
        for k in np.unique(nearest):
            centres[k] = rows[nearest == k].mean(axis=0)
    return centres


def traverse(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> list[int]:
    """Cells in order of ``first[i] + second[j]``, until they hold ``wanted`` entries; empty ones are left out."""
    rows, columns = np.argsort(first, kind="stable").tolist(), np.argsort(second, kind="stable").tolist()
    found, total = [], 0
    heap = [(first[rows[0]] + second[columns[0]], 0, 0)]
    while heap and total < wanted:
        _, i, j = heappop(heap)
        cell = rows[i] * len(second) + columns[j]
        if sizes[cell]:
            found.append(cell)
            total += sizes[cell]
        if j + 1 < len(columns):
            heappush(heap, (first[rows[i]] + second[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heappush(heap, (first[rows[i + 1]] + second[columns[0]], i + 1, 0))
    return found


def pack(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shards for the cells: the first shard of each, and how many share the rows of a large one."""
    parts = np.maximum(1, -(-sizes // SHARD_SIZE))
    first, shard, filled = np.zeros(len(sizes), int), 0, 0
    for cell, size in enumerate(sizes.tolist()):
        if filled and filled + size > SHARD_SIZE:
            shard, filled = shard + 1, 0
        first[cell] = shard
        if parts[cell] > 1:
            shard, filled = shard + int(parts[cell]), 0
        else:
            filled += size
    return first, parts


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, share: float = 0.4, least: int = 1_000) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``embedding``. ``score`` is the cosine in double precision; ties go to the smaller
    ``vec_id``, and a query does not find its own id. At least ``least`` entries are ranked, so small tables
    are searched whole. Null and zero vectors, and those with null or non-finite components or of another length
    than most, take no part. A repeated row counts once; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    known = usable(vectors)
    sample = known.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRAINING_VECTORS).select("embedding").collect()
    lengths = pd.Series([len(r[0]) for r in sample], dtype=int)
    schema = "query_id long, rank int, vec_id long, score double"
    if lengths.empty:
        return spark.createDataFrame([], schema)
    width = int(lengths.mode()[0])
    rows = unit(np.array([r[0] for r in sample if len(r[0]) == width]))
    half = width // 2
    books = [train_codebook(part, CODES) for part in (rows[:, :half], rows[:, half:])]
    cells = len(books[0]) * len(books[1])

    @F.pandas_udf("int")
    def cell_of(embeddings: pd.Series) -> pd.Series:
        if embeddings.empty:
            return pd.Series([], dtype="int32")
        x = unit(np.stack(embeddings.to_numpy()))
        codes = [squared(x[:, part], book).argmin(axis=1) for part, book in zip((slice(half), slice(half, None)), books)]
        return pd.Series(codes[0] * len(books[1]) + codes[1], dtype="int32")

    # Of equal vectors only the smallest ids can be among the nearest: one more than k, for the query itself.
    same = Window.partitionBy("embedding").orderBy("vec_id")
    entries = known.where(F.size("embedding") == width).dropDuplicates(["vec_id"])
    entries = entries.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
    entries = kept(entries.select("vec_id", "embedding", cell_of("embedding").alias("cell")), "entries")
    sizes = np.zeros(cells, int)
    for cell, count in entries.groupBy("cell").count().collect():  # at most one row for each pair of codes
        sizes[cell] = count
    first, parts = pack(sizes)
    wanted = max(least, int(share * sizes.sum()))

    asked = usable(queries).where(F.size("embedding") == width).dropDuplicates(["vec_id"])
    blocks = -(-asked.count() // BLOCK_SIZE)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cell = batch["cell"].to_numpy()
            placed = batch.assign(shard=first[cell] + batch["vec_id"].to_numpy() % parts[cell])
            for block in range(blocks):
                yield placed.assign(block=block)

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for query, vector, block in zip(batch["vec_id"], batch["embedding"], batch["block"]):
                x = unit(np.array([vector]))
                visited = np.array(traverse(squared(x[:, :half], books[0])[0], squared(x[:, half:], books[1])[0], sizes, wanted))
                of = np.repeat(visited, parts[visited])
                shard = np.concatenate([np.arange(first[c], first[c] + parts[c]) for c in visited])
                shards = np.unique(shard)
                yield pd.DataFrame({
                    "query_id": query, "vector": [vector] * len(shards), "cells": [of[shard == s] for s in shards],
                    "shard": shards, "block": block})

    def rank(key: tuple, entries: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(entries):
            entries = entries.sort_values(["cell", "vec_id"])
            x, ids, cell = np.stack(entries["embedding"].to_numpy()), entries["vec_id"].to_numpy(), entries["cell"].to_numpy()
            norms = np.sqrt((x * x).sum(axis=1))
            for query, vector, visited in zip(queries["query_id"], queries["vector"], queries["cells"]):
                rows = np.flatnonzero(np.isin(cell, visited) & (ids != query))
                # Summed row by row, so that equal vectors get equal scores.
                score = (x[rows] * vector).sum(axis=1) / (norms[rows] * np.sqrt((vector * vector).sum()))
                best = np.lexsort((ids[rows], -score))[:k]
                found += zip([query] * len(best), ids[rows[best]].tolist(), score[best].tolist())
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    shards = entries.mapInPandas(place, "vec_id long, embedding array<double>, cell int, shard long, block long")
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(max(blocks, 1)))).mapInPandas(
        walk, "query_id long, vector array<double>, cells array<int>, shard long, block long")
    ranked = shards.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(
        rank, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
