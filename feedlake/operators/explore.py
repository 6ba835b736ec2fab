"""Inspection operators: distinct values, previews, row at a position, seeded sampling, unions."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators.positions import rows_from, with_positions


def distinct_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct (column_name, value) pairs of several columns in one scan; values as text."""
    stacked = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], columns, "column_name", "value"
    )
    return stacked.distinct()


def preview(df: DataFrame, order: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows by ``order`` (a bounded top-n, merged from per-partition tops)."""
    return df.orderBy(F.col(order).asc()).limit(n)


def offset_limit(df: DataFrame, order: str, n: int, k: int = 1) -> DataFrame:
    """Rows at 0-based positions ``n`` to ``n + k - 1`` of ``order``; none past the end."""
    return rows_from(df, order, n, k)


def draw_positions(spark: SparkSession, draws: int, seed: int, size: int) -> DataFrame:
    """Seeded draws with replacement: draw i takes position h mod size, h being the first 8 hex
    digits of md5('<seed>:<i>') read as an integer."""
    ids = spark.range(draws).withColumnRenamed("id", "draw")
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col("draw").cast("string"))), 1, 8), 16, 10)
    return ids.select("draw", F.pmod(h.cast("bigint"), F.lit(size)).alias("position"))


def sample_with_replacement(
    df: DataFrame, order: str, draws: int = 1000, seed: int = 100, size: int = 11001
) -> DataFrame:
    """Rows drawn uniformly with replacement from positions 0..size-1 of ``order``.

    A drawn position at or beyond the row count gives no row; a row drawn twice appears twice.
    """
    picks = draw_positions(df.sparkSession, draws, seed, size)
    return picks.join(with_positions(df, order, "position", wanted=picks), "position", "inner")


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Concatenate frames, matching columns by name and keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
