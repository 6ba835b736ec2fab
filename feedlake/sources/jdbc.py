"""The relational source table, read in parallel ranges of its row number.

A database answers one query per range, each read by a task of its own. A copy of the table in files is scanned once and its
rows are dealt to the same ranges.
"""

from pyspark.sql import DataFrame, SparkSession

from feedlake.operators.positions import range_limits, range_of


def even_limits(lower: int, upper: int, partitions: int) -> list[int]:
    """Limits between ranges of even width from ``lower`` to ``upper``."""
    partitions = max(1, min(partitions, upper - lower))
    return [lower + (upper - lower) * i // partitions for i in range(1, partitions)]


def range_predicates(column: str, limits: list[int]) -> list[str]:
    """WHERE clauses for the ranges between ``limits``, which cover every value exactly once.

    The first range is open below and also holds NULL, the last is open above.
    """
    if not limits:
        return ["1 = 1"]
    between = [f"`{column}` >= {low} AND `{column}` < {high}" for low, high in zip(limits, limits[1:])]
    return [f"`{column}` < {limits[0]} OR `{column}` IS NULL", *between, f"`{column}` >= {limits[-1]}"]


def jdbc_table_scan(spark: SparkSession, url: str, table: str, column: str, partitions: int,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read a JDBC table in ranges of ``column`` with similar row counts, found by a first pass over that column."""
    whole = spark.read.jdbc(url, table, properties=properties or {})
    predicates = range_predicates(column, range_limits(whole, column, partitions))
    return spark.read.jdbc(url, table, predicates=predicates, properties=properties or {})


def in_ranges(df: DataFrame, column: str, limits: list[int]) -> DataFrame:
    """Deal the rows of a table in files to a partition for each range between ``limits``."""
    return df.repartitionByRange(len(limits) + 1, range_of(column, limits))
