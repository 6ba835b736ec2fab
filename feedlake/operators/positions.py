"""Rows by their position in the order of a whole-number column without repeats, without sorting the table.

``row_number() OVER (ORDER BY k)`` moves every row into one task. Here a quantile sketch splits the column into ranges of
similar row counts, and one pass over that column alone counts the rows of each. A position then lies in a known range,
and only ranges that hold a wanted position are read in full and sorted.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES = 64


def range_limits(df: DataFrame, column: str, ranges: int) -> list[int]:
    """Ascending limits that split a whole-number column into at most ``ranges`` ranges of similar row counts."""
    sketch = df.agg(F.kll_sketch_agg_bigint(F.col(column).cast("bigint")).alias("sketch"))
    ranks = F.array(*[F.lit(i / ranges) for i in range(1, ranges)]).cast("array<double>")
    limits = F.when(F.kll_sketch_get_n_bigint("sketch") > 0, F.kll_sketch_get_quantile_bigint("sketch", ranks))
    return sorted(set(sketch.select(limits.alias("limits")).first().limits or []))


def range_of(column: str, limits: list[int]) -> Column:
    """The number of the range that a value falls into, from 0: how many limits it reaches. NULL is in the first."""
    return F.size(F.filter(F.array(*map(F.lit, limits)).cast("array<bigint>"), lambda limit: limit <= F.col(column)))


def range_starts(df: DataFrame, column: str, limits: list[int]) -> list[int]:
    """The position at which each range starts, and last the number of all rows."""
    counts = dict(df.groupBy(range_of(column, limits)).count().collect())
    return [0, *accumulate(counts.get(number, 0) for number in range(len(limits) + 1))]


def with_positions(df: DataFrame, order: str, out: str = "position", wanted: DataFrame | None = None) -> DataFrame:
    """Add the position ``out`` from 0 in ascending ``order``, to all rows or those in ranges that hold a ``wanted`` one.

    ``wanted`` has a column of the name ``out``; only the numbers of its ranges reach the driver.
    """
    limits = range_limits(df, order, RANGES)
    starts = range_starts(df, order, limits)
    df = df.withColumn("_range", range_of(order, limits))
    if wanted is not None:
        numbers = wanted.where(F.col(out) < starts[-1]).select(range_of(out, starts[1:-1]).alias("number")).distinct().collect()
        df = df.where(F.col("_range").isin([row.number for row in numbers]))
    before = F.array(*map(F.lit, starts)).cast("array<bigint>")
    place = F.row_number().over(Window.partitionBy("_range").orderBy(order))
    return df.withColumn(out, F.get(before, F.col("_range")) + place - 1).drop("_range")


def rows_from(df: DataFrame, order: str, position: int, rows: int) -> DataFrame:
    """``rows`` rows from a position on, in ascending ``order``; fewer or none at the end."""
    limits = range_limits(df, order, RANGES)
    starts = range_starts(df, order, limits)
    first = max((number for number, start in enumerate(starts[:-1]) if start <= position), default=0)
    after = next((limit for limit, start in zip(limits, starts[1:]) if start >= position + rows), None)
    near = F.lit(True) if first == 0 else F.col(order) >= limits[first - 1]
    if after is not None:
        near = near & (F.col(order).isNull() | (F.col(order) < after))
    return df.where(near).orderBy(order).offset(position - starts[first]).limit(rows)
