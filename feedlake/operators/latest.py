"""Keep the highest-ranked row per key: the keyed table's upsert rule.

``row_number() = 1`` over a window lets Spark insert a partial ``WindowGroupLimit`` before the
shuffle, so each map task forwards at most one row per key. A pin that appears in a third of all
messages therefore costs one row per task in the exchange, not a third of the data in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def latest_per_key(df: DataFrame, key: str | list[str], rank: list) -> DataFrame:
    """One row per key: the row with the largest ``rank`` (columns or expressions, compared in
    order, NULL smallest). The rank columns are not added to the output."""
    keys = [key] if isinstance(key, str) else list(key)
    order = [(F.col(r) if isinstance(r, str) else r).desc_nulls_last() for r in rank]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
