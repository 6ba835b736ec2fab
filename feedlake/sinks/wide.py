"""The wide-column table: one cell per (row key, qualifier) in one column family.

A stored row holds all cells of a row key as a map, with the arrival order of the record they come from. So a merge
compares one row per key, and the newest record stays in whatever order loads run. Readers see cells.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.schema import CELL, WIDE_FAMILY, WIDE_QUALIFIERS
from feedlake.sinks.snapshots import SnapshotTable, Upsert

# Where a row's record stands in order of arrival; stored with the row, not part of what readers see.
ROW_RANK = ["arrival_ts", "object_key", "pos"]
STORED_ROW = T.StructType([
    T.StructField("row_key", T.LongType()), T.StructField("cells", T.MapType(T.StringType(), T.StringType())),
    T.StructField("arrival_ts", T.TimestampType()), T.StructField("object_key", T.StringType()),
    T.StructField("pos", T.IntegerType())])


def wide_table(root: str) -> SnapshotTable:
    return SnapshotTable(root, STORED_ROW, "row_key")


def upsert_wide(rows: DataFrame, root: str, row_key: str = "index", qualifiers: list[str] | None = None) -> Upsert:
    """Keep the newest of the stored and the given records for each row key; ``rows`` carry the columns of ``ROW_RANK``.

    Every qualifier becomes a cell, also where its field is NULL; values are stored as text.
    """
    names = qualifiers or WIDE_QUALIFIERS
    cells = F.map_from_arrays(F.array(*map(F.lit, names)), F.array(*[F.col(name).cast("string") for name in names]))
    return wide_table(root).upsert(rows.select(F.col(row_key).alias("row_key"), cells.alias("cells"), *ROW_RANK), ROW_RANK)


def read_cells(spark: SparkSession, root: str) -> DataFrame:
    """One row per cell: ``row_key, family, qualifier, value``."""
    cells = wide_table(root).read(spark).select("row_key", F.explode("cells").alias("qualifier", "value"))
    return cells.withColumn("family", F.lit(WIDE_FAMILY)).select(*CELL.names)


def read_wide_rows(spark: SparkSession, root: str, qualifiers: list[str] | None = None, row_key: str = "index") -> DataFrame:
    """One row per row key with one text column per qualifier."""
    rows = wide_table(root).read(spark)
    return rows.select(F.col("row_key").alias(row_key), *[F.col("cells")[name].alias(name) for name in qualifiers or WIDE_QUALIFIERS])
