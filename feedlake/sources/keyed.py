"""The keyed serving table: create it, and read it by name or path with pushed filters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.schema import KEYED_DDL


def keyed_table_create(
    spark: SparkSession, name: str, location: str | None = None, drop_first: bool = False
) -> DataFrame:
    """Create the typed keyed table ``name`` if absent and return its rows.

    An existing table is left as it is. ``drop_first`` drops it first (off by default). The key is
    ``unique_id``; the upsert sink enforces it, since Parquet tables carry no key constraint.
    """
    if drop_first:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({KEYED_DDL}) USING parquet{where}")
    return spark.table(name)


def keyed_table_scan(
    spark: SparkSession, name: str | None = None, path: str | None = None, category: str | None = None,
    fmt: str = "parquet", options: dict[str, str] | None = None,
) -> DataFrame:
    """Read the keyed table by catalog name or by path (any format, e.g. a Cassandra connector with
    its keyspace and table options). A category filter is pushed to the scan."""
    if name:
        df = spark.table(name)
    else:
        reader = spark.read.format(fmt)
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        df = reader.load(path) if path else reader.load()
    if category is not None:
        df = df.where(F.col("category") == F.lit(category))
    return df
