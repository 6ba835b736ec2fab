"""The append-only relational table loaded from the stream.

Rows are identified by (partition, offset, pos). On a cluster the table lives in a database and is
written with ``df.write.jdbc(mode="append")`` after an anti-join against the keys already present in
the batch's offset range, so a replayed micro-batch inserts nothing twice. The local stand-in is a
Parquet folder with one ``batch_id=<n>`` partition per micro-batch, replaced when a batch replays.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import fs
from feedlake.schema import RELATIONAL_FIELDS

ROW_KEY = ["partition", "offset", "pos"]


class ParquetLogTable:
    def __init__(self, path: str):
        self.path = path

    def append_batch(self, rows: DataFrame, batch_id: int) -> None:
        rows.select(*RELATIONAL_FIELDS).write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def append_new(self, rows: DataFrame) -> None:
        """Append the rows whose place isn't in the table yet, beside those of the stream's micro-batches."""
        fresh = rows.select(*RELATIONAL_FIELDS).join(self.read(rows.sparkSession).select(*ROW_KEY), ROW_KEY, "left_anti")
        fresh.write.mode("append").parquet(f"{self.path}/batch_id=-1")

    def read(self, spark: SparkSession) -> DataFrame:
        if not fs.exists(spark, self.path):
            from feedlake.schema import CLEAN_PIN
            from pyspark.sql import types as T
            schema = T.StructType([
                T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
                T.StructField("pos", T.IntegerType()), T.StructField("arrival_ts", T.TimestampType()),
            ] + CLEAN_PIN.fields)
            return spark.createDataFrame([], schema)
        return spark.read.parquet(self.path).select(*RELATIONAL_FIELDS)


class JdbcTable:
    """A relational table reached through JDBC (PostgreSQL and the like)."""

    def __init__(self, url: str, table: str, properties: dict[str, str]):
        self.url, self.table, self.properties = url, table, properties

    def append_batch(self, rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        bounds = rows.agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).first()
        fresh = rows
        if bounds["lo"] is not None:
            pred = f"\"offset\" BETWEEN {bounds['lo']} AND {bounds['hi']}"
            try:
                present = spark.read.jdbc(self.url, self.table, predicates=[pred], properties=self.properties)
                fresh = rows.join(present.select(*ROW_KEY), ROW_KEY, "left_anti")
            except Exception as err:
                if "not exist" not in str(err).lower() and "not found" not in str(err).lower():
                    raise
        fresh.select(*RELATIONAL_FIELDS).write.jdbc(self.url, self.table, mode="append", properties=self.properties)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.jdbc(self.url, self.table, properties=self.properties)


def jdbc_append(rows: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append rows to a JDBC table, keeping duplicates (plain append)."""
    rows.write.jdbc(url, table, mode="append", properties=properties)
