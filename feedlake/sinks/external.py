"""Tables in outside databases, reached through any connector that replaces a key's row when rows are appended."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators.latest import latest_per_key
from feedlake.schema import WIDE_FAMILY


@dataclass(frozen=True)
class ExternalTable:
    """A table by its data source: ``format``, ``options`` and ``name`` go to Spark's reader and writer unchanged.

    Connectors that take the table's name as an option need no ``name``.
    """

    format: str
    options: dict[str, str] = field(default_factory=dict)
    name: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.format(self.format).options(**self.options).load(self.name)

    def append(self, rows: DataFrame) -> None:
        rows.write.format(self.format).options(**self.options).mode("append").save(self.name)


def column_mapping(row_key: str, columns: list[str], family: str = WIDE_FAMILY) -> str:
    """Where a wide-column connector puts each column: the row key, and all others as text in one family."""
    return ", ".join([f"{row_key} BIGINT :key", *[f"{column} STRING {family}:{column}" for column in columns]])


def upsert_newest(table: ExternalTable, rows: DataFrame, key: str, time: str, rank: list[str], replace_equal: bool) -> None:
    """Write the highest-ranked of ``rows`` for each key, unless the table holds a newer one by ``time``.

    With ``replace_equal``, a row also replaces one of the same time. Only keys and times are read from the table, and only
    rows that win are sent to it, so running the same load again leaves it as it is.
    """
    stored = table.read(rows.sparkSession).select(F.col(key).alias("_key"), F.col(time).alias("_time"))
    newest = latest_per_key(rows, key, rank).join(stored, F.col(key) == F.col("_key"), "left")
    wins = F.col(time) >= F.col("_time") if replace_equal else F.col(time) > F.col("_time")
    table.append(newest.where(F.col("_time").isNull() | wins).select(*table.read(rows.sparkSession).columns))
