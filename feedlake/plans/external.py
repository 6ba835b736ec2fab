"""Load the archive into tables of outside databases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.plans.loads import archive_accepted, archive_objects, keyed_candidates, wide_rows
from feedlake.schema import KEYED_DDL, KEYED_FIELDS, WIDE_QUALIFIERS
from feedlake.session import work_dir
from feedlake.sinks.external import ExternalTable, column_mapping, upsert_newest
from feedlake.sinks.upsert_folder import UpsertFolder
from feedlake.sources.tables import read_table

WIDE_DDL = ", ".join(["index bigint", *[f"{name} string" for name in WIDE_QUALIFIERS]])


def folder_table(spark: SparkSession, path: str, key: str, schema: str, **options: str) -> ExternalTable:
    """A table in a shared folder, for use without a database."""
    spark.dataSource.register(UpsertFolder)
    return ExternalTable(UpsertFolder.name(), {"path": path, "key": key, "schema": schema, **options})


def load_external_tables(spark: SparkSession, root: str, keyed: ExternalTable | None = None,
                         wide: ExternalTable | None = None) -> DataFrame:
    """Load the archive into an external keyed and an external wide-column table; return the keyed one as read back.

    The keyed table first takes the pins served so far. Both tables must exist with the columns of ``KEYED_DDL`` and
    ``WIDE_DDL``; without them, new ones in a shared folder are used. Loading again changes neither.
    """
    base = work_dir(spark, "external")
    keyed = keyed or folder_table(spark, f"{base}/keyed", "unique_id", KEYED_DDL.replace("`", ""))
    wide = wide or folder_table(spark, f"{base}/wide", "index", WIDE_DDL, **{
        "hbase.columns.mapping": column_mapping("index", WIDE_QUALIFIERS)})
    upsert_newest(keyed, read_table(spark, root, "pin_serving"), "unique_id", "arrival_ts", ["arrival_ts"], replace_equal=False)
    accepted = archive_accepted(archive_objects(spark, root), f"{base}/quarantine")
    upsert_newest(keyed, keyed_candidates(accepted), "unique_id", "arrival_ts", ["arrival_ts", "_object_key", "_pos"], replace_equal=True)
    wide.append(wide_rows(accepted).select("index", *[F.col(name).cast("string").alias(name) for name in WIDE_QUALIFIERS]))
    return keyed.read(spark).select(*KEYED_FIELDS)
