"""Compact a bucket that holds a small file for every message into an archive of few large files.

    <archive>/run=<n>/arrival_date=<date>/   the objects that run n took in

A run takes in the objects that are new in the bucket, or were stored again. Nothing is rewritten, so a run costs what it
takes in; of an object taken in twice the later one counts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import fs
from feedlake.functions.time import object_arrival_ts, utc_date
from feedlake.operators.latest import latest_per_key
from feedlake.session import work_dir
from feedlake.sources.archive import list_object_files, read_object_bodies

TAKEN_IN = "object_key string, body string, size long, last_modified timestamp, run int, arrival_date date"


def runs(spark: SparkSession, archive: str) -> list[int]:
    """The runs that ended well."""
    return sorted(int(name[4:]) for name in fs.list_names(spark, archive)
                  if name.startswith("run=") and fs.exists(spark, f"{archive}/{name}/_SUCCESS"))


def read_compacted(spark: SparkSession, archive: str) -> DataFrame:
    """Every object of a compacted archive once: ``object_key, arrival_date, body, size, last_modified``."""
    paths = [f"{archive}/run={n}" for n in runs(spark, archive)]
    taken = spark.read.schema(TAKEN_IN).option("basePath", archive).parquet(*paths) if paths else spark.createDataFrame([], TAKEN_IN)
    if len(paths) > 1:
        taken = latest_per_key(taken, "object_key", ["run"])
    return taken.select("object_key", "arrival_date", "body", "size", "last_modified")


def compact_bucket(spark: SparkSession, bucket: str, archive: str) -> DataFrame:
    """Take new and replaced objects of ``bucket`` into ``archive``, and return the archive as ``read_compacted`` does.

    Names, sizes and store times tell which objects are new; only their contents are read. ``arrival_date`` is the
    UTC date in the object's name, null if there is none.
    """
    found, seen = list_object_files(spark, bucket), read_compacted(spark, archive)
    known = seen.select(F.col("object_key").alias("key"), F.col("size").alias("known_size"), F.col("last_modified").alias("known_time"))
    same = (F.col("object_key") == F.col("key")) & (F.col("size") == F.col("known_size")) & F.col("last_modified").eqNullSafe(F.col("known_time"))
    names = f"{work_dir(spark, 'bucket')}/new"
    found.join(known, same, "left_anti").write.parquet(names)
    new = spark.read.parquet(names)
    if not new.isEmpty():
        taken = read_object_bodies(spark, bucket, new)
        taken = taken.withColumn("arrival_date", utc_date(object_arrival_ts("object_key")))
        number = max([int(name[4:]) for name in fs.list_names(spark, archive) if name.startswith("run=")], default=0) + 1
        taken.hint("rebalance", "arrival_date").write.partitionBy("arrival_date").parquet(f"{archive}/run={number}")
    return read_compacted(spark, archive)
