"""Queries over the raw archive, and the union of archive and topic records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.time import object_arrival_ts, utc_date
from feedlake.operators.explore import union_all
from feedlake.operators.records import raw_records
from feedlake.plans.loads import archive_accepted, archive_objects
from feedlake.plans.topic import accepted_topic_pins
from feedlake.schema import CLEAN_FIELDS, PIN_FIELDS
from feedlake.session import work_dir
from feedlake.sources import archive as archive_source


def archive_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every archived object as one record, schema inferred, nested objects flattened."""
    return archive_source.archive_scan(archive_objects(spark, root))


def archive_records(spark: SparkSession, root: str, side_output: str | None = None) -> DataFrame:
    """One row per pin record of every archived object, fields as parsed, with object lineage.

    Objects that hold no JSON object or array are counted per arrival date in a side output.
    """
    judged = archive_source.judge_objects(archive_objects(spark, root))
    target = side_output or f"{work_dir(spark, 'archive-records')}/unparseable"
    unparseable = judged.where(F.col("pos").isNull()).groupBy(utc_date("arrival_ts").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("objects")
    )
    unparseable.write.parquet(target)
    return raw_records(judged, archive_source.OBJECT_KEEP).select(
        "object_key", "pos", "arrival_ts", "last_modified", *PIN_FIELDS
    )


def archive_late_stores(spark: SparkSession, root: str, lag_seconds: int = 3600) -> DataFrame:
    """Objects stored more than ``lag_seconds`` after the arrival second in their key."""
    objects = archive_objects(spark, root).select(
        "object_key", "last_modified", object_arrival_ts("object_key").alias("_arrival")
    )
    delay = (F.unix_micros("last_modified") - F.unix_micros("_arrival")) / F.lit(1_000_000.0)
    late = objects.where(delay > lag_seconds)
    return late.select(
        "object_key", utc_date("_arrival").alias("arrival_date"), utc_date("last_modified").alias("stored_date"),
        delay.alias("delay_seconds"),
    )


def union_sources(spark: SparkSession, root: str) -> DataFrame:
    """Accepted, cleaned records of the archive and of the topic in one frame, matched by name."""
    from_archive = archive_accepted(archive_objects(spark, root)).select(
        F.lit("archive").alias("origin"), "object_key", "pos", "arrival_ts", *CLEAN_FIELDS
    )
    from_topic = accepted_topic_pins(spark, root).select(
        F.lit("topic").alias("origin"), "partition", "offset", "pos", "arrival_ts", *CLEAN_FIELDS
    )
    both = union_all([from_archive, from_topic])
    return both.select(
        "origin", "object_key", "partition", "offset", "pos", "arrival_ts", *CLEAN_FIELDS
    )
