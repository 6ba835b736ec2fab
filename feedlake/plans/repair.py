"""Bring back pins that validation rejected or that never arrived, with the help of the source table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.cleaning import clean_pins
from feedlake.functions.json import json_encode
from feedlake.operators.latest import latest_per_key
from feedlake.plans.streams import stream_to_keyed
from feedlake.plans.topic import RECORD_KEY, clean_accepted, judge_messages, messages
from feedlake.schema import CLEAN_FIELDS, PIN_FIELDS
from feedlake.session import work_dir
from feedlake.sinks.keyed import keyed_table
from feedlake.sinks.quarantine import quarantine_new
from feedlake.sinks.relational import ParquetLogTable
from feedlake.sinks.topic import topic_publish
from feedlake.sources.tables import read_table
from feedlake.sources.topic import topic_batch_scan
from feedlake.streaming.jobs import POSITION_RANK, position_candidates

COMPLETE = " AND ".join(f"{f} IS NOT NULL" for f in PIN_FIELDS)


def single_matches(source: DataFrame) -> DataFrame:
    """The source rows that a row number and pin id, or one of them with NULL for the other, tell from all others."""
    known = source.where("index IS NOT NULL AND unique_id IS NOT NULL").select(
        F.col("index").cast("long").alias("by_index"), F.col("unique_id").alias("by_id"), F.struct(*PIN_FIELDS).alias("source"))
    return known.groupingSets([["by_index", "by_id"], ["by_index"], ["by_id"]], "by_index", "by_id").agg(
        F.first("source").alias("source"), F.count("*").alias("rows")).where("rows = 1").drop("rows")


def mended_records(rejected: DataFrame, source: DataFrame) -> DataFrame:
    """``rejected`` records with each failing field, which is NULL, taken from their source row where they have just one.

    A record is found by its row number and pin id, or by one of them if the other fails.
    """
    found = rejected.join(single_matches(source), F.col("index").eqNullSafe(F.col("by_index")) & F.col("unique_id").eqNullSafe(
        F.col("by_id")), "left")
    return found.withColumns({f: F.coalesce(f, f"source.{f}") for f in PIN_FIELDS}).drop("by_index", "by_id", "source")


def quarantine_reprocess(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Mend rejected topic records from the source table and append those that then pass to the relational table.

    The folder ``base`` may be that of a streaming load, whose table then gains the records. Those that can't be mended stay in
    the quarantine ``unmended`` there. A second run adds nothing. Returns all mended records with the fields that were mended.
    """
    base, staged = base or work_dir(spark, "reprocess"), f"{work_dir(spark, 'mended')}/records"
    rejected = judge_messages(messages(spark, root), keep_value=True).where("is_record AND NOT accepted").select(
        *RECORD_KEY, "arrival_ts", "value", "errors", *PIN_FIELDS).dropDuplicates(RECORD_KEY)
    judged = mended_records(rejected, read_table(spark, root, "pin_source")).withColumn("mended", F.expr(COMPLETE))
    judged.write.parquet(staged)
    judged = spark.read.schema(judged.schema).parquet(staged)
    mended = clean_pins(judged.where("mended"), [*RECORD_KEY, "arrival_ts", "errors"]).withColumnRenamed("errors", "mended_fields")
    ParquetLogTable(f"{base}/table").append_new(mended)
    quarantine_new(judged.where("NOT mended").select(*RECORD_KEY, "value", "errors"), f"{base}/unmended", RECORD_KEY)
    return mended


def backfill_missing_pins(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Publish source pins that the streamed keyed table lacks, load them from their topic, and return the whole table.

    Of several complete source rows the one with the largest row number is published. Pins without any go to a quarantine.
    Topic, quarantine and the streaming load are kept under ``base``; a second run there publishes nothing.
    """
    base = base or work_dir(spark, "backfill")
    stored = stream_to_keyed(spark, root, f"{base}/stream")
    missing = read_table(spark, root, "pin_source").select(*PIN_FIELDS).join(stored.select("unique_id"), "unique_id", "left_anti")
    complete = latest_per_key(missing.where(COMPLETE), "unique_id", ["index"])
    topic_publish(complete.withColumn("value", json_encode(PIN_FIELDS)), f"{base}/topic", ["unique_id"], topic="pin-backfill")
    failing = F.array_compact(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in PIN_FIELDS]))
    quarantine_new(missing.join(complete.select("unique_id"), "unique_id", "left_anti").withColumn("errors", failing),
                   f"{base}/quarantine", ["index", "unique_id"])

    work = work_dir(spark, "backfilled")
    loaded = position_candidates(clean_accepted(judge_messages(topic_batch_scan(spark, f"{base}/topic"))))
    # A pin published earlier may have reached the stream since; then the stream's row stays.
    loaded = loaded.join(stored.select("unique_id"), "unique_id", "left_anti")
    loaded.write.parquet(f"{work}/candidates")
    loaded = spark.read.schema(loaded.schema).parquet(f"{work}/candidates")
    covering = keyed_table(f"{work}/keyed")
    covering.upsert(loaded, POSITION_RANK, stored)
    added = loaded.select("unique_id", F.lit(True).alias("_added"))
    return covering.read(spark).join(added, "unique_id", "left").select(
        *CLEAN_FIELDS, F.coalesce("_added", F.lit(False)).alias("backfilled"))
