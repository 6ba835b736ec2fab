"""Streaming queries: each runs its stream over the retained topic to the end and returns the sink.

The topic stand-in is the dataset ``pin_messages.parquet``, one file or a folder of files, read as a file
stream. Sinks, ledgers and checkpoints go to the folder ``base``; calling a job again with the same one resumes
it. Without it a fresh folder under the shared checkpoint folder is used.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession

from feedlake import fs
from feedlake.schema import CLEAN_PIN, PIN_FIELDS, RAW_PIN
from feedlake.session import work_dir
from feedlake.sinks.keyed import keyed_table
from feedlake.sinks.relational import ParquetLogTable
from feedlake.sources.tables import read_table
from feedlake.sources.topic import topic_stream_scan
from feedlake.streaming.bursts import BurstLoad, burst_table, flat
from feedlake.streaming.jobs import TopicLoad, read_archive, read_counts, read_csv_export, run_to_end
from feedlake.streaming.ledger import MessageLedger
from pyspark.sql import types as T

# A stream's plain path must be a folder; a pattern may also match a single file.
TOPIC_PATTERN = "{pin_messages}.parquet"

RELATIONAL_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("pos", T.IntegerType()), T.StructField("arrival_ts", T.TimestampType()),
] + CLEAN_PIN.fields)


def topic_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    return topic_stream_scan(spark, f"{root.rstrip('/')}/{TOPIC_PATTERN}", max_files_per_trigger=max_files)


def relational_load(stream: DataFrame, base: str) -> DataFrame:
    """Run one bounded pass of the relational load over ``stream`` with its state under ``base``.

    Calling it again with the same ``base`` resumes from the checkpoint: only new input is read,
    and a micro-batch left uncommitted is replayed without adding rows twice.
    """
    spark = stream.sparkSession
    table = ParquetLogTable(f"{base}/table")
    load = TopicLoad(ledger=MessageLedger(f"{base}/ledger"), relational=table, quarantine=f"{base}/quarantine")
    run_to_end(stream, load, f"{base}/checkpoint")
    return table.read(spark)


def stream_to_relational(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Parse, validate and clean the topic into the append-only relational table."""
    return relational_load(topic_stream(spark, root), base or work_dir(spark, "stream-relational"))


def stream_csv_export(spark: SparkSession, root: str, interval: str = "10 seconds", base: str | None = None) -> DataFrame:
    """Append the cleaned stream to header CSV files every ``interval``; returns the files read back."""
    base = base or work_dir(spark, "stream-csv")
    load = TopicLoad(ledger=MessageLedger(f"{base}/ledger"), csv=f"{base}/csv")
    run_to_end(topic_stream(spark, root), load, f"{base}/checkpoint", processing_time=interval)
    return read_csv_export(spark, f"{base}/csv", RELATIONAL_SCHEMA)


def message_archive(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Archive every message's bytes once, as JSON Lines partitioned by UTC arrival date."""
    base = base or work_dir(spark, "message-archive")
    load = TopicLoad(ledger=MessageLedger(f"{base}/ledger"), archive=f"{base}/archive")
    run_to_end(topic_stream(spark, root), load, f"{base}/checkpoint")
    return read_archive(spark, f"{base}/archive")


def message_records(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Decode the topic as a stream into pin records, one row per record, fields as parsed."""
    base = base or work_dir(spark, "message-records")
    load = TopicLoad(ledger=MessageLedger(f"{base}/ledger"), records=f"{base}/records")
    run_to_end(topic_stream(spark, root), load, f"{base}/checkpoint")
    columns = ["partition", "offset", "pos", "arrival_ts", *PIN_FIELDS]
    if not fs.exists(spark, f"{base}/records"):
        return spark.createDataFrame([], T.StructType(RELATIONAL_SCHEMA.fields[:4] + RAW_PIN.fields))
    return spark.read.parquet(f"{base}/records").select(*columns)


def stream_to_keyed(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Upsert accepted, cleaned topic pins into the keyed table, one snapshot per micro-batch."""
    base = base or work_dir(spark, "stream-keyed")
    initial = read_table(spark, root, "pin_serving")
    load = TopicLoad(ledger=MessageLedger(f"{base}/ledger"), keyed=f"{base}/keyed", keyed_initial=initial)
    run_to_end(topic_stream(spark, root), load, f"{base}/checkpoint")
    table = keyed_table(f"{base}/keyed")
    return table.read(spark) if table.versions(spark) else initial


def stream_daily_category_counts(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Running accepted-record counts per UTC arrival date and category, updated per micro-batch."""
    base = base or work_dir(spark, "stream-counts")
    load = TopicLoad(ledger=MessageLedger(f"{base}/ledger"), counts=f"{base}/counts")
    run_to_end(topic_stream(spark, root), load, f"{base}/checkpoint")
    return read_counts(spark, f"{base}/counts")


def burst_load(stream: DataFrame, base: str, gap: datetime.timedelta) -> DataFrame:
    """Add what is new in ``stream`` to the bursts kept under ``base``, and return all of them."""
    table = burst_table(f"{base}/bursts")
    run_to_end(stream, BurstLoad(MessageLedger(f"{base}/ledger"), table, gap), f"{base}/checkpoint")
    return flat(table.read(stream.sparkSession))


def pin_burst_stream(spark: SparkSession, root: str, gap: datetime.timedelta = datetime.timedelta(hours=1),
                     base: str | None = None) -> DataFrame:
    """Bursts of posts about each pin: a new one begins where more than ``gap`` lies between two records."""
    return burst_load(topic_stream(spark, root), base or work_dir(spark, "stream-bursts"), gap)


def stream_archive_and_load(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """One stream and one checkpoint feeding both the archive and the relational table."""
    base = base or work_dir(spark, "stream-archive-load")
    table = ParquetLogTable(f"{base}/table")
    load = TopicLoad(ledger=MessageLedger(f"{base}/ledger"), relational=table, archive=f"{base}/archive",
                     quarantine=f"{base}/quarantine")
    run_to_end(topic_stream(spark, root), load, f"{base}/checkpoint")
    return table.read(spark)


__all__ = ["stream_to_relational", "stream_csv_export", "message_archive", "stream_to_keyed",
           "stream_daily_category_counts", "pin_burst_stream", "stream_archive_and_load", "RELATIONAL_SCHEMA"]
