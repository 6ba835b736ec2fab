"""Streaming loads from the topic.

Every job reads the topic as a stream and hands each micro-batch to ``foreachBatch``, where the
batch transforms run unchanged: drop messages already in the ledger, judge, clean and write. Each
sink is replaced per batch id, so a micro-batch that was planned but never committed is replayed to
the same result, and the checkpoint makes a restart resume from the last committed position.
"""

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlake import fs
from feedlake.functions.time import object_arrival_ts, utc_date, utc_stamp
from feedlake.plans.topic import clean_accepted, judge_messages
from feedlake.operators.records import raw_records
from feedlake.schema import KEYED_FIELDS, MESSAGE_KEY, PIN_FIELDS, RELATIONAL_FIELDS
from feedlake.sinks.keyed import keyed_table
from feedlake.sinks.quarantine import write_quarantine
from feedlake.streaming.ledger import MessageLedger


def run_stream(stream: DataFrame, handler, checkpoint: str, processing_time: str | None = None,
               available_now: bool = True) -> StreamingQuery:
    """Start ``handler`` as the foreachBatch sink of ``stream``.

    ``available_now`` consumes what is available and stops (bounded runs and backfills); otherwise
    the query triggers every ``processing_time`` until stopped.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(stream: DataFrame, handler, checkpoint: str, processing_time: str | None = None) -> None:
    """Run a stream until all currently available input is processed, then stop it."""
    query = run_stream(stream, handler, checkpoint, processing_time, available_now=processing_time is None)
    if processing_time:
        query.processAllAvailable()
        query.stop()
    else:
        query.awaitTermination()
    if query.exception():
        raise query.exception()


def relational_rows(judged: DataFrame) -> DataFrame:
    """Accepted, cleaned records in the relational table's columns."""
    return clean_accepted(judged).select(*RELATIONAL_FIELDS)


# Of two versions of a pin the one that arrived later stays, by time and then by its place on the topic.
POSITION_RANK = ["arrival_ts", "src_partition", "seq", "_pos"]


def position_candidates(rows: DataFrame) -> DataFrame:
    """Cleaned topic records as candidates for the keyed table, to be merged by ``POSITION_RANK``."""
    return rows.select(
        *[c for c in KEYED_FIELDS if c not in ("src_partition", "seq")], F.col("partition").alias("src_partition"),
        F.col("offset").alias("seq"), F.col("pos").alias("_pos"))


def archive_rows(fresh: DataFrame) -> DataFrame:
    """Archive rows for messages: bytes as UTF-8 text under a colon-free name per message, with the full timestamp."""
    name = F.concat(utc_stamp("timestamp"), F.lit("-p"), F.col("partition").cast("string"), F.lit("-o"),
                    F.col("offset").cast("string"), F.lit(".json"))
    return fresh.select(
        "partition", "offset", utc_date("timestamp").alias("arrival_date"), name.alias("object_name"),
        F.col("value").cast("string").alias("value"), F.unix_micros("timestamp").alias("arrival_us"),
    )


def write_archive_batch(rows: DataFrame, root: str, batch_id: int) -> None:
    """Write archive rows as JSON Lines text under arrival_date=<d>/batch_id=<n>, replacing only
    the partitions of this batch."""
    (rows.withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("arrival_date", "batch_id").json(root))


def read_archive_batches(spark: SparkSession, root: str) -> DataFrame:
    """The archive with the full arrival time and the micro-batch that wrote each message."""
    schema = ("partition int, offset bigint, object_name string, value string, arrival_us bigint, "
              "arrival_date date, batch_id int")
    rows = spark.read.schema(schema).json(root) if fs.exists(spark, root) else spark.createDataFrame([], schema)
    return rows.withColumn("arrival_ts", F.timestamp_micros("arrival_us")).drop("arrival_us")


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    return read_archive_batches(spark, root).select("partition", "offset", "arrival_date", "object_name", "value")


@dataclass
class TopicLoad:
    """One foreachBatch handler that can archive messages, load the relational table, upsert the
    keyed table and keep daily counts, all from the same micro-batch and the same ledger."""

    ledger: MessageLedger
    relational: object | None = None
    quarantine: str | None = None
    archive: str | None = None
    keyed: str | None = None
    keyed_initial: DataFrame | None = None
    counts: str | None = None
    csv: str | None = None
    records: str | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = self.ledger.unseen(batch, batch_id).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if self.archive:
                write_archive_batch(archive_rows(fresh), self.archive, batch_id)
            needs_records = any([self.relational, self.keyed, self.counts, self.csv, self.quarantine, self.records])
            if needs_records:
                judged = judge_messages(fresh, keep_value=True).persist(StorageLevel.MEMORY_AND_DISK)
                rows = relational_rows(judged)
                if self.records:
                    parsed = raw_records(judged, ["partition", "offset", "arrival_ts"]).select(
                        "partition", "offset", "pos", "arrival_ts", *PIN_FIELDS)
                    parsed.write.mode("overwrite").parquet(f"{self.records}/batch_id={batch_id}")
                if self.relational is not None:
                    self.relational.append_batch(rows, batch_id)
                if self.csv:
                    write_csv_batch(rows, self.csv, batch_id)
                if self.quarantine:
                    rejects = judged.where(~F.col("accepted")).select(
                        "partition", "offset", "pos", "value", "errors")
                    write_quarantine(rejects, self.quarantine, batch_id)
                if self.keyed:
                    keyed_table(self.keyed).upsert(position_candidates(rows), POSITION_RANK, self.keyed_initial, batch_id)
                if self.counts:
                    self._add_counts(spark, rows, batch_id)
                judged.unpersist()
            self.ledger.record(fresh, batch_id)
        finally:
            fresh.unpersist()

    def _add_counts(self, spark: SparkSession, rows: DataFrame, batch_id: int) -> None:
        delta = rows.groupBy(utc_date("arrival_ts").alias("arrival_date"), "category").agg(
            F.count(F.lit(1)).alias("records"))
        earlier = [v for v in _versions(spark, self.counts) if v < batch_id]
        if earlier:
            base = spark.read.parquet(f"{self.counts}/v={earlier[-1]}")
            delta = base.unionByName(delta).groupBy("arrival_date", "category").agg(
                F.sum("records").alias("records"))
        delta.write.mode("overwrite").parquet(f"{self.counts}/v={batch_id}")


def _versions(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(n[2:]) for n in fs.list_names(spark, root)
                  if n.startswith("v=") and fs.exists(spark, f"{root}/{n}/_SUCCESS"))


def read_counts(spark: SparkSession, root: str) -> DataFrame:
    versions = _versions(spark, root)
    if not versions:
        return spark.createDataFrame([], "arrival_date date, category string, records bigint")
    return spark.read.parquet(f"{root}/v={versions[-1]}").select("arrival_date", "category", "records")


def read_archived_objects(spark: SparkSession, root: str) -> DataFrame:
    """The archived messages as objects (object_key, body, size, last_modified), as archive loads take them."""
    return read_archive(spark, root).select(
        F.col("object_name").alias("object_key"), F.col("value").alias("body"),
        F.octet_length("value").cast("long").alias("size"), object_arrival_ts("object_name").alias("last_modified"))


# CSV export: header row, RFC 4180 quoting, ISO timestamps with microseconds, NULL as \N so that it
# stays distinct from the empty string, and white space at either end of a value kept. A text that is itself
# backslashes and an N gets one more backslash, which reading takes off again.
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "encoding": "UTF-8",
}


def _replace_texts(rows: DataFrame, pattern: str, replacement: str) -> DataFrame:
    return rows.select(*[
        F.regexp_replace(name, pattern, replacement).alias(name) if kind == "string" else F.col(name) for name, kind in rows.dtypes])


def write_csv_batch(rows: DataFrame, root: str, batch_id: int) -> None:
    writer = _replace_texts(rows, r"^(\\+N)\z", r"\\$1").write.mode("overwrite")
    for k, v in CSV_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(f"{root}/batch_id={batch_id}")


def read_csv_export(spark: SparkSession, root: str, schema) -> DataFrame:
    reader = spark.read.schema(schema).option("multiLine", "true")
    for k, v in CSV_OPTIONS.items():
        reader = reader.option(k, v)
    return _replace_texts(reader.csv(root).select(*RELATIONAL_FIELDS), r"^\\(\\+N)\z", "$1")


__all__ = ["run_stream", "run_to_end", "TopicLoad", "read_archive", "read_counts", "read_csv_export",
           "MESSAGE_KEY"]
