"""Publish records to the pin topic as unkeyed messages, or to a new topic under keys.

On a cluster the frame is written with ``format("kafka")``: a ``value``, no ``key``, and the message's identity (the request id
and record position, or the source row number) as headers. Kafka's sink may repeat messages when a write is
retried; readers tell the copies by these headers. The local stand-in appends Parquet files in the envelope's shape and skips
identities already published, so there a retried publish adds nothing.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake import fs


def topic_publish(
    df: DataFrame, path: str | None, identity: list[str], kafka_options: dict[str, str] | None = None,
    topic: str = "pin-events",
) -> None:
    """Append each row's ``value`` as one unkeyed message with the columns ``identity`` beside it.

    The local stand-in has one partition; its offsets rise from one call to the next, with gaps.
    """
    if kafka_options:
        headers = F.array(*[F.struct(F.lit(c).alias("key"), F.col(c).cast("string").cast("binary").alias("value")) for c in identity])
        out = df.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), headers.alias("headers"))
        writer = out.write.format("kafka")
        for k, v in kafka_options.items():
            writer = writer.option(k, v)
        writer.save()
        return
    spark = df.sparkSession
    fresh = df.select(*identity, "value")
    first = 0
    if fs.exists(spark, path):
        published = spark.read.parquet(path)
        fresh = fresh.join(published.select(*identity), identity, "left_anti")
        first = published.agg(F.coalesce(F.max("offset") + 1, F.lit(0))).first()[0]
    envelope = fresh.select(
        *identity,
        (F.monotonically_increasing_id() + first).alias("offset"),
        F.lit(0).alias("partition"),
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    envelope.write.mode("append").parquet(path)


def publish_keyed(records: DataFrame, path: str, order: list[str], partitions: int, topic: str = "pins-by-key") -> DataFrame:
    """Write a new topic at ``path`` with a message for each row of ``records`` (``key, value, timestamp``), and return it.

    Equal keys share one of the ``partitions``. Offsets run from 0 without gaps in the order of the columns ``order``,
    which tell all rows apart and stay beside the message. All partitions are sorted as one table, so a key with a third of
    the messages spreads over many tasks; a count for each task then tells where its offsets begin.
    """
    spark = records.sparkSession
    placed = records.withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int"))
    # The id counts the rows of each sorted range; its upper bits are the range's number.
    placed.orderBy("partition", *order).withColumn("_at", F.monotonically_increasing_id()).write.parquet(f"{path}/sorted")
    placed = spark.read.parquet(f"{path}/sorted").withColumn("_range", F.shiftright("_at", 33))
    ranges = placed.groupBy("partition", "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy("partition").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select("partition", "_range", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"))
    messages = placed.join(ranges, ["partition", "_range"]).select(
        (F.col("_at") + F.col("_shift")).alias("offset"), "partition", F.lit(topic).alias("topic"),
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), "timestamp",
        F.lit(0).alias("timestampType"), *[c for c in order if c != "timestamp"])
    messages.write.parquet(f"{path}/messages")
    return spark.read.schema(messages.schema).parquet(f"{path}/messages")
