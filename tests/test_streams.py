"""Streaming loads equal their batch equivalents; replays and repeats add nothing."""

import json

from pyspark.sql import functions as F

from feedlake.operators.latest import latest_per_key
from feedlake.plans import api, source, streams, topic
from feedlake.schema import KEYED_FIELDS, RELATIONAL_FIELDS
from feedlake.session import work_dir
from feedlake.sources.tables import read_table

from conftest import data_dir, rows_of_spark

ROOT = "odd"


def test_stream_equals_batch(spark):
    root = data_dir(ROOT)
    batch = topic.accepted_topic_pins(spark, root).select(*RELATIONAL_FIELDS)
    assert rows_of_spark(streams.stream_to_relational(spark, root)) == rows_of_spark(batch)


def test_second_run_adds_nothing(spark):
    root = data_dir(ROOT)
    base = work_dir(spark, "test-rerun")
    first = rows_of_spark(streams.stream_to_relational(spark, root, base))
    assert rows_of_spark(streams.stream_to_relational(spark, root, base)) == first


def test_csv_export_round_trip(spark):
    root = data_dir(ROOT)
    batch = topic.accepted_topic_pins(spark, root).select(*RELATIONAL_FIELDS)
    assert rows_of_spark(streams.stream_csv_export(spark, root, "1 second")) == rows_of_spark(batch)


def test_stream_to_keyed_equals_batch_merge(spark):
    root = data_dir(ROOT)

    def rank(ts, part, off, pos):
        return F.struct(F.col(ts).alias("ts"), F.col(part).alias("part"), F.col(off).alias("off"),
                        pos.cast("int").alias("pos")).alias("_r")

    stored = read_table(spark, root, "pin_serving").select(
        *KEYED_FIELDS, rank("arrival_ts", "src_partition", "seq", F.lit(-1)))
    recs = topic.accepted_topic_pins(spark, root).withColumn("_r", rank("arrival_ts", "partition", "offset", F.col("pos")))
    new = recs.withColumnRenamed("partition", "src_partition").withColumnRenamed("offset", "seq").select(
        *KEYED_FIELDS, "_r")
    want = latest_per_key(stored.unionByName(new), "unique_id", ["_r"]).select(*KEYED_FIELDS)
    assert rows_of_spark(streams.stream_to_keyed(spark, root)) == rows_of_spark(want)


def test_message_archive_once_per_message(spark):
    root = data_dir(ROOT)
    out = streams.message_archive(spark, root)
    distinct = read_table(spark, root, "pin_messages").select("partition", "offset").distinct().count()
    assert out.count() == distinct == out.select("object_name").distinct().count()
    assert out.where(F.col("object_name").contains(":")).count() == 0


def test_daily_counts_match_arrivals(spark):
    root = data_dir(ROOT)
    arrivals = topic.daily_arrivals(spark, root).drop("pins")
    assert rows_of_spark(streams.stream_daily_category_counts(spark, root)) == rows_of_spark(arrivals)


def test_publish_values_are_ascii_and_parse_back(spark):
    root = data_dir(ROOT)
    base = work_dir(spark, "test-api")
    out = api.api_validate_publish(spark, root, f"{base}/topic", f"{base}/quarantine")
    for r in out.collect():
        assert r.value.isascii()
        parsed = json.loads(r.value)
        assert parsed["unique_id"] == r.unique_id and parsed["downloaded"] == r.downloaded
        assert parsed["follower_count"] == r.follower_count and parsed["title"] == r.title
    published = spark.read.parquet(f"{base}/topic").count()
    api.api_validate_publish(spark, root, f"{base}/topic", f"{base}/quarantine")
    assert spark.read.parquet(f"{base}/topic").count() == published == out.count()


def test_source_messages_parse_back(spark):
    root = data_dir(ROOT)
    src = {r["index"]: r for r in read_table(spark, root, "pin_source").collect()}
    for r in source.source_messages(read_table(spark, root, "pin_source")).collect():
        assert r.value.isascii()
        parsed = json.loads(r.value)
        assert parsed == {k: src[r["index"]][k] for k in parsed}


def test_streamed_records_equal_batch_records(spark):
    root = data_dir(ROOT)
    assert rows_of_spark(streams.message_records(spark, root)) == rows_of_spark(topic.message_records(spark, root))
