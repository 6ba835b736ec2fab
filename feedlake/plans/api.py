"""The ingest API's data path: validate posted pin bodies, publish accepted pins, quarantine rejects.

Each request body is judged exactly like a topic message value. Accepted records are published as
one unkeyed, pure-ASCII JSON message each; rejected records go to a quarantine with their body and
errors. Publishing is keyed by (request_id, pos), so a retried request publishes nothing new.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.json import json_encode
from feedlake.functions.time import utc_date
from feedlake.operators.records import judge_records
from feedlake.plans.streams import relational_load
from feedlake.schema import CLEAN_FIELDS, PIN_FIELDS
from feedlake.session import work_dir
from feedlake.sinks.quarantine import write_quarantine
from feedlake.sinks.topic import topic_publish
from feedlake.sources.tables import read_table
from feedlake.sources.topic import topic_stream_scan

REQUEST_KEEP = ["request_id", "received_at", "body"]


def judge_posts(posts: DataFrame) -> DataFrame:
    """Judge every record of every distinct request (repeated log rows are copies)."""
    requests = posts.dropDuplicates(["request_id"])
    return judge_records(requests, "body", REQUEST_KEEP)


def accepted_posts(judged: DataFrame) -> DataFrame:
    """Accepted records with coerced fields and their ASCII JSON message value."""
    accepted = judged.where("accepted").select("request_id", "pos", "received_at", *PIN_FIELDS)
    return accepted.withColumn("value", json_encode(PIN_FIELDS))


def api_validate_publish(spark: SparkSession, root: str, topic_path: str | None = None,
                         quarantine: str | None = None) -> DataFrame:
    """Validate posted bodies, publish accepted pins to the topic and quarantine the rejects."""
    base = work_dir(spark, "api") if topic_path is None or quarantine is None else None
    judged = judge_posts(read_table(spark, root, "pin_posts"))
    out = accepted_posts(judged)
    topic_publish(out, topic_path or f"{base}/topic", identity=["request_id", "pos"])
    rejects = judged.where(~F.col("accepted")).select("request_id", "pos", "body", "errors")
    write_quarantine(rejects, quarantine or f"{base}/quarantine")
    return out


def posts_to_relational(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Validate posted pins, publish them to a topic and stream that topic, cleaned, into the relational table.

    Topic, table, quarantine and progress are kept under ``base``. A second run there publishes only new requests
    and loads only new messages.
    """
    base = base or work_dir(spark, "posts-relational")
    api_validate_publish(spark, root, f"{base}/topic", f"{base}/quarantine")
    return relational_load(topic_stream_scan(spark, f"{base}/topic"), f"{base}/load").select(*CLEAN_FIELDS)


def api_reject_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Rejected records per UTC day of receipt and failing field (a record counts under each)."""
    judged = judge_posts(read_table(spark, root, "pin_posts")).where(~F.col("accepted"))
    reasons = judged.select(utc_date("received_at").alias("received_date"), F.explode("errors").alias("reason"))
    return reasons.groupBy("received_date", "reason").agg(F.count(F.lit(1)).alias("rejected"))
