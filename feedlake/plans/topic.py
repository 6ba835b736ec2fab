"""Queries over the pin topic: decoding, validation, arrivals, repeats, lateness and hot keys.

All of them start from the retained topic messages (``pin_messages``: the Kafka envelope). A message
is identified by (topic, partition, offset); repeated envelope rows are copies and count once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedlake.functions.cleaning import clean_pins
from feedlake.functions.json import json_encode
from feedlake.functions.time import utc_date, utc_trunc
from feedlake.operators.latest import latest_per_key
from feedlake.operators.records import (
    UNPARSEABLE, accepted_records, decode_envelope, distinct_messages, judge_records, raw_records,
)
from feedlake.operators.segments import running_max_before, state_versions, value_runs
from feedlake.operators.tags import split_tags
from feedlake.schema import CLEAN_FIELDS, KEYED_FIELDS, MESSAGE_KEY, PIN_FIELDS
from feedlake.session import work_dir
from feedlake.sinks.quarantine import write_quarantine
from feedlake.sinks.topic import publish_keyed
from feedlake.sources.tables import read_table

ENVELOPE_KEEP = ["partition", "offset", "arrival_ts"]
RECORD_KEY = ["partition", "offset", "pos"]
RECORD_ORDER = ["arrival_ts", "partition", "offset", "pos"]


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pin_messages")


def judge_messages(msgs: DataFrame, include_empty: bool = False, keep_value: bool = False) -> DataFrame:
    """Judge every record of already de-duplicated messages; works on streaming frames too."""
    decoded = decode_envelope(msgs).withColumnRenamed("timestamp", "arrival_ts")
    keep = ENVELOPE_KEEP + (["value"] if keep_value else [])
    return judge_records(decoded, "value", keep, include_empty=include_empty)


def clean_accepted(judged: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Accepted records, cleaned, with their position columns in front."""
    keep = keep or ENVELOPE_KEEP
    return clean_pins(accepted_records(judged, keep), keep=keep + ["pos"])


def accepted_topic_pins(spark: SparkSession, root: str, distinct: bool = True) -> DataFrame:
    """Accepted, cleaned topic records: partition, offset, pos, arrival_ts and the clean pin.

    Copies are dropped after judging, so that only the columns a query needs are shuffled; queries that
    copies cannot change leave them in.
    """
    pins = clean_accepted(judge_messages(messages(spark, root))).select(
        "partition", "offset", "pos", "arrival_ts", *CLEAN_FIELDS)
    return pins.dropDuplicates(RECORD_KEY) if distinct else pins


def message_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per pin record of every message, fields as parsed, with envelope position and time."""
    judged = judge_messages(distinct_messages(messages(spark, root)))
    return raw_records(judged, ENVELOPE_KEEP).select("partition", "offset", "pos", "arrival_ts", *PIN_FIELDS)


def validate_messages(spark: SparkSession, root: str) -> DataFrame:
    """Per judged record: accepted, and the failing field names (empty when accepted).

    The judged records are written once; rejected ones, with their raw value, also go to a quarantine.
    """
    base = work_dir(spark, "validate-messages")
    judged = judge_messages(messages(spark, root), keep_value=True).select(
        *RECORD_KEY, "accepted", "errors", F.when(~F.col("accepted"), F.col("value")).alias("value"))
    judged.dropDuplicates(RECORD_KEY).write.parquet(f"{base}/judged")
    done = spark.read.schema(judged.schema).parquet(f"{base}/judged")
    write_quarantine(done.where(~F.col("accepted")).select(*RECORD_KEY, "value", "errors"), f"{base}/quarantine")
    return done.select(*RECORD_KEY, "accepted", "errors")


def reject_accounting(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival date: messages, judged records, accepted, rejected, unparseable and empty arrays."""
    judged = judge_messages(distinct_messages(messages(spark, root)), include_empty=True)
    first_row = F.coalesce(F.col("pos"), F.lit(0)) == 0
    is_empty = F.col("is_empty")
    return judged.groupBy(utc_date("arrival_ts").alias("arrival_date")).agg(
        F.count(F.when(first_row, 1)).alias("messages"),
        F.count(F.when(~is_empty, 1)).alias("records"),
        F.count(F.when(~is_empty & F.col("accepted"), 1)).alias("accepted"),
        F.count(F.when(~is_empty & ~F.col("accepted"), 1)).alias("rejected"),
        F.count(F.when(~is_empty & (F.col("errors") == F.array(F.lit(UNPARSEABLE))), 1)).alias("unparseable"),
        F.count(F.when(is_empty, 1)).alias("empty_arrays"),
    )


def daily_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Accepted records and distinct pins per UTC arrival date and exact category."""
    pins = accepted_topic_pins(spark, root)
    return pins.groupBy(utc_date("arrival_ts").alias("arrival_date"), "category").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("unique_id").alias("pins")
    )


def approx_distinct_pins_by_day(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct pins per UTC arrival date (mergeable across partitions)."""
    pins = accepted_topic_pins(spark, root, distinct=False)
    return pins.groupBy(utc_date("arrival_ts").alias("arrival_date")).agg(
        F.approx_count_distinct("unique_id", rsd).alias("pins_estimate")
    )


def most_reposted_pins(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k pins with the most accepted records, ties by unique_id, ranked 1 to k."""
    pins = accepted_topic_pins(spark, root)
    per_pin = pins.groupBy("unique_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("arrival_ts").alias("first_seen"),
        F.max("arrival_ts").alias("last_seen"),
    )
    top = per_pin.orderBy(F.desc("records"), F.asc("unique_id")).limit(k)
    w = Window.orderBy(F.desc("records"), F.asc("unique_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "unique_id", "records", "first_seen", "last_seen"
    )


def _latest_topic(spark: SparkSession, root: str) -> DataFrame:
    return latest_per_key(accepted_topic_pins(spark, root, distinct=False), "unique_id", RECORD_ORDER)


def latest_topic_pins(spark: SparkSession, root: str) -> DataFrame:
    """Newest accepted, cleaned version of every pin on the topic, in the keyed table's columns."""
    return to_keyed_columns(_latest_topic(spark, root))


def to_keyed_columns(records: DataFrame) -> DataFrame:
    """Topic records in the keyed table's columns: src_partition = partition, seq = offset."""
    return records.select(
        *[c for c in KEYED_FIELDS if c not in ("src_partition", "seq")],
        F.col("partition").alias("src_partition"), F.col("offset").alias("seq"),
    ).select(*KEYED_FIELDS)


def latest_pin_per_key(spark: SparkSession, root: str) -> DataFrame:
    return latest_topic_pins(spark, root)


def follower_count_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per pin: first and last follower count across its posts, changes between posts, maximum."""
    pins = accepted_topic_pins(spark, root).where(F.col("follower_count").isNotNull())
    runs = value_runs(pins.select("unique_id", *RECORD_ORDER, "follower_count"), "unique_id", RECORD_ORDER,
                      "follower_count")
    return runs.select(
        "unique_id",
        F.col("first_value").alias("first_count"),
        F.col("last_value").alias("last_count"),
        F.col("changes").cast("long").alias("changes"),
        F.col("max_value").alias("max_count"),
    )


def pin_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every pin with the times from and to which it was the newest.

    Consecutive records of a pin that agree in all cleaned columns are one version.
    """
    values = [c for c in CLEAN_FIELDS if c != "unique_id"]
    return state_versions(accepted_topic_pins(spark, root), "unique_id", RECORD_ORDER, values, work_dir(spark, "pin-versions"))


def category_reach_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Pins and followers per UTC date and category, each pin counted in its newest state at the end of the date.

    A pin enters a category on the date of a record and leaves its former one. These changes, summed up per date
    and category, are written once; running totals over them also fill the dates without arrivals.
    """
    pins = accepted_topic_pins(spark, root, distinct=False).withColumn("day", utc_date("arrival_ts"))
    states = latest_per_key(pins, ["unique_id", "day"], RECORD_ORDER).select(
        "unique_id", "day", "category", F.coalesce(F.col("follower_count").cast("long"), F.lit(0)).alias("followers"))
    enters = F.struct("category", F.lit(1).alias("pins"), "followers")
    leaves = F.lag(F.struct("category", F.lit(-1).alias("pins"), (-F.col("followers")).alias("followers"))).over(
        Window.partitionBy("unique_id").orderBy("day"))
    moves = states.select("day", F.array_compact(F.array(enters, leaves)).alias("moves")).select("day", F.inline("moves"))
    changes = moves.groupBy("day", "category").agg(F.sum("pins").alias("pins"), F.sum("followers").alias("followers"))
    path = f"{work_dir(spark, 'category-reach')}/changes"
    changes.write.parquet(path)
    changes = spark.read.schema(changes.schema).parquet(path)

    last = F.lit(changes.agg(F.max("day")).first()[0]).cast("date")
    of_category = Window.partitionBy("category").orderBy("day")
    totals = changes.select(
        "day", "category", F.sum("pins").over(of_category).alias("pins"),
        F.sum("followers").over(of_category).alias("total_followers"),
        F.coalesce(F.date_sub(F.lead("day").over(of_category), 1), last).alias("until"))
    return totals.where("pins > 0").select(
        F.explode(F.sequence("day", "until")).alias("day"), "category", "pins", "total_followers")


def category_moves(spark: SparkSession, root: str) -> DataFrame:
    """Pins whose newest topic category differs from the stored one (NULL equals only NULL).

    ``newer`` tells whether the topic record would replace the stored row when streamed into the
    keyed table: its rank (arrival_ts, partition, offset, pos) beats (arrival_ts, src_partition,
    seq, -1).
    """
    latest = _latest_topic(spark, root).select(
        "unique_id", F.col("category").alias("new_category"),
        _rank("arrival_ts", "partition", "offset", "pos").alias("_new_rank"),
    )
    serving = read_table(spark, root, "pin_serving").select(
        "unique_id", F.col("category").alias("old_category"),
        _rank("arrival_ts", "src_partition", "seq", F.lit(-1)).alias("_old_rank"),
    )
    both = serving.join(latest, "unique_id", "inner")
    return both.where(~F.col("old_category").eqNullSafe(F.col("new_category"))).select(
        "unique_id", "old_category", "new_category", (F.col("_new_rank") > F.col("_old_rank")).alias("newer")
    )


def _rank(ts, part, off, pos):
    def c(x):
        return F.col(x) if isinstance(x, str) else x
    return F.struct(
        c(ts).alias("ts"), c(part).cast("int").alias("part"), c(off).cast("long").alias("off"),
        c(pos).cast("int").alias("pos"),
    )


def late_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages stamped earlier than some message with a smaller offset in the same partition."""
    msgs = distinct_messages(messages(spark, root)).select("partition", "offset", "timestamp")
    with_max = running_max_before(msgs, "partition", "offset", "timestamp", "_prior_max")
    late = with_max.where(F.col("_prior_max") > F.col("timestamp"))
    lateness = (F.unix_micros("_prior_max") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    return late.select("partition", "offset", "timestamp", lateness.alias("lateness_seconds"))


def message_rate_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Messages and value bytes per partition and UTC arrival minute."""
    sized = messages(spark, root).select(*MESSAGE_KEY, "timestamp", F.coalesce(F.octet_length("value"), F.lit(0)).alias("size"))
    return distinct_messages(sized).groupBy("partition", utc_trunc("timestamp", 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum("size").cast("long").alias("bytes"),
    )


def same_second_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """UTC arrival seconds holding two or more messages, across partitions."""
    msgs = distinct_messages(messages(spark, root))
    per_second = msgs.groupBy(utc_trunc("timestamp", 1).alias("arrival_second")).agg(
        F.count(F.lit(1)).alias("messages")
    )
    return per_second.where("messages >= 2").withColumn("lost", F.col("messages") - 1)


def repeated_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """(partition, offset) pairs delivered more than once, and whether all copies are identical.

    Copies are identical exactly when the smallest and largest whole row agree, so one aggregation
    with map-side combining answers it without shuffling every copy.
    """
    msgs = messages(spark, root)
    row = F.struct(*[F.col(c) for c in msgs.columns])
    grouped = msgs.groupBy("partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi")
    )
    return grouped.where("copies > 1").select(
        "partition", "offset", "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")
    )


def approx_top_tags(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The k most frequent tags of accepted records, each record counting a tag once."""
    pins = accepted_topic_pins(spark, root)
    tags = pins.select(F.explode(F.array_distinct(split_tags("tag_list"))).alias("tag"))
    counts = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("estimated_records"))
    return counts.orderBy(F.desc("estimated_records"), F.asc("tag")).limit(k)


def rekey_topic(spark: SparkSession, root: str, partitions: int = 8, path: str | None = None) -> DataFrame:
    """Republish every accepted record under its pin's id, so that each partition holds whole pins in order of arrival.

    Late messages move to their place. The new topic is written to the new folder ``path``.
    """
    judged = judge_messages(messages(spark, root))
    records = accepted_records(judged, ENVELOPE_KEEP).dropDuplicates(RECORD_KEY).select(
        F.col("unique_id").alias("key"), json_encode(PIN_FIELDS).alias("value"), F.col("arrival_ts").alias("timestamp"),
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "pos")
    order = ["timestamp", "source_partition", "source_offset", "pos"]
    keyed = publish_keyed(records, path or work_dir(spark, "keyed-topic"), order, partitions)
    return decode_envelope(keyed).select(
        "partition", "offset", "key", "value", "timestamp", "source_partition", "source_offset", "pos")
