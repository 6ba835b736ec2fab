"""Where pins get lost, multiplied or changed on their way from the source to the serving table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators.explore import union_all
from feedlake.operators.latest import latest_per_key
from feedlake.plans.api import judge_posts
from feedlake.plans.loads import archive_accepted, archive_objects
from feedlake.plans.topic import accepted_topic_pins, latest_topic_pins
from feedlake.schema import CLEAN_FIELDS
from feedlake.sources.tables import read_table


def pin_path_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per pin id, how often it occurs at each stage: rows of tables, accepted records of raw input.

    Every stage gives one row per occurrence with a 1 in its own column, so a single aggregation, combined
    before its shuffle, counts them all.
    """
    stages = {
        "source_rows": read_table(spark, root, "pin_source"),
        "posted": judge_posts(read_table(spark, root, "pin_posts")).where("accepted"),
        "on_topic": accepted_topic_pins(spark, root),
        "archived": archive_accepted(archive_objects(spark, root)),
        "served": read_table(spark, root, "pin_serving"),
    }
    seen = [
        rows.select("unique_id", *[F.lit(int(stage == name)).alias(name) for name in stages])
        for stage, rows in stages.items()
    ]
    return union_all(seen).groupBy("unique_id").agg(*[F.sum(name).alias(name) for name in stages])


def value_differences(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Each column in which two tables of cleaned pins, with one row per ``unique_id``, hold different values.

    Values are compared exactly and NULL equals NULL. A pin that only one side has gives one row, for ``unique_id``.
    """
    columns = [c for c in CLEAN_FIELDS if c != "unique_id"]

    def side(pins: DataFrame, name: str) -> DataFrame:
        values = F.array(*[F.col(c).cast("string") for c in columns])
        return pins.select("unique_id", F.col("arrival_ts").alias(f"{name}_ts"), values.alias(name))

    both = side(batch, "batch").join(side(stream, "stream"), "unique_id", "full")
    value = lambda name, at: F.get(name, F.lit(at)).alias(f"{name}_value")
    alone = lambda name: F.when(F.col(name).isNotNull(), F.col("unique_id")).alias(f"{name}_value")
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), value("batch", at), value("stream", at)) for at, c in enumerate(columns)])
    differing = F.filter(pairs, lambda pair: ~pair["batch_value"].eqNullSafe(pair["stream_value"]))
    missing = F.array(F.struct(F.lit("unique_id").alias("column_name"), alone("batch"), alone("stream")))
    found = F.when(F.col("batch").isNull() | F.col("stream").isNull(), missing).otherwise(differing)
    return both.select("unique_id", "batch_ts", "stream_ts", F.inline(found)).select(
        "unique_id", "column_name", "batch_value", "stream_value", "batch_ts", "stream_ts")


def path_value_differences(spark: SparkSession, root: str) -> DataFrame:
    """Where the newest archived version of a pin differs from its newest version on the topic, field by field."""
    archived = latest_per_key(archive_accepted(archive_objects(spark, root)), "unique_id", ["arrival_ts", "object_key", "pos"])
    return value_differences(archived, latest_topic_pins(spark, root))
