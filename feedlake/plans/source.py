"""Queries over the relational source table the posts are drawn from (``pin_source``)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.cleaning import clean_pins, normalize_media_type, parse_follower_count
from feedlake.functions.cleaning import blank_missing_tags, strip_save_location
from feedlake.functions.json import json_encode
from feedlake.operators.explore import distinct_values, offset_limit, preview, sample_with_replacement
from feedlake.operators.positions import range_limits
from feedlake.schema import PIN_FIELDS
from feedlake.sinks.topic import topic_publish
from feedlake.session import work_dir
from feedlake.sources.jdbc import even_limits, in_ranges
from feedlake.sources.tables import read_table

SOURCE_COLUMNS = [
    "category", "index", "unique_id", "title", "description", "follower_count", "tag_list",
    "is_image_or_video", "image_src", "downloaded", "save_location",
]


def source(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pin_source")


def clean_pin_records(spark: SparkSession, root: str) -> DataFrame:
    """Every source row through the shared cleaning rules, index dropped."""
    return clean_pins(source(spark, root))


def distinct_cleaned_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cleaned values of follower_count, is_image_or_video and tag_list, in one pass."""
    cleaned = clean_pins(source(spark, root))
    return distinct_values(cleaned, ["follower_count", "is_image_or_video", "tag_list"])


def unparsed_follower_values(spark: SparkSession, root: str) -> DataFrame:
    """Raw follower-count texts (not NULL) that clean to NULL, with how many rows carry each."""
    src = source(spark, root)
    bad = src.where(F.col("follower_count").isNotNull() & parse_follower_count("follower_count").isNull())
    return bad.groupBy(F.col("follower_count").alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))


def source_extract(
    spark: SparkSession, root: str, lower: int | None = None, upper: int | None = None, partitions: int = 8
) -> DataFrame:
    """The whole source table as parallel ranges of its row number, columns unchanged.

    The ranges are of even width between ``lower`` and ``upper``, or hold similar row counts where these are not given.
    """
    table = source(spark, root).select(*SOURCE_COLUMNS)
    known = lower is not None and upper is not None
    limits = even_limits(lower, upper, partitions) if known else range_limits(table, "index", partitions)
    return in_ranges(table, "index", limits)


def preview_rows(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first n rows by index, before ('raw') and after ('clean') cleaning."""
    first = preview(source(spark, root), "index", n)
    shown = ["follower_count", "is_image_or_video", "tag_list", "save_location"]
    raw = first.select(F.lit("raw").alias("stage"), "index", *shown)
    clean = first.select(
        F.lit("clean").alias("stage"), "index",
        parse_follower_count("follower_count").cast("string").alias("follower_count"),
        normalize_media_type("is_image_or_video").alias("is_image_or_video"),
        blank_missing_tags("tag_list").alias("tag_list"),
        strip_save_location("save_location").alias("save_location"),
    )
    return raw.unionByName(clean)


def row_at_position(spark: SparkSession, root: str, n: int = 0) -> DataFrame:
    """The source row at 0-based position n in index order, or no row past the end."""
    return offset_limit(source(spark, root), "index", n, 1).select(*SOURCE_COLUMNS)


def sample_source_rows(
    spark: SparkSession, root: str, draws: int = 1000, seed: int = 100, size: int = 11001
) -> DataFrame:
    """Seeded draws with replacement over positions 0..size-1 of the source in index order."""
    picked = sample_with_replacement(source(spark, root), "index", draws, seed, size)
    return picked.select("draw", "position", *SOURCE_COLUMNS)


def source_duplicate_pins(spark: SparkSession, root: str) -> DataFrame:
    """unique_ids held by two or more source rows, their index range, and whether the rows agree
    on every column other than index (NULL equal to NULL)."""
    src = source(spark, root)
    content = F.struct(*[F.col(c) for c in SOURCE_COLUMNS if c not in ("index", "unique_id")])
    grouped = src.groupBy("unique_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("index").alias("first_index"),
        F.max("index").alias("last_index"),
        F.min(content).alias("_lo"),
        F.max(content).alias("_hi"),
    )
    return grouped.where("rows >= 2").select(
        "unique_id", "rows", "first_index", "last_index", F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_content")
    )


def source_messages(df: DataFrame) -> DataFrame:
    """Each source row as one ASCII JSON message value (NULL fields as JSON null)."""
    return df.select("index", json_encode(PIN_FIELDS).alias("value"))


def source_to_topic(spark: SparkSession, root: str, topic_path: str | None = None) -> DataFrame:
    """Backfill: publish every source row to the topic as one unkeyed message; returns index, value."""
    out = source_messages(source(spark, root))
    target = topic_path or f"{work_dir(spark, 'topic')}/pin-events"
    topic_publish(out, target, identity=["index"])
    return out
