"""Queries over the keyed serving table (one cleaned row per unique_id)."""

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.operators.profile import null_profile
from feedlake.schema import KEYED_FIELDS
from feedlake.operators.tags import split_tags
from feedlake.sources.keyed import keyed_table_scan
from feedlake.sources.tables import read_table


def serving(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pin_serving")


def category_followers(table: DataFrame, category: str = "travel") -> DataFrame:
    """Follower counts of the pins whose category equals ``category`` exactly; NULLs and repeats kept."""
    return table.where(F.col("category") == F.lit(category)).select(
        F.col("follower_count").alias("travel_follower_count")
    )


def category_follower_counts(spark: SparkSession, root: str, category: str = "travel") -> DataFrame:
    return category_followers(serving(spark, root), category)


def followers_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Per exact category: pins, pins with a count, total, mean and maximum follower count."""
    return serving(spark, root).groupBy("category").agg(
        F.count(F.lit(1)).alias("pins"),
        F.count("follower_count").alias("counted"),
        F.sum(F.col("follower_count").cast("long")).alias("total"),
        F.avg(F.col("follower_count").cast("double")).alias("mean"),
        F.max("follower_count").alias("max_followers"),
    )


def media_mix_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Pins per (category, is_video) and their share of the category's rows."""
    counts = serving(spark, root).groupBy("category", "is_video").agg(F.count(F.lit(1)).alias("pins"))
    per_category = Window.partitionBy("category")
    return counts.withColumn("share", F.col("pins") / F.sum("pins").over(per_category))


def tag_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Pins carrying each tag. Keys of the serving table are unique, so a tag counted once per
    row is counted once per pin, and the count combines map-side."""
    tags = serving(spark, root).select(F.explode(F.array_distinct(split_tags("tag_list"))).alias("tag"))
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("pins"))


def top_pins_by_followers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k pins with most followers per category (ties by unique_id), ranked 1 to k."""
    rows = serving(spark, root).where(F.col("follower_count").isNotNull() & F.col("category").isNotNull())
    w = Window.partitionBy("category").orderBy(F.desc("follower_count"), F.asc("unique_id"))
    ranked = rows.select("category", F.row_number().over(w).alias("rank"), "unique_id", "follower_count")
    return ranked.where(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int"))


def approx_follower_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile follower counts per category."""
    rows = serving(spark, root).where(F.col("follower_count").isNotNull())
    q = F.percentile_approx("follower_count", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("category").agg(F.count(F.lit(1)).alias("counted"), q.alias("_q"))
    return agg.select(
        "category", "counted",
        F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def serving_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return null_profile(serving(spark, root))


def keyed_table_read(spark: SparkSession, root: str, category: str | None = None) -> DataFrame:
    """Read the serving table as an ad-hoc engine would, optionally filtered on category."""
    table = keyed_table_scan(spark, path=f"{root.rstrip('/')}/pin_serving.parquet", category=category)
    return table.select(*KEYED_FIELDS)


def adhoc_sql(spark: SparkSession, root: str, sql: str | None = None, name: str = "pin_serving",
              args: dict | list | None = None) -> DataFrame:
    """Register the serving table under ``name`` and run caller-supplied SQL on it.

    ``args`` are the values of its parameter markers, ``:name`` or ``?``, so that no value is pasted into the text.
    """
    serving(spark, root).createOrReplaceTempView(name)
    text = sql or f"SELECT category, count(*) AS pins FROM {name} GROUP BY category"
    return spark.sql(text, args=args)


def keyed_table_create(spark: SparkSession, root: str, name: str | None = None, drop_first: bool = False) -> DataFrame:
    """Create the typed keyed table ``name``, empty, unless it exists, and return its rows.

    Without a name the folder's stored serving table is meant. It is registered under a name of its own for each
    folder, so creating it again leaves every stored row unchanged.
    """
    from feedlake.sources.keyed import keyed_table_create as create
    if name is None:
        path = f"{root.rstrip('/')}/pin_serving.parquet"
        name = f"pin_serving_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        if not spark.catalog.tableExists(name):
            spark.catalog.createTable(name, path=path, source="parquet")
    return create(spark, name, drop_first=drop_first).select(*KEYED_FIELDS)
