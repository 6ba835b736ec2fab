"""Which fields the archived records hold, and of which JSON types."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.time import object_arrival_ts, utc_date
from feedlake.operators.records import parse_whole
from feedlake.plans.loads import archive_objects
from feedlake.session import work_dir

REPEATED_NAMES = "spark.sql.variant.allowDuplicateKeys"


@contextmanager
def last_of_repeated_names(spark: SparkSession) -> Iterator[None]:
    """Inside, an object that has a name twice is parsed with the last value; else it is no valid JSON to Spark."""
    before = spark.conf.get(REPEATED_NAMES)
    spark.conf.set(REPEATED_NAMES, "true")
    try:
        yield
    finally:
        spark.conf.set(REPEATED_NAMES, before)


def record_shapes(objects: DataFrame, path: str) -> DataFrame:
    """``shape, arrival_date, records, item``: one record for all those of a date that agree in names and types.

    They are counted before any shuffle, so that later steps handle shapes, which are few, instead of records.
    """
    spark = objects.sparkSession
    with last_of_repeated_names(spark):
        dated = objects.select("body", utc_date(object_arrival_ts("object_key")).alias("arrival_date"))
        whole = parse_whole(dated, "body", ["arrival_date"])
        elements = F.coalesce(F.try_variant_get("_v", "$", "array<variant>"), F.array("_v"))
        items = whole.select("arrival_date", F.explode(elements).alias("item")).withColumn("kind", F.schema_of_variant("item"))
        shapes = items.where(F.col("kind").startswith("OBJECT")).groupBy("arrival_date", "kind").agg(
            F.count("*").alias("records"), F.first("item").alias("item"))
        shapes.select(F.monotonically_increasing_id().alias("shape"), "arrival_date", "records", "item").write.parquet(path)
    return spark.read.parquet(path)


def field_inventory(objects: DataFrame, base: str) -> DataFrame:
    """``arrival_date, path, json_type, records`` of archive objects; nested objects give dotted paths, lists one field.

    Nested objects are opened one level at a time. Each level is written below the new folder ``base``.
    """
    spark = objects.sparkSession
    kind = F.schema_of_variant("value")
    json_type = (F.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "list")
                 .when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null").otherwise("number"))
    shapes = record_shapes(objects, f"{base}/shapes")
    level, depth = shapes.select("shape", F.lit(None).cast("string").alias("above"), "item"), 0
    while not level.isEmpty():
        fields = level.lateralJoin(spark.tvf.variant_explode(F.col("item").outer()))
        fields = fields.select("shape", F.concat_ws(".", "above", "key").alias("path"), json_type.alias("json_type"),
                               F.when(kind.startswith("OBJECT"), F.col("value")).alias("item"))
        fields.write.parquet(f"{base}/fields/depth={depth}")
        fields = spark.read.schema(fields.schema).parquet(f"{base}/fields/depth={depth}")
        level, depth = fields.where("json_type = 'object'").select("shape", F.col("path").alias("above"), "item"), depth + 1
    if not depth:
        return spark.createDataFrame([], "arrival_date date, path string, json_type string, records long")
    # A dotted name and a nested field may give one path, which counts once for a record.
    found = spark.read.parquet(f"{base}/fields").where("json_type <> 'object'").select("shape", "path", "json_type").distinct()
    return found.join(shapes.drop("item"), "shape").groupBy("arrival_date", "path", "json_type").agg(F.sum("records").alias("records"))


def archive_field_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival date, every field path and JSON type in the archive with the number of records that hold it."""
    return field_inventory(archive_objects(spark, root), work_dir(spark, "field-inventory"))
