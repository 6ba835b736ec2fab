"""Erase pins from the archive and the keyed table, as their owners may demand.

Earlier copies can't be changed in place: both are written anew without the pins, and nothing that held them is written
besides. The old archive and table are the caller's to delete once the new ones are in use.
"""

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.operators.records import is_number, parse_whole, raw_records
from feedlake.plans.loads import archive_objects
from feedlake.schema import PIN_FIELDS
from feedlake.session import work_dir
from feedlake.sinks.keyed import keyed_table
from feedlake.sources.archive import OBJECT_KEEP, judge_objects
from feedlake.sources.tables import read_table

SPACE = re.compile(r"[ \t\r\n]*")


def _id_of(record: Column) -> Column:
    """The pin id of a record as text, whether it was sent as a string or a number."""
    value = F.try_variant_get(record, "$.unique_id", "variant")
    kind = F.schema_of_variant(value)
    return F.when((kind == "STRING") | is_number(kind), F.try_variant_get(value, "$", "string"))


@F.udf(T.StringType(), useArrow=True)
def elements_at(text: str, places: list[int]) -> str:
    """A JSON array with only the elements at some places, each exactly as written.

    Spark's JSON functions write numbers anew, so 1.0 could become 1. Only arrays that lose a record come here.
    """
    decoder, found, at = json.JSONDecoder(strict=False), [], text.index("[")
    for _ in range(max(places) + 1):
        start = SPACE.match(text, at + 1).end()
        end = decoder.raw_decode(text, start)[1]
        found.append(text[start:end])
        at = SPACE.match(text, end).end()  # the comma or bracket behind the element
    return f"[{','.join(found[place] for place in places)}]"


def keys_of_broken_objects(broken: DataFrame, ids: DataFrame) -> DataFrame:
    """``object_key`` of texts in which one of the ids occurs.

    Ids have few different lengths, so each text is cut into its pieces of these lengths and joined to the ids by value.
    """
    lengths = ids.select(F.length("unique_id").alias("length")).where("length > 0").distinct()
    sized = broken.join(lengths, F.length("_text") >= F.col("length"))
    pieces = sized.select("object_key", "_text", "length", F.explode(F.sequence(F.lit(1), F.length("_text") - F.col("length") + 1)).alias("at"))
    return pieces.select("object_key", F.substring("_text", F.col("at"), F.col("length")).alias("unique_id")).join(
        ids, "unique_id", "left_semi").select("object_key").distinct()


def erase_from_archive(objects: DataFrame, ids: DataFrame) -> DataFrame:
    """Archive objects without the records whose ``unique_id`` is in ``ids``; ``object_key`` tells objects apart.

    An array keeps its other elements as they were written. Objects left empty go, and so does text that is no JSON if
    an id occurs in it. All others keep their bytes.
    """
    parsed = parse_whole(objects, "body", ["object_key"])
    elements = F.coalesce(F.try_variant_get("_v", "$", "array<variant>"), F.array("_v"))
    found = parsed.where("_v IS NOT NULL").select("object_key", F.explode(F.transform(elements, _id_of)).alias("unique_id"))
    found = found.join(ids, "unique_id", "left_semi").groupBy("object_key").agg(F.collect_set("unique_id").alias("_erased"))
    broken = keys_of_broken_objects(parsed.where("_v IS NULL AND _text IS NOT NULL"), ids).withColumn("_erased", F.array().cast("array<string>"))
    marked = objects.join(found.unionByName(broken), "object_key", "left")

    others = [c for c in objects.columns if c != "body"]
    held = parse_whole(marked.where("_erased IS NOT NULL"), "body", [*others, "_erased"]).withColumn(
        "_elements", F.try_variant_get("_v", "$", "array<variant>")).where("_elements IS NOT NULL")
    places = F.transform("_elements", lambda record, at: F.when(
        ~F.coalesce(F.array_contains("_erased", _id_of(record)), F.lit(False)), at))
    shortened = held.select(*others, "_text", F.array_compact(places).alias("_places")).where(F.size("_places") > 0).withColumn(
        "body", elements_at("_text", "_places"))
    if "size" in others:
        shortened = shortened.withColumn("size", F.octet_length("body").cast(objects.schema["size"].dataType))
    return marked.where("_erased IS NULL").select(*objects.columns).unionAll(shortened.select(*objects.columns))


def erase_pins(spark: SparkSession, root: str, ids: list[str] | None = None, base: str | None = None) -> DataFrame:
    """Write the archive (``objects``) and the keyed table (``keyed``) to the new folder ``base`` without the pins ``ids``.

    Without ids, those stored with the category 'travel' are erased. Returns the records of the new archive.
    """
    base, stored = base or work_dir(spark, "erased"), read_table(spark, root, "pin_serving")
    if ids is None:
        erased = stored.where("category = 'travel'").select("unique_id")
    else:
        erased = spark.createDataFrame([(i,) for i in ids], "unique_id string").distinct()
    erase_from_archive(archive_objects(spark, root), erased).write.parquet(f"{base}/objects")
    keyed_table(f"{base}/keyed").upsert(stored.limit(0), ["arrival_ts"], stored.join(erased, "unique_id", "left_anti"))
    records = raw_records(judge_objects(spark.read.parquet(f"{base}/objects")), OBJECT_KEEP)
    return records.select("object_key", "pos", "arrival_ts", "last_modified", *PIN_FIELDS)
