"""The raw archive: one stored JSON object per message.

An archive is read either from a table of objects (``object_key, body, size, last_modified``) or
from a folder of object files, where each file is one object (``wholetext``) and its path and
modification time give the key and store time. ``land_by_date`` rewrites an archive partitioned by
UTC arrival date so that a daily refresh reads only its own date's partition.
"""

import datetime
import re
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake import fs
from feedlake.functions.json import json_flatten
from feedlake.functions.time import object_arrival_ts, utc_date
from feedlake.operators.records import judge_records
from feedlake.session import work_dir

#: Files that one task reads, and bytes of them that it holds or reads before others take over.
FILES_A_TASK = 2_000
BYTES_A_BATCH = 8_000_000
BYTES_A_TASK = 128_000_000
OBJECT_KEEP = ["object_key", "arrival_ts", "last_modified"]


def file_system(root: str) -> tuple[FileSystem, str]:
    """The file system of a folder that is named as Spark names it, and the folder's path in there."""
    return FileSystem.from_uri(quote(root.replace("s3a://", "s3://", 1), safe=":/@"))


def list_object_files(spark: SparkSession, path: str) -> DataFrame:
    """Every file below ``path`` as (object_key, size, last_modified); keys are paths below ``path``.

    A bucket can hold millions of small files, too many for the file index that Spark keeps on its driver. So tasks list
    the folders, one level after the other, and write what they find.
    """
    root, base = fs.qualified(spark, path), work_dir(spark, "listing")

    def entries(batches):
        files, top = file_system(root)
        for batch in batches:
            for folder in batch["object_key"]:
                found = files.get_file_info(FileSelector(f"{top}/{folder}".rstrip("/")))
                for at in range(0, len(found), 10_000):
                    yield pd.DataFrame(
                        [(i.path[len(top) + 1:], i.size or 0, (i.mtime_ns or 0) // 1_000_000, i.type == FileType.Directory)
                         for i in found[at:at + 10_000]], columns=["object_key", "size", "stored", "folder"])

    kind, levels = "object_key string, size long, stored long, folder boolean", []
    folders = spark.createDataFrame([("",)], "object_key string")
    while not levels or not folders.isEmpty():
        levels.append(f"{base}/{len(levels)}")
        folders.repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))).mapInPandas(entries, kind).write.parquet(levels[-1])
        folders = spark.read.schema(kind).parquet(levels[-1]).where("folder").select("object_key")
    return spark.read.schema(kind).parquet(*levels).where("not folder").select(
        "object_key", "size", F.timestamp_millis("stored").alias("last_modified"))


def read_object_bodies(spark: SparkSession, path: str, objects: DataFrame) -> DataFrame:
    """The listed ``objects`` below ``path`` as (object_key, body, size, last_modified)."""
    root = fs.qualified(spark, path)
    names = ["object_key", "size", "last_modified"]

    def contents(batches):
        files, top = file_system(root)
        for batch in batches:
            part = np.cumsum(batch.column(1).to_numpy()) // BYTES_A_BATCH
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
            for first, end in zip(cuts, cuts[1:]):
                rows, bodies = batch.slice(first, end - first), []
                for key in rows.column(0).to_pylist():
                    with files.open_input_file(f"{top}/{key}") as file:
                        bodies.append(file.read())
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(bodies, pa.binary())], [*names, "content"])

    count, size = objects.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    dealt = objects.select(*names).repartition(1 + max(count // FILES_A_TASK, size // BYTES_A_TASK))
    read = dealt.mapInArrow(contents, "object_key string, size long, last_modified timestamp, content binary")
    return read.select("object_key", F.col("content").cast("string").alias("body"), "size", "last_modified")


def read_object_files(spark: SparkSession, path: str) -> DataFrame:
    """A folder of object files as (object_key, body, size, last_modified), one row per file."""
    return read_object_bodies(spark, path, list_object_files(spark, path))


def land_by_date(objects: DataFrame, path: str) -> None:
    """Write archive objects partitioned by the UTC arrival date written in their keys."""
    dated = objects.withColumn("arrival_date", utc_date(object_arrival_ts("object_key")))
    # Rebalancing gathers each date's rows and still splits a busy date over several tasks.
    dated.hint("rebalance", "arrival_date").write.partitionBy("arrival_date").parquet(path)


def objects_of_dates(objects: DataFrame, first: datetime.date | None, last: datetime.date | None) -> DataFrame:
    """Objects whose key names an arrival date (UTC) from ``first`` to ``last``; None leaves a side open."""
    day = utc_date(object_arrival_ts("object_key"))
    if first is not None:
        objects = objects.where(day >= F.lit(first))
    return objects if last is None else objects.where(day <= F.lit(last))


def read_landed(spark: SparkSession, path: str, dates: list | None = None) -> DataFrame:
    """Read a date-partitioned archive, pruned to ``dates`` when given."""
    df = spark.read.parquet(path)
    if dates is not None:
        df = df.where(F.col("arrival_date").isin([F.lit(d).cast("date") for d in dates]))
    return df.drop("arrival_date")


def judge_objects(objects: DataFrame, include_empty: bool = False) -> DataFrame:
    """Split and judge every object's body like a topic message value; arrival_ts from the key."""
    staged = objects.select(
        "object_key", object_arrival_ts("object_key").alias("arrival_ts"), "last_modified", "body"
    )
    return judge_records(staged, "body", OBJECT_KEEP + ["body"], include_empty=include_empty)


def names_apart(names: list[str]) -> list[str]:
    """The names with a number behind each that equals an earlier one but for its case."""
    taken, out = {n.lower() for n in names}, []
    for at, name in enumerate(names):
        new, number = name, 2
        if name.lower() in [n.lower() for n in names[:at]]:
            while (new := f"{name}_{number}").lower() in taken:
                number += 1
            taken.add(new.lower())
        out.append(new)
    return out


def storable(kind: T.DataType) -> T.DataType:
    """A type for inferred JSON that every sink can take: text where values differ in type, are all null or have no fields."""
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(storable(kind.elementType))
    if isinstance(kind, T.StructType) and kind.fields:
        return T.StructType([T.StructField(f.name, storable(f.dataType)) for f in kind.fields])
    return T.StringType() if isinstance(kind, (T.StructType, T.VariantType, T.NullType)) else kind


def fields_apart(kind: T.DataType) -> T.DataType:
    """The same type with ``names_apart`` at every depth."""
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(fields_apart(kind.elementType))
    if isinstance(kind, T.StructType):
        names = names_apart(kind.names)
        return T.StructType([T.StructField(name, fields_apart(f.dataType)) for name, f in zip(names, kind.fields)])
    return kind


def as_ddl(kind: T.DataType) -> str:
    """The type as SQL text, with every name quoted."""
    if isinstance(kind, T.ArrayType):
        return f"array<{as_ddl(kind.elementType)}>"
    if isinstance(kind, T.StructType):
        return f"struct<{', '.join(f'`{f.name.replace('`', '``')}`: {as_ddl(f.dataType)}' for f in kind.fields)}>"
    return kind.simpleString()


def archive_scan(objects: DataFrame) -> DataFrame:
    """Read every archived JSON object as one record with an inferred schema, nested objects
    flattened to dotted column names.

    The first pass over the bodies merges their types, the second reads the records; nothing is written in between. An
    array gives a record for each of its elements. Text that is no JSON object goes to ``_corrupt_record``, a column that
    exists only if it is needed. Of keys that differ only in case, the second gets ``_2`` behind its name, the third ``_3``.
    """
    whole = objects.select("body", F.try_parse_json("body").alias("json"))
    elements = F.coalesce(F.try_variant_get("json", "$", "array<variant>"), F.array("json"))
    items = whole.select("body", F.explode(elements).alias("item"))
    items = items.withColumn("item", F.when(F.schema_of_variant("item").startswith("OBJECT"), F.col("item")))
    merged, corrupt = items.agg(F.schema_of_variant_agg("item"), F.count_if(F.col("item").isNull())).first()
    # Quoted names stay as they are.
    ddl = re.sub("`(?:[^`]|``)*`|OBJECT<", lambda part: "STRUCT<" if part[0] == "OBJECT<" else part[0], merged)
    kind = storable(items.select(F.lit(None).cast(ddl).alias("item")).schema["item"].dataType)
    bad = [F.col("body").alias("_corrupt_record")] if corrupt else []
    if not isinstance(kind, T.StructType):
        return items.select(*bad)
    record = F.try_variant_get("item", "$", as_ddl(kind)).cast(fields_apart(kind))
    records = json_flatten(items.select("body", "item", record.alias("record")).select("record.*", *[
        F.when(F.col("item").isNull(), column).alias("_corrupt_record") for column in bad]))
    return records.toDF(*names_apart(records.columns))
