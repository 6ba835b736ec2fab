"""Tables kept as versions: what an upsert writes, and what stays readable."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake import fs
from feedlake.session import work_dir
from feedlake.sinks.snapshots import SnapshotTable

SCHEMA = T.StructType().add("k", "string").add("v", "integer").add("at", "integer")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def folders(spark, table, version):
    return [n for n in fs.list_names(spark, f"{table.root}/v={version}") if n.startswith("part=")]


def test_a_small_load_writes_only_its_parts(spark):
    table = SnapshotTable(work_dir(spark, "table"), SCHEMA, "k")
    initial = spark.range(500).select(F.concat(F.lit("k"), "id").alias("k"), F.lit(0).alias("v"), F.lit(5).alias("at"))
    new = spark.createDataFrame([("k1", 1, 6), ("k2", 1, 4), ("new", 1, 1), ("new", 2, 2), ("k3", 7, 5)], SCHEMA)
    first = table.upsert(spark.createDataFrame([], SCHEMA), ["at"], initial)
    before = rows(table.read(spark))
    done = table.upsert(new, ["at", "_is_new"], initial)
    assert (first, done) == ((1, 0, 0), (2, 1, 2))
    assert len(folders(spark, table, 1)) == 32 and 0 < len(folders(spark, table, 2)) <= 4
    after = dict((k, (v, at)) for k, v, at in rows(table.read(spark)))
    assert after == {k: (v, at) for k, v, at in before} | {"k1": (1, 6), "new": (2, 2), "k3": (7, 5)}
    assert rows(table.read(spark, 1)) == before == rows(initial)


def test_nothing_to_merge_writes_no_rows(spark):
    table = SnapshotTable(work_dir(spark, "table"), SCHEMA, "k", parts=4)
    empty = spark.createDataFrame([], SCHEMA)
    assert table.read(spark).count() == 0 and table.read(spark).columns == ["k", "v", "at"]
    assert table.upsert(empty, ["at"]) == (1, 0, 0) and table.read(spark).count() == 0
    assert table.upsert(spark.createDataFrame([("a", 1, 1), (None, 2, 2)], SCHEMA), ["at"]) == (2, 2, 0)
    assert table.upsert(empty, ["at"]) == (3, 0, 0) and folders(spark, table, 3) == []
    assert rows(table.read(spark).fillna("")) == [("", 2, 2), ("a", 1, 1)]


def test_a_replayed_batch_builds_on_the_one_before(spark):
    table = SnapshotTable(work_dir(spark, "table"), SCHEMA, "k", parts=4)
    batches = [spark.createDataFrame([("a", n, n), (f"b{n}", n, n)], SCHEMA) for n in range(3)]
    for n, batch in enumerate(batches):
        table.upsert(batch, ["at"], version=n)
    whole = rows(table.read(spark))
    table.upsert(batches[2], ["at"], version=2)
    assert rows(table.read(spark)) == whole == [("a", 2, 2), ("b0", 0, 0), ("b1", 1, 1), ("b2", 2, 2)]


def test_a_load_that_broke_off_leaves_no_version(spark):
    table = SnapshotTable(work_dir(spark, "table"), SCHEMA, "k", parts=4)
    table.upsert(spark.createDataFrame([("a", 1, 1)], SCHEMA), ["at"])
    spark.createDataFrame([("a", 2, 2)], SCHEMA).write.parquet(f"{table.root}/v=2/part=0")  # made-up rest of a failed load
    assert table.versions(spark) == [1] and rows(table.read(spark)) == [("a", 1, 1)]
    assert table.upsert(spark.createDataFrame([("b", 1, 1)], SCHEMA), ["at"]).version == 3
    assert rows(table.read(spark)) == [("a", 1, 1), ("b", 1, 1)]
