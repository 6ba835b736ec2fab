"""Distributed operators against brute-force versions on small made-up frames with a hot key."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from feedlake.operators.positions import range_limits, rows_from, with_positions
from feedlake.operators.segments import running_max_before, value_runs
from feedlake.sources.jdbc import in_ranges, range_predicates


def skewed(spark):
    # Made up for the test: one hot key holding most rows, a few cold keys, values repeating in runs.
    rows = [("hot", i, (i // 3) % 4) for i in range(300)] + [(f"k{j}", i, (i * j) % 2) for j in range(5) for i in range(7)]
    return spark.createDataFrame(rows, "key string, t int, v int")


def test_value_runs_match_window(spark):
    df = skewed(spark)
    w = Window.partitionBy("key").orderBy("t")
    brute = df.withColumn("prev", F.lag("v").over(w)).groupBy("key").agg(
        F.min_by("v", "t").alias("first_value"), F.max_by("v", "t").alias("last_value"),
        F.sum((F.col("prev").isNotNull() & (F.col("prev") != F.col("v"))).cast("long")).alias("changes"),
        F.max("v").alias("max_value"))
    got = value_runs(df, "key", ["t"], "v")
    assert sorted(got.collect()) == sorted(brute.select(*got.columns).collect())


def test_running_max_matches_window(spark):
    df = skewed(spark)
    w = Window.partitionBy("key").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    brute = df.withColumn("m", F.max("v").over(w))
    got = running_max_before(df, "key", "t", "v", "m", width=7)
    assert sorted(got.select("key", "t", "v", "m").collect()) == sorted(brute.collect())


def test_positions_are_dense(spark):
    df = spark.createDataFrame([(i * 7 % 101,) for i in range(101)], "k int")
    got = sorted((r.k, r.position) for r in with_positions(df, "k").collect())
    assert got == [(k, k) for k in range(101)]


def test_wanted_positions_read_only_their_ranges(spark):
    keys = sorted({i ** 3 - 500 for i in range(300)})
    df = spark.createDataFrame([(k, str(k)) for k in keys], "k long, text string").repartition(5)
    wanted = spark.createDataFrame([(0,), (170,), (170,), (299,), (300,), (10**9,)], "position long")
    found = {r.position: r.k for r in with_positions(df, "k", wanted=wanted).collect()}
    assert len(found) < 30 and all(found[at] == keys[at] for at in (0, 170, 299))
    for at, rows in ((0, 1), (0, 300), (7, 40), (298, 5), (300, 1)):
        assert [r.k for r in rows_from(df, "k", at, rows).collect()] == keys[at:at + rows]
    assert with_positions(df.limit(0), "k", wanted=wanted).count() == rows_from(df.limit(0), "k", 0, 1).count() == 0


def test_limits_follow_skewed_numbers(spark):
    df = spark.range(10_000).select((F.when(F.col("id") < 9000, F.col("id")).otherwise(F.col("id") * 1000)).alias("k"))
    limits = range_limits(df, "k", 8)
    predicates = range_predicates("k", limits)
    counts = [df.where(p).count() for p in predicates]
    assert len(counts) == 8 and sum(counts) == 10_000 and max(counts) < 1600
    assert range_predicates("k", []) == ["1 = 1"]
    ranges = in_ranges(df.unionAll(spark.sql("SELECT NULL")), "k", limits)
    assert ranges.count() == 10_001 and ranges.rdd.getNumPartitions() == 8
