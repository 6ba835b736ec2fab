"""Order-dependent scans that stay parallel when one key holds most rows.

A window ``PARTITION BY key ORDER BY ...`` puts every row of a key in one task. When a single key
(a hot pin, one topic partition) can hold a third of the data, that task is the job. Instead we
range-partition on the full ordering, so a hot key's rows spread over many contiguous *segments*,
scan inside each segment, and stitch segments together from a small per-segment summary whose size
is bounded by the number of range partitions, never by the data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def with_segments(df: DataFrame, order: list[str], partitions: int | None = None) -> DataFrame:
    """Add ``_seg``: the index of the contiguous range of ``order`` that each row falls into.

    Rows sharing a segment are contiguous in the global order, and segment numbers rise with it.
    Adaptive execution may merge adjacent ranges, which keeps both properties.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(c) for c in order])
    return ranged.withColumn("_seg", F.spark_partition_id())


def running_max_before(df: DataFrame, key: str, order: str, value: str, out: str, width: int = 100_000) -> DataFrame:
    """For each row, the largest ``value`` among rows of the same ``key`` with a smaller ``order`` (NULL if none).

    ``order`` is a whole number without repeats inside a key. Every ``width`` numbers form a segment, so a row's
    segment depends on nothing but the row. The running maximum inside the segment is combined with
    the maximum of all previous segments of the key.
    """
    seg = df.withColumn("_seg", F.floor(F.col(order) / width))
    w_in = Window.partitionBy(key, "_seg").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inside = seg.withColumn("_in_max", F.max(value).over(w_in))
    summary = seg.groupBy(key, "_seg").agg(F.max(value).alias("_seg_max"))
    w_prev = Window.partitionBy(key).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    prefix = summary.withColumn("_prev_max", F.max("_seg_max").over(w_prev)).select(key, "_seg", "_prev_max")
    joined = inside.join(prefix, [key, "_seg"], "left")
    best = F.greatest(F.col("_in_max"), F.col("_prev_max"))
    return joined.withColumn(out, best).drop("_in_max", "_prev_max", "_seg")


def state_versions(df: DataFrame, key: str, order: list[str], values: list[str], scratch: str) -> DataFrame:
    """Per ``key`` (never NULL), the runs of consecutive rows in ``order`` that agree in all ``values``.

    NULL agrees with NULL. Returns ``key``, ``version`` (from 1), ``values``, ``records`` (rows in the run),
    ``valid_from`` (the first column of ``order`` where the run begins) and ``valid_to`` (where the next one
    begins, NULL for the last). The runs of each segment are written to the new folder ``scratch``. One summary
    row per key and segment then tells how far to shift their numbers, and which runs go on across a border.
    """
    state = F.struct(*values)
    rows = Window.partitionBy(key, "_seg").orderBy(*order)
    starts = with_segments(df, [key, *order]).withColumn(
        "_starts", (~state.eqNullSafe(F.lag(state).over(rows))).cast("int"))
    runs = (
        starts.withColumn("_run", F.sum("_starts").over(rows.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(key, "_seg", "_run")
        .agg(F.first(state).alias("_state"), F.count(F.lit(1)).alias("records"), F.min(order[0]).alias("valid_from"))
    )
    runs.write.parquet(scratch)
    runs = df.sparkSession.read.schema(runs.schema).parquet(scratch)

    segments = runs.groupBy(key, "_seg").agg(
        F.min_by("_state", "_run").alias("_first"), F.max_by("_state", "_run").alias("_last"), F.max("_run").alias("_runs"))
    of_key = Window.partitionBy(key).orderBy("_seg")
    segments = segments.withColumn("_goes_on", F.col("_first").eqNullSafe(F.lag("_last").over(of_key)).cast("int"))
    runs_before = F.sum("_runs").over(of_key.rowsBetween(Window.unboundedPreceding, -1))
    borders = F.sum("_goes_on").over(of_key.rowsBetween(Window.unboundedPreceding, 0))
    shifts = segments.select(key, "_seg", (F.coalesce(runs_before, F.lit(0)) - borders).alias("_shift"))
    numbered = runs.join(shifts, [key, "_seg"]).withColumn("version", (F.col("_run") + F.col("_shift")).cast("int"))

    versions = numbered.groupBy(key, "version").agg(
        F.first("_state").alias("_state"), F.sum("records").alias("records"), F.min("valid_from").alias("valid_from"))
    ends = numbered.groupBy(key, "version").agg(F.min("valid_from").alias("valid_to")).withColumn("version", F.col("version") - 1)
    return versions.join(ends, [key, "version"], "left").select(
        key, "version", *[F.col(f"_state.{v}") for v in values], "records", "valid_from", "valid_to")


def _order_struct(order: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def value_runs(df: DataFrame, key: str, order: list[str], value: str) -> DataFrame:
    """Per ``key``: first and last ``value`` in ``order``, number of changes between consecutive
    rows, and the maximum. One row per key.
    """
    seg = with_segments(df, [key] + order)
    w = Window.partitionBy(key, "_seg").orderBy(*order)
    changed = (F.lag(value).over(w).isNotNull() & (F.lag(value).over(w) != F.col(value))).cast("long")
    marked = seg.withColumn("_chg", changed)
    ordk = _order_struct(order)
    per_seg = marked.groupBy(key, "_seg").agg(
        F.min_by(value, ordk).alias("_first"),
        F.max_by(value, ordk).alias("_last"),
        F.sum("_chg").alias("_changes"),
        F.max(value).alias("_max"),
    )
    w2 = Window.partitionBy(key).orderBy("_seg")
    stitched = per_seg.withColumn(
        "_boundary", (F.lag("_last").over(w2).isNotNull() & (F.lag("_last").over(w2) != F.col("_first"))).cast("long")
    )
    return stitched.groupBy(key).agg(
        F.min_by("_first", "_seg").alias("first_value"),
        F.max_by("_last", "_seg").alias("last_value"),
        (F.sum("_changes") + F.sum("_boundary")).alias("changes"),
        F.max("_max").alias("max_value"),
    )
