"""Batch loads from the archive into the keyed and wide-column tables, and their daily refresh.

Archive records are split and judged exactly like topic message values, their arrival time being
the UTC second written in the object key. Accepted records are cleaned with the shared rules.

Keyed table rule: per unique_id the newest candidate wins: larger arrival_ts; on equal arrival_ts
a new record beats the stored row; among new records the larger (object_key, pos) wins. Rows won by
a new record carry ``src_partition`` and ``seq`` NULL. Wide table rule: per source row number
(``index``) the accepted record with the largest (arrival_ts, object_key, pos) wins.
"""

import datetime
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.cleaning import clean_pins
from feedlake.functions.time import object_arrival_ts, utc_date
from feedlake.operators.latest import latest_per_key
from feedlake.operators.records import accepted_records
from feedlake.plans.serving import category_followers
from feedlake.schema import CLEAN_FIELDS, KEYED_FIELDS, PIN_FIELDS
from feedlake.session import work_dir
from feedlake.sinks.keyed import keyed_table, merge_latest
from feedlake.sinks.quarantine import write_quarantine
from feedlake.sinks.snapshots import Upsert
from feedlake.sinks.wide import read_cells, read_wide_rows, upsert_wide
from feedlake.sources.archive import OBJECT_KEEP, judge_objects, land_by_date, objects_of_dates, read_landed
from feedlake.sources.tables import read_table

KEYED_RANK = ["arrival_ts", "_is_new", "_object_key", "_pos"]


def archive_objects(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pin_archive")


def archive_accepted(objects: DataFrame, quarantine: str | None = None, clean: bool = True) -> DataFrame:
    """Accepted archive records (object_key, arrival_ts, last_modified, pos + pin fields),
    cleaned when ``clean``.

    With ``quarantine``, every object is parsed and judged once: the judged records are written
    under ``<quarantine>/judged`` partitioned by ``outcome``, the rejects are read back from their
    partition into ``<quarantine>/rejects``, and the accepted records are read from theirs. The
    written table also cuts the lineage, so a lost executor never re-parses the archive.
    """
    judged = judge_objects(objects)
    if quarantine:
        staged = f"{quarantine}/judged"
        outcome = judged.select(
            *OBJECT_KEEP, "pos", *PIN_FIELDS, "errors",
            F.when(F.col("accepted"), F.lit(None).cast("string")).otherwise(F.col("body")).alias("body"),
            F.when(F.col("accepted"), "accepted").otherwise("rejected").alias("outcome"),
        )
        outcome.write.partitionBy("outcome").parquet(staged)
        done = objects.sparkSession.read.schema(outcome.schema).parquet(staged)
        write_quarantine(done.where(F.col("outcome") == "rejected").select("object_key", "pos", "body", "errors"),
                         f"{quarantine}/rejects")
        accepted = done.where(F.col("outcome") == "accepted").select(*OBJECT_KEEP, "pos", *PIN_FIELDS)
    else:
        accepted = accepted_records(judged, OBJECT_KEEP)
    return clean_pins(accepted, keep=OBJECT_KEEP + ["pos", "index"]) if clean else accepted


def keyed_candidates(accepted_clean: DataFrame) -> DataFrame:
    """Cleaned archive records as keyed-table candidates carrying the merge rank."""
    return accepted_clean.select(
        *CLEAN_FIELDS, "arrival_ts",
        F.lit(None).cast("int").alias("src_partition"), F.lit(None).cast("long").alias("seq"),
        F.col("object_key").alias("_object_key"), F.col("pos").alias("_pos"),
    )


def stored_rows(table: DataFrame) -> DataFrame:
    """Rows of the keyed table as merge candidates that lose ties to new records."""
    return table.select(
        *KEYED_FIELDS, F.lit(0).alias("_is_new"),
        F.lit(None).cast("string").alias("_object_key"), F.lit(None).cast("int").alias("_pos"),
    )


def load_archive_into_keyed(initial: DataFrame, objects: DataFrame, table_root: str,
                            quarantine: str | None = None) -> DataFrame:
    """Merge accepted, cleaned archive objects into the keyed table at ``table_root`` and return its new version.

    The first load there starts from the rows of ``initial``.
    """
    spark, table = initial.sparkSession, keyed_table(table_root)
    accepted = archive_accepted(objects, quarantine or work_dir(spark, "quarantine"))
    table.upsert(keyed_candidates(accepted), KEYED_RANK, initial)
    return table.read(spark)


def archive_to_keyed(spark: SparkSession, root: str) -> DataFrame:
    """Load the whole archive into the keyed serving table (starting from the stored table)."""
    base = work_dir(spark, "archive-to-keyed")
    return load_archive_into_keyed(
        read_table(spark, root, "pin_serving"), archive_objects(spark, root), f"{base}/keyed", f"{base}/quarantine"
    )


def travel_followers_after_load(spark: SparkSession, root: str, category: str = "travel") -> DataFrame:
    """Load the archive into the keyed table, then list the follower counts of its travel pins."""
    return category_followers(archive_to_keyed(spark, root), category)


_COMPARED = [c for c in KEYED_FIELDS if c not in ("arrival_ts", "src_partition", "seq")]
OUTCOMES = ["inserted", "updated", "touched", "kept"]


def change_summary(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify every key of ``after`` as inserted, updated, touched (rewritten unchanged) or kept.

    ``after`` carries ``_is_new``, 1 where a new record won the key.
    """
    spark = after.sparkSession
    old = before.select("unique_id", F.struct(*_COMPARED).alias("_old"), F.lit(True).alias("_had"))
    new = after.select("unique_id", F.struct(*_COMPARED).alias("_new"), (F.col("_is_new") == 1).alias("_won_new"))
    joined = new.join(old, "unique_id", "left")
    outcome = (
        F.when(F.col("_had").isNull(), "inserted")
        .when(F.col("_won_new") & ~F.col("_new").eqNullSafe(F.col("_old")), "updated")
        .when(F.col("_won_new"), "touched")
        .otherwise("kept")
    )
    counts = joined.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("keys"))
    names = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return names.join(counts, "outcome", "left").select("outcome", F.coalesce("keys", F.lit(0)).alias("keys"))


def upsert_changes(before: DataFrame, objects: DataFrame) -> DataFrame:
    """What merging archive objects into the keyed table ``before`` does, as key counts per outcome."""
    candidates = keyed_candidates(archive_accepted(objects)).withColumn("_is_new", F.lit(1))
    merged = merge_latest(stored_rows(before), candidates, KEYED_RANK)
    return change_summary(before, merged)


def upsert_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """What loading the archive does to the serving table, as key counts per outcome."""
    return upsert_changes(read_table(spark, root, "pin_serving"), archive_objects(spark, root))


def land_archive(spark: SparkSession, root: str) -> str:
    """Land the archive partitioned by arrival date in a fresh work folder; returns its path."""
    path = f"{work_dir(spark, 'archive-landed')}/objects"
    land_by_date(archive_objects(spark, root), path)
    return path


def refresh_keyed(initial: DataFrame, landed: str, table_root: str, run_date: datetime.date | None,
                  quarantine: str | None = None) -> DataFrame:
    """Reload one arrival date (all dates when None) of a landed archive into the keyed table.

    Only that date's partition of the landed archive is read.
    """
    objects = read_landed(initial.sparkSession, landed, None if run_date is None else [run_date])
    return load_archive_into_keyed(initial, objects, table_root, quarantine)


def as_date(day: datetime.date | str | None) -> datetime.date | None:
    return datetime.date.fromisoformat(day) if isinstance(day, str) else day


def daily_refresh_keyed(spark: SparkSession, root: str, run_date: datetime.date | str | None = None,
                        base: str | None = None) -> DataFrame:
    """Refresh one arrival date (all when None) into the keyed table under ``base``.

    The first run there starts from the stored serving table, later ones from the newest snapshot. Objects of
    other dates are dropped as they are read, before any of them is parsed or written.
    """
    base = base or work_dir(spark, "daily-refresh-keyed")
    day = as_date(run_date)
    objects = objects_of_dates(archive_objects(spark, root), day, day)
    return load_archive_into_keyed(
        read_table(spark, root, "pin_serving"), objects, f"{base}/keyed", work_dir(spark, "refresh-quarantine"))


def refresh_by_date(initial: DataFrame, objects: DataFrame, base: str) -> Iterator[tuple[datetime.date, Upsert]]:
    """Merge archive objects into the keyed table ``<base>/keyed`` one arrival date at a time, in date order.

    The table starts from the rows of ``initial``. The objects are parsed once and their candidates stored by date. Every
    step writes a version of the table, which stays readable. Yields each date with what its upsert did.
    """
    spark, table = initial.sparkSession, keyed_table(f"{base}/keyed")
    candidates = keyed_candidates(archive_accepted(objects, f"{base}/quarantine"))
    dated = candidates.withColumn("arrival_date", utc_date("arrival_ts"))
    dated.hint("rebalance", "arrival_date").write.partitionBy("arrival_date").parquet(f"{base}/candidates")
    staged = spark.read.schema(dated.schema).parquet(f"{base}/candidates")
    days = objects.select(utc_date(object_arrival_ts("object_key")).alias("day")).where("day is not null").distinct()
    for (day,) in days.orderBy("day").collect():
        todays = staged.where(F.col("arrival_date") == F.lit(day)).drop("arrival_date")
        yield day, table.upsert(todays, KEYED_RANK, initial)


def refresh_date_range(spark: SparkSession, root: str, start: datetime.date | None = None,
                       end: datetime.date | None = None) -> DataFrame:
    """Backfill one arrival date at a time, each refresh starting from the last; return the final table.

    A range without objects leaves the table as it is.
    """
    base, table = work_dir(spark, "refresh-range"), read_table(spark, root, "pin_serving")
    objects = objects_of_dates(archive_objects(spark, root), start, end)
    steps = list(refresh_by_date(table, objects, base))
    return keyed_table(f"{base}/keyed").read(spark) if steps else table


def keyed_snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    """Load the archive date by date and list every version of the keyed table, the stored one being version 0.

    ``inserted`` counts the keys that the version before lacked, ``replaced`` those whose row lost to a new record.
    """
    table = read_table(spark, root, "pin_serving")
    rows = table.count()
    history = [(0, None, rows, 0, 0)]
    for day, done in refresh_by_date(table, archive_objects(spark, root), work_dir(spark, "keyed-history")):
        rows += done.inserted
        history.append((done.version, day, rows, done.inserted, done.replaced))
    return spark.createDataFrame(history, "version int, run_date date, rows long, inserted long, replaced long")


def wide_rows(accepted: DataFrame) -> DataFrame:
    """Per index, the newest of the accepted archive records."""
    latest = latest_per_key(accepted, "index", ["arrival_ts", "object_key", "pos"])
    return latest.select("index", *[f for f in PIN_FIELDS if f != "index"], "arrival_ts", "object_key", "pos")


def load_archive_into_wide(objects: DataFrame, table_root: str, quarantine: str, clean: bool = True) -> DataFrame:
    """Merge accepted archive objects into the wide-column table at ``table_root`` and return its cells."""
    upsert_wide(wide_rows(archive_accepted(objects, quarantine, clean)), table_root)
    return read_cells(objects.sparkSession, table_root)


def archive_to_wide(spark: SparkSession, root: str, clean: bool = True) -> DataFrame:
    """Load the archive into the wide-column table: ten cells per source row number."""
    base = work_dir(spark, "archive-to-wide")
    return load_archive_into_wide(archive_objects(spark, root), f"{base}/wide", f"{base}/quarantine", clean)


def daily_refresh_wide(spark: SparkSession, root: str, run_date: datetime.date | str | None = None,
                       clean: bool = True, base: str | None = None) -> DataFrame:
    """Refresh one arrival date (all when None) into the wide-column table under ``base``, and return its cells."""
    base = base or work_dir(spark, "daily-refresh-wide")
    day = as_date(run_date)
    objects = objects_of_dates(archive_objects(spark, root), day, day)
    return load_archive_into_wide(objects, f"{base}/wide", work_dir(spark, "refresh-quarantine"), clean)


def wide_to_rows(spark: SparkSession, root: str) -> DataFrame:
    """The wide-column table read back as one row per row key."""
    base = work_dir(spark, "wide-to-rows")
    load_archive_into_wide(archive_objects(spark, root), f"{base}/wide", f"{base}/quarantine")
    return read_wide_rows(spark, f"{base}/wide")
