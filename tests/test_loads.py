"""Invariants of the archive loads: reruns change nothing, a date-by-date backfill ends where one
combined load does, and the change summary accounts for every key."""

import datetime

import pytest
from pyspark.sql import functions as F

from feedlake.plans import loads
from feedlake.schema import KEYED_FIELDS, WIDE_QUALIFIERS
from feedlake.session import work_dir
from feedlake.sources.tables import read_table

from conftest import data_dir, rows_of_spark

ROOT = "sf0.001"


def test_keyed_load_has_every_key(spark):
    root = data_dir(ROOT)
    out = loads.archive_to_keyed(spark, root)
    assert out.columns == KEYED_FIELDS
    assert out.count() == out.select("unique_id").distinct().count()
    stored = read_table(spark, root, "pin_serving").select("unique_id")
    assert stored.join(out, "unique_id", "left_anti").count() == 0


def test_kept_rows_are_unchanged(spark):
    root = data_dir(ROOT)
    out = loads.archive_to_keyed(spark, root).where(F.col("seq").isNotNull())
    stored = read_table(spark, root, "pin_serving").select(*KEYED_FIELDS)
    assert out.exceptAll(stored).count() == 0


def test_daily_refresh_twice_equals_once(spark):
    root = data_dir(ROOT)
    landed = loads.land_archive(spark, root)
    base = work_dir(spark, "test-refresh")
    day = datetime.date(2026, 3, 5)
    stored = read_table(spark, root, "pin_serving")
    once = loads.refresh_keyed(stored, landed, f"{base}/keyed", day)
    twice = loads.refresh_keyed(once, landed, f"{base}/keyed", day)
    assert rows_of_spark(once) == rows_of_spark(twice)


def test_backfill_by_date_equals_one_load(spark):
    root = data_dir(ROOT)
    assert rows_of_spark(loads.refresh_date_range(spark, root)) == rows_of_spark(loads.archive_to_keyed(spark, root))


def test_change_summary_accounts_for_every_key(spark):
    root = data_dir(ROOT)
    summary = {r.outcome: r.keys for r in loads.upsert_change_summary(spark, root).collect()}
    assert set(summary) == {"inserted", "updated", "touched", "kept"}
    assert sum(summary.values()) == loads.archive_to_keyed(spark, root).count()


@pytest.mark.parametrize("clean", [True, False])
def test_wide_cells_ten_per_row_key(spark, clean):
    cells = loads.archive_to_wide(spark, data_dir(ROOT), clean=clean)
    per_key = cells.groupBy("row_key").agg(F.count("*").alias("n"), F.countDistinct("qualifier").alias("q"))
    assert per_key.where("n != 10 OR q != 10").count() == 0
    assert {r.qualifier for r in cells.select("qualifier").distinct().collect()} == set(WIDE_QUALIFIERS)


def test_wide_rows_round_trip(spark):
    root = data_dir(ROOT)
    rows = loads.wide_to_rows(spark, root)
    assert rows.count() == loads.archive_to_wide(spark, root).select("row_key").distinct().count()


def test_daily_wide_refresh_reads_one_date(spark):
    root = data_dir(ROOT)
    landed = loads.land_archive(spark, root)
    from feedlake.sources.archive import read_landed
    plan = read_landed(spark, landed, [datetime.date(2026, 3, 5)])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(arrival_date" in plan
