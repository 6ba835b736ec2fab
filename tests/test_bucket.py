"""Buckets with a file for every object; names and bodies are made up for the tests."""

import datetime
import os

from feedlake import fs
from feedlake.plans import loads
from feedlake.plans.bucket import compact_bucket, read_compacted
from feedlake.session import work_dir
from feedlake.sources.archive import read_object_files
from feedlake.sources.tables import read_table

from conftest import data_dir, rows_of_spark

DAY = datetime.date(2026, 3, 5)


def store(bucket, objects, at=0):
    for key, body in objects.items():
        path = f"{bucket.removeprefix('file:')}/{key}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as file:
            file.write(body)
        os.utime(path, (1_800_000_000 + at,) * 2)


def test_runs_take_in_new_and_replaced_objects(spark):
    base = work_dir(spark, "bucket")
    bucket, archive = f"{base}/bucket", f"{base}/archive"
    first = {"archiver-00/2026-03-05 10:00:00.json": "{\"a\": 1}", "archiver-01/2026-03-05 23:59:59.json": "", "archiver-00/notes %41.txt": "a\r\nb\n"}
    store(bucket, first)
    days = dict.fromkeys(first, DAY) | {"archiver-00/notes %41.txt": None}
    want = {(key, days[key], body, len(body)): 1 for key, body in first.items()}
    assert rows_of_spark(compact_bucket(spark, bucket, archive).drop("last_modified")) == want
    assert rows_of_spark(compact_bucket(spark, bucket, archive).drop("last_modified")) == want
    assert [n for n in fs.list_names(spark, archive)] == ["run=1"]
    second = {"archiver-00/2026-03-05 10:00:00.json": "{\"a\": 2}", "archiver-00/2026-03-06 10:00:00.json": "é"}
    store(bucket, second, at=5)
    found = {r.object_key: r.body for r in compact_bucket(spark, bucket, archive).collect()}
    assert found == first | second
    assert spark.read.parquet(f"{archive}/run=2").count() == 2


def test_single_files_load_like_the_archive(spark):
    root, base = data_dir("odd"), work_dir(spark, "bucket")
    objects = read_table(spark, root, "pin_archive")
    store(f"{base}/bucket", {r.object_key: r.body for r in objects.collect()})
    want, table = rows_of_spark(loads.archive_to_keyed(spark, root)), read_table(spark, root, "pin_serving")
    files = read_object_files(spark, f"{base}/bucket")
    assert rows_of_spark(files.select("object_key", "body", "size")) == rows_of_spark(objects.select("object_key", "body", "size"))
    assert rows_of_spark(loads.load_archive_into_keyed(table, files, f"{base}/a")) == want
    compact_bucket(spark, f"{base}/bucket", f"{base}/archive")
    assert rows_of_spark(loads.load_archive_into_keyed(table, read_compacted(spark, f"{base}/archive"), f"{base}/b")) == want


def test_the_driver_keeps_no_list_of_files(spark):
    bucket = f"{work_dir(spark, 'bucket')}/bucket"
    objects = {f"archiver-0{i % 3}/deep {i % 2}/2026-03-05 10:00:{i:03}.json": "x" * i for i in range(300)}
    store(bucket, objects | {"_top.json.gz": "plain"})
    found = read_object_files(spark, bucket)
    assert {r.object_key: (r.body, r.size) for r in found.collect()} == {k: (b, len(b)) for k, b in objects.items()} | {"_top.json.gz": ("plain", 5)}
    assert len(found.inputFiles()) < 100
