"""Pins are gone from every copy after their erasure, and nothing else is."""

import json

from feedlake.plans.archive import archive_records
from feedlake.plans.erasure import erase_from_archive, erase_pins
from feedlake.plans.loads import load_archive_into_keyed
from feedlake.session import work_dir
from feedlake.sinks.keyed import keyed_table
from feedlake.sources.tables import read_table

from conftest import data_dir, rows_of_spark


def test_other_elements_stay_as_written(spark):
    # Bodies made up for this test.
    bodies = {
        "one": '{"unique_id": "gone"}',
        "kept": ' {"unique_id":"stays",  "n": 1.0}',
        "some": '[ {"unique_id":"a", "n": 1.0,  "big": 12345678901234567890.5}, {"unique_id": "gone"}, "te,x\\"t", null, 7, [1.0, 2]]',
        "all": '[{"unique_id": "gone"}, {"unique_id": "gone"}]',
        "number": '[{"unique_id": 12}, {"unique_id": null}, {}]',
        "broken": '{"unique_id": "gone", ',
        "other": '{"unique_id": "go',
        "scalar": '"gone"',
        "empty": "",
        "nested": '{"unique_id": {"x": "gone"}}',
        "null": None,
    }
    objects = spark.createDataFrame([(k, b, len(b or "")) for k, b in bodies.items()], "object_key string, body string, size long")
    ids = spark.createDataFrame([("gone",), ("12",), ("",)], "unique_id string")
    left = erase_from_archive(objects, ids)
    got = {r.object_key: r.body for r in left.collect()}
    same = {k: bodies[k] for k in ("kept", "other", "scalar", "empty", "nested", "null")}
    assert got == same | {
        "some": '[{"unique_id":"a", "n": 1.0,  "big": 12345678901234567890.5},"te,x\\"t",null,7,[1.0, 2]]',
        "number": '[{"unique_id": null},{}]',
    }
    assert all(r.size == len(r.body or "") for r in left.collect())
    assert rows_of_spark(erase_from_archive(left, ids)) == rows_of_spark(left)


def test_no_load_brings_erased_pins_back(spark):
    root, base = data_dir("odd"), work_dir(spark, "erasure-test")
    gone = {r.unique_id for r in read_table(spark, root, "pin_serving").where("category = 'travel'").collect()}
    before = archive_records(spark, root).drop("pos")
    out = erase_pins(spark, root, base=base)
    left = [r for r in before.collect() if r.unique_id not in gone]
    assert gone and len(left) < before.count()
    assert rows_of_spark(out.drop("pos")) == rows_of_spark(spark.createDataFrame(left, before.schema))
    table, objects = keyed_table(f"{base}/keyed"), spark.read.parquet(f"{base}/objects")
    assert table.versions(spark) == [1]
    assert not gone & {r.unique_id for r in load_archive_into_keyed(table.read(spark), objects, work_dir(spark, "again")).collect()}
    texts = [r.body for r in objects.collect() if r.body]
    assert not [i for i in gone for text in texts if json.dumps(i) in text]
