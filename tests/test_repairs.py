"""Jobs that mend, compare and regroup what is on the topic and in the archive, against plain Python over small tables."""

import datetime
import json
from collections import Counter, defaultdict

import pytest

from feedlake.plans import audit, inventory, repair, streams, topic
from feedlake.plans.loads import archive_accepted, archive_objects
from feedlake.schema import CLEAN_FIELDS, ENVELOPE, PIN_FIELDS
from feedlake.session import work_dir
from feedlake.sinks.relational import ParquetLogTable
from feedlake.sources.tables import read_table
from feedlake.sources.topic import topic_stream_scan

from conftest import data_dir, rows_of_spark


@pytest.fixture(scope="module")
def root():
    return data_dir("odd")


@pytest.fixture(scope="module")
def accepted(spark, root):
    return topic.accepted_topic_pins(spark, root).collect()


def flattened(record, above=""):
    for name, value in record.items():
        path = f"{above}{name}"
        if isinstance(value, dict):
            yield from flattened(value, path + ".")
        else:
            yield path, {str: "string", bool: "boolean", type(None): "null", list: "list"}.get(type(value), "number")


def expected_inventory(rows):
    found = Counter()
    for key, body in rows:
        try:
            value = json.loads(body or "")
        except ValueError:
            continue
        day = datetime.datetime.strptime(key.rsplit("/", 1)[-1][:10], "%Y-%m-%d").date()
        for record in value if isinstance(value, list) else [value]:
            if isinstance(record, dict):
                found.update((day, *field) for field in set(flattened(record)))
    return found


def test_field_inventory(spark, root):
    # Bodies made up for this test.
    bodies = ['{"a": {"b": {"c": 1, "d": []}, "e": {}}, "A": true}', '{"a.b": 1, "a": {"b": 2.5}}', '{"a": 1, "a": "last"}', "[]", "7", "{} x",
              '[{"a": null}, 5, {"a": null, "": {"x": "y"}}, [{"b": 1}]]', '{"a": {"b": "1"}, "a.b": 1}', None, "", '{"a": 1e400}']
    rows = [(f"pins/2026-03-0{1 + at % 2} 07:08:09.json", body) for at, body in enumerate(bodies)]
    objects = spark.createDataFrame(rows, "object_key string, body string")
    count = lambda df: {tuple(r)[:3]: r.records for r in df.collect()}
    assert count(inventory.field_inventory(objects, work_dir(spark, "inventory"))) == expected_inventory(rows)
    assert inventory.field_inventory(objects.limit(0), work_dir(spark, "inventory")).count() == 0
    stored = [(r.object_key, r.body) for r in archive_objects(spark, root).collect()]
    assert count(inventory.archive_field_inventory(spark, root)) == expected_inventory(stored)


def test_path_differences(spark, root, accepted):
    newest = [{}, {}]
    for r in sorted(archive_accepted(archive_objects(spark, root)).collect(), key=lambda r: (r.arrival_ts, r.object_key, r.pos)):
        newest[0][r.unique_id] = r
    for r in sorted(accepted, key=lambda r: (r.arrival_ts, r.partition, r.offset, r.pos)):
        newest[1][r.unique_id] = r
    text = lambda v: v if v is None else str(v).lower() if isinstance(v, bool) else str(v)
    want = Counter()
    for key in {*newest[0], *newest[1]}:
        sides = [side.get(key) for side in newest]
        times = [r and r.arrival_ts for r in sides]
        if None in sides:
            want[key, "unique_id", *[r and key for r in sides], *times] += 1
        else:
            want.update((key, c, text(sides[0][c]), text(sides[1][c]), *times) for c in CLEAN_FIELDS if sides[0][c] != sides[1][c])
    assert want and rows_of_spark(audit.path_value_differences(spark, root)) == want


@pytest.mark.parametrize("partitions", [2, 5])
def test_keyed_topic(spark, root, accepted, partitions):
    rows = topic.rekey_topic(spark, root, partitions).collect()
    assert {(r.source_partition, r.source_offset, r.pos): r.key for r in rows} == {(r.partition, r.offset, r.pos): r.unique_id for r in accepted}
    assert len(rows) == len(accepted)
    homes, offsets = defaultdict(set), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.timestamp, r.source_partition, r.source_offset, r.pos)):
        homes[r.key].add(r.partition)
        offsets[r.partition].append(r.offset)
        assert r.value.isascii() and list(json.loads(r.value)) == PIN_FIELDS and json.loads(r.value)["unique_id"] == r.key
    assert all(len(home) == 1 for home in homes.values())
    assert {p: list(range(len(o))) for p, o in offsets.items()} == dict(offsets) and len(offsets) == partitions


def test_mended_records(spark, root):
    base = work_dir(spark, "reprocess-test")
    streamed = streams.stream_to_relational(spark, root, base)
    before = rows_of_spark(streamed)
    out = repair.quarantine_reprocess(spark, root, base).collect()
    source = [r.asDict() for r in read_table(spark, root, "pin_source").collect()]
    judged = topic.judge_messages(topic.messages(spark, root)).where("is_record AND NOT accepted").dropDuplicates(topic.RECORD_KEY)
    want = {}
    for r in judged.collect():
        known = [f for f in ("index", "unique_id") if f not in r.errors]
        matches = [s for s in source if known and all(s[f] == r[f] for f in known)]
        if len(matches) == 1 and all(matches[0][f] is not None for f in r.errors):
            want[r.partition, r.offset, r.pos] = (r.errors, {f: matches[0][f] if f in r.errors else r[f] for f in PIN_FIELDS})
    assert want and {(r.partition, r.offset, r.pos): r.mended_fields for r in out} == {k: v[0] for k, v in want.items()}
    for r in out:
        record = want[r.partition, r.offset, r.pos][1]
        assert all(r[f] == record[f] for f in ("category", "unique_id", "title", "description", "image_src", "downloaded"))
    table = lambda: rows_of_spark(ParquetLogTable(f"{base}/table").read(spark))
    unmended = lambda: spark.read.parquet(f"{base}/unmended").count()
    after = table()
    assert after.total() == before.total() + len(out) and not before - after
    assert unmended() == judged.count() - len(out)
    repair.quarantine_reprocess(spark, root, base)
    assert table() == after and unmended() == judged.count() - len(out)


def test_backfilled_pins(spark, root):
    base = work_dir(spark, "backfill-test")
    out = rows_of_spark(repair.backfill_missing_pins(spark, root, base))
    stored = rows_of_spark(streams.stream_to_keyed(spark, root, f"{base}/stream").select(*CLEAN_FIELDS))
    assert Counter({r[:-1]: n for r, n in out.items() if not r[-1]}) == stored
    have, best = {r[1] for r in stored}, {}
    source = sorted(read_table(spark, root, "pin_source").collect(), key=lambda r: r["index"])
    for r in source:
        if r.unique_id not in have and None not in [r[f] for f in PIN_FIELDS]:
            best[r.unique_id] = r
    added = {r[1]: r for r in out if r[-1]}
    assert best and added.keys() == best.keys()
    assert all((added[k][0], *added[k][2:4], added[k][8]) == (r.category, r.title, r.description, r.image_src) for k, r in best.items())
    incomplete = Counter(r.unique_id for r in source if r.unique_id not in have and r.unique_id not in best)
    held = lambda: Counter(r.unique_id for r in spark.read.parquet(f"{base}/quarantine").collect())
    published = spark.read.parquet(f"{base}/topic").count()
    assert held() == incomplete and published == len(best)
    assert rows_of_spark(repair.backfill_missing_pins(spark, root, base)) == out
    assert held() == incomplete and spark.read.parquet(f"{base}/topic").count() == published


def test_bursts_join_whatever_the_order_of_arrival(spark, root, accepted):
    gap, times, want = datetime.timedelta(hours=6), defaultdict(list), Counter()
    for r in accepted:
        times[r.unique_id].append(r.arrival_ts)
    for key, own in times.items():
        burst = []
        for at in sorted(own):
            if burst and at - burst[-1] > gap:
                want[key, burst[0], burst[-1], len(burst)] += 1
                burst = []
            burst.append(at)
        want[key, burst[0], burst[-1], len(burst)] += 1
    assert max(n for *_, n in want) > 2
    base = work_dir(spark, "bursts-test")
    messages = read_table(spark, root, "pin_messages").select(*ENVELOPE.names)
    for part in range(3):  # every other run brings messages from between those of the runs before
        messages.where(f"offset % 3 = {part}").coalesce(1).write.mode("append").parquet(f"{base}/topic")
        out = streams.burst_load(topic_stream_scan(spark, f"{base}/topic"), f"{base}/load", gap)
    assert rows_of_spark(out) == want
    assert rows_of_spark(streams.burst_load(topic_stream_scan(spark, f"{base}/topic"), f"{base}/load", gap)) == want
