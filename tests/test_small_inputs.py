"""Jobs on small tables written by hand. All pins in here are made up for the tests."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from feedlake.functions.cleaning import parse_follower_count
from feedlake.functions.time import utc_stamp
from feedlake.operators.records import judge_records
from feedlake.plans import loads, serving, streams, topic
from feedlake.schema import ENVELOPE, KEYED_PIN
from feedlake.session import work_dir
from feedlake.sources.tables import read_table
from feedlake.streaming.jobs import read_archived_objects

from conftest import rows_of_spark

DAY = datetime.datetime(2026, 3, 5, 7, 8, 9, tzinfo=datetime.timezone.utc)


def pin(key, index=1, **changed):
    fields = {"category": "travel", "index": index, "unique_id": key, "title": "t", "description": "d", "follower_count": "5k",
              "tag_list": "a,b", "is_image_or_video": "image", "image_src": "s", "downloaded": 1, "save_location": "Local save in /x"}
    return json.dumps(fields | changed)


def write_tables(spark, bodies=(), messages=()):
    """A table folder: archive objects (name, body), topic values, and one stored pin."""
    root = work_dir(spark, "small")
    objects = [(f"archiver-00/{name}.json", body, len(body), DAY) for name, body in bodies]
    spark.createDataFrame(objects, "object_key string, body string, size long, last_modified timestamp").write.parquet(f"{root}/pin_archive.parquet")
    stored = ("art", "old", "t", "d", 7, "a", "image", False, "s", 1, "/x", DAY - datetime.timedelta(days=9), 0, 3)
    spark.createDataFrame([stored], KEYED_PIN).write.parquet(f"{root}/pin_serving.parquet")
    rows = [(i, 0, "pins", None, None if v is None else v.encode(), DAY + datetime.timedelta(seconds=i), 0) for i, v in enumerate(messages)]
    spark.createDataFrame(rows, ENVELOPE).repartition(3).write.parquet(f"{root}/pin_messages.parquet")
    return root


STREAMS = [streams.stream_to_relational, streams.stream_csv_export, streams.message_archive, streams.message_records,
           streams.stream_to_keyed, streams.stream_daily_category_counts, streams.stream_archive_and_load]


@pytest.fixture(scope="module")
def topic_folder(spark):
    texts = [pin(f"p{i}", i, title=["\\N", "\\\\N", "", " a,\"b\"\n", "é"][i % 5]) for i in range(10)]
    return write_tables(spark, messages=[*texts, "{} x", None])


@pytest.mark.parametrize("job", STREAMS)
def test_streams_read_a_folder_like_a_file(spark, topic_folder, job):
    single = work_dir(spark, "single")
    for name in ("pin_messages", "pin_serving"):
        target = f"{single}/{name}.parquet"
        read_table(spark, topic_folder, name).coalesce(1).write.parquet(f"{single}/parts/{name}")
        fs = spark._jvm.org.apache.hadoop.fs.Path(target).getFileSystem(spark._jsc.hadoopConfiguration())
        part = next(s.getPath() for s in fs.listStatus(spark._jvm.org.apache.hadoop.fs.Path(f"{single}/parts/{name}"))
                    if s.getPath().getName().startswith("part-"))
        fs.rename(part, spark._jvm.org.apache.hadoop.fs.Path(target))
    base = work_dir(spark, "lasting")
    first = rows_of_spark(job(spark, topic_folder, base=base))
    assert first and first == rows_of_spark(job(spark, single))
    assert first == rows_of_spark(job(spark, topic_folder, base=base))


def test_csv_keeps_every_text(spark, topic_folder):
    titles = {r.unique_id: r.title for r in streams.stream_csv_export(spark, topic_folder, "1 second").collect()}
    assert [titles[f"p{i}"] for i in range(5)] == ["\\N", "\\\\N", "", " a,\"b\"\n", "é"]


def test_archived_messages_can_be_loaded(spark, topic_folder):
    base = work_dir(spark, "archive")
    streams.message_archive(spark, topic_folder, base=base)
    loaded = loads.load_archive_into_keyed(
        read_table(spark, topic_folder, "pin_serving"), read_archived_objects(spark, f"{base}/archive"), f"{base}/keyed")
    assert {r.unique_id for r in loaded.collect()} == {"old", *(f"p{i}" for i in range(10))}
    assert loaded.where("unique_id = 'p3'").first().arrival_ts == loaded.selectExpr("timestamp'2026-03-05 07:08:12'").first()[0]


def test_nothing_to_load_leaves_the_table(spark):
    root = write_tables(spark)
    stored = rows_of_spark(read_table(spark, root, "pin_serving"))
    for job in (loads.archive_to_keyed, loads.daily_refresh_keyed, loads.refresh_date_range):
        assert rows_of_spark(job(spark, root)) == stored
    busy = write_tables(spark, [("2026-03-05 10:00:00", pin("a"))])
    day = datetime.date(2026, 3, 6)
    assert rows_of_spark(loads.daily_refresh_keyed(spark, busy, day)) == stored
    assert rows_of_spark(loads.refresh_date_range(spark, busy, day, day)) == stored
    assert loads.daily_refresh_wide(spark, busy, day).count() == 0
    assert {r.outcome: r["keys"] for r in loads.upsert_change_summary(spark, root).collect()} == {
        "inserted": 0, "updated": 0, "touched": 0, "kept": 1}


def test_newest_archive_record_wins_in_any_order_of_days(spark):
    root = write_tables(spark, [
        ("2026-03-05 10:00:00", pin("a", 1, title="first")), ("2026-03-06 10:00:00", f"[{pin('a', 1, title='x')},{pin('a', 1, title='last')}]"),
        ("2026-03-04 10:00:00", pin("old", 2, category="art"))])
    keyed, wide = [], []
    for days in ((5, 6), (6, 5)):
        base = work_dir(spark, "days")
        for day in days:
            table = loads.daily_refresh_keyed(spark, root, f"2026-03-0{day}", base=base)
            cells = loads.daily_refresh_wide(spark, root, f"2026-03-0{day}", base=base)
        keyed.append(rows_of_spark(table))
        wide.append(rows_of_spark(cells))
        assert table.where("unique_id = 'a'").first().title == cells.where("qualifier = 'title'").first().value == "last"
    assert keyed[0] == keyed[1] and wide[0] == wide[1]


def test_change_summary_after_a_second_load(spark):
    root = write_tables(spark, [("2026-03-05 10:00:00", pin("a"))])
    loaded = loads.archive_to_keyed(spark, root)
    later = write_tables(spark, [("2026-03-07 10:00:00", pin("b"))])
    changes = loads.upsert_changes(loaded, loads.archive_objects(spark, later)).collect()
    assert {r.outcome: r["keys"] for r in changes} == {"inserted": 1, "updated": 0, "touched": 0, "kept": 2}


@pytest.mark.parametrize("text, errors", [
    (pin("a"), []), (f" {pin('a')}\n", []), (pin("a") + " x", ["unparseable"]), (pin("a") * 2, ["unparseable"]), (pin("a") + "] x", ["unparseable"]),
    (f"{pin('a')},{pin('b')}", ["unparseable"]), ("", ["unparseable"]), ("5", ["unparseable"]), (None, ["unparseable"]),
    (pin("a", downloaded="1\n"), ["downloaded"]), (pin("a", downloaded="+1"), []), ("[3]", ["not_an_object"])])
def test_records_are_judged_strictly(spark, text, errors):
    judged = judge_records(spark.createDataFrame([(1, text)], "id int, body string"), "body", ["id"])
    assert [r.errors for r in judged.collect()] == [errors]


def test_rejected_messages_go_to_a_quarantine(spark, topic_folder, monkeypatch):
    base = work_dir(spark, "validated")
    monkeypatch.setattr(topic, "work_dir", lambda *_: base)
    assert topic.validate_messages(spark, topic_folder).count() == 12
    rejected = spark.read.parquet(f"{base}/quarantine").collect()
    assert sorted((r.offset, r.value, r.errors) for r in rejected) == [(10, "{} x", ["unparseable"]), (11, None, ["unparseable"])]


def test_created_tables_are_empty_or_the_stored_one(spark, topic_folder):
    other = write_tables(spark)
    for root in (topic_folder, other, topic_folder):
        assert rows_of_spark(serving.keyed_table_create(spark, root)) == rows_of_spark(read_table(spark, root, "pin_serving"))
    name = f"keyed_{work_dir(spark, 'x')[-12:]}"
    assert serving.keyed_table_create(spark, other, name).count() == 0
    spark.sql(f"DROP TABLE {name}")


def test_names_are_in_utc_also_in_a_repeated_hour(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        stamps = spark.range(2).select(utc_stamp(F.timestamp_seconds(F.lit(1792886400) + F.col("id") * 3600)).alias("s")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.s for r in stamps] == ["20261025T000000", "20261025T010000"]


def test_follower_counts_end_where_the_text_ends(spark):
    rows = spark.createDataFrame([("25\n",), ("\t25",), (" 25 ",)], "c string").select(parse_follower_count("c").alias("n"))
    assert [r.n for r in rows.collect()] == [None, None, 25]
