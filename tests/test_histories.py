"""Histories and audits of pins, compared with plain loops over the collected records."""

import datetime
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from feedlake.operators.segments import state_versions
from feedlake.plans import api, audit, loads, topic
from feedlake.plans.daily import archive_and_load
from feedlake.plans.streams import stream_to_keyed, topic_stream
from feedlake.schema import CLEAN_FIELDS
from feedlake.session import work_dir
from feedlake.sinks.wide import read_cells
from feedlake.sources.tables import read_table

from conftest import data_dir, rows_of_spark

VALUES = [c for c in CLEAN_FIELDS if c != "unique_id"]


@pytest.fixture(scope="module")
def root():
    return data_dir("odd")


@pytest.fixture(scope="module")
def records(spark, root):
    """Accepted, cleaned records of every pin in order of arrival."""
    found = defaultdict(list)
    for r in sorted(topic.accepted_topic_pins(spark, root).collect(), key=lambda r: (r.arrival_ts, r.partition, r.offset, r.pos)):
        found[r.unique_id].append(r)
    return found


def expected_versions(rows, values):
    runs = [list(run) for _, run in groupby(rows, key=lambda r: tuple(r[v] for v in values))]
    ends = [run[0][0] for run in runs[1:]] + [None]
    return [(n, *[run[0][v] for v in values], len(run), run[0][0], end) for n, (run, end) in enumerate(zip(runs, ends), 1)]


def test_versions_go_on_across_segments(spark):
    rows = [(at, "hot", None if at < 400 else at // 7 % 2) for at in range(1000)] + [(5, "one", 1), (6, "one", 1), (7, "two", None)]
    df = spark.createDataFrame(rows, "at int, key string, value int").repartition(5)
    got = state_versions(df, "key", ["at"], ["value"], f"{work_dir(spark, 'versions')}/runs").collect()
    for key in ("hot", "one", "two"):
        mine = [r for r in df.orderBy("at").collect() if r.key == key]
        assert sorted(tuple(r)[1:] for r in got if r.key == key) == expected_versions(mine, ["value"])


def test_pin_versions(spark, root, records):
    want = Counter()
    for key, rows in records.items():
        runs = [list(run) for _, run in groupby(rows, key=lambda r: tuple(r[v] for v in VALUES))]
        ends = [run[0].arrival_ts for run in runs[1:]] + [None]
        want.update((key, n, *[run[0][v] for v in VALUES], len(run), run[0].arrival_ts, end)
                    for n, (run, end) in enumerate(zip(runs, ends), 1))
    assert want and Counter(tuple(r) for r in topic.pin_version_history(spark, root).collect()) == want


def test_category_reach(spark, root, records):
    days = [r.arrival_ts.date() for rows in records.values() for r in rows]
    want = {}
    for n in range((max(days) - min(days)).days + 1):
        day, reach = min(days) + datetime.timedelta(days=n), defaultdict(lambda: [0, 0])
        for rows in records.values():
            if state := [r for r in rows if r.arrival_ts.date() <= day]:
                reach[state[-1].category][0] += 1
                reach[state[-1].category][1] += state[-1].follower_count or 0
        want |= {(day, category, *both): 1 for category, both in reach.items()}
    assert want and rows_of_spark(topic.category_reach_by_day(spark, root)) == want


def test_path_audit_adds_up(spark, root, records):
    rows = audit.pin_path_audit(spark, root).collect()
    assert len({r.unique_id for r in rows}) == len(rows)
    assert {r.unique_id: r.on_topic for r in rows if r.on_topic} == {key: len(found) for key, found in records.items()}
    assert sum(r.source_rows for r in rows) == read_table(spark, root, "pin_source").count()
    assert sum(r.served for r in rows) == read_table(spark, root, "pin_serving").count()
    assert sum(r.posted for r in rows) == api.api_validate_publish(spark, root).count()
    assert sum(r.archived for r in rows) == loads.archive_accepted(loads.archive_objects(spark, root)).count()


def test_snapshot_history(spark, root):
    history = loads.keyed_snapshot_history(spark, root).orderBy("version").collect()
    assert [r.version for r in history] == list(range(len(history))) and len(history) > 1
    assert all(b.rows == a.rows + b.inserted and b.replaced >= 0 for a, b in zip(history, history[1:]))
    assert history[-1].rows == loads.archive_to_keyed(spark, root).count()
    rows = loads.archive_accepted(loads.archive_objects(spark, root)).collect()
    stored = {r.unique_id: r.arrival_ts for r in read_table(spark, root, "pin_serving").collect()}
    for step in history[1:]:
        todays = {}
        for r in rows:
            if r.arrival_ts.date() == step.run_date:
                todays[r.unique_id] = max(r.arrival_ts, todays.get(r.unique_id, r.arrival_ts))
        won = {key: ts for key, ts in todays.items() if key not in stored or ts >= stored[key]}
        assert step.replaced == len(won.keys() & stored.keys())
        stored |= won


def test_posts_reach_the_relational_table_once(spark, root):
    base = work_dir(spark, "posts")
    first = rows_of_spark(api.posts_to_relational(spark, root, base))
    assert sum(first.values()) == api.api_validate_publish(spark, root).count() > 0
    assert rows_of_spark(api.posts_to_relational(spark, root, base)) == first


def test_daily_runs_continue_and_equal_the_stream(spark, root):
    base, table = f"{work_dir(spark, 'daily')}/state", read_table(spark, root, "pin_serving")
    first = rows_of_spark(archive_and_load(topic_stream(spark, root), base, table))
    assert first == rows_of_spark(stream_to_keyed(spark, root))
    assert first == rows_of_spark(archive_and_load(topic_stream(spark, root), base, table))
    assert read_cells(spark, f"{base}/wide").count() > 0
