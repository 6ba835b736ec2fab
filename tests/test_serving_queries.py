"""Questions to the serving table, with rows written by hand. All pins in here are made up for the tests."""

import datetime

import pytest

from feedlake.plans import serving
from feedlake.schema import KEYED_PIN
from feedlake.session import work_dir

NOW = datetime.datetime(2026, 3, 5, tzinfo=datetime.timezone.utc)


def pin(key, category, followers=None, tags=None):
    return (category, key, "t", "d", followers, tags, "image", False, "s", 1, "/x", NOW, 0, 1)


@pytest.fixture(scope="module")
def root(spark):
    folder = work_dir(spark, "serving")
    rows = [pin("a", "travel", 5, "sea, sun"), pin("b", "travel", 9, "sun"), pin("c", "it's \"art\"", 7, ""), pin("d", None, None, None),
            pin("e", "travel", None, "sea,,sun")]
    spark.createDataFrame(rows, KEYED_PIN).write.parquet(f"{folder}/pin_serving.parquet")
    return folder


def test_sql_takes_values_with_quotes(spark, root):
    text = "SELECT unique_id FROM pins WHERE category = :category AND follower_count > :least"
    found = serving.adhoc_sql(spark, root, text, "pins", {"category": "it's \"art\"", "least": 6}).collect()
    assert [r.unique_id for r in found] == ["c"]
    assert serving.adhoc_sql(spark, root, "SELECT ? AS x", args=["'; DROP TABLE pins"]).first().x == "'; DROP TABLE pins"
    assert {(r.category, r.pins) for r in serving.adhoc_sql(spark, root).collect()} == {("travel", 3), ("it's \"art\"", 1), (None, 1)}


def test_follower_quantiles(spark, root):
    found = {r.category: tuple(r)[1:] for r in serving.approx_follower_quantiles(spark, root).collect()}
    assert found == {"travel": (2, 5, 9, 9), "it's \"art\"": (1, 7, 7, 7)}


def test_tags_are_counted_per_pin(spark, root):
    assert {(r.tag, r.pins) for r in serving.tag_frequency(spark, root).collect()} == {("sun", 3), ("sea", 2)}
