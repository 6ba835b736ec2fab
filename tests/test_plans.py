"""Plan checks: filters and column pruning reach the scan, hot keys are cut before the shuffle, and
no Python evaluation appears in the record pipeline."""

from feedlake.plans import serving, topic
from feedlake.plans.loads import archive_accepted, archive_objects

from conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_category_filter_is_pushed_and_columns_pruned(spark):
    p = plan(serving.category_follower_counts(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(category), EqualTo(category,travel)]" in p
    assert "ReadSchema: struct<category:string,follower_count:int>" in p


def test_latest_per_key_limits_before_shuffle(spark):
    p = plan(topic.latest_pin_per_key(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_top_k_per_category_limits_before_shuffle(spark):
    p = plan(serving.top_pins_by_followers(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in p


def test_record_pipeline_has_no_python(spark):
    root = data_dir("sf0.001")
    for df in [topic.validate_messages(spark, root), archive_accepted(archive_objects(spark, root))]:
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "MapInPandas" not in p
