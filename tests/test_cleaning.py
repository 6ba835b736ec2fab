"""The cleaning rules on hand-picked values, including junk and NULL."""

import pytest
from pyspark.sql import functions as F

from feedlake.functions.cleaning import (
    NO_TAGS_MARKER, blank_missing_tags, media_flag, normalize_media_type, parse_follower_count,
    strip_save_location,
)

FOLLOWERS = [
    ("25", 25), (" 7 ", 7), ("136k", 136000), ("5M", 5000000), ("2147M", 2147000000), ("3000M", None),
    ("User Info Error", 0), ("1.5k", 1500), ("1.2M", 1200000), ("1.2345k", 1234), ("k", None), ("-5", None),
    ("5K", None), ("1,200", None), ("n/a", None), ("", None), (None, None), ("007", 7),
    ("0.0000009M", 0), ("2147483647", 2147483647), ("2147483648", None), ("99999999999999999999", None),
    ("1.", None), (".5k", None), ("12 k", None),
]


@pytest.mark.parametrize("text,expected", FOLLOWERS)
def test_follower_count(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_follower_count("t")).first()[0] == expected


@pytest.mark.parametrize("label,folded,flag", [
    ("image", "image", False), ("video", "video", True), ("multi-video(story page format)", "video", True),
    ("gif", "gif", None), ("Video", "Video", None), (None, None, None),
])
def test_media(spark, label, folded, flag):
    df = spark.createDataFrame([(label,)], "m string")
    assert tuple(df.select(normalize_media_type("m"), media_flag("m")).first()) == (folded, flag)


@pytest.mark.parametrize("path,expected", [
    ("Local save in /data/art", "/data/art"), ("/data/art", "/data/art"),
    ("Local save in Local save in /data/x", "/data/x"), (None, None),
])
def test_save_location(spark, path, expected):
    df = spark.createDataFrame([(path,)], "p string")
    assert df.select(strip_save_location("p")).first()[0] == expected


@pytest.mark.parametrize("tags,expected", [(NO_TAGS_MARKER, ""), ("sea,sun", "sea,sun"), (None, None)])
def test_tags(spark, tags, expected):
    df = spark.createDataFrame([(tags,)], "t string")
    assert df.select(blank_missing_tags("t")).first()[0] == expected


def test_cleaning_is_codegen_only(spark):
    from feedlake.functions.cleaning import clean_pins
    from feedlake.schema import RAW_PIN
    df = clean_pins(spark.createDataFrame([], RAW_PIN))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
