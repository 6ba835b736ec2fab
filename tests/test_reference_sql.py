"""Each query compared with its reference SQL in DuckDB, on the small scale and on the odd tables
(nulls, repeated rows and repeated keys)."""

import pytest

from feedlake.plans import reference_sql as ref
from feedlake.plans import archive, serving, source, streams, topic

from conftest import assert_same_rows, data_dir, duck

CASES = {
    "category_follower_counts": (serving.category_follower_counts, ref.CATEGORY_FOLLOWER_COUNTS),
    "followers_by_category": (serving.followers_by_category, ref.FOLLOWERS_BY_CATEGORY),
    "media_mix_by_category": (serving.media_mix_by_category, ref.MEDIA_MIX_BY_CATEGORY),
    "top_pins_by_followers": (serving.top_pins_by_followers, ref.TOP_PINS_BY_FOLLOWERS),
    "keyed_table_read": (serving.keyed_table_read, ref.KEYED_TABLE_READ),
    "serving_null_profile": (serving.serving_null_profile, ref.SERVING_NULL_PROFILE),
    "clean_pin_records": (source.clean_pin_records, ref.CLEAN_PIN_RECORDS),
    "unparsed_follower_values": (source.unparsed_follower_values, ref.UNPARSED_FOLLOWER_VALUES),
    "distinct_cleaned_values": (source.distinct_cleaned_values, ref.DISTINCT_CLEANED_VALUES),
    "source_extract": (source.source_extract, ref.SOURCE_EXTRACT),
    "preview_rows": (source.preview_rows, ref.PREVIEW_ROWS),
    "row_at_position": (source.row_at_position, ref.ROW_AT_POSITION),
    "sample_source_rows": (source.sample_source_rows, ref.SAMPLE_SOURCE_ROWS),
    "source_duplicate_pins": (source.source_duplicate_pins, ref.SOURCE_DUPLICATE_PINS),
    "archive_late_stores": (archive.archive_late_stores, ref.ARCHIVE_LATE_STORES),
    "same_second_arrivals": (topic.same_second_arrivals, ref.SAME_SECOND_ARRIVALS),
    "repeated_envelopes": (topic.repeated_envelopes, ref.REPEATED_ENVELOPES),
    "late_messages": (topic.late_messages, ref.LATE_MESSAGES),
    "message_rate_per_minute": (topic.message_rate_per_minute, ref.MESSAGE_RATE_PER_MINUTE),
    "validate_messages": (topic.validate_messages, ref.VALIDATE_MESSAGES),
    "reject_accounting": (topic.reject_accounting, ref.REJECT_ACCOUNTING),
    "daily_arrivals": (topic.daily_arrivals, ref.DAILY_ARRIVALS),
    "latest_pin_per_key": (topic.latest_pin_per_key, ref.LATEST_PIN_PER_KEY),
    "stream_to_relational": (streams.stream_to_relational, ref.TOPIC_RELATIONAL_ROWS),
    "stream_archive_and_load": (streams.stream_archive_and_load, ref.TOPIC_RELATIONAL_ROWS),
    "stream_daily_category_counts": (streams.stream_daily_category_counts, ref.STREAM_DAILY_CATEGORY_COUNTS),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    root = data_dir(scale)
    query, sql = CASES[name]
    assert_same_rows(query(spark, root), duck(root), sql)
