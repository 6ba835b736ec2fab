"""Schemas and field lists of the pin data model.

A pin has 11 required fields. The raw form keeps every field as it arrived; the clean form drops
``index``, parses ``follower_count`` to an int and adds ``is_video``. The keyed serving table adds
the arrival time and the stream position of the stored version.
"""

from pyspark.sql import types as T

# The 11 pin fields, in the order used for validation errors.
PIN_FIELDS = [
    "category", "index", "unique_id", "title", "description", "follower_count",
    "tag_list", "is_image_or_video", "image_src", "downloaded", "save_location",
]

# Integer-typed pin fields and their Spark types; every other pin field is text.
INT_FIELDS = {"index": "bigint", "downloaded": "int"}
TEXT_FIELDS = [f for f in PIN_FIELDS if f not in INT_FIELDS]

RAW_PIN = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("index", T.LongType()),
    T.StructField("unique_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("follower_count", T.StringType()),
    T.StructField("tag_list", T.StringType()),
    T.StructField("is_image_or_video", T.StringType()),
    T.StructField("image_src", T.StringType()),
    T.StructField("downloaded", T.IntegerType()),
    T.StructField("save_location", T.StringType()),
])

# Columns of a cleaned pin, in output order.
CLEAN_FIELDS = [
    "category", "unique_id", "title", "description", "follower_count", "tag_list",
    "is_image_or_video", "is_video", "image_src", "downloaded", "save_location",
]

CLEAN_PIN = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("unique_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("follower_count", T.IntegerType()),
    T.StructField("tag_list", T.StringType()),
    T.StructField("is_image_or_video", T.StringType()),
    T.StructField("is_video", T.BooleanType()),
    T.StructField("image_src", T.StringType()),
    T.StructField("downloaded", T.IntegerType()),
    T.StructField("save_location", T.StringType()),
])

KEYED_FIELDS = CLEAN_FIELDS + ["arrival_ts", "src_partition", "seq"]

KEYED_PIN = T.StructType(CLEAN_PIN.fields + [
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("src_partition", T.IntegerType()),
    T.StructField("seq", T.LongType()),
])

# Kafka's source envelope, which the local topic stand-in reproduces.
ENVELOPE = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Identity of one message on the topic.
MESSAGE_KEY = ["topic", "partition", "offset"]

# Rows of the append-only relational table loaded from the stream.
RELATIONAL_FIELDS = ["partition", "offset", "pos", "arrival_ts"] + CLEAN_FIELDS

# Wide-column table: one family holding the ten pin fields other than the row key.
WIDE_FAMILY = "Incoming_Data"
WIDE_QUALIFIERS = [f for f in PIN_FIELDS if f != "index"]

CELL = T.StructType([
    T.StructField("row_key", T.LongType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("value", T.StringType()),
])

# DDL of the keyed serving table, keyed by unique_id.
KEYED_DDL = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in KEYED_PIN.fields)
