"""Message decoding and validation on made-up message values.

Every pin and message below, including the truncated and non-JSON ones, is made up for the test.
"""

from feedlake.operators.records import judge_records, raw_records

FIELDS = {
    "category": '"travel"', "index": "7", "unique_id": '"u1"', "title": '"t"', "description": '"d"',
    "follower_count": '"25"', "tag_list": '"a,b"', "is_image_or_video": '"video"', "image_src": '"s"',
    "downloaded": "1", "save_location": '"Local save in /x"',
}


def pin(**over):
    fields = dict(FIELDS, **over)
    return "{" + ", ".join(f'"{k}": {v}' for k, v in fields.items() if v is not None) + "}"


def judge(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, value string")
    return judge_records(df, "value", ["id"])


def test_object_array_and_empty(spark):
    rows = judge(spark, [pin(), "[" + pin() + ", " + pin(unique_id='"u2"') + "]", "[]"]).collect()
    assert sorted((r.id, r.pos, r.accepted) for r in rows) == [(0, 0, True), (1, 0, True), (1, 1, True)]


def test_unparseable_and_not_an_object(spark):
    rows = judge(spark, ["not json", '{"category": "tr', None, '"text"', "[" + pin() + ", 3]"]).collect()
    by = {(r.id, r.pos): r.errors for r in rows}
    assert by[(0, None)] == ["unparseable"] and by[(1, None)] == ["unparseable"]
    assert by[(2, None)] == ["unparseable"] and by[(3, None)] == ["unparseable"]
    assert by[(4, 0)] == [] and by[(4, 1)] == ["not_an_object"]


def test_missing_null_and_mistyped_fields(spark):
    rows = judge(spark, [pin(title=None), pin(category="null"), pin(downloaded='"yes"'),
                         pin(downloaded='"1"'), pin(downloaded="1.0"), pin(follower_count="25"),
                         pin(index="1.5"), pin(title="true"), pin(extra='{"a": 1}')]).collect()
    errors = {r.id: r.errors for r in rows}
    assert errors == {0: ["title"], 1: ["category"], 2: ["downloaded"], 3: [], 4: [], 5: [], 6: ["index"],
                      7: ["title"], 8: []}
    coerced = {r.id: (r.downloaded, r.follower_count) for r in rows}
    assert coerced[3] == (1, "25") and coerced[4] == (1, "25") and coerced[5][1] == "25"


def test_raw_reading_keeps_json_integers_only(spark):
    judged = judge(spark, [pin(downloaded='"1"'), pin(downloaded="1.0"), pin(follower_count="25")])
    raw = {r.id: (r.downloaded, r.follower_count) for r in raw_records(judged, ["id"]).collect()}
    assert raw == {0: (None, "25"), 1: (None, "25"), 2: (1, "25")}


def test_field_names_are_exact(spark):
    value = pin().replace('"category"', '"Category"')
    assert judge(spark, [value]).first().errors == ["category"]


def test_errors_follow_field_order(spark):
    value = pin(save_location=None, category=None, downloaded='"x"')
    assert judge(spark, [value]).first().errors == ["category", "downloaded", "save_location"]


def test_non_ascii_survives(spark):
    value = pin(title='"caf\\u00e9 \\ud83c\\udf3f"')
    assert judge(spark, [value]).first().title == "café 🌿"
