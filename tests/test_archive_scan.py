"""Schema inference over archived objects; their bodies are made up for the test."""

from feedlake.sources.archive import archive_scan


def scan(spark, bodies):
    objects = spark.createDataFrame([(b,) for b in bodies], "body string")
    return archive_scan(objects)


def test_keys_that_differ_only_in_case_stay_apart(spark):
    found = scan(spark, ['{"Category": "a", "category": "b", "x": {"y": 1, "Y": 2}}', '{"category": "c"}'])
    assert found.columns == ["Category", "category_2", "x.Y", "x.y_2"]
    assert {tuple(r) for r in found.collect()} == {("a", "b", 2, 1), (None, "c", None, None)}
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_nested_objects_become_dotted_columns(spark):
    found = scan(spark, ['{"a": {"b": 1}, "l": [1, 2]}'])
    assert found.columns == ["a.b", "l"] and found.first() == (1, [1, 2])


def test_keys_inside_lists_stay_apart(spark):
    found = scan(spark, ['{"l": [{"Id": 1, "id": "x"}, {"id": null}], "`OBJECT<": {"a b": {"X": 1, "x": 2}}}'])
    assert found.columns == ["`OBJECT<.a b.X", "`OBJECT<.a b.x_2", "l"]
    assert tuple(found.first()) == (1, 2, [(1, "x"), (None, None)])
    found.write.format("noop").mode("overwrite").save()


def test_mixed_types_and_other_texts(spark):
    found = scan(spark, ['{"a": 1, "n": null, "e": {}}', '[{"a": "x"}, 5]', "{cut off", "", None, "[]"])
    assert found.columns == ["a", "e", "n", "_corrupt_record"]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, [
        ("1", "{}", None, None), ("x", None, None, None), (None, None, None, "[{\"a\": \"x\"}, 5]"), (None, None, None, "{cut off"),
        (None, None, None, ""), (None, None, None, None)]))
    assert scan(spark, ["5"]).columns == ["_corrupt_record"] and scan(spark, []).count() == 0
