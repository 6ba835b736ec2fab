"""Loads into external tables, with a folder that upserts rows in place of a database."""

from feedlake.plans import loads
from feedlake.plans.external import WIDE_DDL, folder_table, load_external_tables
from feedlake.schema import KEYED_DDL, WIDE_QUALIFIERS
from feedlake.session import work_dir

from conftest import data_dir, rows_of_spark


def test_external_tables_hold_what_the_library_tables_hold(spark):
    root, base = data_dir("odd"), work_dir(spark, "external")
    keyed = folder_table(spark, f"{base}/keyed", "unique_id", KEYED_DDL.replace("`", ""))
    wide = folder_table(spark, f"{base}/wide", "index", WIDE_DDL)
    want = loads.archive_to_keyed(spark, root)
    first = load_external_tables(spark, root, keyed, wide)
    assert first.dtypes == want.dtypes and rows_of_spark(first) == rows_of_spark(want)
    cells = rows_of_spark(wide.read(spark))
    assert cells == rows_of_spark(loads.wide_to_rows(spark, root).select("index", *WIDE_QUALIFIERS))
    assert rows_of_spark(load_external_tables(spark, root, keyed, wide)) == rows_of_spark(want)
    assert rows_of_spark(wide.read(spark)) == cells


def test_appending_replaces_the_row_of_a_key(spark):
    table = folder_table(spark, f"{work_dir(spark, 'external')}/t", "k", "k string, v int")
    assert table.read(spark).count() == 0
    for rows in ([("a", 1), ("b", None), (None, 3)], [("a", 2), ("c", 4)], []):
        table.append(spark.createDataFrame(rows, "k string, v int"))
    assert rows_of_spark(table.read(spark)) == {("a", 2): 1, ("b", None): 1, (None, 3): 1, ("c", 4): 1}
