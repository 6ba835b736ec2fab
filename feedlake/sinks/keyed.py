"""The keyed serving table: one cleaned pin per ``unique_id``, in versions that stay readable.

Plain Parquet has no MERGE, so the table is a ``SnapshotTable``. (With a table format that supports ``MERGE INTO`` the
same merge rule can be applied in place.)
"""

from pyspark.sql import DataFrame

from feedlake.operators.latest import latest_per_key
from feedlake.schema import KEYED_PIN
from feedlake.sinks.snapshots import SnapshotTable


def keyed_table(root: str) -> SnapshotTable:
    return SnapshotTable(root, KEYED_PIN, "unique_id")


def merge_latest(existing: DataFrame, candidates: DataFrame, rank: list) -> DataFrame:
    """Union the existing rows with new candidates (both carrying the ``rank`` columns) and keep the
    highest-ranked row per unique_id."""
    both = existing.unionByName(candidates)
    return latest_per_key(both, "unique_id", rank)
