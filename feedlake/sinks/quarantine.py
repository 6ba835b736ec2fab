"""Quarantine output for rejected and unparseable input, kept with its errors for audit."""

import uuid

from pyspark.sql import DataFrame

from feedlake import fs


def write_quarantine(rejects: DataFrame, path: str, batch_id: int | None = None) -> str:
    """Write rejects under ``path`` and return the folder written.

    A micro-batch writes ``batch_id=<n>``, which a replay of the same batch replaces; a batch job
    writes a new ``run=<id>`` folder and never touches earlier ones.
    """
    if batch_id is not None:
        target = f"{path}/batch_id={batch_id}"
        rejects.write.mode("overwrite").parquet(target)
    else:
        target = f"{path}/run={uuid.uuid4().hex[:12]}"
        rejects.write.parquet(target)
    return target


def quarantine_new(rejects: DataFrame, path: str, key: list[str]) -> str:
    """Write the rejects whose ``key`` no earlier run has put under ``path``, and return the folder written."""
    spark = rejects.sparkSession
    if fs.exists(spark, path):
        rejects = rejects.join(spark.read.parquet(path).select(*key), key, "left_anti")
    return write_quarantine(rejects, path)
