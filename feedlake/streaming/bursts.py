"""Bursts of posts about a pin, kept current while the topic streams in.

A burst goes on as long as no more than a given gap lies between one record and the next. Records may arrive at any time, so
bursts never close: a late record can extend one or join two. The table holds one row for each pin with all of its bursts,
and a micro-batch rewrites only the parts of the table that its pins fall into.
"""

import datetime
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.operators.records import accepted_records
from feedlake.plans.topic import judge_messages
from feedlake.sinks.snapshots import SnapshotTable
from feedlake.streaming.ledger import MessageLedger

BURST = T.StructType([
    T.StructField("burst_start", T.TimestampType()), T.StructField("burst_end", T.TimestampType()), T.StructField("records", T.LongType())])
PIN_BURSTS = T.StructType([T.StructField("unique_id", T.StringType()), T.StructField("bursts", T.ArrayType(BURST))])


def burst_table(root: str) -> SnapshotTable:
    return SnapshotTable(root, PIN_BURSTS, "unique_id")


def flat(bursts: DataFrame) -> DataFrame:
    return bursts.select("unique_id", F.inline("bursts"))


def short_bursts(records: DataFrame, gap: datetime.timedelta) -> DataFrame:
    """Records (``unique_id, arrival_ts``) put together where they fall into one step of time as long as the gap.

    This happens before the shuffle, so a pin with a third of all records costs one row for each step, not for each record.
    """
    step = F.floor(F.unix_micros("arrival_ts") / max(gap // datetime.timedelta(microseconds=1), 1))
    return records.groupBy("unique_id", step.alias("_step")).agg(
        F.min("arrival_ts").alias("burst_start"), F.max("arrival_ts").alias("burst_end"), F.count("*").alias("records")).drop("_step")


def joined_bursts(bursts: DataFrame, gap: datetime.timedelta) -> DataFrame:
    """One row for each pin, its bursts joined wherever no more than ``gap`` lies between them."""
    pin = Window.partitionBy("unique_id").orderBy("burst_start", "burst_end")
    reach = F.max("burst_end").over(pin.rowsBetween(Window.unboundedPreceding, -1))
    starts = bursts.withColumn("_starts", F.coalesce((F.col("burst_start") > reach + F.lit(gap)).cast("int"), F.lit(1)))
    numbered = starts.withColumn("_burst", F.sum("_starts").over(pin.rowsBetween(Window.unboundedPreceding, 0)))
    whole = numbered.groupBy("unique_id", "_burst").agg(
        F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"), F.sum("records").alias("records"))
    return whole.groupBy("unique_id").agg(F.array_sort(F.collect_list(F.struct("burst_start", "burst_end", "records"))).alias("bursts"))


@dataclass
class BurstLoad:
    """A foreachBatch handler that adds accepted records to the bursts of their pins."""

    ledger: MessageLedger
    table: SnapshotTable
    gap: datetime.timedelta

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = self.ledger.unseen(batch, batch_id).persist(StorageLevel.MEMORY_AND_DISK)
        new = short_bursts(accepted_records(judge_messages(fresh), ["arrival_ts"]), self.gap).persist(StorageLevel.MEMORY_AND_DISK)
        # A replayed micro-batch starts from the version before it again.
        earlier = [version for version in self.table.versions(spark) if version < batch_id]
        if earlier:
            known = self.table.read(spark, earlier[-1]).join(new.select("unique_id"), "unique_id", "left_semi")
            bursts = joined_bursts(new.unionByName(flat(known)), self.gap)
        else:
            bursts = joined_bursts(new, self.gap)
        bursts = bursts.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.table.upsert(bursts, ["_is_new"], version=batch_id)
            self.ledger.record(fresh, batch_id)
        finally:
            for df in (bursts, new, fresh):
                df.unpersist()
