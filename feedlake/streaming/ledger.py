"""A ledger of messages already processed, so repeated envelopes and replays add nothing twice.

A capture restart can deliver an envelope again in a later micro-batch, and a failed micro-batch is replayed with the same
batch id. Keeping every message identity would grow without bound. Offsets mostly follow one another, so the
ledger holds them as merged ranges for each topic partition: its size depends on the gaps between them, not on the number of
messages or micro-batches. It lies in two slots, which micro-batches fill in turn: the ranges up to the batch before
stay readable until those of the next are complete.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake import fs
from feedlake.schema import MESSAGE_KEY

RANGE = "topic string, partition int, first long, last long"
SLOTS = ("a", "b")
# Offsets are looked up and merged in blocks of this many, so that a busy partition spreads over many tasks.
BLOCK = 100_000


def block_of(offset: str | Column) -> Column:
    return F.floor(F.col(offset) / BLOCK if isinstance(offset, str) else offset / BLOCK)


def joined(ranges: DataFrame) -> DataFrame:
    """Ranges of which none touch or overlap. There must be few of them for each topic partition."""
    partition = Window.partitionBy("topic", "partition").orderBy("first", "last")
    reach = F.max("last").over(partition.rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.withColumn("_starts", F.coalesce((F.col("first") > reach + 1).cast("int"), F.lit(1)))
    numbered = starts.withColumn("_range", F.sum("_starts").over(partition.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("topic", "partition", "_range").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_range")


def ranges_of(messages: DataFrame) -> DataFrame:
    """The offsets of distinct messages as ranges, each within a block."""
    place = F.row_number().over(Window.partitionBy("topic", "partition", "_block").orderBy("offset"))
    runs = messages.select(*MESSAGE_KEY, block_of("offset").alias("_block")).withColumn("_run", F.col("offset") - place)
    return runs.groupBy("topic", "partition", "_block", "_run").agg(F.min("offset").alias("first"), F.max("offset").alias("last")).select(
        "topic", "partition", "first", "last")


class MessageLedger:
    def __init__(self, path: str):
        self.path = path

    def _slots(self, spark: SparkSession) -> dict[int, str]:
        """The slots written in full, by the newest micro-batch that they include."""
        return {int(fs.read_text(spark, f"{self.path}/{slot}/_batch")): slot for slot in SLOTS
                if fs.exists(spark, f"{self.path}/{slot}/_batch")}

    def _before(self, spark: SparkSession, batch_id: int) -> str | None:
        return next((slot for batch, slot in sorted(self._slots(spark).items(), reverse=True) if batch < batch_id), None)

    def _ranges(self, spark: SparkSession, slot: str | None) -> DataFrame:
        return spark.read.schema(RANGE).parquet(f"{self.path}/{slot}") if slot else spark.createDataFrame([], RANGE)

    def unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Messages of ``batch`` (one row per identity) not recorded by any earlier batch."""
        spark, distinct = batch.sparkSession, batch.dropDuplicates(MESSAGE_KEY)
        slot = self._before(spark, batch_id)
        if slot is None:
            return distinct
        bounds = batch.groupBy("topic", "partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
        seen = self._ranges(spark, slot).join(bounds, ["topic", "partition"]).where("first <= high AND last >= low")
        blocks = F.sequence(block_of(F.greatest("first", "low")), block_of(F.least("last", "high")))
        seen = seen.select("topic", "partition", "first", "last", F.explode(blocks).alias("_block"))
        return distinct.withColumn("_block", block_of("offset")).alias("m").join(seen.alias("s"), (
            F.col("m.topic") == F.col("s.topic")) & (F.col("m.partition") == F.col("s.partition")) & (
            F.col("m._block") == F.col("s._block")) & F.col("m.offset").between(F.col("s.first"), F.col("s.last")), "left_anti").drop("_block")

    def last_batch(self, spark: SparkSession) -> int:
        """The newest micro-batch recorded in full; -1 before the first."""
        return max(self._slots(spark), default=-1)

    def record(self, fresh: DataFrame, batch_id: int) -> None:
        """Add this batch's messages to the ranges before it; a replay of the batch writes the same ranges again."""
        spark = fresh.sparkSession
        before = self._before(spark, batch_id)
        slot = SLOTS[1] if before == SLOTS[0] else SLOTS[0]
        ranges = joined(self._ranges(spark, before).unionByName(ranges_of(fresh)))
        ranges.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/{slot}")
        fs.write_text(spark, f"{self.path}/{slot}/_batch", str(batch_id))
