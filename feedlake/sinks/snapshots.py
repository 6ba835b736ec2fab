"""Tables with one row per key, kept as versions of which each stores only what it changed.

Rows are dealt to parts by a hash of their key. An upsert rewrites the parts that its rows fall into and writes a list of
where every part now lies, so a load of ten rows costs ten parts at most, and all earlier versions stay readable:

    <root>/v=<n>/part=<k>/   the rows of part k as of version n
    <root>/v=<n>/_parts      for each part the version that holds it; written last, so a failed load leaves no version
"""

import json
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake import fs
from feedlake.operators.latest import latest_per_key

# Parts of a new table. One task writes a part, so choose more where the table is large: a part should be a few GB at most.
PARTS = 32


class Upsert(NamedTuple):
    """What an upsert did: the new version, and the keys that are new or whose row was replaced."""

    version: int
    inserted: int
    replaced: int


@dataclass
class SnapshotTable:
    root: str
    schema: T.StructType
    key: str
    parts: int = PARTS

    def versions(self, spark: SparkSession) -> list[int]:
        """Complete versions, oldest first."""
        return [v for v in self._begun(spark) if fs.exists(spark, f"{self.root}/v={v}/_parts")]

    def _begun(self, spark: SparkSession) -> list[int]:
        """All versions, also those whose load broke off."""
        return sorted(int(name[2:]) for name in fs.list_names(spark, self.root) if name.startswith("v="))

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame:
        """The newest or a given version; an empty frame with the table's columns before the first."""
        if version is None:
            version = max(self.versions(spark), default=None)
        return self._read(spark, enumerate([] if version is None else self._places(spark, version)))

    def upsert(self, candidates: DataFrame, rank: list[str], initial: DataFrame | None = None, version: int | None = None,
               ranked: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> Upsert:
        """Keep the highest-ranked of the stored row and the ``candidates`` for each key, and write the next version.

        In ``rank``, ``_is_new`` is 1 for candidates and 0 for stored rows; ``ranked`` adds columns to the stored rows, which
        have NULL, the lowest, in those missing. The first version starts from the rows of ``initial``. A given
        ``version`` (a micro-batch id) builds on the one before it and is written anew if the batch is replayed.
        ``candidates`` are read twice, so they should be a stored table.
        """
        spark = candidates.sparkSession
        earlier = [v for v in self.versions(spark) if version is None or v < version]
        places = self._places(spark, earlier[-1]) if earlier else [None] * self.parts
        part = F.pmod(F.xxhash64(self.key), F.lit(len(places))).cast("int")
        touched = {row[0] for row in candidates.select(part).distinct().collect()}
        new = max(self._begun(spark), default=0) + 1 if version is None else version
        counts = Observation()
        if touched or not earlier:
            if earlier or initial is None:
                initial = self._read(spark, ((k, v) for k, v in enumerate(places) if k in touched))
            merged = self._merged(ranked(initial), candidates, rank, part)
            if touched:
                merged = merged.observe(counts, F.count_if(F.expr("_is_new = 1 AND NOT _had")).alias("inserted"),
                                        F.count_if(F.expr("_is_new = 1 AND _had")).alias("replaced"))
            writer = merged.select("part", *self.schema.names).write.partitionBy("part")
            (writer if version is None else writer.mode("overwrite")).parquet(f"{self.root}/v={new}")
            for name in fs.list_names(spark, f"{self.root}/v={new}"):
                if name.startswith("part="):
                    places[int(name[5:])] = new
        fs.write_text(spark, f"{self.root}/v={new}/_parts", json.dumps(places))
        return Upsert(new, **(counts.get if touched else {"inserted": 0, "replaced": 0}))

    def _merged(self, stored: DataFrame, candidates: DataFrame, rank: list[str], part: Column) -> DataFrame:
        """The winning row of each key with its ``part``, and whether the key ``_had`` a row before.

        Candidates are cut down to one per key first, in the tasks that read them, as a key may hold a third of them.
        """
        new = latest_per_key(candidates.withColumn("_is_new", F.lit(1)), self.key, rank)
        both = stored.withColumn("_is_new", F.lit(0)).unionByName(new, allowMissingColumns=True)
        key = Window.partitionBy("part", self.key)
        order = key.orderBy(*[F.col(column).desc_nulls_last() for column in rank])
        both = both.withColumn("part", part).repartition("part")
        return both.withColumns({"_place": F.row_number().over(order), "_had": F.min("_is_new").over(key) == 0}).where("_place = 1")

    def _places(self, spark: SparkSession, version: int) -> list[int | None]:
        return json.loads(fs.read_text(spark, f"{self.root}/v={version}/_parts"))

    def _read(self, spark: SparkSession, places) -> DataFrame:
        paths = [f"{self.root}/v={version}/part={part}" for part, version in places if version is not None]
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)
