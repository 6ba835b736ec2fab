"""The pin topic as a batch or streaming source.

On a cluster the topic is Kafka: ``format("kafka")`` yields the envelope columns ``key, value,
topic, partition, offset, timestamp, timestampType``. The local stand-in is a folder of Parquet
files with the same envelope columns; a file stream over it behaves like the topic: each new file is
new input, and the checkpoint records which files each micro-batch took.
"""

from pyspark.sql import DataFrame, SparkSession

from feedlake.schema import ENVELOPE


def topic_stream_scan(
    spark: SparkSession,
    path: str | None = None,
    *,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    kafka_options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to the topic as a streaming DataFrame with the envelope schema.

    With ``kafka_options`` (``kafka.bootstrap.servers``, ``subscribe``, ``startingOffsets``...) the
    real Kafka source is used. Otherwise ``path`` is a folder of envelope Parquet files, optionally
    narrowed by a file-name glob.
    """
    if kafka_options:
        reader = spark.readStream.format("kafka")
        for k, v in kafka_options.items():
            reader = reader.option(k, v)
        return reader.load()
    reader = spark.readStream.schema(ENVELOPE)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def topic_batch_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read retained topic messages as a batch DataFrame (the envelope columns)."""
    return spark.read.schema(ENVELOPE).parquet(path)
