"""The batch path, run day after day: archive what is new on the topic, then load the tables from that archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.cleaning import clean_pins
from feedlake.operators.records import accepted_records, judge_records
from feedlake.plans.loads import wide_rows
from feedlake.schema import PIN_FIELDS
from feedlake.session import work_dir
from feedlake.sinks.keyed import keyed_table
from feedlake.sinks.quarantine import write_quarantine
from feedlake.sinks.wide import upsert_wide
from feedlake.streaming.jobs import POSITION_RANK, TopicLoad, position_candidates, read_archive_batches, run_to_end
from feedlake.streaming.ledger import MessageLedger

OBJECT = ["partition", "offset", "arrival_ts", "object_key"]


def archive_and_load(stream: DataFrame, base: str, initial: DataFrame) -> DataFrame:
    """One daily run over the topic ``stream``; returns the keyed table after it.

    Archive, keyed and wide-column table, quarantine and progress are kept under ``base``, where the next run goes
    on; the first starts from the keyed table ``initial``. A snapshot of the keyed table has the number of the last
    archived micro-batch that it holds. It is written last, so a run that failed half-way is made up for by the next.
    """
    spark = stream.sparkSession
    ledger = MessageLedger(f"{base}/ledger")
    run_to_end(stream, TopicLoad(ledger=ledger, archive=f"{base}/archive"), f"{base}/checkpoint")

    table = keyed_table(f"{base}/keyed")
    loaded, archived = max(table.versions(spark), default=-1), ledger.last_batch(spark)
    if archived == loaded:
        return table.read(spark) if archived >= 0 else initial

    batches = read_archive_batches(spark, f"{base}/archive").where(F.col("batch_id").between(loaded + 1, archived))
    judged = judge_records(batches.withColumnRenamed("object_name", "object_key"), "value", [*OBJECT, "value"]).select(
        *OBJECT, "pos", "accepted", "errors", *PIN_FIELDS, F.when(~F.col("accepted"), F.col("value")).alias("value"))
    records = f"{work_dir(spark, 'daily-load')}/records"
    judged.write.parquet(records)
    judged = spark.read.schema(judged.schema).parquet(records)
    write_quarantine(judged.where("not accepted").select(*OBJECT, "pos", "value", "errors"), f"{base}/quarantine", archived)
    pins = clean_pins(accepted_records(judged, OBJECT), keep=[*OBJECT, "pos", "index"])
    upsert_wide(wide_rows(pins), f"{base}/wide")
    table.upsert(position_candidates(pins), POSITION_RANK, initial, archived)
    return table.read(spark)
