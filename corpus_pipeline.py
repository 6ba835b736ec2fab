"""From raw documents to mixed training tokens, one written table after the other."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedlake.llm.byte_bpe import encode_corpus
from feedlake.llm.language_id import keep_texts_in_a_language
from feedlake.llm.mixing import in_training_order, repeat_in_order
from feedlake.llm.personal_data import redact_texts
from feedlake.llm.simhash import keep_one_of_each_group
from feedlake.llm.tables import kept, read_table


def encode_in_order(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the mixed texts in training order; reading files deals them to tasks by size."""
    return encode_corpus(spark, in_training_order(docs), folder)


#: Each stage takes (spark, docs, table folder) and works on all that the stage before it returned.
STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_texts_in_a_language),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", redact_texts),
    ("mixing", repeat_in_order),
    ("encoding", encode_in_order),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written as Parquet and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
