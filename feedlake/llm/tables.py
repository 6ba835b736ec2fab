"""Reading the corpus tables and keeping intermediate tables in the cluster's shared folder."""

from pyspark.sql import DataFrame, SparkSession

from feedlake.session import work_dir

#: A word is a run of characters other than the space and the five ASCII control white spaces.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs`` itself, after making the session hand rows to Python by the thousand or 8 MB, whichever comes first.

    Texts and pages are long, and a worker holds a batch several times over.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
    return docs


def kept(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later stages read the files instead of computing the rows again, also after an executor is lost.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
