"""Data-quality profiles computed in one aggregation pass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BLANK = r"^\s*$"


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULL values and blank text values ('' or white space only).

    One pass computes every count; the wide result row is then unpivoted to one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"n_{f.name}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count(F.when(c.rlike(_BLANK), 1)).alias(f"b_{f.name}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"b_{f.name}"))
    wide = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col("_rows").alias("rows"),
                 F.col(f"n_{f.name}").alias("nulls"), F.col(f"b_{f.name}").alias("blanks"))
        for f in df.schema.fields
    ]))
    return wide.select(stacked.alias("s")).select("s.*")
