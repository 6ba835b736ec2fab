"""Decode messages into pin records and judge them against the 11 required fields.

A message value is parsed once into Spark's VARIANT type with ``try_parse_json``. A JSON object is
one record (position 0); a JSON array gives one record per element; ``[]`` gives none. Anything that
is not JSON, truncated, NULL or a bare scalar is *unparseable*. Fields are looked up by exact name
and their JSON types read with ``schema_of_variant``, so no Python code runs per row.

Two readings of each field come out of the same parse:

- the *raw* reading: text fields take JSON strings as they are and JSON numbers as their decimal
  text; ``index`` and ``downloaded`` take JSON integers only; any other JSON type gives NULL;
- the *coerced* reading used for validation: integer fields also take numbers with a zero fraction
  and strings of an optional sign and ASCII digits ('1' is 1, 'yes' fails).

A record is accepted when every coerced field is present and not NULL. ``errors`` names the failing
fields in the order of :data:`feedlake.schema.PIN_FIELDS`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.schema import INT_FIELDS, MESSAGE_KEY, PIN_FIELDS, TEXT_FIELDS

UNPARSEABLE = "unparseable"
NOT_AN_OBJECT = "not_an_object"

_OBJECT_TEXT = r"^\s*\{"
_INT_TEXT = r"^[+-]?[0-9]+\z"


def decode_envelope(df: DataFrame) -> DataFrame:
    """Decode the envelope's binary ``key`` and ``value`` to UTF-8 text, keeping the other columns."""
    cols = [F.col(c) for c in df.columns if c not in ("key", "value")]
    return df.select(*cols, F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per message identity; repeated envelope rows are copies and count once."""
    return df.dropDuplicates(MESSAGE_KEY)


def is_number(ftype: Column) -> Column:
    return ftype.isin("BIGINT", "DOUBLE") | ftype.startswith("DECIMAL")


def _raw_text(fv: Column, ftype: Column) -> Column:
    return F.when((ftype == "STRING") | is_number(ftype), F.try_variant_get(fv, "$", "string"))


def _raw_int(fv: Column, ftype: Column, spark_type: str) -> Column:
    return F.when(ftype == "BIGINT", F.try_variant_get(fv, "$", spark_type))


def _coerced_int(fv: Column, ftype: Column, spark_type: str) -> Column:
    dec = F.try_variant_get(fv, "$", "decimal(38,18)")
    dbl = F.try_variant_get(fv, "$", "double")
    text = F.try_variant_get(fv, "$", "string")
    return (
        F.when(ftype == "BIGINT", F.try_variant_get(fv, "$", spark_type))
        .when(ftype.startswith("DECIMAL") & (dec == F.floor(dec)), dec.try_cast(spark_type))
        .when((ftype == "DOUBLE") & (dbl == F.floor(dbl)), dbl.try_cast(spark_type))
        .when((ftype == "STRING") & text.rlike(_INT_TEXT), text.try_cast(spark_type))
    )


def parse_whole(df: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """``keep`` with the text as ``_text`` and its JSON value as ``_v``, NULL unless all of the text is one value."""
    text = F.col(text_col)
    # The parser stops after the first value. With the text between a bracket and its own hash, anything behind
    # that value leaves the array without its hash as second and last element.
    closed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))
    staged = df.select(*[F.col(k) for k in keep], text.alias("_text"),
                       F.try_variant_get(closed, "$", "array<variant>").alias("_whole"))
    whole = (F.size("_whole") == 2) & F.try_variant_get(F.get("_whole", F.lit(1)), "$", "bigint").eqNullSafe(F.xxhash64("_text"))
    return staged.select(*keep, "_text", F.when(whole, F.get("_whole", F.lit(0))).alias("_v"))


def judge_records(df: DataFrame, text_col: str, keep: list[str], include_empty: bool = False) -> DataFrame:
    """Split each JSON text into records and judge each one.

    Returns ``keep`` columns plus ``pos`` (NULL for unparseable text), ``is_record`` (the element
    is a JSON object), ``errors``, ``accepted``, the coerced pin fields under their own names and the
    raw readings as ``raw_<field>``. Unused columns are pruned by the optimizer.

    With ``include_empty`` an empty array gives one marker row (``is_empty`` true, ``pos`` NULL)
    so that accounting can count it; otherwise it gives no row.
    """
    staged = parse_whole(df, text_col, keep)
    staged = staged.select(
        *keep, "_text", "_v", F.try_variant_get("_v", "$", "array<variant>").alias("_arr")
    )
    top_object = F.col("_v").isNotNull() & F.col("_arr").isNull() & F.col("_text").rlike(_OBJECT_TEXT)
    unparseable = F.col("_arr").isNull() & ~top_object
    elements = (
        F.when(F.col("_arr").isNotNull(), F.col("_arr"))
        .when(top_object, F.array(F.col("_v")))
        .otherwise(F.array(F.lit(None).cast("variant")))
    )
    exploded = staged.select(
        *keep,
        unparseable.alias("_unparseable"),
        F.col("_arr").isNotNull().alias("_from_array"),
        F.posexplode_outer(elements).alias("_pos", "_e"),
    )
    exploded = exploded.withColumn("_empty", F.col("_from_array") & F.col("_pos").isNull())
    if not include_empty:
        exploded = exploded.where(~F.col("_empty"))
    is_record = (
        F.when(F.col("_unparseable"), F.lit(False))
        .when(F.col("_empty"), F.lit(False))
        .when(F.col("_from_array"), F.schema_of_variant("_e").startswith("OBJECT"))
        .otherwise(F.lit(True))
    )
    fields = exploded.select(
        *keep,
        F.when(~F.col("_unparseable"), F.col("_pos").cast("int")).alias("pos"),
        F.col("_unparseable"), F.col("_empty"),
        is_record.alias("is_record"),
        *[F.when(is_record, F.variant_get("_e", f"$.{f}", "variant")).alias(f"_fv_{f}") for f in PIN_FIELDS],
    )
    typed = fields.select(
        *keep, "pos", "_unparseable", "_empty", "is_record",
        *[F.col(f"_fv_{f}") for f in PIN_FIELDS],
        *[F.schema_of_variant(f"_fv_{f}").alias(f"_ft_{f}") for f in PIN_FIELDS],
    )
    read = []
    for f in PIN_FIELDS:
        fv, ft = F.col(f"_fv_{f}"), F.col(f"_ft_{f}")
        if f in INT_FIELDS:
            read.append(_raw_int(fv, ft, INT_FIELDS[f]).alias(f"raw_{f}"))
            read.append(_coerced_int(fv, ft, INT_FIELDS[f]).alias(f))
        else:
            read.append(_raw_text(fv, ft).alias(f))
    # The optimizer copies a column's expression into every filter on it, but not through a generator. So the readings
    # pass one, as an array of a single struct, and each field is read once however its record is judged.
    valued = typed.select(*keep, "pos", "_unparseable", "_empty", "is_record", F.inline(F.array(F.struct(*read))))
    valued = valued.withColumns({f"raw_{f}": F.col(f) for f in TEXT_FIELDS})
    field_errors = F.filter(
        F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in PIN_FIELDS]), lambda x: x.isNotNull()
    )
    errors = (
        F.when(F.col("_unparseable"), F.array(F.lit(UNPARSEABLE)))
        .when(F.col("_empty"), F.array().cast("array<string>"))
        .when(~F.col("is_record"), F.array(F.lit(NOT_AN_OBJECT)))
        .otherwise(field_errors)
    )
    return valued.select(
        *keep, "pos", "is_record", F.col("_empty").alias("is_empty"), errors.alias("errors"),
        *[F.col(f"raw_{f}") for f in PIN_FIELDS], *[F.col(f) for f in PIN_FIELDS],
    ).withColumn("accepted", (F.size("errors") == 0) & ~F.col("is_empty"))


def raw_records(judged: DataFrame, keep: list[str]) -> DataFrame:
    """Records as parsed (JSON objects only), with the raw field readings under their own names."""
    return judged.where("is_record").select(
        *keep, "pos", *[F.col(f"raw_{f}").alias(f) for f in PIN_FIELDS]
    )


def accepted_records(judged: DataFrame, keep: list[str]) -> DataFrame:
    """Accepted records with their coerced fields."""
    return judged.where("accepted").select(*keep, "pos", *PIN_FIELDS)


__all__ = [
    "decode_envelope", "distinct_messages", "judge_records", "raw_records", "accepted_records",
    "UNPARSEABLE", "NOT_AN_OBJECT", "TEXT_FIELDS",
]
