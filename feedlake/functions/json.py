"""JSON encoding and flattening of pin records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.schema import PIN_FIELDS

# Escape every non-ASCII character as \\uXXXX and keep NULL fields as JSON null.
ASCII_JSON_OPTIONS = {"writeNonAsciiCharacterAsCodePoint": "true", "ignoreNullFields": "false"}


def json_encode(fields: list[str] | None = None) -> Column:
    """Serialize the named columns as one pure-ASCII JSON object."""
    fields = fields or PIN_FIELDS
    return F.to_json(F.struct(*[F.col(f) for f in fields]), ASCII_JSON_OPTIONS)


def _leaves(schema: T.StructType, prefix: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    out: list[tuple[str, ...]] = []
    for field in schema.fields:
        path = prefix + (field.name,)
        if isinstance(field.dataType, T.StructType) and field.dataType.fields:
            out.extend(_leaves(field.dataType, path))
        else:
            out.append(path)
    return out


def json_flatten(df: DataFrame) -> DataFrame:
    """Flatten nested struct columns to dotted top-level names; lists stay as they are.

    ``{"a": {"b": 1, "c": {"d": "x"}}, "l": [1, 2]}`` gives columns ``a.b``, ``a.c.d`` and ``l``.
    One projection of aliased leaves, computed from the schema alone.
    """
    cols = []
    for path in _leaves(df.schema):
        ref = F.col(".".join(f"`{p.replace('`', '``')}`" for p in path))
        cols.append(ref.alias(".".join(path)))
    return df.select(*cols)
