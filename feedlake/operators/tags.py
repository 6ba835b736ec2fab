"""Tag lists: comma-separated text split into trimmed tags."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, including Unicode spaces.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def split_tags(c) -> Column:
    """Split a tag list at commas, trim each piece of white space and drop empty pieces.

    NULL gives an empty array. Case and Unicode form are kept.
    """
    col = F.col(c) if isinstance(c, str) else c
    pieces = F.transform(F.split(F.coalesce(col, F.lit("")), ","), lambda t: F.regexp_replace(t, _EDGE_SPACE, ""))
    return F.filter(pieces, lambda t: t != "")
