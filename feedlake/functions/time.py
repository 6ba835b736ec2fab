"""UTC time helpers that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(c) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_trunc(c, unit_seconds: int) -> Column:
    """Truncate a timestamp to a whole number of UTC seconds (60 gives the minute)."""
    micros = F.unix_micros(_col(c))
    step = F.lit(unit_seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def parse_utc_seconds(c) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' text written in UTC to a timestamp; bad text gives NULL."""
    text = F.concat(_col(c), F.lit(" +0000"))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss Z"))


def utc_stamp(c) -> Column:
    """Render a timestamp as ``yyyyMMdd'T'HHmmss`` in UTC, computed from the instant itself, so that an hour
    repeated by the session's time zone makes no difference."""
    second = F.pmod(F.floor(F.unix_micros(_col(c)) / F.lit(1_000_000)), F.lit(86_400))
    two = lambda x: F.lpad(F.floor(x).cast("string"), 2, "0")
    return F.concat(F.date_format(utc_date(c), "yyyyMMdd"), F.lit("T"), two(second / 3600), two(second % 3600 / 60), two(second % 60))


def object_time_text(object_key) -> Column:
    """The arrival second written in an archive object key, between the last '/' and '.json'."""
    name = F.substring_index(_col(object_key), "/", -1)
    return F.regexp_replace(name, r"\.json$", "")


def object_arrival_ts(object_key) -> Column:
    """The arrival second of an archive object key as a UTC timestamp.

    Both namings are read: ``2026-03-05 07:08:09.json`` and ``20260305T070809-p0-o17.json``.
    """
    stamp = F.concat(F.substring(object_time_text(object_key), 1, 15), F.lit(" +0000"))
    return F.coalesce(parse_utc_seconds(object_time_text(object_key)),
                      F.try_to_timestamp(stamp, F.lit("yyyyMMdd'T'HHmmss Z")))
