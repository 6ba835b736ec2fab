"""Reference SQL (DuckDB dialect) stating what several queries return, over the raw tables
registered as views under their own names. Tests run each statement and compare it with the
Spark query of the same name."""

from feedlake.functions.cleaning import MULTI_VIDEO_LABEL, NO_TAGS_MARKER, SAVE_PREFIX, USER_INFO_ERROR
from feedlake.schema import KEYED_FIELDS, PIN_FIELDS

_PATTERN = "^([0-9]+)(?:[.]([0-9]+))?([kM]?)$"


def _follower_count(expr: str) -> str:
    t = f"trim({expr})"
    whole = f"regexp_extract({t}, '{_PATTERN}', 1)"
    frac = f"regexp_extract({t}, '{_PATTERN}', 2)"
    suffix = f"regexp_extract({t}, '{_PATTERN}', 3)"
    whole_trim = f"(CASE WHEN ltrim({whole}, '0') = '' THEN '0' ELSE ltrim({whole}, '0') END)"
    digits = f"(CASE {suffix} WHEN 'k' THEN 3 WHEN 'M' THEN 6 ELSE 0 END)"
    mult = f"(CASE {suffix} WHEN 'k' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1 END)"
    frac_val = f"(CASE WHEN {digits} > 0 THEN CAST(substr({frac} || '000000', 1, {digits}) AS BIGINT) ELSE 0 END)"
    total = f"(TRY_CAST({whole_trim} AS BIGINT) * {mult} + {frac_val})"
    return (
        f"(CASE WHEN {t} = '{USER_INFO_ERROR}' THEN 0 "
        f"WHEN regexp_matches({t}, '{_PATTERN}') AND length({whole_trim}) <= 10 AND {total} <= 2147483647 "
        f"THEN CAST({total} AS INTEGER) END)"
    )


def _folded(expr: str) -> str:
    return f"(CASE WHEN {expr} = '{MULTI_VIDEO_LABEL}' THEN 'video' ELSE {expr} END)"


def _clean_columns(src: str = "") -> str:
    p = f"{src}." if src else ""
    folded = _folded(f"{p}is_image_or_video")
    return ", ".join([
        f"{p}category AS category", f"{p}unique_id AS unique_id", f"{p}title AS title",
        f"{p}description AS description",
        f"{_follower_count(p + 'follower_count')} AS follower_count",
        f"replace({p}tag_list, '{NO_TAGS_MARKER}', '') AS tag_list",
        f"{folded} AS is_image_or_video",
        f"(CASE WHEN {folded} = 'video' THEN true WHEN {folded} = 'image' THEN false END) AS is_video",
        f"{p}image_src AS image_src", f"{p}downloaded AS downloaded",
        f"replace({p}save_location, '{SAVE_PREFIX}', '') AS save_location",
    ])


CATEGORY_FOLLOWER_COUNTS = "SELECT follower_count AS travel_follower_count FROM pin_serving WHERE category = 'travel'"

FOLLOWERS_BY_CATEGORY = """
SELECT category, count(*) AS pins, count(follower_count) AS counted,
  CAST(sum(follower_count) AS BIGINT) AS total, CAST(avg(follower_count) AS DOUBLE) AS mean,
  max(follower_count) AS max_followers
FROM pin_serving GROUP BY category
"""

MEDIA_MIX_BY_CATEGORY = """
SELECT category, is_video, count(*) AS pins,
  CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY category) AS share
FROM pin_serving GROUP BY category, is_video
"""

TOP_PINS_BY_FOLLOWERS = """
SELECT category, CAST(rank AS INTEGER) AS rank, unique_id, follower_count FROM (
  SELECT category, unique_id, follower_count,
    row_number() OVER (PARTITION BY category ORDER BY follower_count DESC, unique_id ASC) AS rank
  FROM pin_serving WHERE follower_count IS NOT NULL AND category IS NOT NULL
) WHERE rank <= 10
"""

KEYED_TABLE_READ = "SELECT " + ", ".join(KEYED_FIELDS) + " FROM pin_serving"

CLEAN_PIN_RECORDS = f"SELECT {_clean_columns()} FROM pin_source"

UNPARSED_FOLLOWER_VALUES = f"""
SELECT follower_count AS raw_value, count(*) AS rows FROM pin_source
WHERE follower_count IS NOT NULL AND {_follower_count('follower_count')} IS NULL
GROUP BY follower_count
"""

DISTINCT_CLEANED_VALUES = f"""
WITH c AS (SELECT {_clean_columns()} FROM pin_source)
SELECT DISTINCT 'follower_count' AS column_name, CAST(follower_count AS VARCHAR) AS value FROM c
UNION SELECT DISTINCT 'is_image_or_video', is_image_or_video FROM c
UNION SELECT DISTINCT 'tag_list', tag_list FROM c
"""

_SOURCE_COLS = ", ".join(PIN_FIELDS)

SOURCE_EXTRACT = f"SELECT {_SOURCE_COLS} FROM pin_source"

PREVIEW_ROWS = f"""
WITH f AS (SELECT * FROM pin_source ORDER BY "index" LIMIT 20)
SELECT 'raw' AS stage, "index", follower_count, is_image_or_video, tag_list, save_location FROM f
UNION ALL
SELECT 'clean', "index", CAST({_follower_count('follower_count')} AS VARCHAR), {_folded('is_image_or_video')},
  replace(tag_list, '{NO_TAGS_MARKER}', ''), replace(save_location, '{SAVE_PREFIX}', '') FROM f
"""

ROW_AT_POSITION = f'SELECT {_SOURCE_COLS} FROM pin_source ORDER BY "index" LIMIT 1 OFFSET 0'

SAMPLE_SOURCE_ROWS = f"""
WITH d AS (
  SELECT i AS draw, CAST('0x' || substr(md5('100:' || CAST(i AS VARCHAR)), 1, 8) AS BIGINT) % 11001 AS position
  FROM range(1000) t(i)
), s AS (SELECT *, row_number() OVER (ORDER BY "index") - 1 AS position FROM pin_source)
SELECT d.draw, d.position, {", ".join("s." + c for c in PIN_FIELDS)} FROM d JOIN s ON d.position = s.position
"""

_CONTENT = [c for c in PIN_FIELDS if c not in ("index", "unique_id")]

SOURCE_DUPLICATE_PINS = f"""
SELECT g.unique_id, g.rows, g.first_index, g.last_index,
  (SELECT count(*) FROM (SELECT DISTINCT {", ".join(_CONTENT)} FROM pin_source s2
     WHERE s2.unique_id = g.unique_id)) = 1 AS same_content
FROM (SELECT unique_id, count(*) AS rows, min("index") AS first_index, max("index") AS last_index
      FROM pin_source GROUP BY unique_id HAVING count(*) >= 2) g
"""

_SERVING_TEXT = {"unique_id", "category", "title", "description", "tag_list", "is_image_or_video",
                 "image_src", "save_location"}
SERVING_NULL_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    + (f"count(*) FILTER (WHERE regexp_matches({c}, '^\\s*$')) AS blanks" if c in _SERVING_TEXT
       else "CAST(0 AS BIGINT) AS blanks")
    + " FROM pin_serving"
    for c in ["unique_id", "category", "title", "description", "follower_count", "tag_list",
              "is_image_or_video", "is_video", "image_src", "downloaded", "save_location", "arrival_ts",
              "src_partition", "seq"]
)

_ARRIVAL = "strptime(regexp_replace(regexp_extract(object_key, '([^/]*)$', 1), '\\.json$', ''), '%Y-%m-%d %H:%M:%S')"

ARCHIVE_LATE_STORES = f"""
WITH a AS (SELECT object_key, last_modified, {_ARRIVAL} AS arrival FROM pin_archive)
SELECT object_key, CAST(arrival AS DATE) AS arrival_date,
  CAST(timezone('UTC', last_modified) AS DATE) AS stored_date,
  (epoch_us(last_modified) - epoch_us(timezone('UTC', arrival))) / 1e6 AS delay_seconds
FROM a WHERE epoch_us(last_modified) - epoch_us(timezone('UTC', arrival)) > 3600 * 1e6
"""

_DISTINCT_MESSAGES = """(SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS rn FROM pin_messages) WHERE rn = 1)"""

SAME_SECOND_ARRIVALS = f"""
SELECT date_trunc('second', "timestamp") AS arrival_second, count(*) AS messages, count(*) - 1 AS lost
FROM {_DISTINCT_MESSAGES} m GROUP BY 1 HAVING count(*) >= 2
"""

REPEATED_ENVELOPES = """
SELECT "partition", "offset", count(*) AS copies,
  count(DISTINCT coalesce(hex("key"), 'null') || '|' || coalesce(hex("value"), 'null') || '|'
        || coalesce(topic, 'null') || '|' || coalesce(CAST("timestamp" AS VARCHAR), 'null') || '|'
        || coalesce(CAST("timestampType" AS VARCHAR), 'null')) = 1 AS identical
FROM pin_messages GROUP BY "partition", "offset" HAVING count(*) > 1
"""

LATE_MESSAGES = f"""
SELECT "partition", "offset", "timestamp", (epoch_us(prior) - epoch_us("timestamp")) / 1e6 AS lateness_seconds
FROM (SELECT "partition", "offset", "timestamp",
        max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM {_DISTINCT_MESSAGES} m)
WHERE prior > "timestamp"
"""

MESSAGE_RATE_PER_MINUTE = f"""
SELECT "partition", date_trunc('minute', "timestamp") AS minute, count(*) AS messages,
  CAST(sum(coalesce(octet_length("value"), 0)) AS BIGINT) AS bytes
FROM {_DISTINCT_MESSAGES} m GROUP BY 1, 2
"""


def _text_field(f: str) -> str:
    jt = f"json_type(e, '$.{f}')"
    return f"(CASE WHEN {jt} IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(e, '$.{f}') END)"


def _int_field(f: str, typ: str) -> str:
    jt = f"json_type(e, '$.{f}')"
    s = f"json_extract_string(e, '$.{f}')"
    d = f"TRY_CAST({s} AS DOUBLE)"
    return (
        f"(CASE WHEN {jt} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({s} AS {typ}) "
        f"WHEN {jt} = 'DOUBLE' AND {d} = floor({d}) THEN TRY_CAST({d} AS {typ}) "
        f"WHEN {jt} = 'VARCHAR' AND regexp_matches({s}, '^[+-]?[0-9]+$') THEN TRY_CAST({s} AS {typ}) END)"
    )


_COERCED = ", ".join(
    (_int_field(f, "BIGINT" if f == "index" else "INTEGER") if f in ("index", "downloaded") else _text_field(f))
    + f" AS {f}" for f in PIN_FIELDS
)
_ERRORS = "list_filter([" + ", ".join(f"CASE WHEN {f} IS NULL THEN '{f}' END" for f in PIN_FIELDS) + "], lambda x: x IS NOT NULL)"

# Judged topic records: one row per record of every distinct message (unparseable text gives one
# row with pos NULL; a non-object array element is not_an_object; [] gives none).
JUDGED_MESSAGES = f"""
WITH msgs AS (
  SELECT "partition", "offset", "timestamp" AS arrival_ts, CAST(decode("value") AS VARCHAR) AS txt
  FROM {_DISTINCT_MESSAGES} m
), parsed AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN CAST(txt AS JSON) END AS j FROM msgs
), elems AS (
  SELECT "partition", "offset", arrival_ts, 0 AS pos, j AS e, 'record' AS kind FROM parsed WHERE json_type(j) = 'OBJECT'
  UNION ALL
  SELECT m."partition", m."offset", m.arrival_ts, CAST(g.p AS INTEGER), json_extract(m.j, '$[' || CAST(g.p AS VARCHAR) || ']'),
    CASE WHEN json_type(json_extract(m.j, '$[' || CAST(g.p AS VARCHAR) || ']')) = 'OBJECT' THEN 'record' ELSE 'not_an_object' END
  FROM parsed m, LATERAL (SELECT unnest(range(CAST(json_array_length(m.j) AS BIGINT))) AS p) g WHERE json_type(m.j) = 'ARRAY'
  UNION ALL
  SELECT "partition", "offset", arrival_ts, NULL, NULL, 'unparseable' FROM parsed
  WHERE j IS NULL OR json_type(j) NOT IN ('OBJECT', 'ARRAY')
), fields AS (
  SELECT "partition", "offset", arrival_ts, pos, kind, {_COERCED} FROM elems
), judged AS (
  SELECT *, CASE kind WHEN 'unparseable' THEN ['unparseable'] WHEN 'not_an_object' THEN ['not_an_object']
    ELSE {_ERRORS} END AS errors FROM fields
), accepted AS (
  SELECT "partition", "offset", pos, arrival_ts, {_clean_columns()} FROM judged WHERE len(errors) = 0
)
"""

VALIDATE_MESSAGES = JUDGED_MESSAGES + """
SELECT "partition", "offset", CAST(pos AS INTEGER) AS pos, len(errors) = 0 AS accepted, errors FROM judged
"""

REJECT_ACCOUNTING = JUDGED_MESSAGES + """
, per_date AS (
  SELECT CAST(timezone('UTC', arrival_ts) AS DATE) AS arrival_date, count(*) AS records,
    count(*) FILTER (WHERE len(errors) = 0) AS accepted, count(*) FILTER (WHERE len(errors) > 0) AS rejected,
    count(*) FILTER (WHERE errors = ['unparseable']) AS unparseable
  FROM judged GROUP BY 1
), msg_dates AS (
  SELECT CAST(timezone('UTC', arrival_ts) AS DATE) AS arrival_date, count(*) AS messages,
    count(*) FILTER (WHERE json_type(j) = 'ARRAY' AND json_array_length(j) = 0) AS empty_arrays
  FROM parsed GROUP BY 1
)
SELECT m.arrival_date, m.messages, coalesce(p.records, 0) AS records, coalesce(p.accepted, 0) AS accepted,
  coalesce(p.rejected, 0) AS rejected, coalesce(p.unparseable, 0) AS unparseable, m.empty_arrays
FROM msg_dates m LEFT JOIN per_date p ON m.arrival_date = p.arrival_date
"""

TOPIC_RELATIONAL_ROWS = JUDGED_MESSAGES + "SELECT * FROM accepted"

DAILY_ARRIVALS = JUDGED_MESSAGES + """
SELECT CAST(timezone('UTC', arrival_ts) AS DATE) AS arrival_date, category, count(*) AS records,
  count(DISTINCT unique_id) AS pins FROM accepted GROUP BY 1, 2
"""

STREAM_DAILY_CATEGORY_COUNTS = JUDGED_MESSAGES + """
SELECT CAST(timezone('UTC', arrival_ts) AS DATE) AS arrival_date, category, count(*) AS records
FROM accepted GROUP BY 1, 2
"""

LATEST_PIN_PER_KEY = JUDGED_MESSAGES + """
SELECT category, unique_id, title, description, follower_count, tag_list, is_image_or_video, is_video,
  image_src, downloaded, save_location, arrival_ts, "partition" AS src_partition, "offset" AS seq
FROM (SELECT *, row_number() OVER (PARTITION BY unique_id
        ORDER BY arrival_ts DESC, "partition" DESC, "offset" DESC, pos DESC) AS rn FROM accepted)
WHERE rn = 1
"""
