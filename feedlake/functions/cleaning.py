"""The pin cleaning rules, as column expressions.

Every rule is a built-in Spark expression, so cleaning stays inside whole-stage code generation and
works unchanged on batch and streaming frames. NULL stays NULL in every rule.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.schema import CLEAN_FIELDS

# Text the source writes when it could not read a poster's follower count; it means 0.
USER_INFO_ERROR = "User Info Error"
# Media label that is folded into plain "video".
MULTI_VIDEO_LABEL = "multi-video(story page format)"
# Prefix the source puts in front of every save path.
SAVE_PREFIX = "Local save in "
# The source's "no tags" marker, spelled with commas between its letters.
NO_TAGS_MARKER = "N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e"

# Digits, an optional fraction and an optional case-sensitive k (thousands) or M (millions).
_COUNT_PATTERN = r"^([0-9]+)(?:[.]([0-9]+))?([kM]?)\z"
_INT_MAX = 2147483647


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_follower_count(c) -> Column:
    """Parse follower-count text such as '25', '136k', '1.5k' or '5M' to an int.

    The text is trimmed; 'User Info Error' gives 0. Otherwise the value is
    floor(number x multiplier), computed exactly on the digit strings: the integer part times the
    multiplier plus the leading fraction digits the multiplier shifts past the point. Text that does
    not match, and values above the int range, give NULL.
    """
    t = F.trim(_col(c))
    whole = F.regexp_extract(t, _COUNT_PATTERN, 1)
    frac = F.regexp_extract(t, _COUNT_PATTERN, 2)
    suffix = F.regexp_extract(t, _COUNT_PATTERN, 3)
    digits = F.when(suffix == "k", 3).when(suffix == "M", 6).otherwise(0)
    mult = F.when(suffix == "k", F.lit(1000)).when(suffix == "M", F.lit(1000000)).otherwise(1)
    whole_trim = F.regexp_replace(whole, "^0+(?=[0-9])", "")
    frac_part = F.when(digits > 0, F.rpad(frac, 6, "0").substr(F.lit(1), digits))
    frac_value = F.coalesce(frac_part.try_cast("bigint"), F.lit(0).cast("bigint"))
    total = whole_trim.try_cast("bigint") * mult.cast("bigint") + frac_value
    parsed = F.when(
        t.rlike(_COUNT_PATTERN) & (F.length(whole_trim) <= 10) & (total <= _INT_MAX),
        total.try_cast("int"),
    )
    return F.when(t == USER_INFO_ERROR, F.lit(0)).otherwise(parsed)


def normalize_media_type(c) -> Column:
    """Fold the exact multi-video label into 'video'; leave every other value unchanged."""
    m = _col(c)
    return F.when(m == MULTI_VIDEO_LABEL, F.lit("video")).otherwise(m)


def media_flag(c) -> Column:
    """True for 'video', false for 'image' (exact text, after folding), otherwise NULL."""
    m = normalize_media_type(c)
    return F.when(m == "video", F.lit(True)).when(m == "image", F.lit(False))


def strip_save_location(c) -> Column:
    """Remove every occurrence of the 'Local save in ' prefix, leaving the path."""
    return F.replace(_col(c), F.lit(SAVE_PREFIX), F.lit(""))


def blank_missing_tags(c) -> Column:
    """Remove every occurrence of the no-tags marker, leaving '' rather than NULL."""
    return F.replace(_col(c), F.lit(NO_TAGS_MARKER), F.lit(""))


def clean_pins(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Apply all cleaning rules in one projection and drop ``index``.

    ``keep`` names extra columns (positions, arrival times) carried in front of the pin columns.
    Works on batch and streaming frames alike.
    """
    keep = keep or []
    cleaned = {
        "follower_count": parse_follower_count("follower_count"),
        "is_image_or_video": normalize_media_type("is_image_or_video"),
        "is_video": media_flag("is_image_or_video"),
        "save_location": strip_save_location("save_location"),
        "tag_list": blank_missing_tags("tag_list"),
    }
    cols = [F.col(k) for k in keep]
    cols += [cleaned[f].alias(f) if f in cleaned else F.col(f) for f in CLEAN_FIELDS]
    return df.select(*cols)
