"""Text rules: Unicode trimming, action normalisation, title words, ISO times."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing run of Unicode white space (space, tab, newline, no-break
# space and the like); (?U) makes \s follow the Unicode definition.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_SPACE_RUN = r"(?U)\s+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces stay."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def normalize_action(c, null_action: str = "none") -> Column:
    """Null becomes ``null_action``; otherwise trim Unicode white space and
    lower-case.  Idempotent."""
    return F.lower(trim_unicode(F.coalesce(_col(c), F.lit(null_action))))


def title_words(c, min_length: int = 4) -> Column:
    """Words of a title with at least ``min_length`` characters, lower-cased,
    in order and with repeats.  Words are split on runs of white space and
    punctuation stays part of a word."""
    words = F.split(_col(c), _SPACE_RUN)
    return F.transform(F.filter(words, lambda w: F.length(w) >= min_length),
                       lambda w: F.lower(w))


def iso_utc_text(ts) -> Column:
    """A timestamp as UTC ISO-8601 text with six fraction digits and a ``Z``.

    Built from the epoch microseconds with integer arithmetic only (the
    calendar day via a DATE, which renders without any zone), so the text is
    the same under every session time zone, daylight-saving gaps included.
    """
    micros = F.unix_micros(_col(ts))
    day_us = F.lit(86_400_000_000)
    days = F.floor(micros / day_us)
    of_day = micros - days * day_us

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(
        F.date_from_unix_date(days.cast("int")).cast("string"), F.lit("T"),
        two(F.floor(of_day / 3_600_000_000)), F.lit(":"),
        two(F.floor(of_day / 60_000_000) % 60), F.lit(":"),
        two(F.floor(of_day / 1_000_000) % 60), F.lit("."),
        F.lpad((of_day % 1_000_000).cast("string"), 6, "0"), F.lit("Z"))
