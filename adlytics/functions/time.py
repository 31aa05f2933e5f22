"""Time expressions that do not depend on the session time zone.

Days and labels are computed from epoch numbers by arithmetic, so a job gives
the same UTC dates whatever ``spark.sql.session.timeZone`` is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
# Largest magnitudes that still fit a microsecond timestamp.
MAX_EPOCH_SECONDS = 9_223_372_036_854
MAX_EPOCH_MILLIS = 9_223_372_036_854_775


def is_integer_text(c: Column) -> Column:
    """True when the text is an optional minus sign followed by digits."""
    return F.coalesce(c.rlike(r"^-?[0-9]+\z"), F.lit(False))


def epoch_day_string(epoch_ms: Column) -> Column:
    """UTC calendar day of an epoch-milliseconds value, as ``yyyy-MM-dd``."""
    day = F.floor(epoch_ms / F.lit(MS_PER_DAY)).cast("int")
    return F.date_from_unix_date(day).cast("string")


def utc_datetime_string(epoch_ms: Column) -> Column:
    """UTC time of an epoch-milliseconds value, as ``yyyy-MM-dd HH:mm:ss``."""
    secs = F.floor(epoch_ms / F.lit(1000))
    day = F.floor(secs / F.lit(86_400))
    sod = (secs - day * F.lit(86_400)).cast("int")
    return F.format_string(
        "%s %02d:%02d:%02d",
        F.date_from_unix_date(day.cast("int")).cast("string"),
        (sod / 3600).cast("int"),
        ((sod % 3600) / 60).cast("int"),
        sod % 60,
    )


def floor_to_multiple(value: Column, width: int) -> Column:
    """Largest multiple of ``width`` not above ``value`` (for time buckets)."""
    return F.floor(value / F.lit(width)).cast("bigint") * F.lit(width)


def existing_date(text: Column) -> Column:
    """The date that ``yyyy-MM-dd`` names; NULL for other text and for days no calendar has."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def existing_time(text: Column) -> Column:
    """The UTC time that ``yyyy-MM-dd HH:mm:ss`` names; NULL for other text and for times that don't exist."""
    shape = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
    return F.when(text.rlike(shape), F.concat(text, F.lit("Z")).try_cast("timestamp"))
