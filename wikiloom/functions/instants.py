"""Timestamp parsing and bucketing in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    left,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    rpad,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
    when,
    zeroifnull,
)

MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400

# A calendar date with optional time, fraction and offset, with or without separators.
_ISO_8601 = (
    r"\A(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[Tt ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)
# The common format, which Spark can cast without normalization.
_FULL_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_RFC_3339 = rf"\A\d{{4}}-\d\d-\d\d[Tt]{_HOUR_MINUTE_PATTERN}:(?:[0-5]\d|60)(?:\.\d+)?(?:[Zz]|[+-]{_HOUR_MINUTE_PATTERN})\z"


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 string as a timestamp, assuming UTC if it has no offset; null if invalid.

    A plain cast would also accept a bare year or time of day, and assume the session time zone.
    """
    extended_format = regexp_replace(text, _ISO_8601, "$1-$2-$3T$4:$5:$6.$7$8")
    zero_filled = regexp_replace(extended_format, r"([T:.])(?!\d)", r"$1\00")
    with_offset = regexp_replace(zero_filled, r"(\.\d+)\z", "$1Z")
    normalized = when(text.rlike(_FULL_TIMESTAMP_PATTERN), text).when(
        text.rlike(_ISO_8601), with_offset
    )
    return normalized.try_cast("timestamp")


def parse_rfc_3339(text: Column) -> Column:
    """Parse a strict RFC 3339 date-time as a timestamp; return null for any other string.

    Fractions are truncated to microseconds, and a leap second maps to the following second.
    """

    def extract_int(pattern: str) -> Column:
        return zeroifnull(regexp_extract(text, pattern, 1).try_cast("long"))

    epoch_days = unix_date(left(text, lit(10)).try_cast("date")).cast("long")
    # Apply the offset manually because a cast rejects offsets greater than 18 hours.
    epoch_hours = (
        24 * epoch_days + extract_int(r"[Tt](\d\d)") - extract_int(r"([+-]\d\d):\d\d\z")
    )
    minutes = (
        extract_int(r":(\d\d)")
        - extract_int(r"\+\d\d:(\d\d)\z")
        + extract_int(r"-\d\d:(\d\d)\z")
    )
    second = extract_int(r":\d\d:(\d\d)")
    epoch_seconds = 60 * (60 * epoch_hours + minutes) + second
    micros = rpad(regexp_extract(text, r"\.(\d+)", 1), 6, "0").try_cast("long")
    is_valid_second = (second < 60) | (epoch_seconds % _SECONDS_PER_DAY == 0)
    instant = timestamp_micros(epoch_seconds * MICROS_PER_SECOND + micros)
    return when(text.rlike(_RFC_3339), when(is_valid_second, instant))


def time_bucket(instant: Column | str, bucket_seconds: int) -> Column:
    """Return the index, counted from the epoch, of the fixed-width bucket containing ``instant``."""
    micros = unix_micros(instant)
    bucket_micros = lit(bucket_seconds * MICROS_PER_SECOND)
    return call_function("div", micros - pmod(micros, bucket_micros), bucket_micros)


def utc_day(instant: Column | str) -> Column:
    return date_from_unix_date(time_bucket(instant, _SECONDS_PER_DAY).cast("int"))


def utc_week(instant: Column | str) -> Column:
    """Return the date of the Monday on or before ``instant``, in UTC."""
    return trunc(utc_day(instant), "week")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)
