"""UTC date arithmetic and RFC 3339 formatting and parsing, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    lit,
    octet_length,
    pmod,
    reflect,
    replace,
    timestamp_micros,
    unix_micros,
    when,
)

from topicmill.functions.numbers import trunc_div, floor_div
from topicmill.functions.text import byte_slice

# Time units in microseconds.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The wire format's sentinel for a missing timestamp, as text and as epoch microseconds.
NULL_TIME_TEXT = "0001-01-01T00:00:00Z"
NULL_TIME_MICROS = -62_135_596_800 * SECOND

_MULTIPLE_OF_FOUR = "(?:[02468][048]|[13579][26])"
_LEAP_YEAR = f"(?:[0-9]{{2}}(?!00){_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)"
_NON_LEAP_MONTH_DAY = (
    "(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])"
    "|(?:0[13-9]|1[0-2])-(?:29|30)"
    "|(?:0[13578]|1[02])-31)"
)
_HOURS_MINUTES = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
# Matches a valid calendar date and time with a UTC offset.
RFC3339_PATTERN = (
    f"(?:[0-9]{{4}}-{_NON_LEAP_MONTH_DAY}|{_LEAP_YEAR}-02-29)"
    rf"T{_HOURS_MINUTES}:[0-5][0-9](?:\.[0-9]+)?(?:Z|[+-]{_HOURS_MINUTES})"
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND_INTERVAL = "INTERVAL '0.000001' SECOND"


def wall_clock() -> Column:
    """Return the time each row is evaluated, unlike ``current_timestamp``, which is fixed per query."""
    return reflect(lit("java.time.Instant"), lit("now")).cast("timestamp")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in signed microseconds."""
    return unix_micros(end) - unix_micros(start)


def time_bucket_index(timestamp: Column | str, bucket_micros: int) -> Column:
    """Return the index of the timestamp's ``bucket_micros``-wide bucket, counted from the epoch."""
    return floor_div(unix_micros(timestamp), bucket_micros)


def time_bucket_start(timestamp: Column | str, bucket_micros: int) -> Column:
    """Round the timestamp down to a multiple of ``bucket_micros`` microseconds."""
    return timestamp_micros(time_bucket_index(timestamp, bucket_micros) * bucket_micros)


def utc_day(timestamp: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def utc_hour_of_day(timestamp: Column | str) -> Column:
    """Return the timestamp's hour in UTC, from 0 to 23."""
    return pmod(time_bucket_index(timestamp, HOUR), lit(24)).cast("int")


def format_rfc3339(timestamp: Column) -> Column:
    """Format a timestamp in UTC without trailing fractional zeros, e.g. ``2025-03-03T08:00:00.25Z``."""
    utc_datetime = expr(_EPOCH) + expr(_MICROSECOND_INTERVAL) * unix_micros(timestamp)
    return concat(replace(utc_datetime.cast("string"), lit(" "), lit("T")), lit("Z"))


def parse_rfc3339_micros(text: Column) -> Column:
    """Parse text matching ``RFC3339_PATTERN`` into epoch microseconds, or null for empty text.

    The UTC offset is applied manually because a cast rejects offsets beyond 18 hours.
    """
    is_utc = text.endswith("Z")
    local_datetime = byte_slice(
        text, 1, octet_length(text) - when(is_utc, 1).otherwise(6)
    )
    utc_offset = when(is_utc, expr("INTERVAL '0:00' HOUR TO MINUTE")).when(
        text != "", byte_slice(text, -6, 6).try_cast("interval hour to minute")
    )
    return trunc_div(
        local_datetime.try_cast("timestamp_ntz") - expr(_EPOCH) - utc_offset,
        expr(_MICROSECOND_INTERVAL),
    )
