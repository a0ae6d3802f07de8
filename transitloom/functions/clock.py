"""Expressions for timetable clock times, dates and timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    from_utc_timestamp,
    lit,
    pmod,
    regexp_extract,
    replace,
    split,
    timestamp_micros,
    to_utc_timestamp,
    try_to_date,
    try_to_timestamp,
    unix_date,
    unix_micros,
    when,
)

from transitloom.functions.numbers import floor_div, floor_to_multiple, truncated_div

# Durations in microseconds, the unit of Spark timestamps.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_CLOCK_TIME = r"\A[0-9]{1,3}:[0-9]{1,3}:[0-9]{1,3}\z"
_STANDARD_CLOCK_TIME = r"\A[0-9]{1,3}:[0-9][0-9]:[0-9][0-9]\z"
_COMPACT_DATE = r"(?U)\A\s*((?!0000)[0-9]{8})\s*\z"
_COMPACT_DATE_TIME = r"\A[0-9]{8}T[0-9]{6}\z"
_DATE_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
_OFFSET = r"(Z|[+-][0-9]{2}:[0-9]{2})"


def is_clock_time(text: Column) -> Column:
    """Check whether `text` consists of three colon-separated groups of one to three digits."""
    return text.rlike(_CLOCK_TIME)


def clock_seconds(text: Column) -> Column:
    """Parse a clock time to seconds into the service day ('25:10:00' is 90600); null if malformed."""
    # Fast path: nearly all times have two-digit minutes and seconds, so parse them as one integer.
    hhmmss = when(text.rlike(_STANDARD_CLOCK_TIME), replace(text, lit(":")).cast("int"))
    hhmm_as_seconds = (
        truncated_div(hhmmss, 10_000) * 3600 + truncated_div(hhmmss, 100) % 100 * 60
    )
    hours, minutes, seconds = (split(text, ":")[part].cast("int") for part in range(3))
    fallback_seconds = when(is_clock_time(text), hours * 3600 + minutes * 60 + seconds)
    return coalesce((hhmm_as_seconds + hhmmss % 100).cast("int"), fallback_seconds)


def clock_text(seconds: Column) -> Column:
    """Format seconds into the service day as 'HH:MM:SS'. Hours may exceed 23."""

    def zero_pad(part: Column) -> Column:
        return concat(when(part < 10, "0").otherwise(""), part.cast("string"))

    minutes = truncated_div(seconds, 60)
    colon = lit(":")
    return concat(
        zero_pad(truncated_div(minutes, 60)),
        colon,
        zero_pad(minutes % 60),
        colon,
        zero_pad(seconds % 60),
    )


def parse_compact_date(text: Column) -> Column:
    """Parse a yyyyMMdd date, ignoring surrounding whitespace; null if invalid."""
    return try_to_date(regexp_extract(text, _COMPACT_DATE, 1), "yyyyMMdd")


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset; null if empty or malformed."""
    zoned_text = when(text.rlike(rf"{_DATE_TIME}{_OFFSET}\z"), text).when(
        text.rlike(rf"{_DATE_TIME}\z"), concat(text, lit("Z"))
    )
    return zoned_text.try_cast("timestamp")


def parse_local_timestamp(text: Column, time_zone: str) -> Column:
    """A local time such as '20250330T023000'; null if unreadable.

    A time that a clock change skips or repeats takes the offset in force before the change.
    """
    zoned_text = when(
        text.rlike(_COMPACT_DATE_TIME), concat(text, lit(f" {time_zone}"))
    )
    return try_to_timestamp(zoned_text, lit("yyyyMMdd'T'HHmmss VV"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from `start` to `end`, truncated toward zero."""
    return truncated_div(micros_between(start, end), MICROS_PER_SECOND)


def add_micros(timestamp: Column | str, micros: Column | int) -> Column:
    """Add `micros` microseconds to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + micros)


def time_bucket_start(timestamp: Column | str, bucket_micros: int) -> Column:
    """Floor a timestamp to the start of its UTC-aligned bucket of `bucket_micros` microseconds."""
    return timestamp_micros(floor_to_multiple(unix_micros(timestamp), bucket_micros))


def _wall_clock_micros(timestamp: Column | str, time_zone: str) -> Column:
    return unix_micros(from_utc_timestamp(timestamp, time_zone))


def local_date(
    timestamp: Column | str, time_zone: str, day_start_hour: int = 0
) -> Column:
    """Return the date in `time_zone`, with each day starting at `day_start_hour` local time."""
    days = floor_div(
        _wall_clock_micros(timestamp, time_zone) - day_start_hour * MICROS_PER_HOUR,
        MICROS_PER_DAY,
    )
    return date_from_unix_date(days.cast("int"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the date in UTC."""
    return date_from_unix_date(
        floor_div(unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def local_time_of_day(timestamp: Column | str, time_zone: str) -> Column:
    """Return the wall-clock time in `time_zone` as microseconds since midnight."""
    return pmod(_wall_clock_micros(timestamp, time_zone), lit(MICROS_PER_DAY))


def local_hour(timestamp: Column | str, time_zone: str) -> Column:
    """Return the hour in `time_zone`, from 0 to 23."""
    return truncated_div(local_time_of_day(timestamp, time_zone), MICROS_PER_HOUR).cast(
        "int"
    )


def service_day_start(date: Column | str, time_zone: str) -> Column:
    """Return the timestamp that timetable times are measured from: local noon minus 12 hours."""
    noon = timestamp_micros(
        unix_date(date).cast("long") * MICROS_PER_DAY + 12 * MICROS_PER_HOUR
    )
    return add_micros(to_utc_timestamp(noon, time_zone), -12 * MICROS_PER_HOUR)
