"""Timestamp parsing, truncation and formatting. All functions use UTC, regardless of the session time zone.

Parameters named ``time`` accept a timestamp or epoch seconds.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.functions import ColumnOrName, as_column

MINUTE = 60
HOUR = 3600
DAY = 86400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = MINUTE * MICROS_PER_SECOND

_TIME_OF_DAY_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_ISO_TIME_PATTERN = rf"(?!0000)\d{{4}}-\d\d-\d\dT{_TIME_OF_DAY_PATTERN}"
_HTTP_DATE_PATTERN = (
    r"\A(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), "
    rf"(\d\d? (?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (?!0000)\d{{4}} {_TIME_OF_DAY_PATTERN}) (?:GMT|UTC)\z"
)


def time_slot(time: ColumnOrName, slot_seconds: int) -> Column:
    """Return the index of the time slot containing ``time``, counting slots of ``slot_seconds`` from the epoch."""
    return F.floor(as_column(time).cast("bigint") / slot_seconds)


def slot_start(slot_index: ColumnOrName, slot_seconds: int) -> Column:
    """Return the start timestamp of the time slot at ``slot_index``, for slots of ``slot_seconds``."""
    return epoch_timestamp(as_column(slot_index) * slot_seconds)


def floor_time(time: ColumnOrName, slot_seconds: int) -> Column:
    """Round ``time`` down to the start of its time slot, for slots of ``slot_seconds``."""
    return slot_start(time_slot(time, slot_seconds), slot_seconds)


def utc_day(time: ColumnOrName) -> Column:
    """Return the UTC date of ``time``."""
    return F.date_from_unix_date(time_slot(time, DAY).cast("int"))


def hour_of_day(time: ColumnOrName) -> Column:
    """Return the UTC hour of ``time``, from 0 to 23."""
    return F.pmod(time_slot(time, HOUR), 24).cast("int")


def epoch_timestamp(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp."""
    return F.timestamp_seconds(seconds)


def format_minute(time: ColumnOrName) -> Column:
    """The minute of ``time`` as it is written in object names: ``2024-11-07T14:07:00``."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    minute_ntz = F.timestamp_add("MINUTE", time_slot(time, MINUTE), epoch)
    return F.translate(minute_ntz.cast("string"), " ", "T")


def format_hour(time: ColumnOrName) -> Column:
    """Format the hour of ``time`` for use in directory names: ``2024-11-07T14``."""
    return F.substring_index(format_minute(time), ":", 1)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds elapsed from the ``start`` timestamp to the ``end`` timestamp."""
    return F.unix_micros(end) - F.unix_micros(start)


def parse_http_date(header: ColumnOrName) -> Column:
    """Parse an HTTP Date header such as ``Thu, 07 Nov 2024 14:07:42 GMT``, or return null if it is invalid.

    The weekday is not checked against the date.
    """
    timestamp_text = F.concat(
        F.regexp_extract(header, _HTTP_DATE_PATTERN, 1), F.lit("Z")
    )
    return F.try_to_timestamp(timestamp_text, F.lit("d MMM yyyy HH:mm:ssX"))


def http_date_minute(header: ColumnOrName) -> Column:
    """Format the minute of an HTTP Date header. The result identifies the response's snapshot."""
    return format_minute(parse_http_date(header))


def parse_iso_time(text: ColumnOrName) -> Column:
    """Parse a UTC timestamp in the exact format ``2024-11-01T15:05:00``, or return null if it is invalid."""
    return F.concat(
        F.regexp_extract(text, rf"\A{_ISO_TIME_PATTERN}\z", 0), F.lit("Z")
    ).try_cast("timestamp")


def parse_zoned_time(text: ColumnOrName) -> Column:
    """Parse a timestamp like :func:`parse_iso_time`, allowing a trailing ``Z`` or an offset such as ``-05:00``."""
    timestamp_text = F.regexp_extract(
        text, rf"\A{_ISO_TIME_PATTERN}(?:Z|[+-]\d\d:\d\d)?\z", 0
    )
    return F.regexp_replace(timestamp_text, r"\A.{19}\z", "$0Z").try_cast("timestamp")
