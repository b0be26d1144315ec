"""Helpers for timezone-naive timestamps (`timestamp_ntz`).

`date_format` and `timestampdiff` convert these through the session time zone, which shifts values
that fall in a daylight saving gap. The functions here are independent of the session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    substring_index,
    timestamp_add,
    timestamp_seconds,
    trunc,
    unix_micros,
    when,
)

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?\z"
_YEAR_ONE = "timestamp_ntz '0001-01-01 00:00:00'"
_EPOCH = "timestamp_ntz '1970-01-01 00:00:00'"


def parse_time(text: Column) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' (T separator and fractional seconds allowed); null if invalid."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def format_time(timestamp: Column) -> Column:
    """Format a timestamp as 'YYYY-MM-DD HH:MM:SS', truncating fractional seconds."""
    return substring_index(timestamp.cast("string"), ".", 1)


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month, a cheaper grouping key than a formatted string."""
    return trunc(timestamp.cast("date"), "month")


def format_month(day: Column) -> Column:
    """Format a date as 'YYYY-MM'."""
    return substring_index(day.cast("string"), "-", 2)


def time_literal(timestamp: datetime | None) -> Column:
    """Build a `timestamp_ntz` literal; `F.lit` would apply the system zone to a naive datetime."""
    return lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def interval(duration: timedelta) -> Column:
    return expr(f"interval '{duration.total_seconds():.6f}' second")


def duration_seconds(duration: Column) -> Column:
    """Convert an interval to seconds, including the fractional part."""
    return duration.cast("decimal(20,6)").cast("double")


def slot(timestamp: Column, width: timedelta) -> Column:
    """Return the timestamp's bucket index, for buckets of size `width` (whole seconds)."""
    seconds = (timestamp - expr(_YEAR_ONE)).cast("bigint")
    return call_function("div", seconds, lit(int(width.total_seconds())))


def to_utc_instant(timestamp: Column) -> Column:
    """Interpret a naive timestamp as a UTC instant; watermarks do not accept `timestamp_ntz`."""
    return timestamp_seconds((timestamp - expr(_EPOCH)).cast("decimal(18,6)"))


def to_wall_clock(instant: Column) -> Column:
    """Convert an instant to a naive UTC timestamp; the inverse of `to_utc_instant`."""
    return timestamp_add("microsecond", unix_micros(instant), expr(_EPOCH))
