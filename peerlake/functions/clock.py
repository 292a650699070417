"""Time-of-day helpers. Times are microseconds since midnight, independent of any time zone."""

from datetime import time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from peerlake.functions.numbers import quotient

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

_TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,6})?)?\z"


def to_microseconds(value: time | timedelta) -> int:
    """Convert a time of day or a duration to microseconds."""
    if isinstance(value, timedelta):
        return value // timedelta(microseconds=1)
    whole_seconds_us = (
        value.hour * HOUR_US + value.minute * MINUTE_US + value.second * SECOND_US
    )
    return whole_seconds_us + value.microsecond


def is_within_day(time_us: Column) -> Column:
    return time_us.between(0, DAY_US - 1)


def extract_hour(time_us: Column) -> Column:
    return quotient(time_us, HOUR_US).cast("int")


def is_valid_time(text: Column) -> Column:
    """Check whether `text` is HH:MM or HH:MM:SS (up to six fractional digits) and before 24:00."""
    return text.rlike(_TIME_PATTERN)


def parse_time(text: Column) -> Column:
    """Parse `text` into microseconds since midnight. Return null if it fails `is_valid_time`."""
    padded = F.rpad(text, len("HH:MM:SS.ffffff"), "0")

    def parse_int(start: int, length: int) -> Column:
        return F.substring(padded, start, length).cast("bigint")

    whole_seconds_us = (
        parse_int(1, 2) * HOUR_US
        + parse_int(4, 2) * MINUTE_US
        + parse_int(7, 2) * SECOND_US
    )
    return F.when(is_valid_time(text), whole_seconds_us + parse_int(10, 6))


def format_time(time_us: Column) -> Column:
    """Format as HH:MM:SS[.ffffff], trimming trailing fractional zeros. Return null if out of range."""

    def zero_pad(value: Column, length: int) -> Column:
        return F.lpad(value.cast("string"), length, "0")

    parts = [
        zero_pad(quotient(time_us, unit) % 60, 2)
        for unit in (HOUR_US, MINUTE_US, SECOND_US)
    ]
    fraction = F.regexp_replace(
        zero_pad(F.nullifzero(time_us % SECOND_US), 6), "0+$", ""
    )
    return F.when(
        is_within_day(time_us), F.concat_ws(".", F.concat_ws(":", *parts), fraction)
    )
