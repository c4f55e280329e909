"""UTC timestamp and date expressions. Unparseable input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    regexp_extract,
    timestamp_seconds,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Feed timestamps look like "Mon Jun 02 15:04:05 -0300 2025". The weekday is redundant and not validated.
CREATED_AT_PATTERN = (
    r"^[A-Za-z]{3} ([A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4})\z"
)
CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"
ISO_DATE_PATTERN = r"^\d{4}-\d\d-\d\d\z"


def parse_created_at(created_at: Column | str) -> Column:
    """Parse a tweet's `created_at` string into a timestamp."""
    return try_to_timestamp(
        regexp_extract(created_at, CREATED_AT_PATTERN, 1), lit(CREATED_AT_FORMAT)
    )


def parse_iso_date(text: Column | str) -> Column:
    """Parse a date in strict `yyyy-MM-dd` format."""
    return regexp_extract(text, ISO_DATE_PATTERN, 0).try_cast("date")


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / period_seconds)


def period_start(period_index: Column, period_seconds: int) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_seconds(period_index * period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int"))


def format_utc_date(timestamp: Column | str) -> Column:
    """Format the UTC date of a timestamp as `yyyy-MM-dd`."""
    return utc_date(timestamp).cast("string")


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(period_number(timestamp, SECONDS_PER_HOUR), lit(24))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional seconds from `start` to `end`, negative if `end` is earlier."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND
