"""UTC timestamp and date expressions, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    octet_length,
    substring,
    timestamp_seconds,
    try_to_timestamp,
    unix_seconds,
    when,
)

from tallymill.functions.text import is_all_digits

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
LAST_SECOND_OF_9999 = 253_402_300_799


def parse_utc(text: Column, pattern: str) -> Column:
    """Parse text with a fixed-width datetime pattern as a UTC timestamp; null if invalid."""
    year = substring(text, pattern.index("yyyy") + 1, 4)
    return when(
        (octet_length(text) == len(pattern)) & (year != "0000"),
        try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X")),
    )


def parse_compact_date(text: Column) -> Column:
    """Parse a ``yyyyMMdd`` date; null if invalid. Uses a cast, which is twice as fast as pattern parsing."""
    iso_date = concat_ws(
        "-", substring(text, 1, 4), substring(text, 5, 2), substring(text, 7, 2)
    )
    return when(
        (octet_length(text) == 8) & is_all_digits(text) & (text > "0001"),
        iso_date.try_cast("date"),
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a timestamp; null before 1970 or after 9999."""
    return when(seconds.between(0, LAST_SECOND_OF_9999), timestamp_seconds(seconds))


def epoch_hour(timestamp: Column) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)


def utc_hour(timestamp: Column) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return timestamp_seconds(epoch_hour(timestamp) * SECONDS_PER_HOUR)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
