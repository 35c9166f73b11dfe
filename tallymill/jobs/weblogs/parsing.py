"""Validate log lines and parse them into requests.

A valid request is a line that fully matches ``host - - [time offset] "METHOD path HTTP/x.y" status bytes``
and whose byte count fits in a bigint. The timestamp is parsed as UTC and its offset is ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    substr,
    substring_index,
    when,
)

from tallymill.functions.text import is_full_match, space_field
from tallymill.functions.times import parse_utc
from tallymill.plans.barriers import with_column_once

# Line pattern and timestamp format for the Common Log Format.
REQUEST_PATTERN = r'\S+ - - \[\S+ [+-]\d+\] "[A-Z]+ \S+ HTTP/\d\.\d" \d+ \d+'
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss"


def with_bytes(lines: DataFrame) -> DataFrame:
    """Add a ``bytes`` column that is null if and only if the line is not a valid request."""
    return with_column_once(lines, "bytes", _request_bytes(col("line")))


def request_time() -> Column:
    """Parse the timestamp from a request ``line``, returning null if the timestamp is invalid."""
    timestamp_str = substr(space_field(col("line"), 4), lit(2))
    return parse_utc(timestamp_str, TIME_FORMAT)


def skip_reason() -> Column:
    """Classify why a row from ``with_bytes`` is skipped: blank, no_bytes or other. Null for valid requests."""
    line = col("line")
    return (
        when(col("bytes").isNotNull(), None)
        .when(is_full_match(line, r"\s*"), "blank")
        .when(_request_bytes(regexp_replace(line, r"-\z", "0")).isNotNull(), "no_bytes")
        .otherwise("other")
    )


def parse_requests(lines: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Parse valid requests into ``host``, ``datetime``, ``path`` and ``bytes``, followed by ``extra_cols``.

    The regex is evaluated once per line. A match guarantees the space-delimited layout, so fields are
    extracted by position, and only if the downstream query uses them.
    """
    requests = with_bytes(lines).filter(col("bytes").isNotNull())
    return requests.select(
        space_field(col("line"), 1).alias("host"),
        request_time().alias("datetime"),
        space_field(col("line"), 7).alias("path"),
        "bytes",
        *extra_cols,
    )


def _request_bytes(line: Column) -> Column:
    return when(
        is_full_match(line, REQUEST_PATTERN),
        substring_index(line, " ", -1).try_cast("bigint"),
    )
