"""Parsers for the two page-view file formats.

Hourly files are named ``pagecounts-yyyyMMdd-HHmmss[.gz]`` and contain ``language title views ...``.
Timestamped lines have the form ``yyyyMMdd-HHmmss language title views bytes``. Lines are split
on spaces rather than parsed as CSV, because quotes are literal characters in a title.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    size,
    split,
    struct,
    substring,
    substring_index,
    when,
)

from tallymill.functions.text import digits_to_long, is_full_match
from tallymill.plans.barriers import with_column_once

ENGLISH = "en"

# Non-article pages, whose view counts would dominate the rankings.
FRONT_PAGE = "Main_Page"
SPECIAL_PREFIX = "Special:"

_TIMESTAMP_PATTERN = r"\d{8}-\d{6}"
_HOURLY_PREFIX = "pagecounts-"
_HOUR_LENGTH = len("yyyyMMdd-HH")


def is_article() -> Column:
    """Return a predicate that is true when ``title`` refers to an article."""
    return (col("title") != FRONT_PAGE) & ~col("title").startswith(SPECIAL_PREFIX)


def parse_hourly_records(lines: DataFrame, language: str | None = None) -> DataFrame:
    """Parse ``hour``, ``language``, ``title`` and ``views`` from hourly files, optionally filtering by language."""
    if language is not None:
        lines = lines.filter(col("line").startswith(f"{language} "))
    return _select_valid_records(
        _with_record(lines.filter(_is_hourly_file()), _hourly_record())
    )


def validate_timestamped_lines(lines: DataFrame) -> DataFrame:
    """Add a parsed ``record`` to each line, or null if invalid. Its ``hour`` holds the untruncated timestamp."""
    return _with_record(lines, _timestamped_record())


def parse_timestamped_records(lines: DataFrame, language: str) -> DataFrame:
    """Parse the timestamped records for one language, regardless of file name."""
    candidates = lines.filter(col("line").contains(f" {language} "))
    return _select_valid_records(validate_timestamped_lines(candidates)).filter(
        col("language") == language
    )


def validate_pageview_lines(lines: DataFrame) -> DataFrame:
    """Add a parsed ``record`` to each line, or null if invalid. The file name determines the format."""
    record = when(_is_hourly_file(), _hourly_record()).otherwise(_timestamped_record())
    truncated_hour = substring("record.hour", 1, _HOUR_LENGTH)
    validated = _with_record(lines, record)
    return validated.withColumn(
        "record", col("record").withField("hour", truncated_hour)
    )


def _base_name() -> Column:
    return substring_index("file_name", "/", -1)


def _is_hourly_file() -> Column:
    return is_full_match(
        _base_name(), rf"{_HOURLY_PREFIX}{_TIMESTAMP_PATTERN}(?:\.gz)?"
    )


def _hourly_record() -> Column:
    return _record_struct(
        substring(_base_name(), len(_HOURLY_PREFIX) + 1, _HOUR_LENGTH), first_field=0
    )


def _timestamped_record() -> Column:
    timestamp = get("fields", 0)
    return when(
        (size("fields") == 5) & is_full_match(timestamp, _TIMESTAMP_PATTERN),
        _record_struct(timestamp, first_field=1),
    )


def _record_struct(hour: Column, first_field: int) -> Column:
    language, title, views = (
        get("fields", first_field + offset) for offset in range(3)
    )
    return struct(
        hour.alias("hour"),
        language.alias("language"),
        title.alias("title"),
        digits_to_long(views).alias("views"),
    )


def _with_record(lines: DataFrame, record: Column) -> DataFrame:
    split_lines = with_column_once(lines, "fields", split("line", " "))
    parsed = with_column_once(split_lines, "record", record).drop("fields")
    is_complete = (col("record.title") != "") & col("record.views").isNotNull()
    return parsed.withColumn("record", when(is_complete, col("record")))


def _select_valid_records(validated: DataFrame) -> DataFrame:
    return validated.filter(col("record").isNotNull()).select("record.*")
