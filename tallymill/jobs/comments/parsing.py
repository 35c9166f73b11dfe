"""Comment parsing and validation.

A valid comment is a line with one well-formed JSON object whose ``subreddit`` is a string and whose
``score`` is a 64-bit integer. Duplicate lines count as separate comments.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallymill.plans.barriers import with_column_once
from tallymill.sources.json_lines import json_string, with_json_record
from tallymill.sources.tables import read_table

# Placeholder author name shared by all deleted accounts.
DELETED_AUTHOR = "[deleted]"

_OPTIONAL_FIELDS = {
    "id": "string",
    "author": "string",
    "body": "string",
    "created_utc": "bigint",
}


def validate_comment_lines(lines: DataFrame, *fields: str) -> DataFrame:
    """Return every line with ``subreddit``, ``score``, any extra ``fields`` and a rejection ``reason``.

    ``reason`` is null for valid comments. Only the requested fields are parsed.
    """
    schema_fields = [
        "subreddit variant",
        "score bigint",
        *(f"{f} {_OPTIONAL_FIELDS[f]}" for f in fields),
    ]
    parsed = with_json_record(lines, ", ".join(schema_fields))
    with_subreddit = with_column_once(
        parsed, "subreddit", json_string(col("record.subreddit"))
    )
    reason = (
        when(col("record").isNull(), "not a JSON object")
        .when(col("subreddit").isNull(), "subreddit is not a string")
        .when(col("record.score").isNull(), "score is not a 64-bit integer")
    )
    record_cols = [f"record.{field}" for field in ("score", *fields)]
    return with_subreddit.select(
        *lines.columns, "subreddit", *record_cols, reason.alias("reason")
    )


def parse_comments(lines: DataFrame, *fields: str) -> DataFrame:
    """Parse ``subreddit``, ``score`` and any extra ``fields``, dropping invalid lines."""
    validated = validate_comment_lines(lines, *fields)
    return validated.filter(col("reason").isNull()).drop("line", "reason")


def read_comments(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read and parse the valid comments from the ``comment_lines`` table."""
    return parse_comments(read_table(spark, data_dir, "comment_lines"), *fields)
