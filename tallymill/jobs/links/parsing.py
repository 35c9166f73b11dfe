"""Parse adjacency lists of the form ``page: target target ...``.

A line is skipped entirely unless it matches this format exactly and all its ids fit in 64 bits.
A page may have multiple lines, and duplicate links count once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    explode,
    explode_outer,
    get,
    lit,
    regexp_extract_all,
    size,
    when,
)

from tallymill.functions.text import is_full_match
from tallymill.plans.barriers import with_column_once
from tallymill.sources.tables import read_table

# Avoids repeated groups, which would overflow the JVM stack on the very long lines of portal pages.
_ADJACENCY_PATTERN = r"\d+:(?:\s[\s\d]*)?"


def validate_adjacency_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed ``page`` and ``targets`` array to every line; both are null for invalid lines."""
    line = col("line")
    ids = regexp_extract_all(line, lit(r"\d+"), 0).try_cast("array<bigint>")
    parsed = with_column_once(
        lines, "ids", when(is_full_match(line, _ADJACENCY_PATTERN), ids)
    )
    # Ids that overflow 64 bits are cast to null, which makes array_contains return null for an absent value.
    is_valid = array_contains("ids", -1).isNotNull()
    page = get("ids", 0)
    targets = F.slice("ids", 2, size("ids"))
    return parsed.select(
        *lines.columns,
        when(is_valid, page).alias("page"),
        when(is_valid, targets).alias("targets")
    )


def parse_adjacency(lines: DataFrame) -> DataFrame:
    """Parse lines into ``page`` and ``targets``, dropping invalid lines."""
    return validate_adjacency_lines(lines).filter(col("page").isNotNull()).drop("line")


def explode_links(adjacency: DataFrame) -> DataFrame:
    """Explode into (``src``, ``dst``) links. Keeps duplicates, which avoids a shuffle where they are harmless."""
    return adjacency.select(col("page").alias("src"), explode("targets").alias("dst"))


def get_distinct_links(adjacency: DataFrame) -> DataFrame:
    """Return the deduplicated (``src``, ``dst``) links, including self-links."""
    return explode_links(adjacency).distinct()


def explode_links_outer(adjacency: DataFrame) -> DataFrame:
    """Explode into links, keeping duplicates and emitting a null ``dst`` for each line without targets."""
    return adjacency.select(
        col("page").alias("src"), explode_outer("targets").alias("dst")
    )


def read_adjacency(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read and parse the valid lines of the ``link_lines`` table, passing through ``extra_columns``."""
    return parse_adjacency(
        read_table(spark, data_dir, "link_lines").select("line", *extra_columns)
    )
