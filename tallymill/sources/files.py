"""Recursive readers for plain or compressed text and CSV files."""

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    isnotnull,
    least,
    lit,
    regexp_replace,
    replace,
    struct,
    substr,
    to_csv,
    url_decode,
    when,
)
from pyspark.sql.types import DecimalType, StructType

from tallymill.operators.ranking import number_within_blocks
from tallymill.storage.folders import qualify_path

# RFC 4180 CSV: quotes are escaped by doubling, and leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_CORRUPT_RECORD_COLUMN = "miscounted_record"
_UNSPLITTABLE_PATTERN = r"\.(gz|deflate|lz4|snappy|zst)$"
_SPLIT_BYTES = 128 * 2**20
_COMPRESSED_BYTES_PER_TASK = 32 * 2**20


def line_columns() -> list[Column]:
    """Return the text scan columns: ``file_name``, ``block`` (the file split's start offset) and ``line``."""
    return [
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line"),
    ]


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read every ``line`` of the files under ``path``, with the full file path as ``file_name``."""
    return spark.read.text(path, recursiveFileLookup=True).select(line_columns())


def read_csv(
    spark: SparkSession, path: str | list[str], schema: str, multi_line: bool = False
) -> DataFrame:
    """Read headerless CSV files. Empty or unparseable fields become null.

    With ``multi_line``, quoted fields may contain line breaks. Each file is then read by a single task.
    """
    reader = spark.read.schema(schema).options(
        **CSV_DIALECT, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    )
    return reader.csv(path, recursiveFileLookup=True, multiLine=multi_line)


def read_checked_csv(
    spark: SparkSession, path: str, schema: str, multi_line: bool = False
) -> DataFrame:
    """Read CSV like ``read_csv``, flagging invalid records with a ``reason`` and keeping their text in ``line``.

    The reason is ``field_count``, or ``bad_<column>`` for a decimal that is non-numeric or would lose precision.
    Unparseable dates become null without being flagged.
    """
    fields = StructType.fromDDL(schema)
    raw_df = read_csv(
        spark,
        path,
        ", ".join(f"{name} string" for name in [*fields.names, _CORRUPT_RECORD_COLUMN]),
        multi_line,
    )
    decimal_errors = [
        when(~_fits_decimal(col(field.name), field.dataType), f"bad_{field.name}")
        for field in fields
        if isinstance(field.dataType, DecimalType)
    ]
    reason = coalesce(
        when(isnotnull(_CORRUPT_RECORD_COLUMN), "field_count"), *decimal_errors
    )
    line = coalesce(
        btrim(_CORRUPT_RECORD_COLUMN, lit("\r\n")),
        to_csv(struct(fields.names), CSV_DIALECT),
    )
    typed_cols = (
        col(field.name).try_cast(field.dataType).alias(field.name) for field in fields
    )
    return raw_df.select(
        *typed_cols,
        when(reason.isNotNull(), line).alias("line"),
        reason.alias("reason"),
    )


def _fits_decimal(text: Column, decimal_type: DecimalType) -> Column:
    unrounded = text.try_cast(
        DecimalType(38, 38 - decimal_type.precision + decimal_type.scale)
    )
    return text.isNull() | coalesce(
        text.try_cast(decimal_type) == unrounded, lit(False)
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``file_name`` and ``length`` of non-empty files under ``path`` without opening them."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.select(col("path").alias("file_name"), "length")


def number_lines(lines_df: DataFrame, relative_to: str | None = None) -> DataFrame:
    """Assign a 1-based ``line_no`` within each ``file_name``. The input must be an unshuffled text scan.

    Set ``relative_to`` to the scanned folder to keep file names stable across input locations.
    """
    name = (
        _relative_file_name(qualify_path(lines_df.sparkSession, relative_to))
        if relative_to
        else col("file_name")
    )
    numbered_df = number_within_blocks(lines_df, ["file_name"])
    return numbered_df.select(
        name.alias("file_name"), (col("row_no") + 1).alias("line_no"), "line"
    )


def _relative_file_name(folder: str) -> Column:
    """Convert the scan's ``file_name`` URI to a path relative to a fully qualified folder."""
    scheme_pattern = r"^[^/]*/+"
    path = regexp_replace(
        url_decode(replace("file_name", lit("+"), lit("%2B"))), scheme_pattern, ""
    )
    prefix = re.sub(scheme_pattern, "", folder) + "/"
    relative_path = substr(path, lit(len(prefix) + 1))
    return when(path.startswith(prefix), relative_path).otherwise(path)


def repartition_if_skewed(df: DataFrame, path: str) -> DataFrame:
    """Repartition the rows read from ``path`` if an oversized input split would cause a straggler task.

    A gzip file is read by a single task regardless of size. The shuffle is only worthwhile when the
    largest split is well above the average bytes per core, so balanced input is returned unchanged.
    """
    spark = df.sparkSession
    split_bytes = when(
        col("file_name").rlike(_UNSPLITTABLE_PATTERN), col("length")
    ).otherwise(least("length", lit(_SPLIT_BYTES)))
    total_bytes, max_split_bytes = (
        list_files(spark, path).agg(F.sum("length"), F.max(split_bytes)).first()
    )
    cores = spark.sparkContext.defaultParallelism
    if not total_bytes or max_split_bytes <= 2 * total_bytes / cores:
        return df
    return df.repartition(
        max(cores, math.ceil(total_bytes / _COMPRESSED_BYTES_PER_TASK))
    )
