"""File sinks. Each writer overwrites previous output but rejects a folder containing its input or unrelated files."""

from typing import Literal

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import coalesce, col, concat_ws, lit, replace

from tallymill.operators.joins import row_salt
from tallymill.sources.files import CSV_DIALECT
from tallymill.storage.folders import (
    validate_overwrite_target,
    validate_not_input_folder,
)

OutputFormat = Literal["json", "csv", "tsv", "parquet"]

_ESCAPES = {"\\": r"\\", "\t": r"\t", "\n": r"\n", "\r": r"\r"}


def sort_globally(rows: DataFrame, *sort_cols: str | Column) -> DataFrame:
    """Sort rows across all output files, salting ties to spread a skewed sort key over multiple tasks."""
    return rows.orderBy(*sort_cols, row_salt(rows))


def write_text(rows: DataFrame, folder: str, separator: str = "\t") -> None:
    """Write exactly one delimited line per row, with nulls as empty strings.

    Backslashes, tabs, line feeds and carriage returns in values are escaped as a backslash plus \\, t, n or r.
    """
    fields = [coalesce(col(name).cast("string"), lit("")) for name in rows.columns]
    for character, escaped in _ESCAPES.items():
        fields = [replace(field, lit(character), lit(escaped)) for field in fields]
    write_lines(rows.select(concat_ws(separator, *fields).alias("line")), folder)


def write_lines(rows: DataFrame, folder: str, gzip: bool = False) -> None:
    """Write the ``line`` column as text, without escaping."""
    _overwrite_writer(rows.select("line"), folder).text(
        folder, compression="gzip" if gzip else None
    )


def write_json(rows: DataFrame, folder: str, gzip: bool = False) -> None:
    """Write one JSON object per row, including null fields."""
    _overwrite_writer(rows, folder).json(
        folder, compression="gzip" if gzip else None, ignoreNullFields=False
    )


def write_csv(rows: DataFrame, folder: str, header: bool = False) -> None:
    """Write CSV in the dialect used by ``read_csv``, optionally with a header in each file."""
    _overwrite_writer(rows, folder).options(**CSV_DIALECT).csv(folder, header=header)


def write_parquet(rows: DataFrame, folder: str) -> None:
    """Write rows as Parquet files."""
    _overwrite_writer(rows, folder).parquet(folder)


def write_as(rows: DataFrame, folder: str, output_format: OutputFormat) -> None:
    """Write rows in the given output format."""
    writers = {
        "json": write_json,
        "csv": write_csv,
        "tsv": write_text,
        "parquet": write_parquet,
    }
    writers[output_format](rows, folder)


def _overwrite_writer(rows: DataFrame, folder: str) -> DataFrameWriter:
    validate_overwrite_target(rows.sparkSession, folder, "part-")
    validate_not_input_folder(rows, folder)
    return rows.write.mode("overwrite")
