"""File sources that let an incremental job list the available files and read a subset."""

import re
import sys
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tallymill.operators.joins import join_lookup
from tallymill.plans.lineage import Stored
from tallymill.sources.files import list_files, read_lines


class LineSource(Protocol):
    """A source of files identified by name and assumed immutable. Each run ingests about ``files_per_run`` files."""

    files_per_run: int

    def files(self) -> DataFrame:
        """Return one row per available ``file_name``, with its ``length``."""

    def lines(self, files: Stored) -> DataFrame:
        """Read the rows of the selected files."""


@dataclass(frozen=True)
class FolderLineSource:
    """A source that loads files under a folder using ``read``. Only the selected files are opened."""

    spark: SparkSession
    folder: str
    read: Callable[[SparkSession, list[str]], DataFrame] = read_lines
    files_per_run: int = 20_000

    def files(self) -> DataFrame:
        return list_files(self.spark, self.folder)

    def lines(self, files: Stored) -> DataFrame:
        # Spark needs a list of paths to plan a scan and treats each as a glob, so escape glob characters.
        names = (row.file_name for row in files.frame.toLocalIterator())
        return self.read(
            self.spark, [re.sub(r"([\\*?\[\]{}])", r"\\\1", name) for name in names]
        )


@dataclass(frozen=True)
class TableLineSource:
    """A source backed by a table of file lines. File length is a row count, and one run ingests all files."""

    rows: DataFrame
    files_per_run: int = sys.maxsize

    def files(self) -> DataFrame:
        return self.rows.groupBy("file_name").agg(count("*").alias("length"))

    def lines(self, files: Stored) -> DataFrame:
        return join_lookup(self.rows, files, ["file_name"], "left_semi")
