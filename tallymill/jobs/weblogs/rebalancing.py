"""Rebalance non-splittable compressed files so that downstream jobs get evenly sized partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, split_part

from tallymill.sinks.files import write_lines
from tallymill.sources.files import read_lines
from tallymill.sources.tables import read_table
from tallymill.storage.folders import new_scratch_path

DEFAULT_N_FILES = 80


def write_rebalanced(lines: DataFrame, folder: str, n_files: int) -> None:
    """Write the lines, unchanged, to ``n_files`` gzip files with roughly equal line counts.

    Uses round-robin rather than hash partitioning, so frequently repeated lines do not cause skew.
    """
    write_lines(lines.select("line").repartition(n_files), folder, gzip=True)


def log_file_rebalance(
    spark: SparkSession, data_dir: str, *, n_files: int = DEFAULT_N_FILES
) -> DataFrame:
    """Repartition the log lines evenly into ``n_files`` gzip files.

    Reads the output back and returns each ``line`` with its ``file_no``. Use ``run_log_file_rebalance``
    to rebalance from one folder into another.
    """
    folder = new_scratch_path(spark, "even-logs")
    write_rebalanced(read_table(spark, data_dir, "log_lines"), folder, n_files)
    file_no = split_part(col("_metadata.file_name"), lit("-"), lit(2)).cast("int")
    rebalanced = spark.read.text(folder, lineSep="\n")
    return rebalanced.select(file_no.alias("file_no"), col("value").alias("line"))


def run_log_file_rebalance(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    *,
    n_files: int = DEFAULT_N_FILES
) -> None:
    """Rewrite text files with skewed sizes as evenly sized gzip files."""
    write_rebalanced(read_lines(spark, input_folder), output_folder, n_files)
