"""Read Parquet tables from a data folder, where each is a file or folder named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tallymill.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def repartition_if_few_row_groups(df: DataFrame) -> DataFrame:
    """Repartition a table across all cores if it has too few row groups for full parallelism.

    The shuffle is only worthwhile before expensive per-row work. Counting rows per partition reads no columns.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    # Count the files in the JVM to avoid copying the planner's file list to Python.
    if len(df._jdf.inputFiles()) >= cores:
        return df
    total_rows, max_partition_rows = (
        df.groupBy(spark_partition_id())
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    return (
        df.repartition(cores)
        if total_rows and max_partition_rows > 2 * total_rows / cores
        else df
    )
