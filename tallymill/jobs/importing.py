"""Import raw files into the Parquet tables that the queries read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallymill.sinks.files import write_parquet
from tallymill.sources.files import number_lines, read_csv, read_lines
from tallymill.sources.schemas import FILE_LINE_SCHEMA, TABLES
from tallymill.sources.tables import table_path


def read_raw_files(spark: SparkSession, table: str, folder: str) -> DataFrame:
    """Read the files under ``folder`` into the schema of ``table``. Text lines stay unparsed; CSV is typed."""
    if table not in TABLES:
        raise ValueError(f"The table must be one of {', '.join(TABLES)}.")
    if table == "documents":
        return read_lines(spark, folder).selectExpr(
            "monotonically_increasing_id() AS doc_id", "line AS text"
        )
    if table == "link_lines":
        return read_lines(spark, folder).select(
            "line", lit(None).cast("string").alias("title")
        )
    if table == "log_lines":
        return number_lines(read_lines(spark, folder), relative_to=folder)
    if TABLES[table] == FILE_LINE_SCHEMA:
        return read_lines(spark, folder).select("file_name", "line")
    return read_csv(spark, folder, TABLES[table])


def run_import_table(
    spark: SparkSession, table: str, input_folder: str, data_dir: str
) -> None:
    """Import raw text or CSV files as a Parquet table under ``data_dir`` so that any query can read them."""
    write_parquet(
        read_raw_files(spark, table, input_folder), table_path(data_dir, table)
    )
