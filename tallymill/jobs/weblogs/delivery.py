"""Write requests to a record store with a small batch size limit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, xxhash64

from tallymill.jobs import Report
from tallymill.jobs.weblogs.parsing import parse_requests
from tallymill.operators.copies import number_duplicates
from tallymill.sinks.batched import DEFAULT_BATCH_SIZE, write_to_folder_store
from tallymill.sources.files import number_lines, read_lines
from tallymill.sources.tables import read_table
from tallymill.storage.folders import new_scratch_path


def build_request_records(numbered_lines: DataFrame) -> DataFrame:
    """Build one record per request, with an ``id`` made of its file name, line number and line hash.

    The id is deterministic across loads, and the hash avoids collisions between files with the same name.
    """
    request_id = concat_ws(":", "file_name", "line_no", F.hex(xxhash64("line")))
    return parse_requests(numbered_lines, request_id.alias("id"))


def log_batched_load(
    spark: SparkSession, data_dir: str, *, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Write requests to a record store in batches of at most ``batch_size``, and audit the result.

    Returns the stored record count and total bytes per host. ``run_log_batched_load`` loads
    log files.
    """
    numbered_records = number_duplicates(
        build_request_records(read_table(spark, data_dir, "log_lines"))
    )
    records = numbered_records.withColumn("id", concat_ws(":", "id", "copy_no")).drop(
        "copy_no"
    )
    folder = new_scratch_path(spark, "record-store")
    write_to_folder_store(records, folder, "id", batch_size)
    stored_records = spark.read.schema(records.schema).parquet(folder)
    return stored_records.groupBy("host").agg(
        count("*").alias("n_records"), F.sum("bytes").alias("total_bytes")
    )


def run_log_batched_load(
    spark: SparkSession,
    input_folder: str,
    store_folder: str,
    *,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> Report:
    """Load new requests from plain or gzip log files into a folder-backed store in small batches."""
    records = build_request_records(
        number_lines(read_lines(spark, input_folder), input_folder)
    )
    return write_to_folder_store(records, store_folder, "id", batch_size).asDict()
