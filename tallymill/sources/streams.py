"""Structured Streaming sources for folders, tables and Kafka topics.

Micro-batch size is capped, so a large backlog is processed in resumable increments.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from tallymill.sources.files import CSV_DIALECT, line_columns
from tallymill.sources.schemas import TABLES
from tallymill.sources.tables import table_path

BATCH_BYTES_SETTING = "spark.tallymill.streamBatchBytes"
DEFAULT_BYTES_PER_CORE = 2**30
MESSAGES_PER_CORE = 5_000_000


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the named table from a data folder."""
    # The file stream source only accepts a single file if its path is a glob pattern.
    return stream_parquet(spark, table_path(data_dir, f"{{{name}}}"), TABLES[name])


def stream_parquet(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Stream Parquet files as they arrive in ``folder``."""
    return _file_stream_reader(spark).schema(schema).parquet(folder)


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream text files as they arrive under ``folder``, with the same columns as ``read_lines``."""
    return (
        _file_stream_reader(spark)
        .text(folder, recursiveFileLookup=True)
        .select(line_columns())
    )


def stream_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Stream headerless CSV files as they arrive under ``folder``."""
    reader = _file_stream_reader(spark).schema(schema).options(**CSV_DIALECT)
    return reader.csv(folder, recursiveFileLookup=True)


def stream_topic(spark: SparkSession, brokers: str, topic: str) -> DataFrame:
    """Stream a Kafka topic from the earliest offsets. Requires Spark's Kafka connector."""
    options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": MESSAGES_PER_CORE
        * spark.sparkContext.defaultParallelism,
    }
    return as_messages(spark.readStream.format("kafka").options(**options).load())


def as_messages(kafka_df: DataFrame) -> DataFrame:
    """Map Kafka records to the ``xy_messages`` table schema."""
    return kafka_df.select(
        col("partition").cast("bigint").alias("shard"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("sent_at"),
        col("value").alias("payload"),
    )


def _file_stream_reader(spark: SparkSession) -> DataStreamReader:
    default_bytes = DEFAULT_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.options(
        maxBytesPerTrigger=spark.conf.get(BATCH_BYTES_SETTING, str(default_bytes)),
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        maxFileAge="36500d",
    )
