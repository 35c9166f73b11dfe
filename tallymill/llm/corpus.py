"""Corpus table schemas and document preprocessing helpers shared by the operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    spark_partition_id,
    xxhash64,
)

from tallymill.operators.joins import hashable_columns
from tallymill.operators.ranking import number_rows
from tallymill.sources.tables import table_path

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 * 2**20


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named corpus table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, appending underscores as needed to avoid colliding with an existing column."""
    existing_cols = {column.lower() for column in df.columns}
    while name in existing_cols:
        name += "_"
    return name


def with_row_keys(documents: DataFrame) -> tuple[DataFrame, str]:
    """Add a unique integer key ordered by ``doc_id``, and return the DataFrame and the key column's name.

    The id itself is used if no id is null or duplicated; checking this costs one pass over the ids. Otherwise
    the rows are numbered by id (nulls last), then by text, and then by a hash of their other values.
    """
    key_col = get_unique_column_name(documents, "row_key")
    n_rows, n_ids = documents.agg(count("*"), count_distinct("doc_id")).first()
    if n_rows == n_ids:
        return documents.withColumn(key_col, col("doc_id").cast("bigint")), key_col

    temp_cols = [f"c{position}" for position in range(len(documents.columns))]
    renamed = documents.select("*", "doc_id", "text").toDF(*temp_cols, "doc_id", "text")
    row_hash = xxhash64(*hashable_columns(renamed))
    # The input partition id is the final tiebreaker, so large groups of identical rows can be split across tasks.
    sort_keys = [asc_nulls_last("doc_id"), asc("text"), row_hash, asc("origin")]
    numbered = number_rows(
        renamed.withColumn("origin", spark_partition_id()), sort_keys
    )
    return (
        numbered.select(*temp_cols, "row_no").toDF(*documents.columns, key_col),
        key_col,
    )
