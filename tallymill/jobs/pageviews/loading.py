"""Load both page-view file formats into a single typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from tallymill.jobs import Report
from tallymill.jobs.pageviews.parsing import validate_pageview_lines
from tallymill.sources.files import read_lines
from tallymill.sources.schemas import FILE_LINE_SCHEMA
from tallymill.sources.tables import read_table
from tallymill.storage.catalog import Namespace, Table, TableSpec

PAGE_VIEWS = TableSpec(
    "page_views",
    "language string, title string, views bigint, hour string",
    partition_by="hour",
)


def load_page_views(lines: DataFrame, namespace: Namespace) -> tuple[Table, Table]:
    """Overwrite the page views table, partitioned by hour, and its rejects table.

    The input is already clustered by time, so each task writes the rows it read without a shuffle.
    """
    is_rejected = col("record").isNull()
    rows = validate_pageview_lines(lines).select(
        "record.*",
        when(is_rejected, col("file_name")).alias("file_name"),
        when(is_rejected, col("line")).alias("line"),
        when(is_rejected, "not a page-view record").alias("reason"),
    )
    return namespace.load(rows, PAGE_VIEWS, FILE_LINE_SCHEMA)


def pagecounts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load hourly files and timestamped lines into one table and summarise its contents.

    Returns the record count, distinct title count and total views per hour and language.
    Use ``run_pagecounts_load`` to load files into a persistent namespace.
    """
    lines = read_table(spark, data_dir, "pagecount_lines")
    page_views, _ = load_page_views(lines, Namespace.scratch(spark, "pageviews"))
    return (
        page_views.read()
        .groupBy("hour", "language")
        .agg(
            count("*").alias("n_records"),
            count_distinct("title").alias("n_titles"),
            F.sum("views").alias("total_views"),
        )
    )


def run_pagecounts_load(
    spark: SparkSession,
    input_folder: str,
    namespace: str,
    *,
    location: str | None = None
) -> Report:
    """Load page-view files in either format into the page_views and page_views_rejects tables."""
    lines = read_lines(spark, input_folder)
    page_views, rejects = load_page_views(lines, Namespace(spark, namespace, location))
    return {
        "records": page_views.read().count(),
        "rejected_lines": rejects.read().count(),
    }
