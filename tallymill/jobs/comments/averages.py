"""Average score per subreddit, computed in one batch or incrementally as files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallymill.functions.numbers import decimal_sum
from tallymill.jobs import Report
from tallymill.jobs.comments.parsing import parse_comments, read_comments
from tallymill.operators.splitting import build_file_range_filters
from tallymill.sinks.files import OutputFormat, write_as, write_parquet
from tallymill.sources.files import read_lines
from tallymill.sources.lines import FolderLineSource, LineSource, TableLineSource
from tallymill.sources.tables import read_table
from tallymill.storage.folders import new_scratch_path
from tallymill.storage.ledger import FileLedger, IngestionStats

_TOTALS_SCHEMA = "subreddit string, n_comments bigint, total_score decimal(38,0)"


def aggregate_score_totals(comments: DataFrame) -> DataFrame:
    """Compute ``n_comments`` and the exact ``total_score`` per subreddit. Unlike averages, these are additive."""
    return comments.groupBy("subreddit").agg(
        count("*").alias("n_comments"), decimal_sum("score").alias("total_score")
    )


def with_average_score(totals: DataFrame) -> DataFrame:
    """Add ``average_score``, computed from ``total_score`` and ``n_comments``."""
    average = col("total_score").cast("double") / col("n_comments")
    return totals.withColumn("average_score", average)


def compute_average_scores(comments: DataFrame) -> DataFrame:
    """Return the ``average_score`` for each ``subreddit``."""
    return with_average_score(aggregate_score_totals(comments)).select(
        "subreddit", "average_score"
    )


class IncrementalAverages:
    """Subreddit averages over all ingested files, persisted in a state folder as counts and totals.

    Each run merges the new files into the previous run's totals. Writes alternate between
    two folders, so an interrupted run leaves the previous state intact.
    """

    def __init__(self, spark: SparkSession, state_folder: str):
        self._spark = spark
        self._folder = state_folder
        self._ledger = FileLedger(spark, f"{state_folder}/files")

    def take_in(self, source: LineSource) -> IngestionStats:
        """Ingest the files that have not been seen before."""
        return self._ledger.take_in(source, self._store_totals)

    def read(self) -> DataFrame:
        """Return ``n_comments``, ``total_score`` and ``average_score`` for each subreddit."""
        averages = with_average_score(self._totals_after(self._ledger.last_run()))
        return averages.withColumn("total_score", col("total_score").cast("bigint"))

    def _store_totals(self, lines: DataFrame, run_id: int) -> None:
        partial_totals = aggregate_score_totals(parse_comments(lines)).unionByName(
            self._totals_after(run_id - 1)
        )
        totals = partial_totals.groupBy("subreddit").agg(
            F.sum("n_comments").alias("n_comments"),
            F.sum("total_score").alias("total_score"),
        )
        write_parquet(totals, self._totals_folder(run_id))

    def _totals_after(self, run_id: int) -> DataFrame:
        folders = [self._totals_folder(run_id)] if run_id else []
        return self._spark.read.schema(_TOTALS_SCHEMA).parquet(*folders)

    def _totals_folder(self, run_id: int) -> str:
        return f"{self._folder}/totals-{run_id % 2}"


def subreddit_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``average_score`` of the comments in each subreddit.

    Subreddits with a zero or negative average are included. ``run_subreddit_average`` reads JSON Lines
    files and writes the averages.
    """
    return compute_average_scores(read_comments(spark, data_dir))


def subreddit_average_incremental(
    spark: SparkSession, data_dir: str, *, n_runs: int = 2
) -> DataFrame:
    """Compute subreddit averages incrementally, over several runs that share only the stored totals.

    Each of the ``n_runs`` ingests the next range of files. ``run_subreddit_average_incremental`` performs
    a single run over the new files in a folder.
    """
    lines = read_table(spark, data_dir, "comment_lines")
    averages = IncrementalAverages(spark, new_scratch_path(spark, "averages"))
    for file_filter in build_file_range_filters(lines, n_runs):
        averages.take_in(TableLineSource(lines.filter(file_filter)))
    return averages.read()


def run_subreddit_average(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    *,
    output_format: OutputFormat = "json",
) -> None:
    """Read plain or gzipped JSON Lines files and write the average score per subreddit."""
    comments = parse_comments(read_lines(spark, input_folder))
    write_as(compute_average_scores(comments), output_folder, output_format)


def run_subreddit_average_incremental(
    spark: SparkSession,
    input_folder: str,
    state_folder: str,
    output_folder: str,
    *,
    output_format: OutputFormat = "json",
) -> Report:
    """Merge a folder's new comment files into the stored totals and write the updated averages."""
    averages = IncrementalAverages(spark, state_folder)
    ingestion_stats = averages.take_in(FolderLineSource(spark, input_folder))
    write_as(averages.read(), output_folder, output_format)
    return ingestion_stats._asdict()
