"""Per-subreddit top words and approximate distinct author counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nullif,
)

from tallymill.functions.statistics import distinct_sketch
from tallymill.jobs import Report
from tallymill.jobs.comments.parsing import (
    DELETED_AUTHOR,
    parse_comments,
    read_comments,
)
from tallymill.jobs.words.counts import count_words
from tallymill.operators.ranking import top_k_per_group
from tallymill.sinks.files import OutputFormat, write_as, write_parquet
from tallymill.sources.lines import FolderLineSource, LineSource, TableLineSource
from tallymill.sources.tables import read_table
from tallymill.storage.folders import new_scratch_path
from tallymill.storage.ledger import FileLedger, IngestionStats

_SUMMARY_SCHEMA = (
    "file_name string, subreddit string, n_comments bigint, authors binary"
)


class AuthorSketchStore:
    """Persistent store of comment counts and HyperLogLog author sketches per file and subreddit.

    Sketches have a bounded size and merge without double counting, so any subset of files can be
    queried later without rescanning the comments.
    """

    def __init__(self, spark: SparkSession, state_folder: str):
        self._spark = spark
        self._folder = f"{state_folder}/summaries"
        self._ledger = FileLedger(spark, f"{state_folder}/files")

    def take_in(self, source: LineSource) -> IngestionStats:
        """Ingest and summarise the files that have not been processed yet."""
        return self._ledger.take_in(source, self._store_summaries)

    def read(self) -> DataFrame:
        """Read the stored summaries from all runs."""
        run_ids = range(1, self._ledger.last_run() + 1)
        return self._spark.read.schema(_SUMMARY_SCHEMA).parquet(
            *(f"{self._folder}/run-{n}" for n in run_ids)
        )

    def _store_summaries(self, lines: DataFrame, run_id: int) -> None:
        author = nullif(col("author"), lit(DELETED_AUTHOR))
        summaries = (
            parse_comments(lines, "author")
            .groupBy("file_name", "subreddit")
            .agg(
                count("*").alias("n_comments"), distinct_sketch(author).alias("authors")
            )
        )
        write_parquet(summaries, f"{self._folder}/run-{run_id}")


def estimate_distinct_authors(summaries: DataFrame) -> DataFrame:
    """Merge summaries into each subreddit's exact ``n_comments`` and estimated ``approx_authors``."""
    return summaries.groupBy("subreddit").agg(
        F.sum("n_comments").alias("n_comments"),
        hll_sketch_estimate(hll_union_agg("authors")).alias("approx_authors"),
    )


def get_top_words(comments: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most frequent words in each subreddit's comment bodies, with their ``rank``."""
    word_counts = count_words(comments, "body", "subreddit")
    ranked = top_k_per_group(word_counts, ["subreddit"], [desc("n"), asc("word")], k)
    return ranked.select("subreddit", "rank", "word", "n")


def approx_subreddit_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct authors per subreddit from stored sketches, to within a few percent.

    Comments with a deleted or null author count towards ``n_comments`` but not ``approx_authors``.
    ``run_approx_subreddit_authors`` incrementally adds new files to a persistent sketch store.
    """
    sketch_store = AuthorSketchStore(spark, new_scratch_path(spark, "authors"))
    sketch_store.take_in(TableLineSource(read_table(spark, data_dir, "comment_lines")))
    return estimate_distinct_authors(sketch_store.read())


def subreddit_top_words(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Return the ``k`` most frequent words in each subreddit's comments.

    Ties are broken by word, in code point order.
    """
    return get_top_words(read_comments(spark, data_dir, "body"), k)


def run_approx_subreddit_authors(
    spark: SparkSession,
    input_folder: str,
    state_folder: str,
    output_folder: str,
    *,
    output_format: OutputFormat = "json",
) -> Report:
    """Ingest a folder's new comment files and write each subreddit's approximate distinct author count."""
    sketch_store = AuthorSketchStore(spark, state_folder)
    ingestion_stats = sketch_store.take_in(FolderLineSource(spark, input_folder))
    write_as(
        estimate_distinct_authors(sketch_store.read()), output_folder, output_format
    )
    return ingestion_stats._asdict()
