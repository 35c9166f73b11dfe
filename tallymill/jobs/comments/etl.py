"""ETL jobs that turn raw comment lines into extracts and a typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, when

from tallymill.functions.times import from_epoch_seconds, utc_day
from tallymill.jobs import Report
from tallymill.jobs.comments.parsing import validate_comment_lines, parse_comments
from tallymill.operators.copies import union_all
from tallymill.plans.lineage import store
from tallymill.sinks.files import write_json
from tallymill.sources.files import read_lines
from tallymill.sources.schemas import FILE_LINE_SCHEMA
from tallymill.sources.tables import read_table
from tallymill.storage.catalog import Namespace, Table, TableSpec, repartition_for_write
from tallymill.storage.folders import new_scratch_path

COMMENTS = TableSpec(
    "comments",
    "id string, subreddit string, author string, score bigint, created timestamp, body string, "
    "day date",
    partition_by="day",
)


def write_by_score_sign(
    lines: DataFrame, output_folder: str, forums_containing: str
) -> DataFrame:
    """Write comments from matching subreddits to ``positive/`` and ``negative/`` by score.

    A score of zero counts as negative. The input is parsed only once. Returns the rows read back from
    both folders, with the folder name in ``sign``.
    """
    comments = parse_comments(lines.select("line"), "author")
    matching_comments = store(
        comments.filter(col("subreddit").contains(forums_containing))
    ).frame
    sign_filters = {"positive": col("score") > 0, "negative": col("score") <= 0}
    for sign, condition in sign_filters.items():
        write_json(matching_comments.filter(condition), f"{output_folder}/{sign}")
    reader = lines.sparkSession.read.schema(matching_comments.schema)
    return union_all(
        reader.json(f"{output_folder}/{sign}").withColumn("sign", lit(sign))
        for sign in sign_filters
    )


def load_comments(lines: DataFrame, namespace: Namespace) -> tuple[Table, Table]:
    """Overwrite the comments table (deduplicated and partitioned by creation day) and the rejects table.

    All rejected lines are kept, including duplicates, along with their source file and rejection reason.
    """
    is_rejected = col("reason").isNotNull()
    rows = validate_comment_lines(lines, "id", "author", "created_utc", "body").select(
        "id",
        "subreddit",
        "author",
        "score",
        from_epoch_seconds(col("created_utc")).alias("created"),
        "body",
        when(is_rejected, col("file_name")).alias("file_name"),
        when(is_rejected, col("line")).alias("line"),
        when(is_rejected, monotonically_increasing_id()).alias("reject_no"),
        "reason",
    )
    deduplicated = rows.distinct().withColumn(
        "day", when(~is_rejected, utc_day(col("created")))
    )
    return namespace.load(
        repartition_for_write(deduplicated.drop("reject_no"), "day"),
        COMMENTS,
        FILE_LINE_SCHEMA,
    )


def comment_etl_split(
    spark: SparkSession, data_dir: str, *, forums_containing: str = "e"
) -> DataFrame:
    """Split comments from matching subreddits by whether their score is positive.

    Both sets are written as JSON Lines and read back with their ``sign``. ``run_comment_etl_split``
    does the same with explicit input and output folders.
    """
    lines = read_table(spark, data_dir, "comment_lines")
    return write_by_score_sign(
        lines, new_scratch_path(spark, "comments-by-sign"), forums_containing
    )


def comment_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw comments into a typed, deduplicated table partitioned by day.

    Returns the table's rows; rejected lines go to a separate table. ``run_comment_load`` loads files into a
    persistent namespace.
    """
    lines = read_table(spark, data_dir, "comment_lines")
    comments, _ = load_comments(lines, Namespace.scratch(spark, "forum"))
    return comments.read().drop("day")


def run_comment_etl_split(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    *,
    forums_containing: str = "e",
) -> None:
    """Write comments from matching subreddits as JSON Lines to positive/ and negative/ by score."""
    write_by_score_sign(
        read_lines(spark, input_folder), output_folder, forums_containing
    )


def run_comment_load(
    spark: SparkSession,
    input_folder: str,
    namespace: str,
    *,
    location: str | None = None,
) -> Report:
    """Recursively load comment files into the comments and comments_rejects tables."""
    lines = read_lines(spark, input_folder)
    comments, rejects = load_comments(lines, Namespace(spark, namespace, location))
    return {
        "comments": comments.read().count(),
        "rejected_lines": rejects.read().count(),
    }
