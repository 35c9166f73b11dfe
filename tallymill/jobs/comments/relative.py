"""Comment and author scores relative to the subreddit mean."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, desc

from tallymill.functions.numbers import decimal_sum
from tallymill.jobs.comments.averages import compute_average_scores, with_average_score
from tallymill.jobs.comments.parsing import DELETED_AUTHOR, parse_comments
from tallymill.operators.joins import join_lookup
from tallymill.plans.lineage import Stored, store
from tallymill.sinks.files import sort_globally, write_text
from tallymill.sources.files import read_lines
from tallymill.sources.tables import read_table


def compute_relative_scores(lines: DataFrame) -> DataFrame:
    """Divide each comment's score by its subreddit's mean, keeping only subreddits with a positive mean."""
    comments = _materialize_comments(lines, "author")
    average_scores = comments.reduced(
        compute_average_scores(comments.frame).filter(col("average_score") > 0)
    )
    relative_col = (col("score") / col("average_score")).alias("relative_score")
    return join_lookup(comments.frame, average_scores, ["subreddit"]).select(
        relative_col, "author", "subreddit"
    )


def aggregate_author_scores(lines: DataFrame) -> DataFrame:
    """Compute each author's mean and max relative score across subreddits, excluding deleted and null authors."""
    author_scores = compute_relative_scores(lines).filter(
        col("author") != DELETED_AUTHOR
    )
    return author_scores.groupBy("author").agg(
        count("*").alias("n_comments"),
        count_distinct("subreddit").alias("n_subreddits"),
        avg("relative_score").alias("mean_relative"),
        F.max("relative_score").alias("best_relative"),
    )


def get_top_comments(lines: DataFrame) -> DataFrame:
    """Return each subreddit's highest-scoring comments, deduplicated, with the subreddit's mean score."""
    comments = _materialize_comments(lines, "id", "author")
    totals = comments.frame.groupBy("subreddit").agg(
        count("*").alias("n_comments"),
        decimal_sum("score").alias("total_score"),
        F.max("score").alias("score"),
    )
    subreddit_stats = comments.reduced(
        with_average_score(totals).select("subreddit", "score", "average_score")
    )
    top_comments = join_lookup(comments.frame, subreddit_stats, ["subreddit", "score"])
    return top_comments.select(
        "subreddit", "id", "author", "score", "average_score"
    ).distinct()


def relative_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each score by its subreddit's mean to make scores comparable across subreddits.

    Returns one row per comment, with its ``author``, for subreddits with a positive mean.
    ``run_relative_score`` reads files and writes the rows in descending order of relative score.
    """
    return compute_relative_scores(read_table(spark, data_dir, "comment_lines")).drop(
        "subreddit"
    )


def author_relative_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate relative scores by author, avoiding a bias towards high-scoring subreddits.

    Returns one row per author with their mean and max relative score. Deleted and null authors are excluded.
    """
    return aggregate_author_scores(read_table(spark, data_dir, "comment_lines"))


def subreddit_best_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subreddit's highest-scoring comments along with its mean score.

    Every comment tied for the subreddit's top ``score`` appears once, with the ``average_score``.
    """
    return get_top_comments(read_table(spark, data_dir, "comment_lines"))


def run_relative_score(
    spark: SparkSession, input_folder: str, output_folder: str
) -> None:
    """Read comment files recursively and write each relative score and author as text, highest score first."""
    scores = compute_relative_scores(read_lines(spark, input_folder)).drop("subreddit")
    write_text(sort_globally(scores, desc("relative_score"), "author"), output_folder)


def _materialize_comments(lines: DataFrame, *fields: str) -> Stored:
    """Parse and materialize the required fields. Reading them twice is far cheaper than reparsing the JSON."""
    return store(parse_comments(lines.select("line"), *fields))
