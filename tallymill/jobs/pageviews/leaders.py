"""Rankings of the most viewed and trending pages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    lit,
    substring_index,
    when,
)

from tallymill.functions.times import epoch_hour, parse_utc
from tallymill.jobs import Report
from tallymill.jobs.pageviews.parsing import (
    ENGLISH,
    parse_hourly_records,
    validate_timestamped_lines,
    is_article,
    parse_timestamped_records,
)
from tallymill.operators.ranking import (
    greatest_per_key,
    rows_at_group_max,
    top_k_per_group,
)
from tallymill.plans.barriers import with_column_once
from tallymill.plans.lineage import store
from tallymill.sinks.files import sort_globally, write_json, write_text
from tallymill.sources.files import read_lines
from tallymill.sources.tables import read_table

_PREVIEW_ROWS = 10


def get_hourly_top_article(records: DataFrame) -> DataFrame:
    """Return the most viewed article per hour, breaking ties by descending title for deterministic results."""
    top_articles = greatest_per_key(
        records.filter(is_article()), ["hour"], ["views", "title"]
    )
    return top_articles.select("hour", "title", "views")


def get_hourly_top_articles_with_ties(records: DataFrame) -> DataFrame:
    """Return all article records tied for the highest view count in each hour."""
    articles = records.filter(is_article()).select("hour", "title", "views")
    return rows_at_group_max(articles, ["hour"], "views")


def get_daily_top_articles(records: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` articles by total views per day and language, with their ``rank``."""
    day = substring_index("hour", "-", 1).alias("day")
    totals = (
        records.filter(is_article())
        .groupBy(day, "language", "title")
        .agg(F.sum("views").alias("views"))
    )
    ranked = top_k_per_group(
        totals, ["day", "language"], [desc("views"), asc("title")], k
    )
    return ranked.select("day", "language", "rank", "title", "views")


def summarise_timestamped_lines(lines: DataFrame, language: str) -> DataFrame:
    """Aggregate ``n_lines`` and article ``max_views`` per ``hour``; skipped lines have a null hour."""
    is_article_in_language = is_article() & (col("language") == language)
    return (
        validate_timestamped_lines(lines)
        .select("record.*")
        .groupBy("hour")
        .agg(
            F.max(when(is_article_in_language, col("views"))).alias("max_views"),
            count("*").alias("n_lines"),
        )
    )


def get_trending_articles(records: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` articles per hour by hour-over-hour gain in views.

    An article missing from the previous hour counts as having 0 views. An hour is excluded if the
    previous hour has no articles, since a missing file would make every article appear to be trending.
    """
    articles = records.filter(is_article())
    hour_index = epoch_hour(parse_utc(col("hour"), "yyyyMMdd-HH"))
    totals = articles.groupBy("hour", "title").agg(F.sum("views").alias("views"))
    # Aggregation leaves one row per title and hour, which bounds the window partition size.
    previous_hour_window = (
        Window.partitionBy("title").orderBy("hour_no").rangeBetween(-1, -1)
    )
    gains = (
        with_column_once(totals, "hour_no", hour_index)
        .filter(col("hour_no").isNotNull())
        .withColumn(
            "previous_views",
            coalesce(F.max("views").over(previous_hour_window), lit(0)),
        )
        .withColumn("gain", col("views") - col("previous_views"))
    )
    # Rank before filtering on gain, so the small top-k result also identifies every hour that has articles.
    ranked = store(
        top_k_per_group(gains, ["hour_no"], [desc("gain"), asc("title")], k)
    ).frame
    comparable_hours = ranked.select((col("hour_no") + 1).alias("hour_no"))
    return (
        ranked.filter(col("gain") > 0)
        .join(comparable_hours, "hour_no", "left_semi")
        .select("hour", "rank", "title", "views", "previous_views", "gain")
    )


def hourly_max_views(
    spark: SparkSession, data_dir: str, *, language: str = ENGLISH
) -> DataFrame:
    """Return the maximum view count of any article record per hour.

    Reads timestamped lines. Use ``run_hourly_max_views`` to read files, write the results and count
    skipped lines.
    """
    return _select_hourly_max_views(
        summarise_timestamped_lines(_read_lines(spark, data_dir), language)
    )


def hourly_top_page(
    spark: SparkSession, data_dir: str, *, language: str = ENGLISH
) -> DataFrame:
    """Return the most viewed article per hour from timestamped lines.

    Ties are broken by descending title. Use ``run_hourly_top_page`` to read files and write the results.
    """
    return get_hourly_top_article(
        parse_timestamped_records(_read_lines(spark, data_dir), language)
    )


def hourly_top_pages_with_ties(
    spark: SparkSession, data_dir: str, *, language: str = ENGLISH
) -> DataFrame:
    """Return the most viewed articles per hour from hourly files, including ties.

    Duplicate lines produce duplicate rows. Use ``run_hourly_top_pages_with_ties`` to read files and
    write the results.
    """
    return get_hourly_top_articles_with_ties(
        parse_hourly_records(_read_lines(spark, data_dir), language)
    )


def hourly_rising_pages(
    spark: SparkSession, data_dir: str, *, language: str = ENGLISH, k: int = 10
) -> DataFrame:
    """Return the top ``k`` trending articles per hour, ranked by ``gain`` in views.

    Only positive gains are included. Ties are broken by title.
    """
    return get_trending_articles(
        parse_hourly_records(_read_lines(spark, data_dir), language), k
    )


def daily_top_pages(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return the ``k`` most viewed articles per day and language.

    Views are summed per title over the day. Ties are broken by title.
    """
    return get_daily_top_articles(parse_hourly_records(_read_lines(spark, data_dir)), k)


def run_hourly_max_views(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    *,
    language: str = ENGLISH
) -> Report:
    """Write each hour's highest view count as tab-separated text and count skipped lines."""
    summary = store(
        summarise_timestamped_lines(read_lines(spark, input_folder), language),
        skipped_lines=F.sum(when(col("hour").isNull(), col("n_lines"))),
    )
    write_text(_select_hourly_max_views(summary.frame).orderBy("hour"), output_folder)
    return {"skipped_lines": summary.measures["skipped_lines"] or 0}


def run_hourly_top_page(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    *,
    language: str = ENGLISH
) -> Report:
    """Write each hour's top article as sorted, tab-separated text and report the first ten rows."""
    records = parse_timestamped_records(read_lines(spark, input_folder), language)
    top_articles = store(get_hourly_top_article(records)).frame.orderBy("hour")
    write_text(top_articles, output_folder)
    return {"first_rows": [row.asDict() for row in top_articles.take(_PREVIEW_ROWS)]}


def run_hourly_top_pages_with_ties(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    *,
    language: str = ENGLISH
) -> None:
    """Write the top articles from hourly files, including ties, as JSON Lines sorted by hour and title."""
    records = parse_hourly_records(read_lines(spark, input_folder), language)
    write_json(
        sort_globally(get_hourly_top_articles_with_ties(records), "hour", "title"),
        output_folder,
    )


def _select_hourly_max_views(summary: DataFrame) -> DataFrame:
    return summary.filter(col("max_views").isNotNull()).select("hour", "max_views")


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pagecount_lines")
