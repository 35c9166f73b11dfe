"""Link graph analysis: edges, node degrees, connected components and PageRank."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    posexplode,
)

from tallymill.functions.numbers import decimal_sum
from tallymill.functions.statistics import pearson
from tallymill.jobs import Report
from tallymill.jobs.links.parsing import (
    get_distinct_links,
    validate_adjacency_lines,
    explode_links_outer,
    read_adjacency,
)
from tallymill.jobs.pageviews.parsing import ENGLISH, parse_hourly_records
from tallymill.operators.graph import Graph, connected_components, rank_nodes
from tallymill.operators.joins import join_lookup
from tallymill.plans.lineage import store
from tallymill.sinks.files import write_parquet
from tallymill.sources.files import read_lines
from tallymill.sources.tables import read_table


def compute_node_degrees(links: DataFrame) -> DataFrame:
    """Compute ``out_degree``, ``in_degree`` and ``has_line`` per node from distinct ``explode_links_outer`` rows."""
    endpoints = links.select(
        "dst", posexplode(array("src", "dst")).alias("end", "node")
    )
    is_source = col("end") == 0
    return (
        endpoints.filter(col("node").isNotNull())
        .groupBy("node")
        .agg(
            count_if(is_source & col("dst").isNotNull()).alias("out_degree"),
            count_if(~is_source).alias("in_degree"),
            bool_or(is_source).alias("has_line"),
        )
    )


def find_connected_components(adjacency: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node id (``component``) and the size of its connected component."""
    # Add a self-loop to pages with no outgoing links so they stay in the graph.
    links = explode_links_outer(adjacency).withColumn("dst", coalesce("dst", "src"))
    labelled = connected_components(store(links).frame)
    summary = labelled.frame.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("n_nodes")
    )
    return join_lookup(labelled.frame, labelled.reduced(summary), ["label"]).drop(
        "label"
    )


def compute_pagerank(
    adjacency: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank ``score`` of every ``node``, including nodes that appear only as link targets."""
    links = store(explode_links_outer(adjacency).distinct())
    graph = Graph(links.narrowed(links.frame.dropna()))
    return rank_nodes(graph, compute_node_degrees(links.frame), iterations, damping)


def correlate_inlinks_and_views(adjacency: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the Pearson correlation ``r`` of in-degree and views over ``n`` distinct (page, title) pairs."""
    page_titles = (
        adjacency.filter(col("title").isNotNull()).select("page", "title").distinct()
    )
    inlinks = (
        get_distinct_links(adjacency)
        .groupBy(col("dst").alias("page"))
        .agg(count("*").alias("x"))
    )
    views = records.groupBy("title").agg(decimal_sum("views").alias("y"))
    with_inlinks = join_lookup(page_titles, inlinks, ["page"], "left")
    pages = join_lookup(
        with_inlinks, views, ["title"], "left", keys_like=page_titles
    ).fillna(0)
    return pages.agg(count("*").alias("n"), pearson(col("x"), col("y")).alias("r"))


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the adjacency lines into one row per link from ``src`` to ``dst``.

    Use ``run_link_edges`` to read text files, write the links and count skipped lines.
    """
    return get_distinct_links(read_adjacency(spark, data_dir))


def link_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``out_degree``, ``in_degree`` and ``has_line`` per node to identify dangling nodes and missing pages."""
    return compute_node_degrees(
        explode_links_outer(read_adjacency(spark, data_dir)).distinct()
    )


def link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the graph's connected components, treating links as undirected.

    Each ``node`` gets its component's smallest node id as ``component`` and its size as ``n_nodes``.
    """
    return find_connected_components(read_adjacency(spark, data_dir))


def page_rank(
    spark: SparkSession, data_dir: str, *, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank score of each page.

    The scores sum to 1.
    """
    return compute_pagerank(read_adjacency(spark, data_dir), iterations, damping)


def views_inlinks_correlation(
    spark: SparkSession, data_dir: str, *, language: str = ENGLISH
) -> DataFrame:
    """Compute the correlation between incoming link counts and page views.

    Pages are joined to views on title; missing link or view counts default to 0.
    """
    records = parse_hourly_records(
        read_table(spark, data_dir, "pagecount_lines"), language
    )
    return correlate_inlinks_and_views(
        read_adjacency(spark, data_dir, "title"), records
    )


def run_link_edges(
    spark: SparkSession, graph_folder: str, output_folder: str
) -> Report:
    """Write the distinct links from adjacency text files to Parquet and count skipped lines."""
    validated = validate_adjacency_lines(read_lines(spark, graph_folder)).select(
        "page", "targets"
    )
    adjacency = store(validated, skipped_lines=count_if(col("page").isNull()))
    write_parquet(get_distinct_links(adjacency.frame), output_folder)
    return dict(adjacency.measures)
