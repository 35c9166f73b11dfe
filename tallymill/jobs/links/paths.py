"""Shortest paths in the link graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, min_by, when

from tallymill.jobs import Report
from tallymill.jobs.links.parsing import (
    get_distinct_links,
    explode_links,
    parse_adjacency,
    read_adjacency,
)
from tallymill.operators.copies import union_all
from tallymill.operators.graph import (
    PropagatedValue,
    Graph,
    single_source_distances,
    multi_source_distances,
    find_shortest_path,
    breadth_first_search,
)
from tallymill.operators.joins import join_lookup
from tallymill.plans.lineage import store
from tallymill.sinks.files import write_csv, write_text
from tallymill.sources.files import read_csv, read_lines
from tallymill.storage.folders import (
    has_success_marker,
    write_success_marker,
    new_scratch_path,
)

DEFAULT_ORIGIN = 92
DEFAULT_DESTINATION = 19
MAX_LINKS = 6

_SNAPSHOT_SCHEMA = "node bigint, source bigint, distance int"


def search_with_snapshots(
    graph: Graph, origin: int, destination: int, folder: str, max_links: int
) -> DataFrame:
    """Run a breadth-first search for ``destination``, writing all known shortest paths after each iteration.

    ``iter-<i>`` has one row per predecessor (``source``) for each page within i + 1 hops; the origin
    has source 0. Completed snapshots are read rather than recomputed, so an interrupted search can
    resume. Returns all snapshots with their ``iteration``.
    """
    spark = graph.links.sparkSession
    known_paths = graph.single_node(origin).selectExpr(
        "node", "0L AS source", "0 AS distance"
    )
    snapshots = []
    for iteration in range(max_links):
        visited = store(
            known_paths.select("node", "distance").distinct(),
            origin=min_by("node", "distance"),
            arrived=count_if(col("node") == destination) > 0,
        )
        if visited.measures["origin"] != origin:
            raise ValueError(
                f"{folder} holds the snapshots of a search from another page."
            )
        if snapshots and visited.measures["arrived"]:
            break
        snapshot_folder = f"{folder}/iter-{iteration}"
        if not has_success_marker(spark, snapshot_folder):
            frontier = visited.narrowed(
                visited.frame.filter(col("distance") == iteration)
            )
            candidates = graph.follow(frontier).selectExpr(
                "dst AS node", "src AS source", "distance + 1 AS distance"
            )
            new_paths = join_lookup(candidates, visited, ["node"], "left_anti")
            write_csv(known_paths.unionByName(new_paths), snapshot_folder)
            write_success_marker(spark, snapshot_folder)
        known_paths = read_csv(spark, snapshot_folder, _SNAPSHOT_SCHEMA)
        snapshots.append(known_paths.select(lit(iteration).alias("iteration"), "*"))
    return union_all(snapshots)


def find_path_by_title(
    adjacency: DataFrame, source: str | None, destination: str | None, max_links: int
) -> DataFrame:
    """Find a shortest path between any pages with the given titles, as ``step``, ``node`` and ``title``.

    A page matches the title on any of its lines and is labelled with the smallest. Ties between endpoints
    are broken by smallest id. ``adjacency`` is scanned several times, so pass a materialized DataFrame.
    """
    start_nodes, end_nodes = (
        adjacency.filter(col("title") == title).select(col("page").alias("node"))
        for title in (source, destination)
    )
    path = store(
        find_shortest_path(
            Graph(explode_links(adjacency)), start_nodes, end_nodes, max_links
        )
    )
    titles = join_lookup(
        adjacency.select(col("page").alias("node"), "title"), path, ["node"]
    )
    return (
        union_all([path.frame, titles])
        .groupBy("step", "node")
        .agg(F.min("title").alias("title"))
        .orderBy("step")
    )


def shortest_path_titles(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    destination: str | None = None,
    max_links: int = MAX_LINKS,
) -> DataFrame:
    """Find a shortest path between two pages identified by title, including the title of each page on it.

    The titles default to those of pages 92 and 19. An unknown title returns no rows.
    ``run_shortest_path_titles`` writes the path, or reports why none was found.
    """
    default_ids = {"source": DEFAULT_ORIGIN, "destination": DEFAULT_DESTINATION}
    title_aggs = {
        name: F.min(when(col("page") == page, col("title")))
        for name, page in default_ids.items()
    }
    adjacency = store(read_adjacency(spark, data_dir, "title"), **title_aggs)
    default_titles = adjacency.measures.values()
    titles = [
        default if title is None else title
        for title, default in zip((source, destination), default_titles)
    ]
    return find_path_by_title(adjacency.frame, *titles, max_links)


def shortest_path(
    spark: SparkSession,
    data_dir: str,
    *,
    source: int = DEFAULT_ORIGIN,
    destination: int = DEFAULT_DESTINATION,
    max_links: int = MAX_LINKS,
) -> DataFrame:
    """Find a shortest path between two pages identified by id.

    Returns one row per ``step``, or no rows if more than ``max_links`` hops are needed.
    ``run_shortest_path`` reads adjacency-list text and writes the path.
    """
    return find_shortest_path(
        Graph(explode_links(read_adjacency(spark, data_dir))),
        source,
        destination,
        max_links,
    )


def shortest_path_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    origin: int = DEFAULT_ORIGIN,
    destination: int = DEFAULT_DESTINATION,
    max_links: int = MAX_LINKS,
) -> DataFrame:
    """Snapshot the search state after each ``iteration`` so that it can be inspected or resumed.

    The snapshots are written as CSV and read back. ``run_shortest_path`` with ``snapshots`` saves them
    to a given folder.
    """
    folder = new_scratch_path(spark, "snapshots")
    return search_with_snapshots(
        _load_graph(spark, data_dir), origin, destination, folder, max_links
    )


def hop_distances(
    spark: SparkSession, data_dir: str, *, origin: int = DEFAULT_ORIGIN
) -> DataFrame:
    """Compute the hop distance from ``origin`` to every reachable page, with no depth limit.

    ``n_predecessors`` counts the pages that link to the ``node`` and are one hop closer to the origin.
    """
    graph = _load_graph(spark, data_dir)
    visited = single_source_distances(graph, origin)
    inlinks = graph.follow(visited).groupBy(
        col("dst").alias("node"), (col("distance") + 1).alias("distance")
    )
    return visited.frame.join(
        inlinks.agg(count("*").alias("n_predecessors")), ["node", "distance"], "left"
    ).fillna(0)


def shortest_path_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    origin: int = DEFAULT_ORIGIN,
    max_links: int = MAX_LINKS,
) -> DataFrame:
    """Count the shortest paths (``n_paths``) from ``origin`` to each page within ``max_links`` hops.

    Counts are summed level by level, so the paths are never enumerated.
    """
    propagated_values = {"n_paths": PropagatedValue(1, F.sum("n_paths"))}
    visited = breadth_first_search(
        _load_graph(spark, data_dir), origin, propagated_values, max_links
    )
    return visited.select("node", "distance", "n_paths")


def hub_distances(
    spark: SparkSession, data_dir: str, *, n_hubs: int = 5, max_links: int = MAX_LINKS
) -> DataFrame:
    """Compute the distance from each page to each of the ``n_hubs`` pages with the highest in-degree.

    Runs a single multi-source search on the reversed graph. Ties in in-degree are broken by
    smallest id.
    """
    graph = _load_graph(spark, data_dir)
    hubs = graph.links.groupBy("dst").count().orderBy(desc("count"), "dst").take(n_hubs)
    distances = multi_source_distances(
        graph.reversed(), [row.dst for row in hubs], max_links
    )
    return distances.withColumnRenamed("origin", "hub")


def run_shortest_path(
    spark: SparkSession,
    graph_folder: str,
    output_folder: str,
    source: int,
    destination: int,
    *,
    max_links: int = MAX_LINKS,
    snapshots: bool = False,
) -> Report:
    """Write a shortest path under path/, one page per line, and optionally the search snapshots."""
    adjacency = parse_adjacency(read_lines(spark, graph_folder))
    graph = Graph(
        get_distinct_links(adjacency) if snapshots else explode_links(adjacency)
    )
    if snapshots:
        search_with_snapshots(graph, source, destination, output_folder, max_links)
    path = find_shortest_path(graph, source, destination, max_links).select("node")
    write_text(path, f"{output_folder}/path")
    pages = [row.node for row in path.take(max_links + 1)]
    return {"found": bool(pages), "path": pages}


def run_shortest_path_titles(
    spark: SparkSession,
    data_dir: str,
    output_folder: str,
    source: str,
    destination: str,
    *,
    max_links: int = MAX_LINKS,
) -> Report:
    """Write a shortest path between two titles in the ``link_lines`` table, one page id and title per line."""
    endpoints = {"source": source, "destination": destination}
    match_counts = {
        name: count_if(col("title") == title) for name, title in endpoints.items()
    }
    adjacency = store(read_adjacency(spark, data_dir, "title"), **match_counts)
    path = store(find_path_by_title(adjacency.frame, source, destination, max_links))
    write_text(path.frame.orderBy("step").drop("step"), output_folder)
    unknown_titles = [
        title for name, title in endpoints.items() if not adjacency.measures[name]
    ]
    return {"found": path.n_rows > 0, "unknown_titles": unknown_titles}


def _load_graph(spark: SparkSession, data_dir: str) -> Graph:
    return Graph(get_distinct_links(read_adjacency(spark, data_dir)))
