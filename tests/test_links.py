"""Tests for the file-based link jobs and for the graph algorithms on pathological topologies."""

import random
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tallymill.jobs.links.paths import (
    run_shortest_path,
    run_shortest_path_titles,
    search_with_snapshots,
)
from tallymill.jobs.links.structure import run_link_edges
from tallymill.operators import graph as algorithms
from tallymill.operators.graph import (
    PropagatedValue,
    Graph,
    connected_components,
    single_source_distances,
    multi_source_distances,
    find_shortest_path,
    breadth_first_search,
)
from tallymill.plans.lineage import store
from tests.support import (
    assert_rows_equal,
    get_data_file_mtimes,
    get_final_plan,
    read_output_lines,
    collect_rows,
    write_lines,
    write_table,
)

DIAMOND_WITH_TAIL = [
    "10: 30 20 10",
    "20: 40",
    "30: 40 10",
    "40:\t50 ",
    "50:",
    "60: 10",
    "no links here",
]


def links(spark, edges):
    return spark.createDataFrame(list(edges), "src bigint, dst bigint")


@pytest.fixture
def folder(tmp_path):
    return write_lines(tmp_path / "graph" / "links.txt", DIAMOND_WITH_TAIL)


@pytest.mark.parametrize(
    ("destination", "max_links", "path"),
    [(50, 6, [10, 20, 40, 50]), (50, 2, []), (10, 6, [10]), (60, 6, [])],
)
def test_shortest_path_is_written_in_order_or_reported_not_found(
    spark, folder, tmp_path, destination, max_links, path
):
    report = run_shortest_path(
        spark, folder, str(tmp_path / "out"), 10, destination, max_links=max_links
    )
    assert report == {"found": bool(path), "path": path}
    assert read_output_lines(tmp_path / "out" / "path") == [str(page) for page in path]


def test_snapshots_include_all_predecessors_and_stop_at_destination(
    spark, folder, tmp_path
):
    run_shortest_path(spark, folder, str(tmp_path / "out"), 10, 40, snapshots=True)
    assert sorted(path.name for path in (tmp_path / "out").iterdir()) == [
        "iter-0",
        "iter-1",
        "path",
    ]
    assert sorted(read_output_lines(tmp_path / "out" / "iter-1")) == [
        "10,0,0",
        "20,10,1",
        "30,10,1",
        "40,20,2",
        "40,30,2",
    ]


def test_interrupted_search_resumes_from_last_complete_snapshot(spark, tmp_path):
    graph = Graph(links(spark, [(1, 2), (2, 3), (3, 4)]))
    snapshot_dir = tmp_path / "stopped"
    search_with_snapshots(graph, 1, 4, str(snapshot_dir), max_links=1)
    original_mtimes = get_data_file_mtimes(snapshot_dir / "iter-0")
    # Simulate a partial file left by an interrupted write.
    write_lines(snapshot_dir / "iter-1" / "part-0.csv", ["99,9"])
    resumed_df = search_with_snapshots(graph, 1, 4, str(snapshot_dir), max_links=6)
    assert_rows_equal(
        resumed_df,
        collect_rows(
            search_with_snapshots(graph, 1, 4, str(tmp_path / "whole"), max_links=6)
        ),
    )
    assert get_data_file_mtimes(snapshot_dir / "iter-0") == original_mtimes
    with pytest.raises(ValueError, match="another page"):
        search_with_snapshots(graph, 2, 4, str(snapshot_dir), max_links=6)


def test_link_edges_loads_long_lines_and_counts_malformed_lines(spark, tmp_path):
    hub_line = "1: " + " ".join(map(str, range(200_000)))
    graph_dir = write_lines(
        tmp_path / "graph" / "links.txt.gz",
        [hub_line, "1: 7", "2: 3 x", f"2: {2**63}", "2:3", ""],
    )
    assert run_link_edges(spark, graph_dir, str(tmp_path / "out")) == {
        "skipped_lines": 4
    }
    assert spark.read.parquet(str(tmp_path / "out")).count() == 200_000


@pytest.mark.parametrize("n_links", range(1, 8))
def test_shortest_path_breaks_ties_lexicographically_from_destination(spark, n_links):
    rng = random.Random(n_links)
    node_ids = iter(rng.sample(range(2, 100), 40))
    layers = [
        [0],
        *([next(node_ids) for _ in range(4)] for _ in range(n_links - 1)),
        [1],
    ]
    edges = [
        (src, dst)
        for layer, next_layer in zip(layers, layers[1:])
        for src in layer
        for dst in rng.choices(next_layer, k=3)
    ]
    reversed_paths = [[0]]
    for _ in range(n_links):
        reversed_paths = [
            [dst, *path]
            for path in reversed_paths
            for src, dst in edges
            if src == path[0]
        ]
    graph = Graph(links(spark, edges + [(dst, src) for src, dst in edges[::3]]))
    expected = list(enumerate(reversed(min(reversed_paths)))) if n_links <= 5 else []
    assert collect_rows(find_shortest_path(graph, 0, 1, max_links=5)) == expected


def test_search_traverses_chain_after_large_frontier(spark):
    star_edges = [(0, leaf) for leaf in range(1, 501)]
    chain_edges = [
        (500 + step, target)
        for step in range(4)
        for target in (501 + step, 499 + step, 0, 7)
    ]
    expected = [(0, 0), *((node, max(node - 499, 1)) for node in range(1, 505))]
    assert_rows_equal(
        single_source_distances(Graph(links(spark, star_edges + chain_edges)), 0).frame,
        expected,
    )


def test_bfs_does_not_revisit_source(spark):
    cycle_graph = Graph(links(spark, ((node, (node + 1) % 4) for node in range(4))))
    visited_df = breadth_first_search(
        cycle_graph,
        0,
        {"n_paths": PropagatedValue(1, F.sum("n_paths"))},
        max_distance=6,
    )
    assert_rows_equal(visited_df, [(node, 1, node) for node in range(4)])


def test_long_chain_distances_are_exact_with_fewer_iterations_than_levels(spark):
    chain_edges = [
        edge
        for node in range(300)
        for edge in ((node, node + 1), (node + 1, node), (node, 0))
    ]
    with mock.patch.object(algorithms, "store", wraps=store) as store_spy:
        distances_df = single_source_distances(
            Graph(links(spark, [*chain_edges, (100, 110), (999, 200)])), 0
        ).frame
    assert_rows_equal(
        distances_df, [(node, min(node, 101 + abs(node - 110))) for node in range(301)]
    )
    assert store_spy.call_count < 50


def test_title_search_writes_path_or_reports_unknown_titles(spark, tmp_path):
    write_table(
        tmp_path,
        "link_lines",
        [
            ("1: 2", "From"),
            ("5: 3", "From"),
            ("2: 3", None),
            ("3: 4", None),
            ("4:", "To"),
        ],
    )

    def search(*titles):
        return run_shortest_path_titles(
            spark, str(tmp_path), str(tmp_path / "out"), *titles
        )

    assert search("To", "Nowhere") == {"found": False, "unknown_titles": ["Nowhere"]}
    assert search("From", "To") == {"found": True, "unknown_titles": []}
    assert read_output_lines(tmp_path / "out") == ["5\tFrom", "3\t", "4\tTo"]


def test_multi_source_distances_handles_multiple_source_batches(spark):
    cycle_graph = Graph(links(spark, ((node, (node + 1) % 70) for node in range(70))))
    expected = [
        (source, (source + distance) % 70, distance)
        for source in range(70)
        for distance in range(3)
    ]
    assert_rows_equal(
        multi_source_distances(cycle_graph, range(70), max_distance=2), expected
    )


def test_connected_components_converges_quickly_on_long_chains(spark):
    two_chains_df = spark.range(2_000).selectExpr("id AS src", "id + 2 AS dst")
    with mock.patch.object(algorithms, "store", wraps=store) as store_spy:
        labelled_df = connected_components(two_chains_df).frame
    components_df = (
        labelled_df.groupBy("label")
        .agg(F.min("node"), F.max("node"), count("*"))
        .drop("label")
    )
    assert_rows_equal(components_df, [(0, 2_000, 1_001), (1, 2_001, 1_001)])
    assert store_spy.call_count < 60


def test_large_frontier_uses_bucketed_join_without_skew(spark, nothing_broadcast):
    graph = Graph(
        spark.range(30_000).selectExpr("IF(id % 3 = 0, 0, id) AS src", "id AS dst")
    )
    neighbours_df = graph.follow(store(spark.range(30_000).selectExpr("id AS node")))
    partition_sizes = [
        size
        for _, size in collect_rows(neighbours_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 9_000
    assert "Bucketed: true" in get_final_plan(neighbours_df)
