"""Iterative algorithms on a directed graph, implemented with joins and aggregations.

Each iteration's result is materialized to shared storage. This truncates the lineage, and losing an
executor requires recomputing at most the current iteration.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from functools import cached_property
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    getbit,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    reverse,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tallymill.operators.copies import union_all
from tallymill.operators.joins import join_lookup, row_salt, salted_join
from tallymill.plans.lineage import Stored, combine, store
from tallymill.session import shuffle_partitions
from tallymill.storage.catalog import Namespace

# Bucketed edge table layout: one task per bucket, with nodes salted into slices of at most a quarter bucket.
_MAX_EDGES_PER_BUCKET = 20_000_000
_MAX_BUCKETS = 100_000
_SLICES_PER_BUCKET = 4

# How often an unbounded search tries to add shortcut edges, and how many it may add even on a small graph.
_STEPS_BETWEEN_SHORTCUTS = 12
_SHORTCUT_BUDGET = 2_000_000

# Estimated size of a node and its path in a join's hash table, excluding the path's node ids.
_BYTES_PER_PATH = 96

_SEARCHES_PER_PASS = 63
_STEPS_PER_ORDER = 4


class Graph:
    """A directed graph of ``src`` to ``dst`` edges, materialized once for repeated traversal."""

    def __init__(self, edges: DataFrame | Stored):
        self._stored = edges if isinstance(edges, Stored) else store(edges)
        self.links = self._stored.frame
        self.n_links = self._stored.n_rows

    def reversed(self) -> "Graph":
        """Return the graph with every edge reversed."""
        reversed_edges = self.links.select(
            col("dst").alias("src"), col("src").alias("dst")
        )
        return Graph(self._stored.narrowed(reversed_edges))

    def with_lengths(self) -> "Graph":
        """Return the graph with a ``length`` of 1 on every edge."""
        return Graph(self._stored.narrowed(self.links.withColumn("length", lit(1))))

    def without_links_into(self, nodes: Stored) -> "Graph":
        """Return the graph without the incoming edges of the given ``node``s."""
        targets = nodes.narrowed(nodes.frame.select(col("node").alias("dst")))
        return Graph(join_lookup(self.links, targets, ["dst"], "left_anti"))

    def with_shortcuts(self, most_pairs: int) -> "Graph | None":
        """Add an edge per two-hop path, summing ``length``. Return None if there are over ``most_pairs`` such paths."""
        endpoints = self.links.selectExpr(
            "stack(2, src, 1D, 0D, dst, 0D, 1D) AS (node, leaving, arriving)"
        )
        pair_counts = endpoints.groupBy("node").agg(
            (F.sum("leaving") * F.sum("arriving")).alias("n")
        )
        if (pair_counts.agg(F.sum("n")).first()[0] or 0) > most_pairs:
            return None
        first_hops = self.links.selectExpr(
            "src", "dst AS middle", "length AS first_length"
        )
        pairs = salted_join(
            first_hops, self.links.withColumnRenamed("src", "middle"), ["middle"]
        )
        all_edges = self.links.unionByName(
            pairs.selectExpr("src", "dst", "first_length + length AS length")
        )
        return Graph(
            all_edges.filter("src != dst")
            .groupBy("src", "dst")
            .agg(F.min("length").alias("length"))
        )

    def single_node(self, node: int) -> DataFrame:
        """Return a single-row DataFrame containing ``node``, to seed a search."""
        return self.links.sparkSession.range(1, numPartitions=1).select(
            lit(node).cast("bigint").alias("node")
        )

    def follow(self, nodes: Stored) -> DataFrame:
        """Return the outgoing edges of each ``node``, joined with that node's other columns.

        The join never shuffles the edges: a small node set is broadcast, and a large one is
        joined to a bucketed copy of the edges that is written on first use.
        """
        sources = nodes.frame.withColumnRenamed("node", "src")
        if nodes.fits_broadcast:
            return self.links.join(broadcast(sources), "src")
        bucketed, high_degree_nodes = self._bucketed
        all_salts = explode(sequence(lit(0), coalesce("n_slices", lit(1)) - 1))
        replicated = join_lookup(
            sources, high_degree_nodes, ["src"], "left"
        ).withColumn("slice", all_salts)
        return bucketed.join(replicated.hint("merge"), ["src", "slice"]).drop(
            "slice", "n_slices"
        )

    @cached_property
    def _bucketed(self) -> tuple[DataFrame, Stored]:
        """The edges bucketed by source, and the high-degree nodes that are salted across several ``slice``s."""
        spark = self.links.sparkSession
        buckets_by_size = min(
            math.ceil(self.n_links / _MAX_EDGES_PER_BUCKET), _MAX_BUCKETS
        )
        n_buckets = max(shuffle_partitions(spark), buckets_by_size)
        edges_per_slice = max(self.n_links // (n_buckets * _SLICES_PER_BUCKET), 1)
        n_slices = ceil(F.count("*") / edges_per_slice).alias("n_slices")
        high_degree_nodes = store(
            self.links.groupBy("src").agg(n_slices).filter(col("n_slices") > 1)
        )

        salt = pmod(row_salt(self.links), coalesce("n_slices", lit(1))).alias("slice")
        salted = join_lookup(self.links, high_degree_nodes, ["src"], "left").select(
            *self.links.columns, salt
        )
        table_name = Namespace.scratch(spark, "graph").qualify("links")
        writer = salted.repartition(n_buckets, "src", "slice").write.format("parquet")
        writer.bucketBy(n_buckets, "src", "slice").sortBy("src", "slice").saveAsTable(
            table_name
        )
        return spark.table(table_name), high_degree_nodes


class PropagatedValue(NamedTuple):
    """A per-node value computed during a search.

    ``combine`` aggregates over the node's incoming edges from the previous level. It may reference
    ``src`` and the propagated values of ``src``.
    """

    at_origin: int
    combine: Column


def breadth_first_search(
    graph: Graph,
    origin: int,
    propagated: Mapping[str, PropagatedValue],
    max_distance: int,
) -> DataFrame:
    """Return every ``node`` within ``max_distance`` hops, with its ``distance`` and the ``propagated`` values.

    Only the frontier is expanded, and values are partially aggregated before the shuffle, so a node
    with a very high in-degree costs one row per task.
    """
    initial_values = {
        name: lit(value.at_origin).cast("bigint") for name, value in propagated.items()
    }
    aggregates = [value.combine.alias(name) for name, value in propagated.items()]
    frontier = store(
        graph.single_node(origin).withColumns({**initial_values, "distance": lit(0)})
    )
    levels = [frontier]
    while frontier.n_rows and len(levels) <= max_distance:
        neighbours = (
            graph.follow(frontier).groupBy(col("dst").alias("node")).agg(*aggregates)
        )
        unvisited = neighbours.join(combine(levels).frame, "node", "left_anti")
        frontier = store(unvisited.withColumn("distance", lit(len(levels))))
        levels.append(frontier)
    return combine(levels).frame


def single_source_distances(graph: Graph, origin: int) -> Stored:
    """Return every reachable ``node`` and its ``distance``, with no depth limit.

    The search starts at one level per iteration. A deep search prunes the edges into visited nodes and,
    as long as the remainder is small relative to the whole graph, self-joins it. Each self-join doubles the
    ``stride``, the number of levels covered per iteration, so long chains take few iterations.
    """
    frontier = store(graph.single_node(origin).withColumn("distance", lit(0)))
    visited, pending_prune = [frontier], [frontier]
    remaining = graph.with_lengths()
    stride = 1
    depth = 0
    next_shortcut_step = _STEPS_BETWEEN_SHORTCUTS
    for step in count(1):
        min_distance = (depth + F.min("length")).alias("distance")
        candidates = (
            remaining.follow(frontier)
            .groupBy(col("dst").alias("node"))
            .agg(min_distance)
        )
        if pending_prune:
            candidates = candidates.join(
                combine(pending_prune).frame, "node", "left_anti"
            )
        depth += stride
        is_frontier = col("distance") == depth
        discovered = store(candidates, n_outermost=count_if(is_frontier))
        visited.append(discovered)
        pending_prune.append(discovered)
        if not discovered.measures["n_outermost"]:
            return combine(visited)
        frontier = discovered.narrowed(discovered.frame.filter(is_frontier))
        if step == next_shortcut_step:
            remaining = remaining.without_links_into(combine(pending_prune))
            pending_prune = []
            if shortcut_graph := remaining.with_shortcuts(
                max(graph.n_links, _SHORTCUT_BUDGET)
            ):
                remaining = shortcut_graph
                stride = 2 * stride
                next_shortcut_step = step + 1
            else:
                next_shortcut_step = step + _STEPS_BETWEEN_SHORTCUTS


def find_shortest_path(
    graph: Graph, source: int | DataFrame, destination: int | DataFrame, max_links: int
) -> DataFrame:
    """Return a shortest path as ``step`` and ``node`` rows, or no rows if it needs more than ``max_links`` edges.

    Either endpoint may be a DataFrame of several ``node``s, any of which is acceptable.

    The search is bidirectional, which halves the number of iterations and visits a fraction of
    the nodes. Paths are stored in reverse, starting at the destination, and each node keeps its
    smallest ``head`` (the prefix before it) and ``tail`` (the suffix starting at it). Ties are thus
    broken by choosing the smallest predecessor at every step, making the result deterministic.
    """
    reversed_graph = graph.reversed()
    path = concat("head", "tail")
    min_subpaths = [
        F.min(when(isnotnull(half), struct(size(half), half)))[half].alias(half)
        for half in ("head", "tail")
    ]
    starts, ends = (
        end if isinstance(end, DataFrame) else graph.single_node(end)
        for end in (source, destination)
    )
    candidates = [
        starts.withColumn("tail", array("node")),
        ends.withColumn("head", array().cast("array<bigint>")),
    ]
    for depth in count():
        is_new_tail = array_size("tail") == depth + 1
        is_new_head = array_size("head") == depth
        merged = union_all(candidates).groupBy("node").agg(*min_subpaths)
        visited = store(
            merged,
            n_met=F.count(path),
            n_tails=count_if(is_new_tail),
            n_heads=count_if(is_new_head),
        )
        n_met, n_tails, n_heads = visited.measures.values()
        if n_met or not n_tails or not n_heads or 2 * depth >= max_links:
            break
        bytes_per_node = _BYTES_PER_PATH + 8 * depth
        tails = replace(
            visited,
            frame=visited.frame.filter(is_new_tail).drop("head"),
            n_bytes=n_tails * bytes_per_node,
        )
        heads = replace(
            visited,
            frame=visited.frame.filter(is_new_head).drop("tail"),
            n_bytes=n_heads * bytes_per_node,
        )
        candidates = [
            visited.frame,
            graph.follow(tails).selectExpr(
                "dst AS node", "concat(array(dst), tail) AS tail"
            ),
            reversed_graph.follow(heads).selectExpr(
                "dst AS node", "concat(head, array(src)) AS head"
            ),
        ]
    complete_paths = visited.frame.select(path.alias("path")).filter(
        array_size("path") <= max_links + 1
    )
    shortest = complete_paths.orderBy(size("path"), "path").limit(1)
    return shortest.select(posexplode(reverse("path")).alias("step", "node"))


def multi_source_distances(
    graph: Graph, origins: Sequence[int], max_distance: int
) -> DataFrame:
    """Return ``origin``, ``node`` and ``distance`` for all nodes within ``max_distance`` hops of each origin.

    Up to 63 searches share each pass over the edges: a node has one row, whose ``bits`` bitmask
    records which searches have just reached it (Then et al., 2014).
    """
    if len(origins) > _SEARCHES_PER_PASS:
        batches = (
            origins[i : i + _SEARCHES_PER_PASS]
            for i in range(0, len(origins), _SEARCHES_PER_PASS)
        )
        return union_all(
            multi_source_distances(graph, batch, max_distance) for batch in batches
        )

    indexed_origins = posexplode(lit(list(origins)).cast("array<bigint>")).alias(
        "bit", "origin"
    )
    seeds = graph.links.sparkSession.range(1, numPartitions=1).select(indexed_origins)
    levels = [
        store(
            seeds.selectExpr(
                "origin AS node", "shiftleft(1L, bit) AS bits", "0 AS distance"
            )
        )
    ]
    for distance in range(1, max_distance + 1):
        if not levels[-1].n_rows:
            break
        neighbours = graph.follow(levels[-1]).selectExpr(
            "dst AS node", "bits", "0L AS known"
        )
        visited = combine(levels).frame.selectExpr(
            "node", "0L AS bits", "bits AS known"
        )
        new_bits = (
            neighbours.union(visited)
            .groupBy("node")
            .agg(expr("bit_or(bits) & ~bit_or(known)").alias("bits"))
        )
        levels.append(
            store(
                new_bits.filter(col("bits") != 0).withColumn("distance", lit(distance))
            )
        )
    reachable = (
        combine(levels)
        .frame.select("*", indexed_origins)
        .filter(getbit("bits", "bit") == 1)
    )
    return reachable.select("origin", "node", "distance")


def connected_components(edges: DataFrame) -> Stored:
    """Return each ``node`` in ``edges`` with a ``label`` that identifies its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the minimum
    of its neighbourhood under a random ordering. The graph shrinks geometrically, so the iteration
    count is logarithmic even for one long chain. The label mappings are then composed in reverse order.
    """
    *mappings, labels = _contract_edges(edges)
    for mapping in reversed(mappings):
        previous_labels = labels
        labels = store(_relabel_nodes(mapping.frame, labels, "label"))
        combine([mapping, previous_labels]).release()
    return labels


def _contract_edges(edges: DataFrame) -> Iterator[Stored]:
    """Yield the ``node`` to ``label`` mapping of each contraction step, until no edges remain."""
    remaining = None
    for step in count():
        # Reuse each ordering for a few steps, so its lowest-ranked nodes absorb progressively larger regions.
        sort_keys = {
            name: xxhash64(lit(step // _STEPS_PER_ORDER), name)
            for name in ("node", "neighbour")
        }
        adjacency = edges.selectExpr(
            "stack(2, src, dst, dst, src) AS (node, neighbour)"
        )
        min_neighbours = adjacency.groupBy("node").agg(
            min_by("neighbour", sort_keys["neighbour"]).alias("neighbour")
        )
        label = when(
            sort_keys["neighbour"] < sort_keys["node"], col("neighbour")
        ).otherwise(col("node"))
        mapping = store(min_neighbours.select("node", label.alias("label")))
        yield mapping
        previous = remaining
        remaining = store(_to_undirected(_relabel_nodes(edges, mapping, "src", "dst")))
        if previous:
            previous.release()
        if not remaining.n_rows:
            return
        edges = remaining.frame


def _to_undirected(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    )
    return ordered.filter(col("src") != col("dst")).distinct()


def _relabel_nodes(rows: DataFrame, labels: Stored, *columns: str) -> DataFrame:
    """Replace the node ids in ``columns`` with their labels, leaving unlabelled nodes unchanged."""
    result = rows
    for column in columns:
        renamed = labels.frame.select(
            col("node").alias(column), col("label").alias("new_label")
        )
        joined = join_lookup(
            result, labels.narrowed(renamed), [column], "left", keys_like=rows
        )
        result = joined.withColumn(column, coalesce("new_label", column)).drop(
            "new_label"
        )
    return result


def rank_nodes(
    graph: Graph, nodes: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank ``score`` of ``nodes``, which must have ``node`` and ``out_degree`` columns.

    The score of dangling nodes is redistributed evenly across all nodes. It is summed while each
    iteration is written, so an iteration takes a single pass over the edges.
    """
    degrees = store(
        nodes.select("node", "out_degree"), n_dead_ends=count_if(col("out_degree") == 0)
    )
    n = max(degrees.n_rows, 1)
    scores = degrees.narrowed(degrees.frame.withColumn("score", lit(1 / n)))
    dangling_mass = degrees.measures["n_dead_ends"] / n
    for iteration in range(iterations):
        contribution = (col("score") / col("out_degree")).alias("share")
        sources = scores.narrowed(
            scores.frame.filter(col("out_degree") > 0).select("node", contribution)
        )
        contributions = graph.follow(sources).select(col("dst").alias("node"), "share")
        incoming_score = coalesce(F.sum("share"), lit(0.0)) + dangling_mass / n
        scores = store(
            contributions.unionByName(degrees.frame, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.max("out_degree").alias("out_degree"),
                ((1 - damping) / n + damping * incoming_score).alias("score"),
            ),
            stranded=F.sum(when(col("out_degree") == 0, col("score"))),
        )
        dangling_mass = scores.measures["stranded"] or 0.0
        if iteration:
            sources.release()
    return scores.frame.select("node", "score")
