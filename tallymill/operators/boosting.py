"""Histogram-based gradient-boosted regression trees with squared loss.

``GBTRegressor`` stores about 270 bytes of objects per row and traverses them for every level of every tree. This
module packs each row into NumPy arrays as one byte per feature, a label and a prediction. At each level, tasks
aggregate their rows by node, feature and bin, and only these histograms are sent to the driver. Binning, splits and
tree weights match ``GBTRegressor``, so both produce the same trees unless rounding breaks a tie between splits.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from tallymill.sinks.models import TreeNode, build_gbt_model

# Pickle this module by value so tasks can run on executors where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LEAST_ROWS_PER_TASK = 100_000
_MOST_ROWS_PER_TASK = 1_000_000
_BATCHES_PER_BLOCK = 5
_HISTOGRAMS_PER_MERGE = 32
_NODES_PER_PASS = 512
_MIN_SAMPLE_SIZE = 10_000

# Bin indices (n_features x n_rows), labels and current predictions for a block on the order of 10,000 rows.
_Block = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass
class _Node:
    """A tree node. ``moments`` holds the targets' count, sum and sum of squares. The right child is at ``left + 1``."""

    depth: int
    moments: np.ndarray | None = None
    left: int | None = None
    feature: int = 0
    last_left_bin: int = sys.maxsize
    gain: float = 0.0


class _TreeArrays(NamedTuple):
    """A tree's splits as arrays indexed by node. Leaf nodes point to themselves."""

    features: np.ndarray
    last_left_bins: np.ndarray
    lefts: np.ndarray
    depth: int


def fit_boosted_trees(
    rows: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    *,
    n_trees: int,
    max_depth: int,
    step_size: float,
    n_bins: int,
    seed: int,
) -> GBTRegressionModel:
    """Fit boosted trees on all ``rows``. The model expects ``feature_cols``, in order, as a ``features`` vector.

    Features and labels must be finite. The input is scanned three times, so pass a materialised DataFrame.
    """
    if not 0 <= max_depth <= 30:
        raise ValueError("The depth of a tree must be from 0 to 30.")
    train_df = rows.select(
        *(col(name).cast("double") for name in (*feature_cols, label_col))
    )
    n_rows = train_df.count()
    edges = _compute_bin_edges(train_df, n_rows, min(n_bins, n_rows), seed)
    blocks = _build_blocks(train_df, edges, n_rows).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    cached_rdds = [blocks]
    trees = []
    weights = [1.0] + [step_size] * (n_trees - 1)
    try:
        for weight in weights:
            # The first tree fits the label. Later trees fit the negative gradient, which is twice the residual.
            nodes = _grow_tree(blocks, edges, max_depth, scale=2.0 if trees else 1.0)
            trees.append([_to_tree_node(node, edges) for node in nodes])
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            steps = np.array([node.prediction for node in trees[-1]]) * weight
            blocks = blocks.map(
                partial(_update_predictions, _to_tree_arrays(nodes), steps)
            ).persist(StorageLevel.MEMORY_AND_DISK)
            cached_rdds.append(blocks)
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()
    params = {
        "labelCol": label_col,
        "maxDepth": max_depth,
        "stepSize": step_size,
        "maxBins": n_bins,
        "seed": seed,
    }
    return build_gbt_model(rows.sparkSession, trees, weights, len(feature_cols), params)


def _compute_bin_edges(
    df: DataFrame, n_rows: int, n_bins: int, seed: int
) -> list[np.ndarray]:
    """Compute each feature's candidate split thresholds from a bounded sample. No other step uses sampling."""
    spark = df.sparkSession
    fraction = min(max(n_bins**2, _MIN_SAMPLE_SIZE) / n_rows, 1.0)
    if fraction < 1:
        # Sample in the JVM to select the same rows as GBTRegressor for this seed.
        sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            seed
        ).nextInt()
        sampled_rdd = df._jdf.javaRDD().sample(False, fraction, sample_seed)
        df = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
        )
    *feature_samples, _ = df.toArrow().columns
    return [
        _quantile_edges(column.to_numpy(), fraction * n_rows, n_bins)
        for column in feature_samples
    ]


def _quantile_edges(
    sample: np.ndarray, expected_size: float, n_bins: int
) -> np.ndarray:
    """Return midpoints that form roughly equal-frequency bins. Any shortfall from ``expected_size`` counts as zeros."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    n_zeros = expected_size - counts.sum()
    if n_zeros > 0.5:
        zero_index = np.searchsorted(values, 0)
        values = np.insert(values, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, n_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    cumulative_counts = counts.cumsum()
    rows_per_bin = expected_size / n_bins
    edges, target_count = [], rows_per_bin
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target_count) < abs(next_count - target_count):
            edges.append(midpoint)
            target_count += rows_per_bin
    return np.array(edges)


def _build_blocks(df: DataFrame, edges: Sequence[np.ndarray], n_rows: int) -> RDD:
    """Bin and pack all rows into blocks. Partitions are sized by row count, as input files may be highly compressed."""
    bin_dtype = np.min_scalar_type(max(map(len, edges)))

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *features, labels = columns = [
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            ]
            if not np.isfinite(columns).all():
                raise ValueError("Features and labels must be finite.")
            bins = np.array(
                [np.searchsorted(*pair) for pair in zip(edges, features)], bin_dtype
            )
            yield pa.RecordBatch.from_pydict(
                {"bins": [bins.tobytes()], "labels": [labels.tobytes()]}
            )

    def unpack_batches(packed_batches: Iterable[Row]) -> Iterator[_Block]:
        batch_iter = iter(packed_batches)
        while batches := list(islice(batch_iter, _BATCHES_PER_BLOCK)):
            bins = np.hstack(
                [
                    np.frombuffer(batch.bins, bin_dtype).reshape(len(edges), -1)
                    for batch in batches
                ]
            )
            labels = np.hstack([np.frombuffer(batch.labels) for batch in batches])
            yield bins, labels, np.zeros_like(labels)

    n_cores = df.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(n_rows / n_cores / _MOST_ROWS_PER_TASK)
    n_tasks = min(n_cores * tasks_per_core, math.ceil(n_rows / _LEAST_ROWS_PER_TASK))
    return (
        df.mapInArrow(pack_batches, "bins binary, labels binary")
        .repartition(n_tasks)
        .rdd.mapPartitions(unpack_batches)
    )


def _grow_tree(
    blocks: RDD, edges: Sequence[np.ndarray], max_depth: int, scale: float
) -> list[_Node]:
    """Grow a tree level by level to fit ``scale`` times the residuals, and return its nodes."""
    reduce_depth = max(
        math.ceil(math.log(blocks.getNumPartitions(), _HISTOGRAMS_PER_MERGE)), 1
    )
    nodes, first = [_Node(depth=0)], 0
    while pending := [
        node
        for node in nodes[first : first + _NODES_PER_PASS]
        if node.depth < max(max_depth, 1)
    ]:
        shape = (len(edges), len(pending), max(map(len, edges)) + 1)
        histograms = blocks.mapPartitions(
            partial(_compute_histograms, _to_tree_arrays(nodes), first, shape, scale)
        )
        cumulative_moments = histograms.treeReduce(np.add, reduce_depth).cumsum(axis=-1)
        for index, node in enumerate(pending):
            left = cumulative_moments[:, :, index]
            right = left[:, :, -1:] - left
            if node.moments is None:
                node.moments = left[:, 0, 0] + right[:, 0, 0]
            n = node.moments[0]
            gains = (
                _variance(node.moments)
                - left[0] / n * _variance(left)
                - right[0] / n * _variance(right)
            )
            gains[(left[0] == 0) | (right[0] == 0)] = 0
            feature, split_bin = divmod(int(gains.argmax()), shape[-1])
            if (
                gains.max() > 0
                and node.depth < max_depth
                and abs(_variance(node.moments)) >= sys.float_info.epsilon
            ):
                node.left, node.feature, node.last_left_bin, node.gain = (
                    len(nodes),
                    feature,
                    split_bin,
                    gains.max(),
                )
                nodes += [
                    _Node(node.depth + 1, side[:, feature, split_bin].copy())
                    for side in (left, right)
                ]
        first += len(pending)
    return nodes


def _compute_histograms(
    routes: _TreeArrays,
    first: int,
    shape: tuple[int, int, int],
    scale: float,
    blocks: Iterable[_Block],
) -> Iterator[np.ndarray]:
    """Aggregate a partition's target moments by feature, node and bin, for the nodes starting at index ``first``."""
    _, n_nodes, n_bins = shape
    n_cells = n_nodes * n_bins
    # Rows in any other node are indexed past the last cell and discarded.
    node_offsets = np.full(len(routes.lefts), n_cells)
    node_offsets[first : first + n_nodes] = np.arange(0, n_cells, n_bins)
    histograms = np.zeros((3, shape[0], n_cells))
    for bins, labels, predictions in blocks:
        row_offsets = node_offsets.take(_find_leaf_indices(routes, bins))
        targets = scale * (labels - predictions)
        moment_weights = (None, targets, targets * targets)
        for feature, feature_bins in enumerate(bins):
            cell_indices = row_offsets + feature_bins
            for moment, weights in enumerate(moment_weights):
                histograms[moment, feature] += np.bincount(
                    cell_indices, weights, n_cells
                )[:n_cells]
    yield histograms.reshape(3, *shape)


def _update_predictions(
    routes: _TreeArrays, steps: np.ndarray, block: _Block
) -> _Block:
    bins, labels, predictions = block
    return bins, labels, predictions + steps.take(_find_leaf_indices(routes, bins))


def _to_tree_arrays(nodes: Sequence[_Node]) -> _TreeArrays:
    splits = [
        (node.feature, node.last_left_bin, node.left or index)
        for index, node in enumerate(nodes)
    ]
    return _TreeArrays(*map(np.array, zip(*splits)), depth=nodes[-1].depth)


def _find_leaf_indices(routes: _TreeArrays, bins: np.ndarray) -> np.ndarray:
    """Traverse the tree and return the leaf node index for each row."""
    n_rows = bins.shape[1]
    rows = np.arange(n_rows)
    feature_offsets = routes.features * n_rows
    node_ids = np.zeros(n_rows, np.intp)
    for _ in range(routes.depth):
        node_ids = routes.lefts.take(node_ids) + (
            bins.take(feature_offsets.take(node_ids) + rows)
            > routes.last_left_bins.take(node_ids)
        )
    return node_ids


def _variance(moments: np.ndarray) -> np.ndarray:
    n = np.maximum(moments[0], 1)
    total = moments[1]
    sum_of_squares = moments[2]
    return (sum_of_squares - total * total / n) / n


def _to_tree_node(node: _Node, edges: Sequence[np.ndarray]) -> TreeNode:
    n, total, _ = moments = node.moments.tolist()
    leaf = TreeNode(total / n, float(_variance(node.moments)), moments, int(n))
    if node.left is None:
        return leaf
    threshold = float(edges[node.feature][node.last_left_bin])
    return leaf._replace(
        gain=float(node.gain),
        left=node.left,
        right=node.left + 1,
        feature=node.feature,
        threshold=threshold,
    )
