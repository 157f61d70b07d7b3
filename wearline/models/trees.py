"""Grow a regression tree on blocks of binned rows.

Each level is one job, which builds histograms of weights and targets by node, feature and bin. Near the root only the
smaller child of each split is aggregated; its sibling is derived by histogram subtraction. In a very deep tree the
histograms would outgrow the data, so the rows of small nodes are shuffled once and each subtree is grown in a task.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import islice
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark import RDD

# A tree is an array of nodes. Rows with a bin above ``cut`` go to ``left + 1``; a leaf's ``left`` is its own index.
# ``sums`` has the rows' weight as its real part and their weighted target as its imaginary part, to add both at once.
NODE_DTYPE = np.dtype(
    [
        ("input", "i2"),
        ("cut", "u1"),
        ("depth", "u1"),
        ("left", "i4"),
        ("gain", "f8"),
        ("sums", "c16"),
    ]
)
_SPLIT_DTYPE = np.dtype(
    [
        ("input", "i2"),
        ("cut", "u1"),
        ("gain", "f8"),
        ("sums", "c16"),
        ("left_sums", "c16"),
    ]
)
_LAST_BIN = 255

MAX_HISTOGRAM_DEPTH = 12
MAX_BRANCH_ROWS = 40_000
_NODES_PER_GROUP = 32
_NODES_PER_SAMPLE = 64
_MAX_COLLECTED_HISTOGRAMS = 256
# Joint histograms of two features fit in the CPU cache for up to this many nodes.
_MAX_PAIRED_NODES = 16
# Up to this tree size, evaluating every split on whole columns is faster than per-row traversal.
_MAX_SCANNED_NODES = 255
# Gains within this tolerance are ties. The first feature and threshold win, regardless of summation order.
_TIE_TOLERANCE = 1e-10


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take ``values`` at valid ``indices`` along the last axis. Skips bounds checks, which cost more than the reads."""
    return values.take(indices, axis=-1, mode="wrap")


class Grid(NamedTuple):
    """The number of features and the maximum number of bins per feature."""

    n_inputs: int
    n_bins: int


class Sample(NamedTuple):
    """One block of training rows. ``bins`` is indexed by feature and row; ``weights`` counts how often each is sampled."""

    bins: np.ndarray
    targets: np.ndarray
    weights: np.ndarray

    def take(self, indices: np.ndarray) -> "Sample":
        """Return the rows at the given indices."""
        return Sample(*(take_unchecked(values, indices) for values in self))


@dataclass(frozen=True)
class Limits:
    """Stopping criteria for splitting a node. ``min_gain`` is the minimum reduction in target variance."""

    max_depth: int
    min_leaf_rows: int
    min_gain: float = 0.0


class LeafLocator:
    """Maps binned rows to their leaf indices."""

    def __init__(self, tree: np.ndarray):
        self._inputs, self._cuts, self._lefts = (
            tree[field].copy() for field in ("input", "cut", "left")
        )
        self._depth = int(tree["depth"].max())

    def __call__(self, bins: np.ndarray) -> np.ndarray:
        if not self._depth:
            return np.zeros(bins.shape[1], np.uint8)
        return (
            self._scan(bins, 0)
            if len(self._lefts) <= _MAX_SCANNED_NODES
            else self._walk(bins)
        )

    def _scan(self, bins: np.ndarray, node: int) -> np.ndarray | int:
        left = int(self._lefts[node])
        if left == node:
            return node
        left_leaves = self._scan(bins, left)
        right_leaves = self._scan(bins, left + 1)
        # Branchless select between the two subtrees; relies on uint8 wraparound.
        leaves = (bins[self._inputs[node]] > self._cuts[node]).view(np.uint8)
        leaves *= right_leaves - left_leaves
        leaves += left_leaves
        return leaves

    def _walk(self, bins: np.ndarray) -> np.ndarray:
        n_rows = bins.shape[1]
        offsets = self._inputs.astype(np.intp) * n_rows
        left_children = self._lefts.astype(np.intp)
        row_indices = np.arange(n_rows)
        nodes = left_children[0] + (bins[self._inputs[0]] > self._cuts[0])
        for _ in range(1, self._depth):
            nodes = left_children.take(nodes) + (
                bins.take(offsets.take(nodes) + row_indices) > self._cuts.take(nodes)
            )
        return nodes


def compute_node_means(tree: np.ndarray) -> np.ndarray:
    """Return each node's mean target, or 0 for a root with no sampled rows."""
    return tree["sums"].imag / np.maximum(tree["sums"].real, 1)


def is_leaf(tree: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the leaf nodes."""
    return tree["left"] == np.arange(len(tree))


def _create_leaf_nodes(start_index: int, depth: int, sums: np.ndarray) -> np.ndarray:
    nodes = np.zeros(len(sums), NODE_DTYPE)
    nodes["cut"], nodes["depth"], nodes["left"], nodes["sums"] = (
        _LAST_BIN,
        depth,
        start_index + np.arange(len(sums)),
        sums,
    )
    return nodes


def _iter_node_rows(
    samples: Iterable[Sample], tree: np.ndarray, nodes: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each block's sampled rows in ``nodes`` as (position in ``nodes``, bins, histogram contributions)."""
    locate_leaves = LeafLocator(tree)
    node_positions = np.full(len(tree), -1)
    node_positions[nodes] = np.arange(len(nodes))
    is_selected = node_positions >= 0
    for sample in samples:
        leaves = locate_leaves(sample.bins)
        row_indices = np.flatnonzero(
            take_unchecked(is_selected, leaves) & (sample.weights > 0)
        )
        bins, targets, weights = (
            sample if len(row_indices) == len(leaves) else sample.take(row_indices)
        )
        row_stats = weights.astype(complex)
        row_stats.imag = weights * targets
        yield take_unchecked(
            node_positions, take_unchecked(leaves, row_indices)
        ), bins, row_stats


def _accumulate_per_feature(
    placed: Iterator[tuple], n_nodes: int, grid: Grid
) -> np.ndarray:
    histograms = np.zeros((grid.n_inputs, n_nodes, grid.n_bins), complex)
    offset_samples = (
        (node_positions * grid.n_bins, bins, row_stats)
        for node_positions, bins, row_stats in placed
    )
    # With many nodes, one feature's histograms fill the CPU cache, so process a batch of samples per feature.
    while batch := list(islice(offset_samples, 1 + n_nodes // _NODES_PER_SAMPLE)):
        for feature_index, cells in enumerate(histograms.reshape(grid.n_inputs, -1)):
            for offsets, bins, row_stats in batch:
                np.add.at(cells, offsets + bins[feature_index], row_stats)
    return histograms


def _accumulate_feature_pairs(
    placed: Iterator[tuple], n_nodes: int, grid: Grid
) -> np.ndarray:
    """Build joint histograms of feature pairs, which halves the additions, and return their per-feature marginals."""
    n_pairs = (grid.n_inputs + 1) // 2
    joint_histograms = np.zeros((n_pairs, n_nodes, grid.n_bins, grid.n_bins), complex)
    index_dtype = np.min_scalar_type(joint_histograms[0].size)
    for node_positions, bins, row_stats in placed:
        cell_indices = bins[:n_pairs] + (node_positions * grid.n_bins).astype(
            index_dtype
        )
        cell_indices *= grid.n_bins
        cell_indices += bins[-n_pairs:]
        for joint_histogram, indices in zip(
            joint_histograms.reshape(n_pairs, -1), cell_indices, strict=True
        ):
            np.add.at(joint_histogram, indices.astype(np.intp), row_stats)
    histograms = np.empty((grid.n_inputs, n_nodes, grid.n_bins), complex)
    histograms[:n_pairs], histograms[-n_pairs:] = joint_histograms.sum(
        axis=3
    ), joint_histograms.sum(axis=2)
    return histograms


def _build_histograms(
    samples: Iterable[Sample], tree: np.ndarray, nodes: np.ndarray, grid: Grid
) -> list[np.ndarray]:
    """Build histograms indexed by feature, node and bin, returning one array per group of ``nodes``."""
    accumulate = (
        _accumulate_feature_pairs
        if len(nodes) <= _MAX_PAIRED_NODES
        else _accumulate_per_feature
    )
    histograms = accumulate(_iter_node_rows(samples, tree, nodes), len(nodes), grid)
    return np.split(
        histograms, range(_NODES_PER_GROUP, len(nodes), _NODES_PER_GROUP), axis=1
    )


def _find_best_splits(histograms: np.ndarray, constraints: Limits) -> np.ndarray:
    """Return each node's highest-gain split. The gain is 0 if no split satisfies ``constraints``."""
    _, n_nodes, n_bins = histograms.shape
    left_sums = histograms.transpose(1, 0, 2).cumsum(axis=2).reshape(n_nodes, -1)
    node_sums = left_sums[:, n_bins - 1, None]
    n_left = left_sums.real
    n_right = node_sums.real - left_sums.real
    centred_sums = left_sums.imag - n_left * (
        node_sums.imag / np.maximum(node_sums.real, 1)
    )
    gains = centred_sums**2 / np.maximum(n_left * n_right, 1)
    gains *= (np.minimum(n_left, n_right) >= constraints.min_leaf_rows) & (
        gains >= max(constraints.min_gain, _TIE_TOLERANCE**2)
    )
    best = (gains >= gains.max(axis=1, keepdims=True) * (1 - _TIE_TOLERANCE)).argmax(
        axis=1
    )
    splits = np.zeros(len(best), _SPLIT_DTYPE)
    best_indices = (np.arange(len(best)), best)
    splits["input"], splits["cut"] = np.divmod(best, n_bins)
    splits["gain"], splits["sums"], splits["left_sums"] = (
        gains[best_indices],
        node_sums[:, 0],
        left_sums[best_indices],
    )
    return splits


def _is_splittable(tree: np.ndarray, constraints: Limits) -> np.ndarray:
    return (
        is_leaf(tree)
        & (tree["depth"] < constraints.max_depth)
        & (tree["sums"].real >= 2 * constraints.min_leaf_rows)
    )


def _grow_level_wise(
    find_splits: Callable[[np.ndarray, np.ndarray], np.ndarray],
    constraints: Limits,
    row_threshold: int = 0,
) -> np.ndarray:
    """Grow a tree level by level. Non-root nodes with at most ``row_threshold`` rows are not split."""
    tree = _create_leaf_nodes(0, 0, np.zeros(1))
    nodes = np.zeros(1, np.intp)
    while len(nodes):
        splits = find_splits(tree, nodes)
        first_child = len(tree)
        depth = tree["depth"][-1]
        tree["sums"][nodes] = splits["sums"]
        should_split = (splits["gain"] > 0) & (depth < constraints.max_depth)
        parents = nodes[should_split]
        splits = splits[should_split]
        for field in ("input", "cut", "gain"):
            tree[field][parents] = splits[field]
        tree["left"][parents] = first_child + 2 * np.arange(len(parents))
        child_sums = np.column_stack(
            [splits["left_sums"], splits["sums"] - splits["left_sums"]]
        )
        tree = np.concatenate(
            [tree, _create_leaf_nodes(first_child, depth + 1, child_sums.ravel())]
        )
        nodes = first_child + np.flatnonzero(
            (_is_splittable(tree, constraints) & (tree["sums"].real > row_threshold))[
                first_child:
            ]
        )
    return tree


class _LevelSplitFinder:
    """Finds the splits of one tree, a level at a time from the root down."""

    def __init__(self, samples: RDD, grid: Grid, constraints: Limits):
        self._samples = samples
        self._grid = grid
        self._limits = constraints
        self._n_tasks = samples.getNumPartitions()
        self._above: dict[int, np.ndarray] = {}

    def __call__(self, tree: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        children_by_parent = self._halves(tree, nodes)
        nodes_to_aggregate = (
            np.array([smaller for smaller, _ in children_by_parent.values()])
            if children_by_parent
            else nodes
        )
        if len(nodes_to_aggregate) > min(
            _NODES_PER_GROUP, _MAX_COLLECTED_HISTOGRAMS // self._n_tasks
        ):
            self._above = {}
            return self._split_in_tasks(tree, nodes)
        histograms = self._parts(tree, nodes_to_aggregate).values().reduce(add)
        histograms_by_node = dict(
            zip(nodes_to_aggregate.tolist(), histograms.swapaxes(0, 1), strict=True)
        )
        for parent, (smaller, larger) in children_by_parent.items():
            sibling_histogram = self._above[parent] - histograms_by_node[smaller]
            # Zero out floating-point error in empty bins.
            histograms_by_node[larger] = np.where(
                sibling_histogram.real > 0, sibling_histogram, 0
            )
        self._above = {node: histograms_by_node[node] for node in nodes.tolist()}
        return _find_best_splits(
            np.stack(list(self._above.values()), axis=1), self._limits
        )

    def _halves(self, tree: np.ndarray, nodes: np.ndarray) -> dict[int, list[int]]:
        """Map each parent of ``nodes`` that has a cached histogram to its smaller and larger child."""
        left_children = {parent: int(tree["left"][parent]) for parent in self._above}
        n_rows = tree["sums"].real
        return {
            parent: sorted((left, left + 1), key=n_rows.item)
            for parent, left in left_children.items()
            if left in nodes or left + 1 in nodes
        }

    def _parts(self, tree: np.ndarray, nodes: np.ndarray) -> RDD:
        grid = self._grid
        return self._samples.mapPartitions(
            lambda partition: enumerate(_build_histograms(partition, tree, nodes, grid))
        )

    def _split_in_tasks(self, tree: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        constraints = self._limits
        n_partitions = min(self._n_tasks, len(range(0, len(nodes), _NODES_PER_GROUP)))
        group_histograms = self._parts(tree, nodes).reduceByKey(add, n_partitions)
        splits_by_group = group_histograms.mapValues(
            lambda histograms: _find_best_splits(histograms, constraints)
        ).collectAsMap()
        return np.concatenate(
            [splits_by_group[group] for group in sorted(splits_by_group)]
        )


def _grow_subtrees(
    samples: RDD, grid: Grid, constraints: Limits, base_tree: np.ndarray
) -> np.ndarray:
    """Group rows by leaf and replace each small, splittable leaf of ``base_tree`` with a subtree grown on its rows."""
    is_expandable = _is_splittable(base_tree, constraints) & (
        base_tree["sums"].real <= MAX_BRANCH_ROWS
    )
    depths = base_tree["depth"].tolist()
    locate_leaves = LeafLocator(base_tree)

    def split_by_leaf(sample: Sample) -> Iterator[tuple[int, Sample]]:
        sample = sample.take(np.flatnonzero(sample.weights))
        leaves = locate_leaves(sample.bins)
        order = np.argsort(leaves, kind="stable")
        unique_leaves, offsets = np.unique(leaves[order], return_index=True)
        leaf_groups = zip(
            unique_leaves.tolist(), np.split(order, offsets)[1:], strict=True
        )
        return (
            (leaf, sample.take(row_indices))
            for leaf, row_indices in leaf_groups
            if is_expandable[leaf]
        )

    def grow_subtree(
        leaf: int, leaf_samples: Iterable[Sample]
    ) -> tuple[int, np.ndarray]:
        merged_samples = [
            Sample(
                *(
                    np.concatenate(values, axis=-1)
                    for values in zip(*leaf_samples, strict=True)
                )
            )
        ]
        subtree_constraints = replace(
            constraints, max_depth=constraints.max_depth - depths[leaf]
        )

        def find_splits(tree: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            return np.concatenate(
                [
                    _find_best_splits(histograms, subtree_constraints)
                    for histograms in _build_histograms(
                        merged_samples, tree, nodes, grid
                    )
                ]
            )

        return leaf, _grow_level_wise(find_splits, subtree_constraints)

    n_partitions = max(
        samples.context.defaultParallelism, int(is_expandable.sum()) // _NODES_PER_GROUP
    )
    subtrees = (
        samples.flatMap(split_by_leaf)
        .groupByKey(n_partitions)
        .map(lambda group: grow_subtree(*group))
    )
    node_arrays = [base_tree.copy()]
    n_nodes = len(base_tree)
    for leaf, subtree in sorted(subtrees.collectAsMap().items()):
        subtree["left"] = np.where(subtree["left"], subtree["left"] + n_nodes - 1, leaf)
        subtree["depth"] += depths[leaf]
        node_arrays[0][leaf] = subtree[0]
        node_arrays.append(subtree[1:])
        n_nodes += len(subtree) - 1
    return np.concatenate(node_arrays)


def grow_tree(samples: RDD, grid: Grid, constraints: Limits) -> np.ndarray:
    """Fit a least-squares regression tree to the sampled rows, reading ``samples`` once per level."""
    find_splits = _LevelSplitFinder(samples, grid, constraints)
    if constraints.max_depth <= MAX_HISTOGRAM_DEPTH:
        return _grow_level_wise(find_splits, constraints)
    return _grow_subtrees(
        samples,
        grid,
        constraints,
        _grow_level_wise(find_splits, constraints, MAX_BRANCH_ROWS),
    )
