"""Distributed, histogram-based gradient-boosted trees for large training sets.

Members are cached with one byte per feature. Each tree level takes one pass over the data, which
builds a histogram only for the smaller child of each split; the sibling's is derived by subtracting
it from the parent's. Thresholds, loss and gains match MLlib, so both produce the same trees unless
two splits tie.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Sequence
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from holdfast.models.bins import BIN_CAPACITY, assign_bins, compute_bin_thresholds
from holdfast.models.passes import to_matrix_rdd, sum_blocks
from holdfast.models.trees import TreeEnsemble, get_node_indices
from holdfast.session import get_shared_dir
from holdfast.settings import GradientBoosting

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sized so that a block's working arrays fit in the CPU cache.
_BLOCK_ROWS = 16_000

# Maximum fan-in when summing histograms.
_MOST_TERMS = 128

_CHECKPOINT_INTERVAL = 10

# Relative tolerance for tied gains, and the per-member gain below which a split is rounding error.
_EQUAL_GAINS, _LEAST_GAIN = 1e-11, 1e-20

# Per member: each feature's bin index, the signed label (1 for churn, else -1), and the margin.
_Block = tuple[np.ndarray, np.ndarray, np.ndarray]


def fit_gradient_boosted_trees(
    vectors: DataFrame,
    n_members: int,
    learner: GradientBoosting,
    seed: int,
    tasks: int | None = None,
) -> TreeEnsemble:
    """Fit an ensemble on `label` and `features`. `n_members` is the row count of `vectors`."""
    get_shared_dir(vectors.sparkSession)
    thresholds = compute_bin_thresholds(vectors, lit(1.0), n_members, seed)
    width = len(thresholds)
    trees = []
    feature_gains = np.zeros(len(thresholds))
    matrices, n_partitions = to_matrix_rdd(vectors, width, _BLOCK_ROWS, tasks)
    blocks = matrices.mapValues(partial(_bin_features, thresholds))
    cached_rdds = []
    try:
        for tree_index in range(learner.trees):
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
            if tree_index % _CHECKPOINT_INTERVAL == 0:
                blocks.checkpoint()
            inputs, cuts, split_gains, leaf_means = _fit_tree(
                blocks, n_partitions, width, learner.depth
            )
            if tree_index:
                cached_rdds.pop(0).unpersist()
                steps = leaf_means * learner.learning_rate
            else:
                # The first tree fits the signed labels (half the initial residuals), unshrunk.
                steps, split_gains = leaf_means / 2, split_gains / 4
            split_thresholds = np.where(split_gains > 0, thresholds[inputs, cuts], 0.0)
            trees.append((inputs, split_thresholds, steps[:, None]))
            feature_gains += np.bincount(inputs, split_gains, width)
            blocks = blocks.mapValues(partial(_update_margins, inputs, cuts, steps))
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return TreeEnsemble(
        *map(np.array, zip(*trees)), feature_gains / (feature_gains.sum() or 1)
    )


def _fit_tree(
    blocks: RDD, n_partitions: int, width: int, depth: int
) -> tuple[np.ndarray, ...]:
    """Fit one tree and return each node's feature, split bin and gain, and the leaf mean residuals.

    The split bin is the last bin routed left. A node with no useful split routes all rows left, and
    both children inherit its mean.
    """
    inputs = np.zeros(2**depth, int)
    gains = np.zeros(2**depth)
    cuts = np.full(2**depth, BIN_CAPACITY - 1, np.uint8)

    def aggregate_histograms(level: int, nodes: np.ndarray) -> np.ndarray:
        ancestor_splits = inputs[: 2**level], cuts[: 2**level]
        return sum_blocks(
            blocks,
            n_partitions,
            partial(_compute_histograms, *ancestor_splits, nodes, width),
            _MOST_TERMS,
        )

    histograms = aggregate_histograms(0, np.zeros(1, int))
    means = histograms[1, :, 0].sum(axis=1) / histograms[0, :, 0].sum(axis=1)
    for level in range(depth):
        nodes, *best_splits, left, right = _find_best_splits(histograms)
        for tree_array, level_values in zip((inputs, cuts, gains), best_splits):
            tree_array[2**level + nodes] = level_values
        means = means.repeat(2)
        means[2 * nodes], means[2 * nodes + 1] = left[1] / left[0], right[1] / right[0]

        parent_histograms = histograms[:, nodes]
        histograms = np.zeros((2, len(means), width, BIN_CAPACITY))
        if len(nodes) and level + 1 < depth:
            smaller_children = 2 * nodes + (right[0] < left[0])
            histograms[:, smaller_children] = aggregate_histograms(
                level + 1, smaller_children
            )
            histograms[:, smaller_children ^ 1] = (
                parent_histograms - histograms[:, smaller_children]
            )
    return inputs, cuts, gains, means


def _find_best_splits(histograms: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the nodes worth splitting, with each one's feature, bin, gain and left and right sums.

    Ties are broken by the lowest feature index, then the lowest threshold.
    """
    left = histograms.cumsum(axis=-1)
    total = left[..., -1:]
    right = total - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (
            (left[1] / left[0] - right[1] / right[0]) ** 2
            * left[0]
            * right[0]
            / total[0]
        )
    gain = np.where((histograms[0] > 0) & (right[0] > 0), gain, 0).reshape(
        len(gain), -1
    )
    max_gain = gain.max(axis=1)
    nodes = np.flatnonzero(max_gain > _LEAST_GAIN * total[0, :, 0, 0])
    best_indices = (gain[nodes] >= max_gain[nodes, None] * (1 - _EQUAL_GAINS)).argmax(
        axis=1
    )
    inputs, cuts = np.divmod(best_indices, BIN_CAPACITY)
    child_sums = left[:, nodes, inputs, cuts], right[:, nodes, inputs, cuts]
    return nodes, inputs, cuts, max_gain[nodes], *child_sums


def _bin_features(thresholds: Sequence[np.ndarray], matrix: np.ndarray) -> _Block:
    bins = assign_bins(thresholds, matrix)
    return bins, (2 * matrix[-1] - 1).astype(np.int8), np.zeros(matrix.shape[1])


def _update_margins(
    inputs: np.ndarray, cuts: np.ndarray, steps: np.ndarray, block: _Block
) -> _Block:
    bins, labels, margins = block
    return bins, labels, margins + steps.take(get_node_indices(bins, inputs, cuts))


def _compute_histograms(
    inputs: np.ndarray,
    cuts: np.ndarray,
    nodes: np.ndarray,
    width: int,
    blocks: Iterable[_Block],
) -> np.ndarray:
    """Count rows and sum residuals by node, feature and bin, for `nodes` below the given splits."""
    size = len(nodes) * BIN_CAPACITY
    node_offsets = np.full(len(inputs), -1)
    node_offsets[nodes] = range(0, size, BIN_CAPACITY)
    histograms = np.zeros((2, width, size))
    for bins, labels, margins in blocks:
        offsets = node_offsets.take(get_node_indices(bins, inputs, cuts))
        if len(active_rows := np.flatnonzero(offsets >= 0)) < len(offsets):
            offsets, bins, labels, margins = (
                values.take(active_rows, axis=-1)
                for values in (offsets, bins, labels, margins)
            )
        with np.errstate(over="ignore"):
            residuals = 4 * labels / (1 + np.exp(2 * labels * margins))
        for feature_bins, counts, residual_sums in zip(bins, *histograms):
            flat_indices = offsets + feature_bins
            counts += np.bincount(flat_indices, minlength=size)
            residual_sums += np.bincount(flat_indices, residuals, size)
    return histograms.reshape(2, width, len(nodes), BIN_CAPACITY).swapaxes(1, 2)
