"""Histogram-based random forest training for large datasets.

Each level of the forest takes one pass and one shuffle by tree. A task processes one tree at a
time, so its histograms stay in the CPU cache; MLlib runs each row through all trees and is
memory-bound. Sampling, gains and summation order match MLlib, so both produce identical trees.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from holdfast.models import draws
from holdfast.models.bins import BIN_CAPACITY, assign_bins, compute_bin_thresholds
from holdfast.models.passes import to_matrix_rdd
from holdfast.models.trees import TreeEnsemble, get_node_indices
from holdfast.settings import RandomForest

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_ROWS = 16_000

# Above this histogram size, MLlib processes a level in several passes and samples different features.
_MAX_LEVEL_BYTES = 256 * 2**20

# The partition ID, then each row's feature bins, label and per-tree bootstrap counts.
_PartitionData = tuple[int, np.ndarray, np.ndarray, np.ndarray]


def can_fit_level_wise(learner: RandomForest, features_per_node: int) -> bool:
    """Return whether there are splits to find and a whole level's histograms fit in one pass."""
    return (
        0
        < learner.trees
        * (2**learner.depth // 2)
        * features_per_node
        * BIN_CAPACITY
        * 16
        <= _MAX_LEVEL_BYTES
    )


def fit_random_forest(
    vectors_df: DataFrame,
    num_members: int,
    num_churners: int,
    learner: RandomForest,
    features_per_node: int,
    seed: int,
) -> TreeEnsemble:
    """Fit a random forest on the `label` and `features` columns, with balanced class weights."""
    spark = vectors_df.sparkSession
    weights = [
        num_members / (2 * class_size)
        for class_size in (num_members - num_churners, num_churners)
    ]
    thresholds = compute_bin_thresholds(
        vectors_df, lit(weights)[col("label").cast("int")], num_members, seed
    )
    matrix_rdd, _ = to_matrix_rdd(vectors_df, len(thresholds), _BLOCK_ROWS, None)
    binned_rdd = matrix_rdd.mapValues(
        lambda matrix: (assign_bins(thresholds, matrix), matrix[-1].astype(np.uint8))
    )
    bootstrap_rdd = draws.draw_bootstrap_counts(vectors_df, learner.trees, seed)
    train_rdd = (
        binned_rdd.glom()
        .zip(bootstrap_rdd.glom())
        .flatMap(partial(_merge_partition_blocks, learner.trees))
    )
    train_rdd.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        split_features, split_bins, gains, class_totals = _fit_trees(
            spark,
            train_rdd,
            np.array(weights),
            thresholds.shape,
            learner,
            features_per_node,
            seed,
        )
    finally:
        train_rdd.unpersist()
    _prune(gains, class_totals)
    internal_totals, leaf_totals = np.split(class_totals, 2, axis=-1)
    return TreeEnsemble(
        np.where(gains > 0, split_features, 0),
        np.where(gains > 0, thresholds[split_features, split_bins], 0.0),
        np.dstack(leaf_totals / leaf_totals.sum(axis=0)),
        _compute_feature_importances(
            spark, split_features, gains * internal_totals.sum(axis=0), len(thresholds)
        ),
    )


def _merge_partition_blocks(
    trees: int, partition: tuple[list, list]
) -> Iterator[_PartitionData]:
    blocks, bootstrap_chunks = partition
    if not blocks:
        return
    bins, labels = map(np.hstack, zip(*(block for _, block in blocks)))
    bootstrap_counts = np.zeros(len(labels) * trees, np.uint8)
    for offset, chunk in bootstrap_chunks:
        bootstrap_counts[offset : offset + len(chunk)] += chunk
    yield blocks[0][0], bins, labels, bootstrap_counts.reshape(-1, trees).T.copy()


def _fit_trees(
    spark: SparkSession,
    train_rdd: RDD,
    weights: np.ndarray,
    thresholds_shape: tuple[int, int],
    learner: RandomForest,
    features_per_node: int,
    seed: int,
) -> tuple[np.ndarray, ...]:
    """Return the split feature, last left bin, gain and weighted class totals per tree and node."""
    (num_features, num_bins), shape = thresholds_shape, (
        learner.trees,
        2**learner.depth,
    )
    split_features = np.zeros(shape, int)
    split_bins = np.full(shape, num_bins - 1, np.uint16)
    gains = np.zeros(shape)
    class_totals = np.zeros((2, learner.trees, 2 ** (learner.depth + 1)))
    tree_ids = np.arange(learner.trees)[::-1]
    node_ids = np.ones(learner.trees, int)
    seeds = draws.generate_node_seeds(seed)
    num_partitions = min(learner.trees, train_rdd.getNumPartitions())
    for level_start in (2**level for level in range(learner.depth)):
        if not len(node_ids):
            break
        feature_subsets = np.full((learner.trees, level_start, features_per_node), -1)
        node_seeds = np.fromiter(seeds, np.uint64, len(node_ids))
        feature_subsets[tree_ids, node_ids - level_start] = (
            draws.sample_feature_subsets(node_seeds, num_features, features_per_node)
        )
        build_histograms = partial(
            _compute_histograms,
            split_features[:, :level_start],
            split_bins[:, :level_start],
            feature_subsets,
            weights,
            num_bins,
        )
        histogram_rdd = train_rdd.flatMap(
            build_histograms
        ).repartitionAndSortWithinPartitions(num_partitions, lambda key: key[0])
        find_splits = partial(
            _split_open_nodes,
            feature_subsets,
            class_totals[..., level_start : 2 * level_start],
            num_bins,
        )
        for (
            tree,
            offsets,
            *best_splits,
            parent,
            left,
            right,
        ) in histogram_rdd.mapPartitions(find_splits).collect():
            parent_ids = level_start + offsets
            (
                split_features[tree, parent_ids],
                split_bins[tree, parent_ids],
                gains[tree, parent_ids],
            ) = best_splits
            for ids, totals in zip(
                (parent_ids, 2 * parent_ids, 2 * parent_ids + 1), (parent, left, right)
            ):
                class_totals[:, tree, ids] = totals

        order = draws.get_node_sampling_order(spark, tree_ids)
        split_indices = order[gains[tree_ids, node_ids][order] > 0]
        tree_ids = tree_ids[split_indices].repeat(2)
        node_ids = (2 * node_ids[split_indices, None] + [1, 0]).ravel()
        is_impure = (
            abs(_gini(class_totals[:, tree_ids, node_ids])) >= np.finfo(float).eps
        )
        tree_ids = tree_ids[is_impure]
        node_ids = node_ids[is_impure]
    return split_features, split_bins, gains, class_totals


def _compute_histograms(
    inputs: np.ndarray,
    cuts: np.ndarray,
    offered: np.ndarray,
    weights: np.ndarray,
    cells: int,
    part: _PartitionData,
) -> Iterator[tuple]:
    """Yield a sparse weighted histogram per tree, indexed by candidate feature, node, class and bin."""
    partition_id, bins, labels, bootstrap_counts = part
    flat_bins = bins.ravel()
    histogram_size = offered.shape[1] * 2 * cells
    row_weights = weights[labels]
    class_offsets = labels.astype(int) * cells
    for tree in np.flatnonzero((offered >= 0).any(axis=(1, 2))).tolist():
        sampled_rows = np.flatnonzero(bootstrap_counts[tree] > 0)
        sample_weights = row_weights.take(sampled_rows) * bootstrap_counts[tree].take(
            sampled_rows
        )
        node_indices = get_node_indices(bins, inputs[tree], cuts[tree], sampled_rows)
        bin_offsets = node_indices * (2 * cells) + class_offsets.take(sampled_rows)
        histogram = []
        for feature_offsets in offered[tree].T * len(labels):
            sample_bins = flat_bins.take(
                feature_offsets.take(node_indices, mode="clip") + sampled_rows,
                mode="clip",
            )
            histogram.append(
                np.bincount(bin_offsets + sample_bins, sample_weights, histogram_size)
            )
        histogram = np.concatenate(histogram)
        nonzero_mask = histogram > 0
        yield (tree, partition_id), (
            np.packbits(nonzero_mask),
            histogram.compress(nonzero_mask),
        )


def _split_open_nodes(
    offered: np.ndarray, known: np.ndarray, cells: int, histograms: Iterable[tuple]
) -> Iterator[tuple]:
    """Merge each tree's histograms in partition order and yield the best split per active node."""
    _, num_nodes, features_per_node = offered.shape
    for tree, partial_histograms in groupby(histograms, lambda record: record[0][0]):
        merged = np.zeros(features_per_node * num_nodes * 2 * cells)
        for _, (nonzero_mask, values) in partial_histograms:
            merged[np.flatnonzero(np.unpackbits(nonzero_mask).view(bool))] += values
        active_nodes = np.flatnonzero(offered[tree, :, 0] >= 0)
        node_histograms = merged.reshape(
            features_per_node, num_nodes, 2, cells
        ).swapaxes(0, 2)[:, active_nodes]
        best_candidates, *split_stats = _find_best_splits(
            node_histograms, known[:, tree, active_nodes] if num_nodes > 1 else None
        )
        yield tree, active_nodes, offered[
            tree, active_nodes, best_candidates
        ], *split_stats


def _find_best_splits(
    cells: np.ndarray, parent_totals: np.ndarray | None
) -> tuple[np.ndarray, ...]:
    """Return each node's best candidate feature, bin and gain, then parent and child class totals."""
    left = cells.cumsum(axis=-1)
    right = left[..., -1:] - left
    if parent_totals is None:
        parent_totals = (left + right)[..., (right[..., 0] > 0).any(axis=0).argmax(), 0]
    left_weight = left.sum(axis=0)
    right_weight = right.sum(axis=0)
    total_weight = left_weight + right_weight
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = _gini(parent_totals)[:, None, None] - left_weight / total_weight * _gini(
            left
        )
        gain -= right_weight / total_weight * _gini(right)
    gain = np.where((left_weight > 0) & (right_weight > 0), gain, 0).reshape(
        len(gain), -1
    )
    best_candidates, best_bins = np.divmod(gain.argmax(axis=1), cells.shape[-1])
    child_totals = (
        child[:, np.arange(len(gain)), best_candidates, best_bins]
        for child in (left, right)
    )
    return best_candidates, best_bins, gain.max(axis=1), parent_totals, *child_totals


def _gini(class_totals: np.ndarray) -> np.ndarray:
    p_retained, p_churned = class_totals / class_totals.sum(axis=0)
    return 1 - p_retained * p_retained - p_churned * p_churned


def _prune(gains: np.ndarray, class_totals: np.ndarray) -> None:
    """Merge sibling leaves that predict the same class, then propagate leaves to the last level."""
    is_leaf = np.hstack([gains <= 0, np.ones_like(gains, bool)])
    predicts_churn = class_totals[1] > class_totals[0]
    for node in range(gains.shape[1] - 1, 0, -1):
        left, right = 2 * node, 2 * node + 1
        leaves_agree = (
            is_leaf[:, left]
            & is_leaf[:, right]
            & (predicts_churn[:, left] == predicts_churn[:, right])
        )
        prune_mask = leaves_agree & ~is_leaf[:, node]
        gains[prune_mask, node], is_leaf[prune_mask, node] = 0, True
        predicts_churn[prune_mask, node] = predicts_churn[prune_mask, left]
    for node in range(1, gains.shape[1]):
        leaf_mask = is_leaf[:, node]
        class_totals[:, leaf_mask, 2 * node] = class_totals[
            :, leaf_mask, 2 * node + 1
        ] = class_totals[:, leaf_mask, node]


def _compute_feature_importances(
    spark: SparkSession, inputs: np.ndarray, impurity_decreases: np.ndarray, width: int
) -> np.ndarray:
    """Return each feature's share of a tree's impurity decrease, averaged over all trees."""
    preorder = np.array(sorted(range(1, inputs.shape[1]), key=bin))
    total, used_features = np.zeros(width), {}
    for split_features, decreases in zip(inputs, impurity_decreases):
        split_nodes = preorder[decreases[preorder] > 0]
        tree_features = dict.fromkeys(split_features[split_nodes].tolist())
        total += _normalize_importances(
            spark,
            np.bincount(split_features[split_nodes], decreases[split_nodes], width),
            tree_features,
        )
        used_features |= tree_features
    return _normalize_importances(spark, total, used_features)


def _normalize_importances(
    spark: SparkSession, importances: np.ndarray, used_features: Iterable[int]
) -> np.ndarray:
    """Normalise importances, summing in MLlib's hash set order to match it to the last digit."""
    jvm = spark._jvm
    hash_set = jvm.org.apache.spark.util.collection.OpenHashSet(
        jvm.scala.reflect.ClassTag.Int()
    )
    for feature_index in used_features:
        hash_set.add(feature_index)
    order = map(int, hash_set.iterator().mkString(" ").split())
    return importances / (np.cumsum([0.0, *importances[list(order)]])[-1] or 1)
