"""Feature binning for tree training, using the same thresholds as MLlib."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_append, col

from holdfast.models.draws import sample

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# As in MLlib: the number of bins per feature, and the approximate sample size for the thresholds.
_NUM_BINS = 32
_THRESHOLD_SAMPLE_SIZE = 10_000

# A larger than expected sample can add a bin or two, so histograms reserve spare capacity.
BIN_CAPACITY = _NUM_BINS + 4


def compute_bin_thresholds(
    vectors: DataFrame, weight: Column, n_members: int, seed: int
) -> np.ndarray:
    """Return the upper bound of each bin for each feature. The weights must sum to `n_members`.

    Each feature has `BIN_CAPACITY` thresholds, or more if a few heavily weighted members make the
    sample much larger than expected.
    """
    fraction = min(n_members, _THRESHOLD_SAMPLE_SIZE) / n_members
    sample_df = sample(
        vectors.select("features", weight.alias("weight")), fraction, seed
    )
    rows = sample_df.select(
        array_append(vector_to_array("features"), col("weight"))
    ).collect()
    *columns, weights = np.array([row[0] for row in rows]).T
    bin_edges = [
        _compute_bin_edges(column, weights, fraction * n_members) for column in columns
    ]
    n_bins = max(BIN_CAPACITY, 1 + max(map(len, bin_edges)))
    return np.array(
        [
            np.pad(edges, (0, n_bins - len(edges)), constant_values=np.inf)
            for edges in bin_edges
        ]
    )


def assign_bins(thresholds: Sequence[np.ndarray], matrix: np.ndarray) -> np.ndarray:
    """Return the bin index for each feature and member."""
    if not np.isfinite(matrix).all():
        raise ValueError("model inputs must be finite")
    bin_dtype = np.min_scalar_type(len(thresholds[0]))
    return np.array(list(map(np.searchsorted, thresholds, matrix)), bin_dtype)


def _compute_bin_edges(
    column: np.ndarray, weights: np.ndarray, expected_size: float
) -> np.ndarray:
    """Return equal-frequency bin edges, placed at midpoints between distinct values.

    Any shortfall of the sample against `expected_size` is counted as zeros.
    """
    values, value_indices = np.unique(column[column != 0], return_inverse=True)
    counts = np.bincount(value_indices, weights[column != 0])
    tolerance = 100 * np.finfo(float).eps * len(value_indices)
    if (zero_count := expected_size - counts.sum()) > tolerance:
        zero_index = np.searchsorted(values, 0)
        values = np.insert(values, zero_index, 0)
        counts = np.insert(counts, zero_index, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < _NUM_BINS:
        return midpoints
    edges = []
    cumulative_counts = np.cumsum(counts)
    target = expected_size / _NUM_BINS
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target) < abs(next_count - target):
            edges.append(midpoint)
            target += expected_size / _NUM_BINS
    return np.array(edges)
