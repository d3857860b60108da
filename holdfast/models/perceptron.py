"""Log-loss and gradient of MLlib's multilayer perceptron, computed with NumPy on the executors.

A fit evaluates them hundreds of times, and NumPy is several times faster than the JVM at this. The
training rows are cached once as matrices, and each pass returns one gradient per partition.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame

from holdfast.models.descent import Objective
from holdfast.models.passes import to_matrix_rdd, apply_matrix_udf, sum_blocks

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# As in MLlib, the loss is averaged over blocks of rows. A partition's last block may be shorter.
_BLOCK_ROWS = 128

# The activations of all layers for this many rows fit in the CPU cache.
_MATRIX_ROWS = 3 * _BLOCK_ROWS

# The maximum fan-in when tree-reducing gradients.
_MOST_TERMS = 128


@contextmanager
def log_loss_of(
    vectors: DataFrame, layers: Sequence[int], tasks: int | None = None
) -> Iterator[Objective]:
    """Yield the log-loss objective over `label` and `features`, caching the data until exit."""
    matrix_rdd, num_partitions = to_matrix_rdd(vectors, layers[0], _MATRIX_ROWS, tasks)
    matrix_rdd.persist(StorageLevel.MEMORY_AND_DISK)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        sums = sum_blocks(
            matrix_rdd,
            num_partitions,
            lambda matrices: _sum_loss_and_gradients(matrices, layers, weights),
            _MOST_TERMS,
        )
        return sums[1] / sums[0], sums[2:] / sums[0]

    try:
        yield objective
    finally:
        matrix_rdd.unpersist()


def churn_probability(
    inputs: Iterable[Column], layers: Sequence[int], weights: np.ndarray
) -> Column:
    """Return the churn probability for the given weights. It matches MLlib up to rounding error."""

    def predict_batch(matrix: np.ndarray) -> np.ndarray:
        activations = _allocate_layer_buffers(layers, matrix.shape[1])
        return np.exp(
            -np.logaddexp(
                0,
                -_forward_pass(
                    matrix, _unflatten_weights(weights, layers), activations
                ),
            )
        )

    return apply_matrix_udf(predict_batch, inputs)


def _sum_loss_and_gradients(
    matrices: Iterable[np.ndarray], layers: Sequence[int], weights: np.ndarray
) -> np.ndarray:
    """Return a flat array of the block count, the summed loss and the summed gradients."""
    sums, batch_size = np.zeros(2 + len(weights)), 0
    network = _unflatten_weights(weights, layers)
    gradients = _unflatten_weights(sums[2:], layers)
    for matrix in matrices:
        labels = matrix[-1]
        if len(labels) != batch_size:
            batch_size = len(labels)
            activations = _allocate_layer_buffers(layers, batch_size)
            deltas = _allocate_layer_buffers(layers, batch_size)
            block_starts = np.arange(batch_size) // _BLOCK_ROWS * _BLOCK_ROWS
            row_weights = 1 / np.minimum(_BLOCK_ROWS, batch_size - block_starts)
        log_odds = _forward_pass(matrix[:-1], network, activations)
        softplus = np.maximum(log_odds, 0) + np.log1p(np.exp(-np.abs(log_odds)))
        sums[0] += -(-batch_size // _BLOCK_ROWS)
        sums[1] += row_weights @ (softplus - labels * log_odds)

        residuals = row_weights * (np.exp(log_odds - softplus) - labels)
        delta = np.array([-residuals, residuals])
        for layer in reversed(range(len(network))):
            gradients[layer] += activations[layer] @ delta.T
            if layer:
                layer_input = activations[layer][:-1]
                delta = np.matmul(network[layer][:-1], delta, out=deltas[layer][:-1])
                delta *= layer_input
                delta *= np.subtract(1, layer_input, out=layer_input)
    return sums


def _allocate_layer_buffers(layers: Sequence[int], members: int) -> list[np.ndarray]:
    """Allocate a reusable input buffer per layer. The last row stays 1 for the bias term."""
    return [np.ones((units + 1, members)) for units in layers[:-1]]


def _forward_pass(
    inputs: np.ndarray, network: Sequence[np.ndarray], activations: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the log-odds of churn, writing intermediate layer outputs to `activations` in place."""
    activations[0][:-1] = inputs
    with np.errstate(over="ignore"):
        for layer_weights, (layer_input, layer_output) in zip(
            network, pairwise(activations)
        ):
            values = np.matmul(-layer_weights.T, layer_input, out=layer_output[:-1])
            np.exp(values, out=values)
            values += 1
            np.reciprocal(values, out=values)
    retained_logits, churn_logits = network[-1].T @ activations[-1]
    return churn_logits - retained_logits


def _unflatten_weights(
    flat_weights: np.ndarray, layers: Sequence[int]
) -> list[np.ndarray]:
    """Return a view of each layer's weight matrix in MLlib's layout, with the bias as the last row."""
    views = []
    for fan_in, fan_out in pairwise(layers):
        layer_weights, flat_weights = np.split(flat_weights, [(fan_in + 1) * fan_out])
        views.append(layer_weights.reshape(fan_in + 1, fan_out))
    return views
