"""Distributed training of an MLlib multilayer perceptron with one hidden layer.

MLlib multiplies every feature by every hidden unit even though text features are sparse, and does
so without native BLAS. Here tasks sum the same loss and its gradient over cached blocks, at a cost
proportional to the number of non-zero entries. The driver only handles weights and gradients.
"""

from __future__ import annotations

import math
import sys
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame

from starsift.ml.blocks import Block, blocks
from starsift.runtime import checkpoint

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_ROWS = 1024
_SLAB_ENTRIES = 1024
# Above this density, a block is faster to multiply as a dense matrix.
_DENSITY_THRESHOLD = 0.2
# Maximum number of partial gradients summed by a single task or the driver.
_FAN_IN = 32

_LBFGS_HISTORY_SIZE = 10
_MAX_LINE_SEARCH_STEPS = 20

# A dense matrix, or sparse slabs: row indices, column indices and zero-padded values for rows of similar length.
_Matrix = np.ndarray | list[tuple[np.ndarray, np.ndarray, np.ndarray]]
_Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def _build_sparse_matrix(
    rows: np.ndarray, positions: np.ndarray, values: np.ndarray
) -> _Matrix:
    positions = positions.astype(np.min_scalar_type(positions.max(initial=0)))
    order = np.argsort(rows, kind="stable")
    row_lengths = np.bincount(rows)
    row_starts = np.cumsum(row_lengths) - row_lengths
    slabs = []
    remaining_rows = np.argsort(-row_lengths, kind="stable")[
        : np.count_nonzero(row_lengths)
    ]
    while len(remaining_rows):
        offsets = np.arange(row_lengths[remaining_rows[0]])
        slab_rows, remaining_rows = np.split(
            remaining_rows, [max(1, _SLAB_ENTRIES // len(offsets))]
        )
        valid_mask = offsets < row_lengths[slab_rows, None]
        entry_indices = order[(row_starts[slab_rows, None] + offsets) * valid_mask]
        slabs.append(
            (
                slab_rows,
                positions[entry_indices],
                (values[entry_indices] * valid_mask)[:, None],
            )
        )
    return slabs


def _matmul(matrix: _Matrix, n_rows: int, rhs: np.ndarray) -> np.ndarray:
    if isinstance(matrix, np.ndarray):
        return matrix @ rhs
    product = np.zeros((n_rows, rhs.shape[1]), np.float32)
    for rows, positions, values in matrix:
        product[rows] = (values @ rhs.take(positions, axis=0))[:, 0]
    return product


def build_block_matrices(examples: DataFrame, dim: int) -> RDD:
    """Return the labels, feature matrix and transpose for each block. The transpose is None for dense blocks."""

    def convert_block(block: Block) -> tuple[np.ndarray, _Matrix, _Matrix | None]:
        labels, rows, positions, values = block
        values = values.astype(np.float32)
        if len(values) <= _DENSITY_THRESHOLD * len(labels) * dim:
            return (
                labels,
                _build_sparse_matrix(rows, positions, values),
                _build_sparse_matrix(positions, rows, values),
            )
        features = np.zeros((len(labels), dim), np.float32)
        features[rows, positions] = values
        return labels, features, None

    return blocks(examples, _BLOCK_ROWS).map(convert_block)


def _unpack_weights(
    weights: np.ndarray, layers: Sequence[int]
) -> tuple[np.ndarray, ...]:
    """Return views of each layer's weight matrix and bias from MLlib's flat weight vector."""
    dim, n_hidden, n_classes = layers
    hidden_weights, hidden_bias, output_weights, output_bias = np.split(
        weights, np.cumsum([dim * n_hidden, n_hidden, n_hidden * n_classes])
    )
    return (
        hidden_weights.reshape(dim, n_hidden),
        hidden_bias,
        output_weights.reshape(n_hidden, n_classes),
        output_bias,
    )


def _sum_loss_and_gradient(
    laid_out: Iterable[tuple], weights: np.ndarray, layers: Sequence[int]
) -> np.ndarray:
    """Return the row count, summed loss and gradient packed into one array.

    Each block is multiplied in single precision; results are accumulated in double precision.
    """
    hidden_weights, hidden_bias, output_weights, output_bias = _unpack_weights(
        weights, layers
    )
    sums = np.zeros(2 + len(weights))
    gradients = _unpack_weights(sums[2:], layers)
    for labels, features, transposed in laid_out:
        label_indices = np.arange(len(labels)), labels
        hidden = _matmul(features, len(labels), hidden_weights)
        # Apply the sigmoid in place, using tanh to avoid overflow.
        hidden += hidden_bias
        hidden *= 0.5
        np.tanh(hidden, out=hidden)
        hidden += 1
        hidden *= 0.5
        logits = hidden @ output_weights + output_bias
        logits -= logits.max(axis=1, keepdims=True)
        logits -= np.log(np.exp(logits).sum(axis=1, keepdims=True))
        sums[:2] += len(labels), -logits[label_indices].sum(dtype=np.float64)

        output_delta = np.exp(logits)
        output_delta[label_indices] -= 1
        hidden_delta = output_delta @ output_weights.T
        hidden_delta *= hidden
        hidden_delta *= 1 - hidden
        hidden_weight_gradient = _matmul(
            features.T if transposed is None else transposed,
            len(hidden_weights),
            hidden_delta,
        )
        for gradient, block_gradient in zip(
            gradients,
            (
                hidden_weight_gradient,
                hidden_delta.sum(axis=0),
                hidden.T @ output_delta,
                output_delta.sum(axis=0),
            ),
        ):
            gradient += block_gradient
    return sums


def _add_in_order(numbered: Iterable[tuple[int, np.ndarray]]) -> np.ndarray:
    """Sum partial results in key order so that rounding, and thus the fit, is independent of task completion order."""
    return sum(
        partial_sum for _, partial_sum in sorted(numbered, key=lambda pair: pair[0])
    )


def loss_and_gradient(
    laid_out: RDD, layers: Sequence[int], weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the mean log loss and its gradient in one pass over the output of :func:`build_block_matrices`."""
    broadcast_weights = laid_out.context.broadcast(weights.astype(np.float32))
    try:
        sums_rdd = laid_out.mapPartitionsWithIndex(
            lambda partition_id, partition: [
                (
                    partition_id,
                    _sum_loss_and_gradient(partition, broadcast_weights.value, layers),
                )
            ]
        )
        while (n_partitions := sums_rdd.getNumPartitions()) > _FAN_IN:
            sums_rdd = sums_rdd.groupBy(
                lambda pair: pair[0] // _FAN_IN, math.ceil(n_partitions / _FAN_IN)
            ).mapValues(_add_in_order)
        total = _add_in_order(sums_rdd.collect())
    finally:
        broadcast_weights.destroy()
    return total[1] / total[0], total[2:] / total[0]


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a single-threaded dot product. Using ``@`` would cause thread contention between concurrent fits."""
    return np.einsum("i,i", a, b)


def _lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray, float]]
) -> np.ndarray:
    """Compute the L-BFGS search direction from recent steps, gradient differences and their dot products."""
    if not history:
        return -gradient / (math.sqrt(_dot(gradient, gradient)) or 1)
    direction, alphas = -gradient, []
    for step, gradient_diff, curvature in reversed(history):
        alphas.append(_dot(step, direction) / curvature)
        direction -= alphas[-1] * gradient_diff
    _, gradient_diff, curvature = history[-1]
    direction *= curvature / _dot(gradient_diff, gradient_diff)
    for step, gradient_diff, curvature in history:
        direction += (alphas.pop() - _dot(gradient_diff, direction) / curvature) * step
    return direction


def _minimise_lbfgs(
    objective: _Objective, weights: np.ndarray, max_iter: int
) -> np.ndarray:
    """Return the weights after ``max_iter`` L-BFGS iterations, stopping early if no step meets the Wolfe conditions."""
    loss, gradient = objective(weights)
    history: deque = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iter):
        direction = _lbfgs_direction(gradient, history)
        slope = _dot(gradient, direction)
        step_size = 1.0
        lower_bound = 0.0
        upper_bound = math.inf
        if not slope < 0:
            break
        for _ in range(_MAX_LINE_SEARCH_STEPS):
            step = step_size * direction
            next_loss, next_gradient = objective(weights + step)
            if not next_loss <= loss + 1e-4 * step_size * slope:
                upper_bound = step_size
            elif _dot(next_gradient, direction) < 0.9 * slope:
                lower_bound = step_size
            else:
                break
            step_size = min(
                2 * step_size, lower_bound + (upper_bound - lower_bound) / 3
            )
        else:
            break
        gradient_diff = next_gradient - gradient
        history.append((step, gradient_diff, _dot(step, gradient_diff)))
        weights = weights + step
        loss = next_loss
        gradient = next_gradient
    return weights


def stretches(
    network: MultilayerPerceptronClassifier,
    fitted_rows: DataFrame,
    watched_rows: DataFrame,
) -> Iterator[tuple[MultilayerPerceptronClassificationModel, float]]:
    """Train in rounds of ``maxIter`` iterations, yielding each round's model and validation loss on ``watched_rows``."""
    layers = network.getLayers()
    max_iter = network.getMaxIter()
    # With maxIter=0, MLlib returns a model with the initial weights regardless of the training data.
    zero_iter_estimator = network.copy({network.maxIter: 0})
    placeholder_df = checkpoint(fitted_rows.limit(1))
    weights = zero_iter_estimator.fit(placeholder_df).weights.toArray()
    train_rdd = build_block_matrices(fitted_rows, layers[0]).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    validation_rdd = build_block_matrices(watched_rows, layers[0]).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        while True:
            weights = _minimise_lbfgs(
                partial(loss_and_gradient, train_rdd, layers), weights, max_iter
            )
            loss, _ = loss_and_gradient(validation_rdd, layers, weights)
            yield zero_iter_estimator.setInitialWeights(DenseVector(weights)).fit(
                placeholder_df
            ), loss
    finally:
        train_rdd.unpersist()
        validation_rdd.unpersist()
