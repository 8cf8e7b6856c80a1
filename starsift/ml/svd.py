"""Truncated singular value decomposition of sparse TF-IDF vectors.

MLlib's solver scans the data once per Lanczos vector, hundreds of times in total. Block Krylov
iteration (Musco and Musco, 2015) multiplies a whole block of vectors per pass and needs only a
few passes. Each task's output is bounded by vocabulary size times block width.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, unwrap_udt

from starsift.functions.expressions import evaluate_once
from starsift.schema import SEED

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COMPONENTS = 20
TOP_TERMS = 10

_OVERSAMPLING = 80
_MAX_PASSES = 64
# The iteration converges once every singular value's relative change between passes is below this tolerance.
_TOLERANCE = 5e-3
_EPSILON = 1e-12
_MIN_ROWS_PER_TASK = 2500
_ROWS_PER_BATCH = 64


def _iter_dense_batches(
    indices: pa.Array, values: pa.Array
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield sparse rows as small dense batches, with columns only for the terms present in each batch."""
    for start in range(0, len(indices), _ROWS_PER_BATCH):
        row_slice = slice(start, start + _ROWS_PER_BATCH)
        term_indices, columns = np.unique(
            indices[row_slice].flatten().to_numpy(), return_inverse=True
        )
        dense = np.zeros((len(indices[row_slice]), len(term_indices)))
        dense[indices[row_slice].value_parent_indices().to_numpy(), columns] = (
            values[row_slice].flatten().to_numpy()
        )
        yield row_slice, term_indices, dense


@dataclass(frozen=True, eq=False)
class Components:
    """Singular values in descending order, each with a corresponding orthonormal column in ``loadings``."""

    singular_values: np.ndarray
    loadings: np.ndarray

    def __len__(self) -> int:
        return len(self.singular_values)

    def project(self, rows: DataFrame, vectors: str) -> DataFrame:
        """Project a sparse vector column onto the components, adding a ``coordinates`` array column."""
        loadings = np.ascontiguousarray(self.loadings)
        n_components = len(self)

        @arrow_udf("array<double>")
        def project_vectors(indices: pa.Array, values: pa.Array) -> pa.Array:
            projected = np.zeros((len(indices), n_components))
            for row_slice, term_indices, dense in _iter_dense_batches(indices, values):
                projected[row_slice] = dense @ loadings[term_indices]
            offsets = np.arange(len(indices) + 1, dtype=np.int32) * n_components
            return pa.ListArray.from_arrays(offsets, projected.ravel())

        unpacked_df = rows.select(
            "*", evaluate_once(unwrap_udt(vectors)).alias("_sparse")
        )
        return unpacked_df.withColumn(
            "coordinates", project_vectors("_sparse.indices", "_sparse.values")
        ).drop("_sparse")

    def top_terms(
        self, terms: Sequence[str], n: int = TOP_TERMS
    ) -> list[list[tuple[str, float]]]:
        """Return each component's top ``n`` terms by absolute loading, breaking ties alphabetically."""
        term_order = np.array(
            sorted(range(len(terms)), key=terms.__getitem__), dtype=int
        )
        component_terms = []
        for loading in np.abs(self.loadings.T):
            top_indices = term_order[
                np.argsort(-loading[term_order], kind="stable")[:n]
            ]
            component_terms.append([(terms[i], float(loading[i])) for i in top_indices])
        return component_terms

    def names(self, terms: Sequence[str]) -> list[str]:
        """Return readable component names, such as ``svd_0[book,story,read...]``."""
        return [
            f"svd_{index}[{','.join(term for term, _ in top)}...]"
            for index, top in enumerate(self.top_terms(terms, 3))
        ]


def _gram_product(matrix_df: DataFrame, block: np.ndarray) -> np.ndarray:
    """Compute ``A.T @ A @ block`` in one pass over the sparse row matrix ``A``."""

    def compute_partial_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(block.shape)
        for batch in batches:
            for _, term_indices, dense in _iter_dense_batches(*batch.columns):
                total[term_indices] += dense.T @ (dense @ block[term_indices])
        column_indices = pa.array(range(block.shape[1]), pa.int32())
        yield pa.record_batch(
            [column_indices, pa.array(list(total.T))], ["number", "entries"]
        )

    summed = (
        matrix_df.mapInArrow(
            compute_partial_products, "number int, entries array<double>"
        )
        .groupBy("number")
        .agg(
            vector_to_array(Summarizer.sum(array_to_vector("entries"))).alias("entries")
        )
        .toArrow()
        .sort_by("number")
    )
    if not summed.num_rows:
        return np.zeros(block.shape)
    return (
        summed["entries"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(block.shape[::-1])
        .T
    )


def _orthonormalise_against(candidates: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis for the part of ``candidates`` orthogonal to ``basis``."""
    threshold = _EPSILON * np.square(candidates).sum(axis=0).max(initial=0.0)
    # Orthogonalise twice to remove the rounding error from the first pass.
    for _ in range(2):
        candidates = candidates - basis @ (basis.T @ candidates)
        eigenvalues, eigenvectors = np.linalg.eigh(candidates.T @ candidates)
        is_significant = eigenvalues > threshold
        candidates = candidates @ (
            eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
        )
        threshold = _EPSILON
    return candidates


def _initial_block(size: int, width: int) -> np.ndarray:
    """Build a starting block biased towards the first (most frequent) terms, with noise to cover all directions."""
    noise = np.random.default_rng(SEED).standard_normal((size, width)) / np.sqrt(width)
    return np.eye(size, width) + 0.1 * noise / (1 + np.arange(size)[:, None] / width)


def fit_components(
    rows: DataFrame, vectors: str, size: int, k: int = COMPONENTS
) -> Components:
    """Compute the top ``k`` SVD components of uncentred sparse vectors, or fewer if the rank is below ``k``."""
    basis = products = np.empty((size, 0))
    eigenvalues = np.empty(0)
    eigenvectors = np.empty((0, 0))
    block = _initial_block(size, k + _OVERSAMPLING)
    matrix_df = (
        rows.select(unwrap_udt(vectors).alias("v"))
        .select("v.indices", "v.values")
        .persist()
    )
    try:
        # Each task emits a full block, so cap the partition count based on the available cores and row count.
        n_partitions = min(
            rows.sparkSession.sparkContext.defaultParallelism,
            matrix_df.count() // _MIN_ROWS_PER_TASK + 1,
        )
        for _ in range(_MAX_PASSES):
            block = _orthonormalise_against(block, basis)
            if not block.size:
                break
            basis = np.hstack([basis, block])
            block = _gram_product(matrix_df.coalesce(n_partitions), block)
            products = np.hstack([products, block])
            previous_eigenvalues = eigenvalues
            eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ products)
            top_indices = np.flatnonzero(eigenvalues > _EPSILON * eigenvalues[-1])[
                ::-1
            ][:k]
            eigenvalues, eigenvectors = (
                eigenvalues[top_indices],
                eigenvectors[:, top_indices],
            )
            if len(previous_eigenvalues) == len(eigenvalues) and np.all(
                np.sqrt(previous_eigenvalues / eigenvalues) > 1 - _TOLERANCE
            ):
                break
        else:
            raise ArithmeticError(
                f"The singular values were still moving after {_MAX_PASSES} passes."
            )
    finally:
        matrix_df.unpersist()
    loadings = basis @ eigenvectors
    signs = [np.sign(column[np.abs(column).argmax()]) for column in loadings.T]
    return Components(np.sqrt(eigenvalues), loadings * signs)
