"""Leading covariance eigenvectors of a sparse binary matrix, consistent between the direct and iterative solvers.

Wide matrices use LOBPCG, the locally optimal block conjugate gradient method (Knyazev, SIAM J. Sci. Comput. 2001).
The vectors are stored in a DataFrame with one row per indicator, and each matrix multiplication takes two joins and
two aggregations. Only their small Gram matrix is collected to the driver.

Tied eigenvalues have no unique eigenbasis. To make the result solver-independent, each component has a fixed
pseudo-random seed vector, and the seeds are projected onto the eigenspace and orthonormalised in order.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, concat, expr, lit, pandas_udf

from starcast.runtime import materialize

log = logging.getLogger(__name__)

# Extra vectors iterated beyond those requested, to speed up convergence for clustered eigenvalues.
OVERSAMPLING_VECTORS = 14

# After this many consecutive iterations without improvement, residuals are assumed to be down to rounding error.
MAX_STALLED_ITERATIONS = 100

# Residuals, eigenvalues and eigenvalue gaps below this fraction of the largest eigenvalue are treated as zero.
TOLERANCE = 1e-11

# Search directions that are linearly dependent within this tolerance are dropped.
INDEPENDENCE_TOLERANCE = 1e-8


def seeds(component_indices: range) -> str:
    """Build a SQL array expression with an indicator's seed vector entries for the given components."""
    return f"array({', '.join(f'xxhash64(idx, {i}) / pow(2, 63)' for i in component_indices)})"


def dense_eigenvectors(
    covariance: np.ndarray, seed_vectors: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leading eigenvalues and eigenvectors, one per seed vector, zero-padded beyond the rank."""
    values, vectors = (np.flip(part, axis=-1) for part in np.linalg.eigh(covariance))
    eigenvalues = np.zeros(seed_vectors.shape[1])
    axes = np.zeros(seed_vectors.shape)
    for tied_range in _find_tied_ranges(values, n_rows, len(eigenvalues)):
        eigenspace = vectors[:, tied_range]
        selected = tied_range[: len(eigenvalues) - tied_range.start]
        eigenvalues[selected], axes[:, selected] = (
            values[selected],
            eigenspace @ np.linalg.qr(eigenspace.T @ seed_vectors[:, selected]).Q,
        )
    return eigenvalues, axes


def leading_eigenvectors(
    nonzeros: DataFrame, means: DataFrame, n_rows: int, k: int
) -> tuple[np.ndarray, DataFrame]:
    """Return the ``k`` largest eigenvalues and their eigenvectors ``(idx, vector)``, zero-padded beyond the rank.

    Args:
        nonzeros: ``(row, idx)`` for each matrix entry equal to 1.
        means: ``(idx, mean)`` for each column.
        n_rows: The number of rows, including all-zero rows.
    """

    def append_seeds(
        state: DataFrame, n_retained: int, component_indices: range
    ) -> DataFrame:
        return state.selectExpr(
            "idx",
            f"concat(slice(entries, 1, {1 + n_retained}), {seeds(component_indices)}) AS entries",
        )

    block_size = k + OVERSAMPLING_VECTORS
    initial_state = append_seeds(
        means.selectExpr("idx", "array(mean) AS entries"), 0, range(block_size)
    )
    values, state = _iterate_until_converged(
        initial_state, nonzeros, n_rows, block_size, n_wanted=k + 1
    )
    eigenvalues = np.zeros(k)
    axes = means.select("idx")
    for tied_range in _find_tied_ranges(values, n_rows, k):
        selected = tied_range[: k - tied_range.start]
        eigenvalues[selected] = values[selected]
        if len(tied_range) == 1:
            eigenvectors = state.selectExpr(
                "idx", f"array(entries[{1 + tied_range.start}])"
            )
        else:
            eigenvectors = _project_seeds(
                append_seeds(state, tied_range.start, selected),
                nonzeros,
                n_rows,
                values,
                selected,
            )
        axes = axes.join(eigenvectors.toDF("idx", f"from_{tied_range.start}"), "idx")
    zero_padding = array_repeat(lit(0.0), k - int(np.count_nonzero(eigenvalues)))
    return eigenvalues, materialize(
        axes.select("idx", concat(*axes.columns[1:], zero_padding).alias("vector"))
    )


def _zero_threshold(eigenvalues: np.ndarray, n_rows: int) -> float:
    """Return the absolute tolerance for treating a value as zero.

    The scale is floored at 1 / n_rows because the largest covariance eigenvalue of binary columns is either 0 or
    at least that large.
    """
    return TOLERANCE * eigenvalues.max(initial=1 / max(n_rows, 1))


def _find_tied_ranges(eigenvalues: np.ndarray, n_rows: int, k: int) -> list[range]:
    """Group descending nonzero eigenvalues into index ranges of equal values, keeping those starting before ``k``."""
    tolerance = _zero_threshold(eigenvalues, n_rows)
    nonzero_values = eigenvalues[eigenvalues > tolerance]
    starts = np.flatnonzero(
        -np.diff(nonzero_values, prepend=np.inf) > tolerance
    ).tolist()
    return [
        range(start, stop)
        for start, stop in pairwise([*starts, len(nonzero_values)])
        if start < k
    ]


class _ConvergenceTracker:
    """Tracks residuals to detect when a solver has converged or stalled."""

    def __init__(self) -> None:
        self._lowest, self._stalled = math.inf, 0

    def is_done(self, residual: float, tolerance: float) -> bool:
        self._lowest, self._stalled = min(self._lowest, residual), (
            0 if residual < self._lowest else self._stalled + 1
        )
        if self._stalled == MAX_STALLED_ITERATIONS:
            log.warning("The principal axes settled at a residual of %g", residual)
        return self._stalled == MAX_STALLED_ITERATIONS or residual <= tolerance


def _iterate_until_converged(
    state: DataFrame, nonzeros: DataFrame, n_rows: int, block_size: int, n_wanted: int
) -> tuple[np.ndarray, DataFrame]:
    """Run LOBPCG on ``entries`` (the mean and ``block_size`` vectors) until the first ``n_wanted`` vectors converge."""
    n_directions = block_size
    eigenvalues = None
    tracker = _ConvergenceTracker()
    while True:
        augmented_state = _with_matrix_products(
            materialize(state), nonzeros, n_directions
        )
        gram = _gram_matrix(augmented_state)
        mean, directions, images = _build_search_space(gram, n_rows)
        overlap = directions.T @ gram @ directions
        # Directions are ordered as: current Ritz vectors, previous update steps, residuals.
        if eigenvalues is not None:
            residual = math.sqrt(np.diag(overlap)[-block_size:][:n_wanted].max())
            if tracker.is_done(residual, _zero_threshold(eigenvalues, n_rows)):
                return eigenvalues, augmented_state.selectExpr(
                    "idx", f"slice(entries, 1, {1 + block_size}) AS entries"
                )
        eigenvalues, coefficients = _rayleigh_ritz(
            overlap, directions.T @ gram @ images, block_size
        )
        residuals = (
            images @ coefficients[:, :block_size]
            - directions @ coefficients[:, :block_size] * eigenvalues
        )
        state = _apply_linear_combinations(
            augmented_state, np.hstack([mean, directions @ coefficients, residuals])
        )
        n_directions = coefficients.shape[1] + block_size


def _project_seeds(
    state: DataFrame,
    nonzeros: DataFrame,
    n_rows: int,
    eigenvalues: np.ndarray,
    tied_range: range,
) -> DataFrame:
    """Compute the eigenvectors for tied eigenvalues by projecting their seeds onto the eigenspace.

    ``entries`` holds the mean, the preceding eigenvectors and the seeds for ``tied_range``. Deflating the covariance
    by the preceding eigenvectors and subtracting it from ``eigenvalue * I`` gives a positive semidefinite matrix
    whose null space is the eigenspace. Conjugate gradient with a zero right-hand side therefore converges to each
    seed's projection onto that space.
    """
    n_directions = tied_range.stop
    tracker = _ConvergenceTracker()
    tolerance = _zero_threshold(eigenvalues, n_rows)
    while True:
        augmented_state = _with_matrix_products(
            materialize(state), nonzeros, n_directions
        )
        gram = _gram_matrix(augmented_state)
        mean, directions, images = _build_search_space(gram, n_rows)
        preceding, active = np.split(directions, [tied_range.start], axis=1)
        deflated = images[:, tied_range.start :] - preceding * eigenvalues[
            : tied_range.start
        ] @ (preceding.T @ gram @ active)
        shifted = (eigenvalues[tied_range.start] * active - deflated)[
            :, -len(tied_range) :
        ]
        if n_directions == tied_range.stop:
            vectors = active
            residuals = -shifted
            steps = -shifted
        else:
            vectors, residuals, steps = np.split(active, 3, axis=1)
            overlap = vectors.T @ gram @ vectors
            squared_norms = np.diag(residuals.T @ gram @ residuals)
            errors = np.sqrt(squared_norms / np.diag(overlap))
            if tracker.is_done(errors.max(), tolerance):
                return _apply_linear_combinations(
                    augmented_state,
                    vectors @ np.linalg.inv(np.linalg.cholesky(overlap).T),
                )
            unconverged = errors > tolerance
            step_sizes = squared_norms / np.where(
                unconverged, np.diag(steps.T @ gram @ shifted), np.inf
            )
            vectors = vectors + step_sizes * steps
            residuals = residuals - step_sizes * shifted
            steps = (
                residuals
                + np.diag(residuals.T @ gram @ residuals)
                / np.where(unconverged, squared_norms, np.inf)
                * steps
            )
        state = _apply_linear_combinations(
            augmented_state, np.hstack([mean, preceding, vectors, residuals, steps])
        )
        n_directions = tied_range.start + 3 * len(tied_range)


def _with_matrix_products(
    state: DataFrame, nonzeros: DataFrame, n_directions: int
) -> DataFrame:
    """Append ``X.T @ X @ directions`` to ``entries`` (the mean and directions), where ``X`` is the binary matrix."""
    indices = range(1, 1 + n_directions)
    terms = state.selectExpr("idx", *(f"entries[{i}] AS term_{i}" for i in indices))
    sums = [expr(f"sum(coalesce(term_{i}, 0)) AS term_{i}") for i in indices]
    row_sums = nonzeros.join(terms, "idx").groupBy("row").agg(*sums)
    images = (
        nonzeros.join(row_sums, "row").groupBy("idx").agg(array(sums).alias("images"))
    )
    # A join would square Spark's size estimate on every iteration; a union only adds to it.
    grouped = state.unionByName(images, allowMissingColumns=True).groupBy("idx")
    return materialize(
        grouped.agg(
            expr("concat(first(entries, true), first(images, true)) AS entries")
        )
    )


def _build_search_space(
    gram: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Express the mean, directions and ``covariance @ directions`` as linear combinations of the stored entries."""
    mean, directions, uncentred = np.split(
        np.eye(len(gram)), [1, 1 + len(gram) // 2], axis=1
    )
    return (
        mean,
        directions,
        (uncentred - n_rows * mean @ (mean.T @ gram @ directions)) / max(n_rows - 1, 1),
    )


def _rayleigh_ritz(
    overlap: np.ndarray, projected: np.ndarray, block_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``block_size`` largest Ritz values and the linear combinations of directions to retain.

    The first ``block_size`` combinations are the Ritz vectors, and the rest span the update step. All are
    orthonormal, which keeps the iteration stable as the steps shrink (Hetmaniuk and Lehoucq, J. Comput. Phys. 2006).
    """
    norms = np.sqrt(np.diag(overlap))
    scale = np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)
    weights, rotation = np.linalg.eigh(overlap * np.outer(scale, scale))
    independent = weights > INDEPENDENCE_TOLERANCE * weights[-1]
    basis = scale[:, None] * rotation[:, independent] / np.sqrt(weights[independent])
    ritz_values, coefficients = np.linalg.eigh(
        basis.T @ (projected + projected.T) / 2 @ basis
    )
    leading, trailing = np.split((basis @ coefficients)[:, ::-1], [block_size], axis=1)
    steps = trailing @ np.linalg.qr(trailing.T @ overlap[:, :block_size])[0]
    n_padding = block_size - leading.shape[1]
    return np.pad(ritz_values[::-1][:block_size], (0, n_padding)), np.hstack(
        [np.pad(leading, ((0, 0), (0, n_padding))), steps]
    )


def _gram_matrix(state: DataFrame) -> np.ndarray:
    def compute_partial_gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks = (np.stack(batch["entries"]) for batch in batches if len(batch))
        products = np.ravel(sum(block.T @ block for block in blocks)).astype(float)
        yield pd.DataFrame({"place": np.arange(len(products)), "product": products})

    partial_grams = state.mapInPandas(
        compute_partial_gram, "place long, product double"
    )
    products = (
        partial_grams.groupBy("place")
        .agg(F.sum("product").alias("product"))
        .toArrow()
        .sort_by("place")
    )
    dim = round(len(products) ** 0.5)
    return products["product"].to_numpy().reshape(dim, dim)


def _apply_linear_combinations(state: DataFrame, coefficients: np.ndarray) -> DataFrame:
    @pandas_udf("array<double>")
    def combine(entries: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(entries) @ coefficients))

    return state.withColumn("entries", combine("entries"))
