"""PCA eigensolvers that need no tolerance tuning, for exact moments of a few counters or for one-hot value counts."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext
from itertools import combinations
from typing import NamedTuple

import numpy as np

# Variances of 64-bit counters can reach 1e38. This precision keeps rounding error far below ``VARIANCE_TOLERANCE``.
DECIMAL_PRECISION = 100

# Below this variance, all of a component's scores round to 0 at nine decimal places.
VARIANCE_TOLERANCE = Decimal("1e-40")


def jacobi(numerators: np.ndarray, denominator: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending eigenvalues and the eigenvectors of the small symmetric matrix ``numerators / denominator``.

    ``numerators`` holds Python integers. The Jacobi rotations use ``DECIMAL_PRECISION`` digits because, in double
    precision, one extreme counter would cause the variance of all the others to be lost to rounding.
    """
    with localcontext(prec=DECIMAL_PRECISION):
        matrix = numerators / Decimal(denominator)
        eigenvectors = np.eye(len(numerators), dtype=object)
        pairs = list(combinations(range(len(matrix)), 2))
        while pivots := [
            pair for pair in pairs if abs(matrix[pair]) > VARIANCE_TOLERANCE**2
        ]:
            for p, q in (pair for pair in pivots if matrix[pair]):
                ratio = (matrix[q, q] - matrix[p, p]) / (2 * matrix[p, q])
                tangent = (1 / (abs(ratio) + (ratio**2 + 1).sqrt())).copy_sign(ratio)
                rotation = (
                    np.array([[1, tangent], [-tangent, 1]]) / (tangent**2 + 1).sqrt()
                )
                for target in (matrix, matrix.T, eigenvectors):
                    target[:, [p, q]] = target[:, [p, q]] @ rotation
                matrix[p, q] = matrix[q, p] = Decimal(0)
    eigenvalues = np.array(
        [
            float(value) if value > VARIANCE_TOLERANCE else 0.0
            for value in matrix.diagonal()
        ]
    )
    order = np.argsort(-eigenvalues, kind="stable")[::-1]
    return eigenvalues[order], eigenvectors.astype(float)[:, order]


class Contrast(NamedTuple):
    """A Helmert contrast axis that compares the first ``size`` values of frequency ``count`` with the next one."""

    count: int
    size: int

    @property
    def scatter(self) -> float:
        """The sum of the squared scores."""
        return self.count


class SecularRoot(NamedTuple):
    """An axis on which a value of frequency n has a loading proportional to ``n / (n - pole - shift)``."""

    pole: int
    shift: float

    @property
    def scatter(self) -> float:
        """The sum of the squared scores."""
        return self.pole + self.shift


def one_hot_axes(
    counts: np.ndarray, multiplicities: np.ndarray, n_rows: int
) -> Iterator[Contrast | SecularRoot]:
    """Yield all principal axes of a one-hot encoded column that have nonzero variance, largest first.

    ``counts`` holds the distinct frequencies in descending order, and ``multiplicities`` the number of values with each.

    The scatter matrix of one-hot rows is diagonal minus rank one. Repeated counts are therefore eigenvalues, and
    another lies below each distinct count, at a root of the secular equation (Golub, SIAM Review 1973).
    """
    n_missing = n_rows - int(counts @ multiplicities)

    def is_root_above(pole: int, shift: float) -> bool:
        return (
            n_missing
            > (pole + shift) * (multiplicities * counts / (counts - pole - shift)).sum()
        )

    for count, multiplicity, next_count in zip(
        counts.tolist(), multiplicities.tolist(), [*counts[1:].tolist(), 0]
    ):
        yield from (Contrast(count, size) for size in range(1, multiplicity))
        if next_count or n_missing:
            # Solve for an offset from the nearer count so the root's distance to every count keeps full precision.
            half_gap = (count - next_count) / 2
            pole, low, high = (
                (count, -half_gap, 0.0)
                if is_root_above(next_count, half_gap)
                else (next_count, 0.0, half_gap)
            )
            while low < (middle := (low + high) / 2) < high:
                low, high = (
                    (middle, high) if is_root_above(pole, middle) else (low, middle)
                )
            yield SecularRoot(pole, middle)
