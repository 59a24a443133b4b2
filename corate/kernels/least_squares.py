"""Vectorized solver for batches of small ridge regressions.

*Observations* are a matrix with one row per rating: its weight, its value, and the fixed factors of the opposite side
(the item when solving for users, and vice versa). The rows of each user or item form a contiguous group. Several models
can be fitted together by concatenating their factors and their equations.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

TERMS_PER_CHUNK = 1 << 20
# Equations are shuffled as float32. This minimum ridge, relative to their magnitude, keeps them solvable for any ratings.
_MIN_RELATIVE_RIDGE = 1e-6


class Spec(NamedTuple):
    """The hyperparameters of one model."""

    rank: int = 8
    reg_lambda: float = 0.1

    @property
    def n_terms(self) -> int:
        """The number of terms in the packed normal equations: total weight, upper triangle and right-hand side."""
        return 1 + self.rank * (self.rank + 3) // 2


def spans(lengths: Sequence[int]) -> list[slice]:
    """Return consecutive slices with the given lengths."""
    return [slice(*bounds) for bounds in pairwise(accumulate(lengths, initial=0))]


def iter_chunks(
    lengths: np.ndarray, specs: Sequence[Spec]
) -> Iterator[tuple[slice, np.ndarray]]:
    """Batch whole groups into chunks to limit equation size. Yields each chunk's row slice and group lengths."""
    rows_per_chunk = max(1, TERMS_PER_CHUNK // max(spec.n_terms for spec in specs))
    chunks = np.split(
        lengths, np.flatnonzero(np.diff(np.cumsum(lengths) // rows_per_chunk)) + 1
    )
    return zip(spans([chunk.sum() for chunk in chunks]), chunks)


def build_normal_equations(
    observations: np.ndarray, lengths: np.ndarray, specs: Sequence[Spec]
) -> np.ndarray:
    """Build the packed normal equations, one column per group. Equations for the same user or item can be summed."""
    columns = np.ascontiguousarray(observations.T, dtype=np.float64)
    weight = columns[:1]
    rating = columns[1:2]
    factors = columns[2:]
    group_starts = np.cumsum(lengths) - lengths
    terms = []
    for factor_slice in spans([spec.rank for spec in specs]):
        augmented = np.concatenate([factors[factor_slice], rating])
        terms.append(np.add.reduceat(weight, group_starts, axis=1))
        for dim in range(len(augmented) - 1):
            terms.append(
                np.add.reduceat(
                    augmented[dim:] * (augmented[dim] * weight), group_starts, axis=1
                )
            )
    return np.concatenate(terms)


def solve(equations: np.ndarray, specs: Sequence[Spec]) -> np.ndarray:
    """Solve the normal equations, returning one row of factors per column of ``equations``."""
    term_slices = spans([spec.n_terms for spec in specs])
    factors = [
        _solve_gaussian(equations[term_slice].copy(), spec)
        for spec, term_slice in zip(specs, term_slices)
    ]
    return np.concatenate(factors).T.astype(np.float32, order="C")


def _solve_gaussian(equations: np.ndarray, spec: Spec) -> np.ndarray:
    """Run vectorized Gaussian elimination, which is several times faster than ``np.linalg.solve`` on small systems."""
    weight, triangle = equations[0], equations[1:]
    rows = [triangle[row_slice] for row_slice in spans(range(spec.rank + 1, 1, -1))]
    ridge = np.maximum(
        spec.reg_lambda * weight,
        _MIN_RELATIVE_RIDGE * (1 + sum(row[0] for row in rows)),
    )
    for dim, pivot in enumerate(rows):
        pivot[0] += ridge
        for offset, row in enumerate(rows[dim + 1 :], start=1):
            row -= pivot[offset:] * (pivot[offset] / pivot[0])
    factors = np.empty((spec.rank, len(weight)))
    for dim, row in reversed(list(enumerate(rows))):
        factors[dim] = (row[-1] - (row[1:-1] * factors[dim + 1 :]).sum(axis=0)) / row[0]
    return factors
