"""An eigendecomposition that grows by one vector at a time.

Adding a vector's outer product to a matrix with known eigenvectors moves each
eigenvalue to a root of one scalar equation, the secular equation, between it and
the next larger one. The new eigenvectors follow from the roots.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def _secular_roots(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """How far each eigenvalue moves: the roots of 1 + sum(weights / (values - root)), less ``values``.

    ``values`` ascend and differ, ``weights`` are positive. Each root is bracketed by
    two neighbouring values, so halving always finds it.
    """
    gaps = values - values[:, None]
    low, high = np.zeros(len(values)), np.append(np.diff(values), weights.sum())
    for _ in range(54):
        middle = (low + high) / 2
        with np.errstate(divide="ignore"):
            below = 1 + (weights / (gaps - middle[:, None])).sum(axis=1) < 0
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return (low + high) / 2


class Spectrum:
    """Eigenvalues, ascending, and eigenvectors (columns) of a sum of outer products."""

    def __init__(self, dimensions: int):
        self.values, self.vectors = np.zeros(dimensions), np.eye(dimensions)

    def add(self, vector: np.ndarray) -> None:
        """Add the outer product of ``vector`` with itself."""
        z = self.vectors.T @ vector
        self._merge_equal(z)
        limit = _EPS * max(self.values[-1], z @ z)
        # Deflation: an eigenvector with no share in the new vector stays as it is.
        moved = np.flatnonzero(np.abs(z) * np.sqrt(z @ z) > limit)
        if not len(moved):
            return
        old, weights = self.values[moved], z[moved]
        shift = _secular_roots(old, weights**2)
        apart = old[:, None] - old - shift  # row: old value, column: new value
        apart[apart == 0] = _EPS * max(limit, np.finfo(float).tiny)
        turned = weights[:, None] / apart
        self.vectors[:, moved] = self.vectors[:, moved] @ (turned / np.linalg.norm(turned, axis=0))
        self.values[moved] += shift
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def _merge_equal(self, z: np.ndarray) -> None:
        """Deflation: among eigenvectors of equal value, turn them so that one takes the whole share of ``z``."""
        limit = 64 * _EPS * max(self.values[-1], z @ z)
        starts = np.flatnonzero(np.append(True, np.diff(self.values) > limit))
        for a, b in zip(starts, np.append(starts[1:], len(z))):
            share = np.linalg.norm(z[a:b])
            if b - a > 1 and share:
                mirror = z[a:b].copy()
                mirror[-1] += np.copysign(share, mirror[-1])
                mirror /= np.linalg.norm(mirror)
                self.vectors[:, a:b] -= 2 * np.outer(self.vectors[:, a:b] @ mirror, mirror)
                z[a:b] -= 2 * mirror * (mirror @ z[a:b])
                z[a : b - 1] = 0

    def add_rows(self, rows: np.ndarray) -> None:
        """Add the outer products of many rows, first condensed to no more rows than dimensions with the same sum."""
        for row in np.linalg.qr(rows, mode="r") if len(rows) > rows.shape[1] else rows:
            self.add(row)

    def add_spectrum(self, other: Spectrum) -> None:
        """Add another sum, one eigenvector at a time."""
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.add(np.sqrt(value) * vector)
