"""Largest eigenvalues of a symmetric matrix by contour integration.

A circle in the complex plane around an interval of the real line tells the eigenvalues
inside from all others: the integral of the shifted inverse over it projects any
vectors onto the eigenvectors inside. A few points on the circle approximate the integral
well enough to repeat it until the vectors no longer change.

How many eigenvalues lie below a number follows from signs alone (the inertia of the shifted
matrix). These counts place the ends of the intervals in gaps, and show that none is missed.
"""

from __future__ import annotations

import numpy as np

POINTS = 8
MOST_ROUNDS = 40
ACCURACY = 1e-13
_TOGETHER = 8
_GAP = 1e-7


class Inertia:
    """Counts eigenvalues below given numbers, from the matrix in tridiagonal form."""

    def __init__(self, matrix: np.ndarray):
        left = matrix.copy()
        for k in range(len(left) - 2):
            column = left[k + 1 :, k].copy()
            column[0] += np.copysign(np.linalg.norm(column), column[0])
            length = np.linalg.norm(column)
            if length > 0:
                mirror = column / length
                left[k + 1 :] -= 2 * np.outer(mirror, mirror @ left[k + 1 :])
                left[:, k + 1 :] -= 2 * np.outer(left[:, k + 1 :] @ mirror, mirror)
        self.middle, self.beside = np.diag(left).copy(), np.append(0.0, np.diag(left, 1)) ** 2
        self.least = np.finfo(float).tiny

    def below(self, numbers: np.ndarray) -> np.ndarray:
        count, pivot = np.zeros(len(numbers), dtype=np.int64), np.ones(len(numbers))
        for middle, beside in zip(self.middle, self.beside):
            pivot = middle - numbers - beside / pivot
            pivot[np.abs(pivot) < self.least] = -self.least
            count += pivot < 0
        return count

    def places(self, top: float) -> np.ndarray:
        """Roughly where all eigenvalues between ``-top`` and ``top`` are, largest first."""
        low, high = np.full(len(self.middle), -top), np.full(len(self.middle), top)
        wanted = np.arange(len(self.middle))[::-1]
        for _ in range(40):
            half = (low + high) / 2
            more = self.below(half) > wanted
            low, high = np.where(more, low, half), np.where(more, half, high)
        return (low + high) / 2


def _within(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """Eigenvectors of the ``count`` eigenvalues between ``low`` and ``high``, for a matrix of norm 1 at most."""
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(0.5j * np.pi * (1 - nodes))
    middle, radius, one = (low + high) / 2, (high - low) / 2, np.eye(len(matrix))
    vectors = np.random.default_rng(count).standard_normal((len(matrix), min(len(matrix), count + count // 2 + 2)))
    for _ in range(MOST_ROUNDS):
        projected = sum(weight / 2 * (radius * turn * np.linalg.solve((middle + radius * turn) * one - matrix, vectors)).real
                        for weight, turn in zip(weights, turns))
        basis = np.linalg.qr(projected)[0]
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = basis @ turned
        # Vectors beyond the count may mix eigenvectors from both sides of the interval.
        off = np.linalg.norm(matrix @ vectors - vectors * values, axis=0)
        inside = np.flatnonzero((values > low) & (values < high))
        inside = inside[np.argsort(off[inside])][:count]
        if len(inside) == count and off[inside].max(initial=0) <= max(ACCURACY, 1e-15 * len(matrix)):
            return vectors[:, inside]
    raise ArithmeticError(f"fewer than {count} eigenvalues found between {low} and {high}")


def largest_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` of the largest positive eigenvalues, falling, and their unit eigenvectors as
    columns. What rounding cannot tell from zero is left out."""
    size = np.abs(matrix).sum(axis=1).max(initial=0.0)
    if not size > 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    inertia = Inertia(matrix / size)
    places = inertia.places(1.01)
    gaps = np.append(places[:-1] - places[1:], 1.0)
    wanted, at, high, found = min(most, int((places > 1e-12).sum())), 0, 1.01, []
    while at < wanted:
        ends = np.arange(at, min(at + _TOGETHER, len(places)))
        end = int(ends[np.argmax(gaps[ends])])
        while gaps[end] < _GAP:  # equal eigenvalues stay together
            end += 1
        low = (places[end] + places[end + 1]) / 2 if end + 1 < len(places) else -1.01
        counts = inertia.below(np.array([low, high]))
        found.append(_within(matrix / size, low, high, int(counts[1] - counts[0])))
        at, high = end + 1, low
    basis = np.linalg.qr(np.hstack(found))[0] if found else np.zeros((len(matrix), 0))
    values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
    order = np.argsort(-values)[:wanted]
    return values[order], (basis @ turned)[:, order]
