"""Eigenvalues and eigenvectors of a covariance that is updated row by row.

A ``Spectrum`` holds a number of rows, their mean, and the eigenpairs of their scatter
matrix (the covariance times the number of rows).  A row changes that matrix by the
outer product of a vector with itself; the new eigenvalues are the roots of a secular
equation.  Directions that the vector doesn't touch, or that share an eigenvalue, drop
out of the equation first (deflation).
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
#: Rows that are turned together before their updates.
BLOCK = 4096


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Distances ``poles[j] - root[i]`` for the roots of 1 + sum(weights / (poles - x)) = 0.

    The poles rise and the weights are positive, so a root lies after each pole.  Every
    root is measured from the nearer pole, which keeps small distances exact.
    """
    k = len(poles)
    width = np.diff(poles, append=poles[-1] + weights.sum())
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        middle = 1 + (weights / (poles - (poles + width / 2)[:, None])).sum(axis=1)
        from_left = (middle > 0) | (np.arange(k) == k - 1)
        origin = np.where(from_left, np.arange(k), np.minimum(np.arange(k) + 1, k - 1))
        gaps = poles - poles[origin][:, None]
        half = width / 2 * np.where(middle > 0, 1, -1)
        low, high = np.where(from_left, 0, half), np.where(from_left, half, 0)
        low[-1], high[-1] = 0, width[-1]
        at, before = (low + high) / 2, np.tri(k, dtype=bool)
        left, right = gaps[np.arange(k), np.arange(k)], np.append(gaps[np.arange(k - 1), np.arange(1, k)], np.inf)
        for _ in range(60):
            distance = gaps - at[:, None]
            terms = weights / distance
            value, slopes = 1 + terms.sum(axis=1), terms / distance
            done = np.abs(value) <= 4 * EPS * k * (1 + np.abs(terms).sum(axis=1))
            if done.all():
                break
            low, high = np.where(value < 0, at, low), np.where(value >= 0, at, high)
            # between two poles the sum is nearly a constant and a term for each of them
            a, b = left - at, right - at
            pull = a * a * np.where(before, slopes, 0).sum(axis=1)
            push = np.where(np.isinf(b), 0, b * b * np.where(before, 0, slopes).sum(axis=1))
            rest = value - pull / a - np.where(np.isinf(b), 0, push / b)
            linear = rest * (a + b) + pull + push
            root = np.sqrt(np.maximum(linear * linear - 4 * rest * a * b * value, 0))
            step = np.where(linear > 0, 2 * a * b * value / (linear + root), (linear - root) / (2 * rest))
            step[-1] = a[-1] + pull[-1] / rest[-1]
            moved = at + step
            at = np.where(done, at, np.where((moved > low) & (moved < high), moved, (low + high) / 2))
    return gaps - at[:, None]


class Spectrum:
    """Rows so far: their number, mean, and the eigenpairs of their scatter matrix."""

    def __init__(self, width: int):
        self.n, self.mean, self.values, self.vectors = 0, np.zeros(width), np.zeros(width), np.eye(width)

    def to_bytes(self) -> bytes:
        return np.concatenate([[self.n], self.mean, self.values, self.vectors.ravel()]).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes, width: int) -> "Spectrum":
        out, parts = cls(width), np.split(np.frombuffer(data), [1, 1 + width, 1 + 2 * width])
        out.n, out.mean, out.values, out.vectors = int(parts[0][0]), parts[1], parts[2].copy(), parts[3].reshape(width, width).copy()
        return out

    def update(self, vector: np.ndarray) -> None:
        """Add the outer product of a vector with itself to the scatter matrix."""
        values, vectors, z = self.values, self.vectors, self.vectors.T @ vector
        tolerance = 8 * EPS * max(values[-1], z @ z)
        live = np.flatnonzero(np.abs(z) * np.sqrt(z @ z) > tolerance)
        below, above = z[live[:-1]], z[live[1:]]
        near = np.diff(values[live]) * np.abs(below * above) <= tolerance * (below ** 2 + above ** 2)
        for i, j in zip(live[:-1][near], live[1:][near]):  # one of two equal eigenvalues takes the whole of the vector
            size = np.hypot(z[i], z[j])
            c, s = z[j] / size, z[i] / size
            vectors[:, [i, j]] = vectors[:, [i, j]] @ np.array([[c, s], [-s, c]])
            values[i], values[j] = values[i] * c * c + values[j] * s * s, values[i] * s * s + values[j] * c * c
            z[i], z[j] = 0, size
        live = live[np.abs(z[live]) * np.sqrt(z @ z) > tolerance]
        live = live[np.argsort(values[live], kind="stable")]
        if len(live):
            poles = values[live]
            distance = secular_roots(poles, z[live] ** 2)
            # weights whose roots are exactly these, so that the new vectors are orthogonal
            apart = poles[:, None] - poles
            np.fill_diagonal(apart, 1)
            weights = np.sqrt(np.prod(np.abs(distance / apart), axis=0)) * np.sign(z[live])
            turned = weights / distance
            turned /= np.linalg.norm(turned, axis=1)[:, None]
            self.values[live] = poles - np.diag(distance)
            self.vectors[:, live] = vectors[:, live] @ turned.T
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def _moved(self, n: int, mean: np.ndarray) -> None:
        """Account for the distance between these rows and n more with another mean."""
        if self.n and n:
            self.update((mean - self.mean) * np.sqrt(self.n * n / (self.n + n)))
        if n:
            self.mean = self.mean + (mean - self.mean) * (n / (self.n + n))
            self.n += n

    def add(self, rows: np.ndarray) -> None:
        """Add rows.

        Those of a block are centred and, if they outnumber the dimensions, turned among
        themselves to as many rows with the same scatter, which saves updates.
        """
        for first in range(0, len(rows), BLOCK):
            block = rows[first:first + BLOCK].astype(float)
            mean = block.mean(axis=0)
            centred = block - mean
            for row in np.linalg.qr(centred, mode="r") if len(block) > block.shape[1] else centred:
                self.update(row)
            self._moved(len(block), mean)

    def merge(self, other: "Spectrum") -> None:
        """Add the rows of another spectrum, one eigenpair after the other."""
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.update(np.sqrt(value) * vector)
        self._moved(other.n, other.mean)
