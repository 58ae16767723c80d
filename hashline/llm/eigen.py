"""Leading eigenvalues and eigenvectors of a symmetric matrix that fits in memory."""

from __future__ import annotations

import numpy as np

#: Eigenvalues closer than this share of the matrix's size have vectors that must be kept apart.
CLUSTER = 1e-3
#: Steps of inverse iteration; each one shrinks the error by the ratio of two gaps.
STEPS = 4


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and basis of the tridiagonal form, by Householder reflections."""
    a, basis = np.array(a, float), np.eye(len(a))
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size == 0:
            continue
        v /= size
        a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
        basis[:, k + 1 :] -= 2 * np.outer(basis[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), basis


def count_below(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each shift, by Sturm's rule."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    pivot = diagonal[0] - shifts
    below = (pivot < 0).astype(int)
    for d, b in zip(diagonal[1:], beside):
        pivot = d - shifts - b * b / np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def leading(a: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Each eigenvalue is closed in by bisection on the number of eigenvalues below a point.
    Inverse iteration then finds its vector; vectors of close eigenvalues are made
    orthogonal at every step. Equal eigenvalues get some orthonormal basis of their space.
    """
    size, most = len(a), min(most, len(a))
    if most == 0:
        return np.zeros(0), np.zeros((size, 0))
    diagonal, beside, basis = tridiagonal(a)
    around = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    reach = float(np.max(np.abs(diagonal) + around)) or 1.0
    low, high = np.full(most, -reach * 1.001), np.full(most, reach * 1.001)
    wanted = size - np.arange(most)  # the k-th largest has at least this many at or below it
    for _ in range(120):
        middle = (low + high) / 2
        above = count_below(diagonal, beside, middle) < wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    values = (low + high) / 2

    whole = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    vectors, rng = np.zeros((size, most)), np.random.default_rng(size)
    for k, value in enumerate(values):
        close = vectors[:, :k][:, np.abs(values[:k] - value) <= CLUSTER * reach]
        # The shift keeps the matrix from being singular; each of a cluster has its own.
        shifted = whole - (value + (k + 1) * 4 * np.finfo(float).eps * reach) * np.eye(size)
        v = rng.normal(size=size)
        for _ in range(STEPS):
            v = np.linalg.solve(shifted, v / np.linalg.norm(v))
            v /= np.linalg.norm(v)
            for _ in range(3):
                v -= close @ (close.T @ v)
                v /= np.linalg.norm(v)
        vectors[:, k] = v
    return values, basis @ vectors
