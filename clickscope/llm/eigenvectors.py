"""Eigenvectors of a symmetric matrix: found in single precision, then refined in double precision.

Each refinement step (after Ogita and Aishima) is a few matrix products.
It corrects every pair of vectors whose eigenvalues lie apart; those that
lie too close together to be told apart by it form a cluster, which a
small eigenproblem of its own turns into place.
"""

from __future__ import annotations

import numpy as np

MOST_STEPS = 30
SETTLED = 1e-11
CLOSE = 1e-8


def _clusters(values: np.ndarray, gap: float) -> list[np.ndarray]:
    """Groups of two or more indices whose ``values`` follow each other at no more than ``gap``."""
    order = np.argsort(values, kind="stable")
    cuts = np.flatnonzero(np.diff(values[order]) > gap) + 1
    return [group for group in np.split(order, cuts) if len(group) > 1]


def _refined(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """One step: better vectors, their eigenvalues, and how far ``vectors`` were from being eigenvectors."""
    overlap = np.eye(len(matrix)) - vectors.T @ vectors
    projected = vectors.T @ matrix @ vectors
    projected = (projected + projected.T) / 2
    values = np.diag(projected) / (1 - np.diag(overlap))
    off, skew = np.abs(projected - np.diag(values)), np.abs(overlap)
    # Closer than this, a pair's correction would be as much rounding as truth.
    most = np.abs(values).max()
    noise = max(2 * (off.sum(axis=1).max() + most * skew.sum(axis=1).max()), CLOSE * len(matrix) * most)
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > noise
    change = np.where(apart, (projected + overlap * values[None, :]) / np.where(apart, gaps, 1.0), overlap / 2)
    vectors = vectors + vectors @ change
    for group in _clusters(values, noise):
        part = np.linalg.qr(vectors[:, group])[0]
        middle = values[group].mean()
        shifted = part.T @ (matrix @ part - middle * part)
        inner, turn = np.linalg.eigh((shifted + shifted.T) / 2)
        vectors[:, group], values[group] = part @ turn, middle + inner
    return vectors, values, float(max(off.max(), skew.max()))


def symmetric_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``matrix`` from the largest down, and its unit eigenvectors as columns.

    In each vector the entry of largest size is positive. Raises if the
    steps don't settle.
    """
    scale = np.abs(matrix).max(initial=0.0)
    if scale == 0.0:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    scaled = matrix / scale
    vectors = np.linalg.eigh(scaled.astype(np.float32))[1].astype(np.float64)
    least = np.inf
    for _ in range(MOST_STEPS):
        vectors, values, error = _refined(scaled, vectors)
        # Once steps stop helping, what is left is rounding.
        if error < SETTLED and error >= least / 2:
            break
        least = min(least, error)
    else:
        raise ArithmeticError(f"eigenvectors are still off by {error:.1e} after {MOST_STEPS} steps")
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order] / np.linalg.norm(vectors[:, order], axis=0)
    largest = np.take_along_axis(vectors, np.abs(vectors).argmax(axis=0)[None, :], axis=0)
    return values[order] * scale, vectors * np.sign(largest)
