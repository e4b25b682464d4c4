"""Eigenvectors of symmetric matrices by spectral divide and conquer.

The polar factor of a shifted symmetric matrix has the eigenvalue 1 where the matrix lies above the
shift and -1 where it lies below, so it gives the projector onto either side. Both invariant subspaces
are split again until each has one dimension. The polar factor comes from QDWH, the dynamically
weighted Halley iteration (Nakatsukasa and Higham, 2013), which needs QR factorisations only.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(np.float64).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix: its eigenvalues replaced by their signs."""
    n = len(a)
    x = a / np.linalg.norm(a)
    # A lower bound of the smallest singular value; a singular matrix is treated as nearly so.
    try:
        low = min(1.0, max(EPS, 1 / np.linalg.norm(np.linalg.inv(x))))
    except np.linalg.LinAlgError:
        low = EPS
    for _ in range(50):
        square = low * low
        root = np.cbrt(4 * (1 - square) / square**2)
        p = np.sqrt(1 + root) + np.sqrt(8 - 4 * root + 8 * (2 - square) / (square * np.sqrt(1 + root))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        both, _ = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(n)]))
        new = q / r * x + (p - q / r) / np.sqrt(r) * both[:n] @ both[n:].T
        new = (new + new.T) / 2
        low = min(1.0, low * (p + q * square) / (1 + r * square))
        change, x = np.linalg.norm(new - x), new
        if change <= np.cbrt(EPS) and 1 - low <= 10 * EPS:
            break
    return x


def _halves(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the invariant subspaces above and below a shift; None if all eigenvalues are equal."""
    n = len(a)
    centre = np.trace(a) / n  # lies between the extreme eigenvalues
    spread = np.linalg.norm(a - centre * np.eye(n)) / np.sqrt(n)
    if spread <= 4 * EPS * np.linalg.norm(a):
        return None
    rng = np.random.default_rng(n)
    # An eigenvalue that equals the shift belongs to neither side; another shift nearby tells it apart.
    for step in (0.0, 0.05, -0.05, 0.11, -0.11, 0.23, -0.23, 0.41, -0.41):
        above = (polar_factor(a - (centre + step * spread) * np.eye(n)) + np.eye(n)) / 2
        many = round(np.trace(above))
        if not 0 < many < n or np.linalg.norm(above @ above - above) > 1e-8:
            continue
        basis = rng.normal(size=(n, n))
        for _ in range(3):  # subspace iterations; the first already finds both spaces
            basis, _ = np.linalg.qr(np.hstack([above @ basis[:, :many], basis[:, many:] - above @ basis[:, many:]]))
        return basis[:, :many], basis[:, many:]
    return None


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and its unit eigenvectors as columns."""
    found, open_parts = [], [np.eye(len(a))] if len(a) else []
    while open_parts:
        basis = open_parts.pop()
        part = basis.T @ a @ basis
        halves = _halves((part + part.T) / 2) if basis.shape[1] > 1 else None
        if halves is None:
            found.append(basis)
        else:
            open_parts += [basis @ half for half in halves]
    vectors = np.hstack(found) if found else np.zeros((0, 0))
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
