"""Accurate singular values and right singular vectors of a small square matrix.

Householder reflections make the matrix bidiagonal, the dqds iteration finds its singular values to high relative
accuracy, and twisted factorisations give the vectors.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
_CLOSE = 1e-3  # relative distance below which vectors are made orthogonal to each other


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of a bidiagonal matrix with the singular values of `matrix`, and the rotation V of its right vectors."""
    b = np.array(matrix, dtype=float)
    n = len(b)
    right = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else v

    for k in range(n):
        v = reflector(b[k:, k])
        b[k:, k:] -= 2 * np.outer(v, v @ b[k:, k:])
        if k < n - 2:
            v = reflector(b[k, k + 1:])
            b[k:, k + 1:] -= 2 * np.outer(b[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(b).copy(), np.diag(b, 1).copy(), right


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One dqds step: the new quotients and differences, and the intermediate values d."""
    new_q, new_e, ds = [], [], [q[0] - shift]
    for k, gap in enumerate(e):
        new_q.append(ds[-1] + gap)
        ratio = q[k + 1] / new_q[-1] if new_q[-1] else 0.0
        new_e.append(gap * ratio)
        ds.append(ds[-1] * ratio - shift)
    return new_q + [ds[-1]], new_e, ds


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> list[float]:
    """Squares of the singular values of a bidiagonal matrix, ascending.

    A step without shift gives the diagonal d of the inverse of the matrix times its transpose, as 1 / d. The sum of these bounds the
    smallest value from below, so a step shifted by the bound keeps everything positive and loses no accuracy.
    """
    found, open_parts = [], [((diagonal**2).tolist(), (upper**2).tolist(), 0.0)]
    while open_parts:
        q, e, shifted = open_parts.pop()
        while len(q) > 1:
            cut = next((k for k, gap in enumerate(e) if gap <= _EPS**2 * (shifted + min(q[k], q[k + 1])) or gap < 1e-300), None)
            if cut is not None:
                open_parts.append((q[:cut + 1], e[:cut], shifted))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            plain_q, plain_e, ds = _sweep(q, e, 0.0)
            bound = 1 / sum(1 / d for d in ds) if min(ds) > 0 else 0.0
            shifted_q, shifted_e, _ = _sweep(q, e, bound)
            if bound > 0 and min(shifted_q) >= 0:
                q, e, shifted = shifted_q, shifted_e, shifted + bound
            else:
                q, e = plain_q, plain_e
        found.append(shifted + q[0])
    return sorted(found)


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float) -> np.ndarray:
    """Unit vector of B'B at the eigenvalue `value`, for the bidiagonal B: factorised from both ends, joined where the rest is smallest."""
    n, tiny = len(diagonal), np.finfo(float).tiny
    d, low = diagonal**2, upper / np.where(diagonal[:-1], diagonal[:-1], tiny)
    down, s = np.zeros(n - 1), np.full(n, -value)
    for k in range(n - 1):
        pivot = d[k] + s[k] or tiny
        down[k] = d[k] * low[k] / pivot
        s[k + 1] = down[k] * low[k] * s[k] - value
    up, p = np.zeros(n - 1), np.full(n, d[-1] - value)
    for k in range(n - 2, -1, -1):
        pivot = d[k] * low[k]**2 + p[k + 1] or tiny
        up[k] = low[k] * d[k] / pivot
        p[k] = p[k + 1] * d[k] / pivot - value
    rest = np.abs(s + p + value)
    twist = int(np.argmin(np.where(np.isfinite(rest), rest, np.inf)))
    z = np.zeros(n)
    z[twist] = 1.0
    for k in range(twist - 1, -1, -1):
        z[k] = -down[k] * z[k + 1]
    for k in range(twist, n - 1):
        z[k + 1] = -up[k] * z[k]
    return z / np.linalg.norm(z)


def _vectors(diagonal: np.ndarray, upper: np.ndarray, values: list[float]) -> np.ndarray:
    """Columns of unit vectors of B'B at its eigenvalues `values`; those of close values are kept orthogonal."""
    n = len(diagonal)
    square = np.diag(diagonal**2 + np.append(0, upper**2)) + np.diag(diagonal[:-1] * upper, 1) + np.diag(diagonal[:-1] * upper, -1)
    out = np.zeros((n, len(values)))
    for k, value in enumerate(values):
        near = [j for j in range(k) if abs(values[j] - value) <= _CLOSE * max(values[j], value)]
        with np.errstate(all="ignore"):
            z = _twisted(diagonal, upper, value) if n > 1 else np.ones(1)
        others = out[:, near]
        if near or not np.isfinite(z).all():
            z = np.nan_to_num(z)
            z -= others @ (others.T @ z)
            if np.linalg.norm(z) < 0.1:  # too close to tell apart by value: any vector of their space that is new
                z = np.random.default_rng(k).standard_normal(n)
                shifted = square - (value + 4 * _EPS * square.max()) * np.eye(n)
                for _ in range(3):
                    z -= others @ (others.T @ z)
                    z = np.linalg.solve(shifted, z / np.linalg.norm(z))
            for _ in range(2):
                z -= others @ (others.T @ z)
                z /= np.linalg.norm(z)
        out[:, k] = z
    return out


def right_singular(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """All singular values of a square matrix, falling, and its first `count` right singular vectors as columns."""
    size = np.abs(matrix).max(initial=0.0)
    if not size:
        return np.zeros(len(matrix)), np.eye(len(matrix))[:, :count]
    diagonal, upper, right = bidiagonalise(matrix / size)
    values = squared_singular_values(diagonal, upper)[::-1]
    return np.sqrt(values) * size, right @ _vectors(diagonal, upper, values[:count])
