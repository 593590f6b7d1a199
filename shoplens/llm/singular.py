"""Singular values and right singular vectors of a small triangular matrix, to full precision.

The matrix is reduced to bidiagonal form by Householder reflections. Quotient-
difference transforms with shifts (dqds) find the singular values with small
relative errors, and twisted factorisations give each one's vector directly.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
CLOSE = 1e-3  # relative gap below which vectors are made orthogonal explicitly


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right factor V, where matrix = U @ B @ V.T for some orthogonal U."""
    a = np.array(matrix, float)
    size = len(a)
    right = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray | None:
        """Unit vector u such that x - 2 u (u @ x) has only its first entry left."""
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        norm = np.linalg.norm(v)
        return v / norm if norm > 0 else None

    for k in range(size):
        u = reflector(a[k:, k])
        if u is not None:
            a[k:, k:] -= 2 * np.outer(u, u @ a[k:, k:])
        if k < size - 1:
            u = reflector(a[k, k + 1:])
            if u is not None:
                a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ u, u)
                right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ u, u)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _shifted(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, float] | None:
    """One qd transform of the squares q and e; None if the shift exceeds the least eigenvalue."""
    new_q, new_e = np.empty_like(q), np.empty_like(e)
    d = q[0] - shift
    least = d
    for i in range(len(e)):
        if not d >= 0:
            return None
        new_q[i] = d + e[i]
        if new_q[i] == 0:
            return None
        ratio = q[i + 1] / new_q[i]
        new_e[i] = e[i] * ratio
        d = d * ratio - shift
        least = min(least, d)
    new_q[-1] = d
    return (new_q, new_e, least) if d >= 0 else None


def squared_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix without zeros, unordered."""
    q, e = np.square(diagonal), np.square(upper)
    found, total, least = [], 0.0, 0.0
    while len(q):
        if len(q) == 1 or e[-1] <= EPS ** 2 * (total + q[-1]):
            found.append(total + q[-1])
            q, e, least = q[:-1], e[:-1], 0.0
            continue
        small = np.flatnonzero(e <= EPS ** 2 * (total + q[1:]))
        if len(small):  # the matrix falls apart: finish the lower block, then the upper
            cut = small[-1] + 1
            found.extend(total + squared_values(np.sqrt(q[cut:]), np.sqrt(e[cut:])))
            q, e, least = q[:cut], e[:cut - 1], 0.0
            continue
        # The last 2 x 2 block's smaller eigenvalue, never above what the previous transform leaves room for.
        half = (q[-2] + q[-1] + e[-1]) / 2
        corner = q[-2] * q[-1] / (half + np.sqrt(max(half * half - q[-2] * q[-1], 0.0)))
        shift = min(corner, least) if least > 0 else 0.0
        step = None
        for factor in (1.0, 0.75, 0.25, 0.0):
            step = _shifted(q, e, shift * factor)
            if step is not None:
                total += shift * factor
                break
        if step is None:  # only a zero on the diagonal stops an unshifted transform
            q = np.maximum(q, EPS ** 2 * q.max())
            continue
        q, e, least = step
    return np.array(found)


def vector(diagonal: np.ndarray, upper: np.ndarray, square: float, others: list[np.ndarray]) -> np.ndarray:
    """Unit right singular vector for the squared value, orthogonal to ``others`` (those of close values)."""
    size = len(diagonal)
    pivots, ratios = np.square(diagonal), upper / diagonal[:-1]
    tiny = EPS * EPS * max(pivots.max(), square)
    down, low = np.empty(size), np.empty(size - 1)  # factorised from the top
    s = -square
    for i in range(size - 1):
        plus = pivots[i] + s
        plus = plus if abs(plus) > tiny else tiny
        low[i] = pivots[i] * ratios[i] / plus
        down[i], s = s, low[i] * ratios[i] * s - square
    down[-1] = s
    up, high = np.empty(size), np.empty(size - 1)  # and from the bottom
    p = pivots[-1] - square
    up[-1] = p
    for i in range(size - 2, -1, -1):
        minus = pivots[i] * ratios[i] ** 2 + p
        minus = minus if abs(minus) > tiny else tiny
        share = pivots[i] / minus
        high[i] = ratios[i] * share
        p = p * share - square
        up[i] = p
    for twist in np.argsort(np.abs(down + up + square), kind="stable"):
        z = np.zeros(size)
        z[twist] = 1
        for i in range(twist - 1, -1, -1):
            z[i] = -low[i] * z[i + 1]
        for i in range(twist, size - 1):
            z[i + 1] = -high[i] * z[i]
        z /= np.linalg.norm(z)
        for _ in range(2):
            for other in others:
                z -= (other @ z) * other
        length = np.linalg.norm(z)
        if length > 0.1 or not others:
            break
    return z / length


def right_singular(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values, falling, and the right singular vectors as columns."""
    diagonal, upper, right = bidiagonal(matrix)
    size, largest = len(diagonal), np.abs(np.concatenate([diagonal, upper, [0.0]])).max()
    if largest == 0:
        return np.zeros(size), np.eye(size)
    floor = EPS * largest * 1e-3  # stands for a zero; far below what rounding leaves uncertain
    diagonal = np.where(np.abs(diagonal) < floor, floor, diagonal)
    cuts = [0, *(np.flatnonzero(np.abs(upper) <= EPS * 1e-3 * (np.abs(diagonal[:-1]) + np.abs(diagonal[1:]))) + 1), size]
    values, columns = [], []
    for start, end in zip(cuts, cuts[1:]):
        block, side = diagonal[start:end], upper[start:end - 1]
        squares = np.sort(squared_values(block, side))[::-1]
        found: list[np.ndarray] = []
        for i, square in enumerate(squares):
            close = [found[j] for j in range(i) if squares[j] - square <= CLOSE * squares[j]]
            found.append(vector(block, side, square, close))
            whole = np.zeros(size)
            whole[start:end] = found[-1]
            values.append(square)
            columns.append(whole)
    order = np.argsort(values, kind="stable")[::-1]
    return np.array(values)[order], right @ np.array(columns).T[:, order]
