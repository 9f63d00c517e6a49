"""Singular values and right singular vectors of a small square matrix by way of its bidiagonal form.

Householder reflections turn the matrix into an upper bidiagonal one. The qd array of that one holds
its squared entries, from which shifted qd sweeps take off the smallest eigenvalue again and again;
they never subtract except the shift, so small values come out as accurate as large ones. Vectors come
from twisted factorisations: the matrix less an eigenvalue is factorised from both ends, and the two
meet where the pivot is smallest.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(diagonal, above, V)`` with ``matrix = U B V'`` for some orthogonal ``U``."""
    a, n = matrix.astype(float).copy(), len(matrix)
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        x = x.copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(x)
        return x / size if size else x

    for k in range(n - 1):
        w = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(w, w @ a[k:, k:])
        if k < n - 2:
            w = reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ w, w)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ w, w)
    return np.diagonal(a).copy(), np.diagonal(a, 1).copy(), v


def dqds(q: np.ndarray, e: np.ndarray) -> np.ndarray:
    """Eigenvalues of B'B, largest first, from the squares ``q`` of B's diagonal and ``e`` of the entries above."""
    largest = max([*q, *e], default=0.0)
    if not largest:
        return np.zeros(len(q))
    q, e = [max(float(x), (EPS * EPS) ** 2 * largest) for x in q], [float(x) for x in e]  # zeros would stop the sweeps
    found, shifted = [], 0.0
    while q:
        if len(q) == 1 or e[-1] <= EPS * EPS * (q[-1] + shifted):
            found.append(q.pop() + shifted)
            del e[-1:]
            continue
        # The sum of the inverse eigenvalues gives a bound that no eigenvalue lies below.
        d, inverse = q[0], 1 / q[0]
        for above, after in zip(e, q[1:]):
            d = after * (d / (d + above))
            inverse += 1 / d
        shift = (1 - 8 * len(q) * EPS) / inverse
        while (swept := _sweep(q, e, shift)) is None:  # rounding took the shift too far
            shift = shift / 2 if shift > EPS * shifted else 0.0
        (q, e), shifted = swept, shifted + shift
    return np.sort(found)[::-1]


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """The qd array of the same matrix less ``shift``, or None if that is not positive."""
    d, new_q, new_e = q[0] - shift, [], []
    for above, after in zip(e, q[1:]):
        if d < 0:
            return None
        new_q.append(d + above)
        ratio = after / new_q[-1]
        new_e.append(above * ratio)
        d = d * ratio - shift
    return ([*new_q, max(d, np.finfo(float).tiny)], new_e) if d >= 0 else None


def _twisted(a: np.ndarray, b: np.ndarray, value: float, choice: int) -> np.ndarray:
    """A unit vector z with (B'B - value) z near 0; ``choice`` 0 meets at the smallest pivot, 1 at the next one."""
    n, tiny = len(a), EPS * EPS * max(value, np.finfo(float).tiny)
    safe = lambda x: x if abs(x) > tiny else tiny
    d = a * a
    s, p, down, up = np.empty(n), np.empty(n), np.empty(n), np.empty(n)
    s[0] = -value
    for i in range(n - 1):
        down[i] = a[i] * b[i] / safe(s[i] + d[i])
        s[i + 1] = s[i] * (b[i] * b[i] / safe(s[i] + d[i])) - value
    p[-1] = d[-1] - value
    for i in range(n - 2, -1, -1):
        pivot = safe(b[i] * b[i] + p[i + 1])
        up[i] = a[i] * b[i] / pivot
        p[i] = p[i + 1] * (d[i] / pivot) - value
    meet = np.argsort(np.abs(s + p + value), kind="stable")[min(choice, n - 1)]
    z = np.zeros(n)
    z[meet] = 1.0
    for i in range(meet - 1, -1, -1):
        z[i] = -down[i] * z[i + 1]
    for i in range(meet, n - 1):
        z[i + 1] = -up[i] * z[i]
    return z / np.linalg.norm(z)


def right_singular(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values, largest first, and the right singular vectors of the first ``k`` as columns."""
    a, b, v = bidiagonalise(matrix)
    # Where the bidiagonal matrix falls apart, each part has vectors of its own.
    cuts = np.flatnonzero(np.abs(b) <= EPS * (np.abs(a[:-1]) + np.abs(a[1:]))) + 1
    parts = [(lo, hi) for lo, hi in zip([0, *cuts], [*cuts, len(a)])]
    owned = sorted(((value, lo, hi) for lo, hi in parts for value in dqds(a[lo:hi] ** 2, b[lo:hi - 1] ** 2)), reverse=True)
    vectors: list[np.ndarray] = []
    for value, lo, hi in owned[:k]:
        for choice in range(hi - lo):
            z = np.zeros(len(a))
            z[lo:hi] = _twisted(a[lo:hi], b[lo:hi - 1], value, choice)
            for _ in range(2):
                for other in vectors:
                    z -= (other @ z) * other
            size = np.linalg.norm(z)
            if size > 1e-3:  # else equal eigenvalues gave the same vector again
                break
        vectors.append(z / size)
    return np.array([value for value, *_ in owned]), v @ np.column_stack(vectors) if vectors else np.zeros((len(a), 0))
