"""Singular values and right singular vectors of a small square matrix, by way of its bidiagonal form.

Householder reflections make the matrix upper bidiagonal, the dqds algorithm finds the squared
singular values without subtracting large numbers, and a twisted factorisation for each of them
gives its vector.  Everything here runs on one matrix whose size is the vectors' dimension.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def _reflector(x: np.ndarray) -> tuple[np.ndarray, float]:
    """Unit vector v and the value a with (I - 2vv')x = (a, 0, ..., 0)."""
    size = float(np.linalg.norm(x))
    v = x.copy()
    a = -size if x[0] >= 0 else size
    v[0] -= a
    length = np.linalg.norm(v)
    return (v / length if length else v), a


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and V with ``matrix = U B V'`` for some orthogonal U."""
    b, n = matrix.astype(float), len(matrix)
    right = np.eye(n)
    for k in range(n):
        v, _ = _reflector(b[k:, k])
        b[k:, k:] -= 2 * np.outer(v, v @ b[k:, k:])
        if k + 2 < n:
            v, _ = _reflector(b[k, k + 1:])
            b[k:, k + 1:] -= 2 * np.outer(b[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(b).copy(), np.diag(b, 1).copy(), right


def _pass(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One dqds transform; None if the shift was larger than the smallest value."""
    d = q[0] - shift
    least, new_q, new_e = d, [], []
    for k, off in enumerate(e):
        if d < 0:
            return None
        total = d + off
        ratio = q[k + 1] / total if total else 0.0
        new_q.append(total)
        new_e.append(off * ratio)
        d = d * ratio - shift if total else q[k + 1] - shift
        least = min(least, d)
    return None if d < 0 else (new_q + [d], new_e, least)


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """The eigenvalues of B'B for an upper bidiagonal B, largest first."""
    q, e = np.square(diagonal).tolist(), np.square(upper).tolist()
    found, parts = [], [(q, e, 0.0)]
    while parts:
        q, e, moved = parts.pop()
        guess = 0.0
        while len(q) > 1:
            split = next((k for k in range(len(e) - 1, -1, -1) if e[k] <= EPS * EPS * (moved + min(q[k], q[k + 1]))), None)
            if split is not None:
                if split < len(e) - 1:  # the lower part goes on, the upper one waits
                    parts.append((q[:split + 1], e[:split], moved))
                    q, e, guess = q[split + 1:], e[split + 1:], 0.0
                else:
                    found.append(moved + q.pop())
                    e.pop()
                continue
            while (turned := _pass(q, e, guess)) is None:
                guess = guess / 4 if guess > EPS * moved else 0.0
            q, e, least = turned
            moved += guess
            # The bottom value, less its link to the rest, is close to the smallest one near the end.
            guess = max(0.0, min(least, q[-1]) - (e[-1] * q[-1]) ** 0.5) if e[-1] < q[-1] else least / 4
        found += [moved + x for x in q]
    return np.sort(found)[::-1]


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multipliers from above and below, and the twist's size at each place, for B'B - value."""
    n, tiny = len(diagonal), EPS * EPS * (value + np.finfo(float).tiny)
    pivots, links = diagonal**2, upper / diagonal[:-1]
    down, up = np.zeros(n - 1), np.zeros(n - 1)
    s, p = np.full(n, -value), np.full(n, pivots[-1] - value)
    for i in range(n - 1):
        down[i] = pivots[i] * links[i] / (pivots[i] + s[i] or tiny)
        s[i + 1] = down[i] * links[i] * s[i] - value
    for i in range(n - 2, -1, -1):
        ratio = pivots[i] / (pivots[i] * links[i]**2 + p[i + 1] or tiny)
        up[i] = links[i] * ratio
        p[i] = p[i + 1] * ratio - value
    return down, up, np.abs(s + p + value)


def _vector(down: np.ndarray, up: np.ndarray, twist: int) -> np.ndarray:
    z = np.zeros(len(down) + 1)
    z[twist] = 1.0
    for i in range(twist - 1, -1, -1):
        z[i] = -down[i] * z[i + 1]
    for i in range(twist, len(up)):
        z[i + 1] = -up[i] * z[i]
    return z / np.linalg.norm(z)


def singular_vectors(diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Orthonormal eigenvectors of B'B as columns, for its ``values`` in falling order.

    A vector starts from the place where the twisted factorisation is closest to singular.  Values
    that are equal or nearly so share such places, so each vector is made orthogonal to those
    before it, and the next best place is taken where too little is left.  Of many equal values the
    last ones may have no place of their own; steps of inverse iteration lead to their vectors.
    """
    floor = EPS * np.abs(diagonal).max(initial=0) / 16  # a zero here would hide the links beside it
    diagonal = np.where(np.abs(diagonal) < floor, floor, diagonal)
    noise = len(diagonal) * EPS * np.sqrt(np.abs(diagonal[:-1] * diagonal[1:]))
    upper = np.where(np.abs(upper) < noise, 0.0, upper)  # parts linked by rounding alone have vectors of their own
    form = np.diag(diagonal) + np.diag(upper, 1)
    square, found = form.T @ form, np.zeros((len(diagonal), 0))
    for value in values:
        down, up, sizes = _twisted(diagonal, upper, value)
        best, most = None, 0.0
        for twist in np.argsort(sizes, kind="stable"):
            z = _vector(down, up, twist)
            for _ in range(2):
                z = z - found @ (found.T @ z)
            if (left := np.linalg.norm(z)) > most:
                best, most = z / left, left
            if most > 0.5:
                break
        for _ in range(4):
            if np.linalg.norm(square @ best - value * best) <= 1e-12 * values[0]:
                break
            z = np.linalg.solve(square - value * (1 + 1e-10) * np.eye(len(best)), best + 0.1)  # no entry stays 0
            for _ in (1, 2):
                z = z / np.linalg.norm(z)
                z = z - found @ (found.T @ z)
            best = z / np.linalg.norm(z)
        found = np.column_stack([found, best])
    return found


def right_singular(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` squared singular values, largest first, and their right vectors as columns.

    Values that are zero but for rounding are left out.  Each vector's largest entry is positive.
    """
    diagonal, upper, right = bidiagonal(matrix)
    values = squared_singular_values(diagonal, upper)
    values = values[values > values.max(initial=0) * (len(matrix) * EPS)**2][:most]
    vectors = right @ singular_vectors(diagonal, upper, values)
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))]) if len(values) else 1.0
    return values, vectors * signs
