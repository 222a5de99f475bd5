"""Singular values and right singular vectors of small matrices, to high relative accuracy.

Householder reflections turn the matrix into an upper bidiagonal one. The
differential qd algorithm with shifts (dqds) finds that one's singular values
without subtractions that would cancel, and a twisted factorisation per value
gives its vector.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and superdiagonal of ``U.T @ matrix @ V``, and the reflections whose product is ``V``.

    ``matrix`` is square. Reflection k works on the coordinates after k; None stands for no reflection.
    """
    a = np.array(matrix, dtype=float)
    size = len(a)
    right = []

    def reflection(column: np.ndarray) -> np.ndarray | None:
        length = np.linalg.norm(column)
        if length == 0 or np.linalg.norm(column[1:]) == 0:
            return None
        axis = column.copy()
        axis[0] += np.copysign(length, column[0])
        return axis / np.linalg.norm(axis)

    for k in range(size):
        axis = reflection(a[k:, k])
        if axis is not None:
            a[k:, k:] -= 2 * np.outer(axis, axis @ a[k:, k:])
        if k < size - 1:
            axis = reflection(a[k, k + 1:])
            right.append(axis)
            if axis is not None:
                a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ axis, axis)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _sweep(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    """One dqds step; None if the shift was above the smallest value."""
    new_q, new_e = np.empty_like(q), np.empty_like(e)
    d = q[0] - shift
    for k in range(len(e)):
        if d < 0:
            return None
        new_q[k] = d + e[k]
        ratio = q[k + 1] / new_q[k]
        new_e[k] = e[k] * ratio
        d = d * ratio - shift
    new_q[-1] = d
    return None if d < 0 else (new_q, new_e)


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of an upper bidiagonal matrix's singular values, falling."""
    q, e = np.square(diagonal), np.square(above)
    top = max(q.max(initial=0), e.max(initial=0))
    if top == 0:
        return np.zeros(len(q))
    least = top * 1e-60  # stands for zero, so that ratios stay defined
    parts, found = [(np.maximum(q, least), e, 0.0)], []
    while parts:
        q, e, moved = parts.pop()
        while len(q) > 1:
            cut = np.flatnonzero(e <= _EPS ** 2 * (np.minimum(q[:-1], q[1:]) + moved))
            if len(cut):  # a negligible link splits the matrix in two
                at = int(cut[-1]) + 1
                parts.append((q[:at], e[:at - 1], moved))
                q, e = q[at:], e[at:]
                continue
            # The smaller value of the last two rows is near the smallest of all; less where that proves too much.
            half = (q[-2] + e[-1] + q[-1]) / 2
            shift = q[-2] * q[-1] / (half + np.sqrt(max(half * half - q[-2] * q[-1], 0.0)))
            while (step := _sweep(q, e, shift)) is None:
                shift = shift / 4 if shift > _EPS * q.min() else 0.0
            q, e = np.maximum(step[0], least), step[1]
            moved += shift
        found += [x + moved for x in q.tolist()]
    values = np.sort(found)[::-1]
    return np.where(values <= least * len(values), 0.0, values)


def _twisted(diagonal: np.ndarray, above: np.ndarray, value: float, others: list[np.ndarray]) -> np.ndarray:
    """The eigenvector of ``B.T @ B`` for ``value``, at right angles to ``others``, which belong to values close to it."""
    size = len(diagonal)
    tiny = np.finfo(float).tiny / _EPS
    d = np.square(diagonal)
    down, up = np.empty(size), np.empty(size)  # pivots from the top and from the bottom
    link = diagonal[:-1] * above
    square = np.square(above)
    lower, upper = np.empty(size - 1), np.empty(size - 1)
    s = -value
    for k in range(size):
        down[k] = s
        pivot = s + d[k]
        if k < size - 1:
            pivot = pivot if abs(pivot) > tiny else tiny
            lower[k] = link[k] / pivot
            s = square[k] * (s / pivot) - value
    p = d[-1] - value
    up[-1] = p
    for k in range(size - 2, -1, -1):
        pivot = square[k] + p
        pivot = pivot if abs(pivot) > tiny else tiny
        upper[k] = link[k] / pivot
        p = d[k] * (p / pivot) - value
        up[k] = p
    twist = np.abs(down + up + value)
    best, most = None, -1.0
    for at in np.argsort(twist, kind="stable")[:1 if not others else None].tolist():
        z = np.zeros(size)
        z[at] = 1.0
        for k in range(at - 1, -1, -1):
            z[k] = -lower[k] * z[k + 1]
        for k in range(at, size - 1):
            z[k + 1] = -upper[k] * z[k]
        z /= np.linalg.norm(z)
        for _ in range(2):
            for other in others:
                z = z - (other @ z) * other
        left = np.linalg.norm(z)
        if left > most:
            best, most = z / max(left, tiny), left
        if most > 0.5:
            break
    return best


def right_singular(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values of a square matrix, falling, and the right singular vectors
    of the first ``count`` as columns. Values that rounding can't tell from zero are zero."""
    diagonal, above, reflections = bidiagonalise(matrix)
    size = len(diagonal)
    scale = max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0))
    if scale == 0:
        return np.zeros(size), np.eye(size)[:, :count]
    diagonal, above = diagonal / scale, above / scale
    diagonal = np.where(np.abs(diagonal) < 1e-30, 1e-30, diagonal)
    above = np.where(np.abs(above) < _EPS / 4, 0.0, above)
    bounds = [0, *(np.flatnonzero(above == 0) + 1).tolist(), size]  # parts without a link between them
    pairs = []
    for start, end in zip(bounds, bounds[1:]):
        pairs += [(v, start, end) for v in squared_singular_values(diagonal[start:end], above[start:end - 1]).tolist()]
    pairs.sort(key=lambda x: -x[0])
    vectors, done = np.zeros((size, min(count, size))), []
    for column, (value, start, end) in enumerate(pairs[:count]):
        close = [z for v, at, z in done if at == start and abs(v - value) <= 1e-5 * pairs[0][0]]
        z = _twisted(diagonal[start:end], above[start:end - 1], value, close)
        done.append((value, start, z))
        vectors[start:end, column] = z
    for k in range(size - 2, -1, -1):
        if reflections[k] is not None:
            vectors[k + 1:] -= 2 * np.outer(reflections[k], reflections[k] @ vectors[k + 1:])
    values = np.array([v for v, _, _ in pairs])
    return np.where(values <= (size * _EPS) ** 2 * values[0], 0.0, values) * scale ** 2, vectors
