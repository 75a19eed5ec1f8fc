"""Leading eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of ``A - s I`` has the eigenvectors of ``A``, with eigenvalue 1
where ``A``'s lies above ``s`` and -1 where it lies below, so it gives the
projector onto either subspace.  ``A`` restricted to a subspace is split in
the same way until single directions are left.

Polar factors come from the dynamically weighted Halley iteration in its QR
form, which needs no inverse and at most seven steps in double precision.
"""

from __future__ import annotations

from itertools import count

import numpy as np

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a square matrix; directions below rounding error stay undecided."""
    n = len(a)
    x, low = a / np.linalg.norm(a), EPS
    while 1 - low > 4 * EPS:
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        up = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        b = (up - 1) ** 2 / 4
        c = up + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(n)]))
        x = b / c * x + (up - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        low = min(low * (up + b * square) / (1 + c * square), 1.0)
    return x


def split(a: np.ndarray, mean: float, spread: float) -> tuple[np.ndarray, int]:
    """An orthonormal basis whose first columns span an upper invariant subspace, and their number.

    The mean of the eigenvalues always has some on either side.  If one lies
    on it, the polar factor is undecided there, and a shift next to it is taken.
    """
    n = len(a)
    for turn in count():
        # 0, 1, -1, 2, -2 ... small steps, as eigenvalues reach at least spread / n to either side.
        step = (turn + 1) // 2 * (-1) ** turn
        shift = mean + step * spread / (8 * n * n)
        projector = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
        trace = np.trace(projector)
        above = round(trace)
        if 0 < above < n and np.linalg.norm(projector @ projector - projector) < 1e-8:
            break
    basis = np.random.default_rng(n).standard_normal((n, n))
    for _ in range(2):
        upper, lower = projector @ basis[:, :above], basis[:, above:] - projector @ basis[:, above:]
        basis, _ = np.linalg.qr(np.hstack([upper, lower]))
    return basis, above


def leading_eigenvectors(a: np.ndarray, k: int, scale: float | None = None) -> np.ndarray:
    """Unit eigenvectors of the ``k`` largest eigenvalues, as columns by falling eigenvalue.

    Eigenvalues that differ by rounding error only, measured against
    ``scale`` (default: the norm of ``a``), get any basis of their subspace.
    """
    n = len(a)
    scale = np.linalg.norm(a) if scale is None else scale
    mean = np.trace(a) / n
    spread = np.linalg.norm(a - mean * np.eye(n))
    if n == 1 or spread <= n * EPS * scale:
        return np.eye(n)[:, :k]
    basis, above = split(a, mean, spread)
    found = []
    for part, wanted in ((basis[:, :above], min(k, above)), (basis[:, above:], k - above)):
        if wanted > 0:
            inner = part.T @ a @ part
            found.append(part @ leading_eigenvectors((inner + inner.T) / 2, wanted, scale))
    return np.hstack(found)
