"""Hashes of all windows of a byte string, from one running sum."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)
#: A random 64-bit value for each byte.
_BYTES = np.random.default_rng(42).integers(0, 1 << 64, 256, np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class RollingHash:
    """64-bit polynomial hashes of the windows of ``data``; equal windows have equal hashes wherever they stand."""

    _steps = (_powers(_BASE, 1), _powers(_INVERSE, 1))

    def __init__(self, data: np.ndarray) -> None:
        n = len(data) + 1
        if len(self._steps[0]) < n:
            RollingHash._steps = (_powers(_BASE, n), _powers(_INVERSE, n))
        self._sums = np.zeros(n, np.uint64)
        np.cumsum(_BYTES[data] * self._steps[0][: n - 1], out=self._sums[1:])

    def all(self, size: int) -> np.ndarray:
        """Hash of every window of ``size`` bytes, by its start."""
        n = len(self._sums) - size
        return _mixed((self._sums[size:] - self._sums[:n]) * self._steps[1][:n]) if n > 0 else np.zeros(0, np.uint64)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of each window from ``start`` up to ``end``."""
        return _mixed((self._sums[end] - self._sums[start]) * self._steps[1][start])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))
