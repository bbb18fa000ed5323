"""Hashed word shingles of whole texts."""

from __future__ import annotations

import numpy as np

_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * _MIX
    return x ^ (x >> np.uint64(32))


class Powers:
    """Powers of an odd base and of its inverse, modulo 2**64, as far as the longest text needs them."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(1 << 16, 2 * n)
            steps = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
            for x in steps:
                x[0] = 1
            self.up, self.down = (np.cumprod(x, dtype=np.uint64) for x in steps)
        return self.up[:n], self.down[:n]


_powers = Powers()


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word, in order. Words lie between ASCII white space; A-Z count as a-z."""
    data = np.frombuffer(text.encode("utf-8", "replace").lower(), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64)
    edge = np.diff(np.concatenate(([True], _SPACE[data], [True])).view(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    up, down = _powers.upto(len(data))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up, dtype=np.uint64)))
    return mix((total[ends] - total[starts]) * down[starts]) if len(starts) else np.zeros(0, np.uint64)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; a shorter text is one run, one without words has none."""
    words = word_hashes(text or "")
    width = min(size, len(words))
    if not width:
        return words
    out = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        out = mix(out + words[i : len(words) - width + 1 + i])
    return np.unique(out)
