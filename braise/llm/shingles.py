"""Hashed word shingles of a text, for tasks that work on numpy arrays."""

from __future__ import annotations

import numpy as np

#: An odd multiplier and a random 64-bit value for each byte; sums of their products wrap around.
_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(20240607).integers(0, 2**64, 256, dtype=np.uint64)


class _Powers:
    """Powers of the multiplier and of its inverse, extended on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) >= n:
            return
        size = max(n, 2 * len(self.up), 1 << 16)
        up, down = np.full(size, _MULTIPLIER, np.uint64), np.full(size, pow(_MULTIPLIER, -1, 2**64), np.uint64)
        up[0] = down[0] = 1
        self.up, self.down = np.cumprod(up), np.cumprod(down)


_powers = _Powers()


def range_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``, the same wherever the bytes stand."""
    _powers.reach(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[np.frombuffer(data, np.uint8)] * _powers.up[:len(data)], out=sums[1:])
    h = (sums[ends] - sums[starts]) * _powers.down[starts]
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``width`` words, with A-Z in lower case.

    Words are separated by the ASCII white space.  A shorter text is one
    shingle, and one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.int64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    width = min(width, len(words))
    return np.unique(range_hashes(b" ".join(words), starts[:len(words) - width + 1], ends[width - 1:]).view(np.int64))
