"""Hashes of a text's words and of its runs of words, worked out with numpy over whole texts."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 2  # odd, and 1 less than it is divisible by 2 only once
_UNBASE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_CODES = np.random.Generator(np.random.PCG64(20)).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]
_LOWER = np.arange(256)
_LOWER[ord("A") : ord("Z") + 1] += 32
_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2 ^ 64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 1 << 16)
        up, down = np.full(size, _BASE, dtype=np.uint64), np.full(size, _UNBASE, dtype=np.uint64)
        up[0] = down[0] = 1
        _powers = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each value's bits over all 64."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


def words_and_endings(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """For each run without ASCII white space, A to Z read as a to z, a 64-bit
    hash and its last two bytes as a number (the one byte of a one-byte word)."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    nothing = np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    if not len(data):
        return nothing
    edge = np.flatnonzero(np.diff(np.concatenate(([True], _SPACE[data], [True])).view(np.int8)))
    start, end = edge[::2], edge[1::2]
    if not len(start):
        return nothing
    up, down = _powers_to(len(data) + 1)
    total = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(_CODES[data] * up[: len(data)], dtype=np.uint64)))
    last = _LOWER[data[end - 1]] | np.where(end - start > 1, _LOWER[data[end - 2]], 0) << 8
    return mix((total[end] - total[start]) * down[start]), last


def word_hashes(text: str | None) -> np.ndarray:
    return words_and_endings(text)[0]


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """The distinct runs of ``size`` words, as sorted hashes; a shorter text is one run."""
    w = word_hashes(text)
    if not len(w):
        return w
    size = min(size, len(w))
    total = np.full(len(w) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + w[i : len(w) - size + 1 + i]
    return np.unique(mix(total))
