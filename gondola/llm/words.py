"""Hashes of the words of a text, computed on its UTF-8 bytes with numpy."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2^64, kept and grown as longer texts come."""
    if _powers["up"].size < n:
        size = 1 << (n - 1).bit_length()
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word between ASCII white space."""
    inside = np.zeros(data.size + 2, np.int8)
    inside[1:-1] = ~SPACE[data]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``values``; equal spans get equal hashes wherever they lie."""
    if not starts.size:
        return np.zeros(0, np.uint64)
    up, down = _power_table(values.size + 1)
    sums = np.zeros(values.size + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[:values.size], dtype=np.uint64, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(text: str | None) -> np.ndarray:
    data = text_bytes(text)
    return span_hashes(data, *word_spans(data))


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words; of all words, if there are fewer; none for no words."""
    width = min(width, hashes.size)
    if not width:
        return hashes
    out = np.zeros(hashes.size - width + 1, np.uint64)
    for k in range(width):
        out = out * np.uint64(BASE) + hashes[k:k + out.size]
    return mix(out)
