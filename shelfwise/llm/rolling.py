"""Fingerprints of every window of a text, computed with NumPy.

A window's 64-bit fingerprint depends only on its content: a polynomial over
the window's items (bytes or words), taken from prefix sums, then mixed.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x5851F42D4C957F2D
_BYTE_KEYS = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly over their range."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power(kind: str, n: int) -> np.ndarray:
    """Powers 0 to n - 1 of the base ("up") or of its inverse modulo 2**64 ("down")."""
    if len(_powers[kind]) < n:
        factors = np.full(max(n, 1 << 16), _BASE if kind == "up" else pow(_BASE, -1, 2**64), np.uint64)
        factors[0] = 1
        _powers[kind] = np.multiply.accumulate(factors)
    return _powers[kind][:n]


def prefix_sums(items: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(items) + 1, np.uint64)
    np.cumsum(items * _power("up", len(items)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of the spans [start, end) of the items behind the prefix sums."""
    return mix((sums[ends] - sums[starts]) * _power("down", len(sums))[starts])


def window_hashes(items: np.ndarray, size: int) -> np.ndarray:
    """Fingerprint of each run of `size` items, by start; empty if there are fewer."""
    if len(items) < size:
        return np.zeros(0, np.uint64)
    sums = prefix_sums(items)
    return mix((sums[size:] - sums[:-size]) * _power("down", len(sums) - size))


def byte_items(data: bytes) -> np.ndarray:
    return _BYTE_KEYS[np.frombuffer(data, np.uint8)]


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where the words of UTF-8 text start and end; only ASCII white space parts words."""
    edges = np.ones(len(data) + 2, np.int8)
    edges[1:-1] = _IS_SPACE[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(np.diff(edges))
    return edges[::2], edges[1::2]


def word_items(data: bytes) -> np.ndarray:
    """A fingerprint for each word of UTF-8 text."""
    starts, ends = word_spans(data)
    return span_hashes(prefix_sums(byte_items(data)), starts, ends)


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of n items lie in a window of `size` items that begins at one of the starts."""
    steps = np.bincount(starts, minlength=n + 1)[: n + 1] - np.bincount(starts + size, minlength=n + 1)[: n + 1]
    return np.cumsum(steps[:n]) > 0
