"""Sets of word shingles as arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np

WORDS = 5
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[str, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * _SPREAD
    values = (values ^ (values >> np.uint64(32))) * _SPREAD
    return values ^ (values >> np.uint64(32))


def _base_powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    if len(_powers.get("up", ())) < length:
        n = max(length, 1 << 16)
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        for name, factor in (("up", _BASE), ("down", inverse)):
            steps = np.full(n, factor, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def word_hashes(text: str) -> np.ndarray:
    """A hash of every word, with A-Z in lower case.

    Words are runs of characters other than the space and U+0009 to U+000D.
    """
    data = np.frombuffer(text.encode(), np.uint8)
    inside = np.concatenate(([False], (data != 32) & ((data < 9) | (data > 13)), [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _base_powers(len(data) + 1)
    letters = data + np.where((data >= 65) & (data <= 90), np.uint8(32), np.uint8(0))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(
        (letters.astype(np.uint64) + np.uint64(1)) * up[:len(data)], dtype=np.uint64)))
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingle_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted hashes of the distinct shingles; fewer words make one shingle, none make none."""
    hashes = word_hashes(text) if text else np.empty(0, np.uint64)
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    together = np.full(len(hashes) - width + 1, width, np.uint64)
    for place in range(width):
        together = mix(together + hashes[place:len(hashes) - width + 1 + place])
    return np.unique(together)
