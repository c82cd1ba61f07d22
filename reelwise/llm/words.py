"""Hashes of words and word sequences, computed for a whole text at once with NumPy.

Words are runs of bytes other than space and 0x09-0x0D; A-Z count as a-z. Two
different words or sequences have the same 64-bit hash with a chance of about
one in 2**64, which the operators built on it accept.
"""

from __future__ import annotations

import numpy as np


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every input bit changes about half of the output."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(n - 1, base, dtype=np.uint64)))


_up, _down = _powers(_BASE, 1 << 12), _powers(pow(_BASE, -1, 1 << 64), 1 << 12)


def word_hashes(text: bytes | None) -> np.ndarray:
    """One hash per word of a UTF-8 text, in order; null counts as empty."""
    global _up, _down
    data = np.frombuffer(text or b"", dtype=np.uint8)
    if len(data) > len(_up):
        size = 1 << len(data).bit_length()
        _up, _down = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
    space = np.ones(len(data) + 2, dtype=bool)
    np.take(_SPACE, data, out=space[1:-1])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    codes = np.take(_CODES, data)
    codes *= _up[: len(data)]
    np.cumsum(codes, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _down[starts] + (ends - starts).astype(np.uint64))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, sorted."""
    values = np.sort(values)
    first = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return values[first]


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash per sequence of ``length`` neighbouring words.

    A text with fewer words has one sequence, all of them; one without words has none.
    """
    length = min(length, len(words))
    if not length:
        return words
    n = len(words) - length + 1
    out = np.full(n, length, dtype=np.uint64)
    for i in range(length):
        out *= np.uint64(_BASE)
        out += words[i : i + n]
    return mix(out)
