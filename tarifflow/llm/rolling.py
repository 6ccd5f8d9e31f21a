"""Vectorised hashes of consecutive units (bytes or words) in numpy."""

from __future__ import annotations

import numpy as np

_P = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
BYTE_CODES = np.random.default_rng(20240607).integers(1, _MASK, 256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that any of their bits can pick a bucket."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def gram_hashes(x: np.ndarray, length: int) -> np.ndarray:
    """Identifier of the ``length`` units from every position.

    Identifiers of long strings are made from those of shorter ones at later
    offsets: level by level the length doubles, and the binary digits of
    ``length`` say which levels are joined.
    """
    if len(x) < length:
        return np.zeros(0, np.uint64)
    level, size = x, 1
    out, have = None, 0
    rest = length
    while True:
        if rest & 1:
            if out is None:
                out, have = level, size
            else:
                m = min(len(level), len(out) - size)
                out = level[:m] * np.uint64(pow(_P, have, 1 << 64)) + out[size : size + m]
                have += size
        rest >>= 1
        if not rest:
            return out[: len(x) - length + 1]
        level = level[: len(level) - size] * np.uint64(pow(_P, size, 1 << 64)) + level[size:]
        size *= 2


def _sliding(x: np.ndarray, width: int, pick) -> np.ndarray:
    out, have = x, 1
    while have < width:
        step = min(have, width - have)
        out = pick(out[:-step], out[step:])
        have += step
    return out


def window_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """Least of ``width`` consecutive values from every position."""
    return _sliding(x, width, np.minimum) if len(x) >= width else x[:0]


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every word in a run of documents.

    Words are runs of bytes other than space, tab, line feed, vertical tab,
    form feed and carriage return; ``ends`` holds the documents' ends, which
    no word crosses.
    """
    inside = (data != 32) & ((data < 9) | (data > 13))
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = ends[:-1][ends[:-1] < len(data)]
    first[heads] = inside[heads]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, starts
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    stops = np.flatnonzero(last) + 1
    lengths = stops - starts
    at = np.flatnonzero(inside)
    offset = np.arange(len(at)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    powers = np.full(int(lengths.max()), np.uint64(_P), np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    codes = BYTE_CODES[data[at]] * powers[offset]
    return mix(np.add.reduceat(codes, np.cumsum(lengths) - lengths)), starts, stops
