"""Candidates for repeated strings: windows whose least q-gram occurs more than once.

Two equal windows hold the same least q-gram, so a window whose least q-gram is
unique can't repeat. Neighbouring windows mostly share that q-gram, which makes
one identifier for a run of windows enough to rule them out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tarifflow.llm import text_blocks as tb
from tarifflow.llm.rolling import gram_hashes, mix, window_minimum


class Windows:
    """All windows of ``length`` units in a block, none across documents, and their runs."""

    def __init__(self, units: np.ndarray, bounds: np.ndarray, length: int, gram: int, buckets: int):
        self.units, self.length, self.buckets = units, length, buckets
        self.count = max(0, len(units) - length + 1)
        self.ids: np.ndarray | None = None
        least = window_minimum(mix(gram_hashes(units, gram)), length - gram + 1)[: self.count]
        ends = np.repeat(bounds[1:], np.diff(bounds))[: self.count]
        whole = ends - np.arange(self.count) >= length
        new = np.ones(self.count, bool)
        new[1:] = least[1:] != least[:-1]
        first, last = whole & new, whole.copy()
        first[1:] |= whole[1:] & ~whole[:-1]
        last[:-1] &= new[1:] | ~whole[1:]
        starts, sizes = np.flatnonzero(first), np.flatnonzero(last) - np.flatnonzero(first) + 1
        # a q-gram that repeats at once makes long runs; pieces stay shorter than a window
        pieces = -(-sizes // (length - 1))
        inner = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        self.starts = np.repeat(starts, pieces) + inner * (length - 1)
        self.sizes = np.minimum(np.repeat(sizes, pieces) - inner * (length - 1), length - 1)
        scattered = mix(least[self.starts] + np.uint64(1))
        self.bucket = ((scattered >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
        self.low = (scattered & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        #: identifier of each run's q-gram
        self.grams = (self.bucket.astype(np.uint64) << np.uint64(32)) | self.low

    def twice_here(self) -> np.ndarray:
        """Runs whose q-gram has several runs in this block."""
        _, back, n = np.unique(self.grams, return_inverse=True, return_counts=True)
        return n[back] > 1

    def inside(self, runs: np.ndarray) -> np.ndarray:
        """Positions of all windows in the chosen runs."""
        starts, sizes = self.starts[runs], self.sizes[runs]
        return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())

    def identifiers(self) -> np.ndarray:
        """Identifier of each window's whole string."""
        if self.ids is None:
            self.ids = mix(gram_hashes(self.units, self.length))
        return self.ids

    def gram_rows(self, block: int) -> list[tuple]:
        _, one = np.unique(self.grams, return_index=True)
        return tb.key_rows(block, self.bucket[one], self.low[one], self.buckets)

    def window_rows(self, block: int, runs: np.ndarray) -> list[tuple]:
        keys = np.unique(self.identifiers()[self.inside(runs)]) if runs.any() else np.zeros(0, np.uint64)
        return tb.key_rows(block, (keys % np.uint64(self.buckets)).astype(np.int64), keys, self.buckets)

    def covered(self, windows: np.ndarray) -> np.ndarray:
        """Units covered by the chosen windows."""
        change = np.zeros(len(self.units) + 1, np.int32)
        change[windows] += 1
        np.subtract.at(change, windows + self.length, 1)
        return np.cumsum(change[:-1]) > 0


def shared_grams(bucket: int, sent: pa.Table) -> list[tuple]:
    """Tell blocks which of their q-grams another block holds too."""
    keys, blocks = tb.keys_of(sent, 0, np.uint32)
    _, back, n = np.unique(keys, return_inverse=True, return_counts=True)
    chosen = n[back] > 1
    full = (np.uint64(bucket) << np.uint64(32)) | keys[chosen].astype(np.uint64)
    return tb.answers_for(blocks[chosen], full, 0, bucket)
