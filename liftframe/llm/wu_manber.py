"""Multi-pattern search for equal-length word sequences (Wu and Manber, 1994)."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from liftframe.llm.arrays import mix64, concat_ranges

_BLOCK_SIZE = 3
_LANE_SIZE = 256
_SLOTS_PER_PATTERN = 16


class WuManber:
    """Shift table and suffix buckets for patterns given as the rows of a matrix of word ids.

    The last block of words in a window determines how far it can shift without missing a match.
    When the shift is zero, the patterns whose last block has the same hash are filtered by their
    prefix hash and then verified word by word.
    """

    def __init__(self, patterns: np.ndarray) -> None:
        self.patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(_BLOCK_SIZE, self.length)
        self._bits = max(16, (_SLOTS_PER_PATTERN * len(patterns)).bit_length())
        last_start = self.length - self._block
        self._shifts = np.full(2**self._bits, min(last_start + 1, 255), np.uint8)
        for start in range(last_start + 1):
            blocks = patterns[:, start : start + self._block]
            self._shifts[self._slots(blocks)] = min(last_start - start, 255)
        keys = self._bucket_keys(patterns)
        self._bucketed = np.argsort(keys)
        self._keys = keys[self._bucketed]

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, including overlaps."""
        if len(words) < self.length:
            return np.zeros(0, int), np.zeros(0, int)
        windows = sliding_window_view(words, self.length)
        candidates = self.stops(windows)
        keys = self._bucket_keys(windows[candidates])
        bucket_starts = np.searchsorted(self._keys, keys)
        bucket_sizes = np.searchsorted(self._keys, keys, side="right") - bucket_starts
        starts = candidates.repeat(bucket_sizes)
        pattern_ids = self._bucketed[concat_ranges(bucket_starts, bucket_sizes)]
        is_match = (windows[starts] == self.patterns[pattern_ids]).all(axis=1)
        return starts[is_match], pattern_ids[is_match]

    def stops(self, windows: np.ndarray) -> np.ndarray:
        """Return the indices of zero-shift windows, scanning the text in vectorized lanes."""
        last_blocks = windows[:, -self._block :]
        positions = np.arange(0, len(windows), _LANE_SIZE)
        lane_ends = np.minimum(positions + _LANE_SIZE, len(windows))
        candidates = []
        while len(positions):
            shifts = self._shifts[self._slots(last_blocks[positions])]
            candidates.append(positions[shifts == 0])
            positions = positions + np.maximum(shifts, 1)
            is_active = positions < lane_ends
            positions = positions[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)

    def _slots(self, blocks: np.ndarray) -> np.ndarray:
        return _hash_rows(blocks) >> (64 - self._bits)

    def _bucket_keys(self, windows: np.ndarray) -> np.ndarray:
        """Pack the last block's hash into the high bits and the prefix hash into the low bits."""
        suffix_hashes = self._slots(windows[:, -self._block :])
        prefix_hashes = _hash_rows(windows[:, : -self._block])
        return suffix_hashes << (64 - self._bits) | prefix_hashes >> self._bits


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    multipliers = mix64(np.arange(1, rows.shape[1] + 1, dtype=np.uint64))
    return mix64(rows.astype(np.uint64) @ multipliers)
