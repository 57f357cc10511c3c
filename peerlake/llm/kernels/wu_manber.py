"""Wu-Manber multi-pattern matching (1994) over sequences of integer symbols."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from peerlake.llm.kernels.arrays import combine_hashes, concat_ranges

# Text positions per lane. Each lane has a cursor, and all cursors advance in one vectorised step.
LANE_SIZE = 256
MAX_TABLE_BITS = 24


def _hash_rows(rows: np.ndarray, num_bits: int) -> np.ndarray:
    hashes = np.ones(len(rows), np.uint64)
    for column in rows.T:
        hashes = combine_hashes(hashes, column)
    return (hashes >> (64 - num_bits)).astype(np.int64)


class WuManber:
    """A matcher for equal-length patterns, given as the rows of a matrix."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(3, (self.length + 1) // 2)
        self._bits = min(MAX_TABLE_BITS, (8 * patterns.size).bit_length())
        # Each shift aligns a window's final block with its rightmost occurrence in any pattern.
        max_shift = self.length - self._block + 1
        self._shifts = np.full(
            1 << self._bits, max_shift, np.min_scalar_type(max_shift)
        )
        for end in range(self._block, self.length + 1):
            blocks = patterns[:, end - self._block : end]
            self._shifts[_hash_rows(blocks, self._bits)] = self.length - end
        keys = self._bucket_keys(patterns)
        self._by_key = np.argsort(keys)
        self._keys = keys[self._by_key]

    def search(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and pattern index of every match, including overlapping matches."""
        if len(symbols) < self.length:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        windows = sliding_window_view(symbols, self.length)
        candidates = self.stops(windows)
        keys = self._bucket_keys(windows[candidates])
        starts = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, "right") - starts
        positions = np.repeat(candidates, counts)
        pattern_ids = self._by_key[concat_ranges(starts, counts)]
        is_match = (windows[positions] == self.patterns[pattern_ids]).all(axis=1)
        return positions[is_match], pattern_ids[is_match]

    def stops(self, windows: np.ndarray) -> np.ndarray:
        """Return the positions of the candidate windows, which the shift table cannot skip."""
        cursors = np.arange(0, len(windows), LANE_SIZE)
        lane_ends = np.minimum(cursors + LANE_SIZE, len(windows))
        candidates = []
        while len(cursors):
            shifts = self._shifts[
                _hash_rows(windows[cursors, -self._block :], self._bits)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)

    def _bucket_keys(self, rows: np.ndarray) -> np.ndarray:
        """Build keys that bucket rows by final-block hash and sort each bucket by prefix hash."""
        suffixes = rows[:, -self._block :]
        prefixes = rows[:, : -self._block]
        return _hash_rows(suffixes, self._bits) << 32 | _hash_rows(prefixes, 32)
