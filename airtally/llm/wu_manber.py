"""Multi-pattern search (Wu and Manber, 1994) over sequences of token IDs."""

from collections.abc import Iterator

import numpy as np

BLOCK_WORDS = 2

# The scan is vectorised over many cursors, each covering a segment of this many tokens.
_SCAN_SEGMENT_WORDS = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WuManber:
    """Wu-Manber matcher for distinct, equal-length patterns, given as the rows of an array."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(BLOCK_WORDS, self.length)
        self._table_bits = max(12, (16 * len(patterns)).bit_length())

        tokens = patterns.ravel()
        ends = np.arange(1, len(patterns) + 1) * self.length
        max_shift = self.length - self._block + 1
        self.shifts = np.full(
            1 << self._table_bits, max_shift, np.min_scalar_type(max_shift)
        )
        for shift in reversed(range(max_shift)):
            self.shifts[self._block_hash(tokens, ends - shift)] = shift

        keys = self._bucket_keys(tokens, ends)
        self._by_bucket = np.argsort(keys)
        self._keys = keys[self._by_bucket]

    def find(self, tokens: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all matches, including overlapping ones, as batches of start positions and pattern indices."""
        ends = self.stops(tokens)
        keys = self._bucket_keys(tokens, ends)
        bucket_pos, bucket_end = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        while (has_more := bucket_pos < bucket_end).any():
            ends = ends[has_more]
            bucket_pos = bucket_pos[has_more]
            bucket_end = bucket_end[has_more]
            starts = ends - self.length
            pattern_ids = self._by_bucket[bucket_pos]
            for offset in range(self.length):
                is_match = tokens[starts + offset] == self.patterns[pattern_ids, offset]
                starts = starts[is_match]
                pattern_ids = pattern_ids[is_match]
            yield starts, pattern_ids
            bucket_pos = bucket_pos + 1

    def stops(self, tokens: np.ndarray) -> np.ndarray:
        """Return the candidate end positions that the shift table cannot rule out."""
        cursors = np.arange(self.length, len(tokens) + 1, _SCAN_SEGMENT_WORDS)
        limits = np.minimum(cursors + _SCAN_SEGMENT_WORDS, len(tokens) + 1)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._block_hash(tokens, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidates)

    def _block_hash(self, tokens: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(1, self._block + 1):
            hashes = (
                hashes + tokens[ends - offset].astype(np.uint64)
            ) * _HASH_MULTIPLIER
        return (hashes >> np.uint64(64 - self._table_bits)).astype(np.int64)

    def _bucket_keys(self, tokens: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Combine the suffix hash, which selects the bucket, with the prefix hash, which filters collisions."""
        prefix_hash = self._block_hash(tokens, ends - self.length + self._block)
        return self._block_hash(tokens, ends) << self._table_bits | prefix_hash
