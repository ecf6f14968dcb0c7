"""Word shingling and circulant MinHash signatures (Li and Li, 2022)."""

import math
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest, xxh3_128_digest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and minimum Jaccard similarity (``percent``) for two texts to be near-duplicates.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than
    ``shingle_words`` words is one shingle, and a text without words has none.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 1 to 100"
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the text's full shingle set."""
        words = text.lower().split()
        return set(
            zip(*(words[i:] for i in range(min(self.shingle_words, len(words)))))
        )

    def hashes(self, text: bytes) -> np.ndarray:
        """Return the text's shingles as sorted, distinct 64-bit hashes."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        hashes = word_hashes
        for i in range(1, min(self.shingle_words, len(word_hashes))):
            hashes = (hashes ^ (hashes >> np.uint64(29)))[
                :-1
            ] * _HASH_MULTIPLIER + word_hashes[i:]
        hashes = np.sort(hashes)
        return np.concatenate((hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))

    def holds(self, left: set, right: set) -> bool:
        """Return whether two shingle sets meet the Jaccard threshold. An empty set never matches."""
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )


class CirculantMinHash:
    """Computes LSH band keys from two permutations, where classic MinHash needs one per coordinate.

    The first permutation randomises the set's elements. Coordinate k is their minimum under the
    second permutation, circularly shifted by k. All shifts of an element are contiguous in memory, so
    each shingle costs one lookup. The number of bands is chosen so that a pair exactly at the
    threshold shares no bucket with probability at most ``miss_rate``.
    """

    SCHEMA = "n_shingles BIGINT, set_digest BINARY, buckets ARRAY<BIGINT>"

    def __init__(
        self,
        similarity: SimilarityConfig,
        rows_per_band: int = 5,
        miss_rate: float = 1e-8,
        universe_bits: int = 20,
        seed: int = 0,
    ):
        band_miss_rate = 1 - (similarity.percent / 100) ** rows_per_band
        n_bands = (
            math.ceil(math.log(miss_rate, band_miss_rate)) if band_miss_rate else 1
        )
        rng = np.random.default_rng(seed)
        self.similarity = similarity
        self.length = n_bands * rows_per_band
        self.scatter = rng.permutation(1 << universe_bits).astype(np.int32)
        self.shifted = rng.permutation(1 << universe_bits).astype(np.int32)
        self._band_weights = rng.integers(-(2**63), 2**63, (n_bands, rows_per_band))

    def signatures(self, hash_sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature row per set of hashes, with coordinates for shifts 1 to ``length``."""
        universe_size = len(self.shifted)
        wrapped = np.concatenate((self.shifted[-self.length :], self.shifted))
        all_shifts = sliding_window_view(wrapped, self.length)
        signatures = np.full((len(hash_sets), self.length), universe_size, np.int32)
        for signature, hashes in zip(signatures, hash_sets):
            elements = self.scatter[hashes.view(np.int64) & (universe_size - 1)]
            for start in range(0, len(elements), _SHINGLE_BATCH_SIZE):
                values = all_shifts[elements[start : start + _SHINGLE_BATCH_SIZE]]
                np.minimum(signature, values.min(axis=0), out=signature)
        return signatures[:, ::-1]

    def sketch(self, texts: list[bytes]) -> list[tuple]:
        """Return each text's distinct shingle count, shingle set digest and LSH bucket per band."""
        hash_sets = [self.similarity.hashes(text) for text in texts]
        banded = self.signatures(hash_sets).reshape(
            len(hash_sets), *self._band_weights.shape
        )
        buckets = ((banded + 1) * self._band_weights).sum(axis=2)
        return [
            (len(hashes), xxh3_128_digest(hashes.tobytes()), keys)
            for hashes, keys in zip(hash_sets, buckets)
        ]
