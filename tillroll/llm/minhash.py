"""Sketches of a text's set of word shingles, by one-permutation hashing with optimal densification.

Each shingle is hashed once. The range of hashes is cut into bins, and the signature is the least hash in each
(Li, Owen and Zhang, 2012). An empty bin tries the others in a random order of its own and copies the first that
is filled (Shrivastava, 2017). Two signatures then agree in a bin as often as the sets' Jaccard similarity.
"""

import math
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

SKETCH_TYPE = "n_shingles long, digest binary, buckets array<long>, parity array<long>"

# The multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class SimilarityConfig:
    """When two texts are near duplicates, and how surely they are to be found.

    A text's set holds its distinct runs of ``shingle_words`` words, with A-Z in lower case; a shorter text is
    one run. Two texts are linked if their sets share at least ``min_percent`` of their union. There are enough
    bands of ``band_rows`` bins that a pair right at that limit shares no bucket with at most ``miss_chance``.
    """

    shingle_words: int = 5
    min_percent: int = 80
    band_rows: int = 6
    miss_chance: float = 1e-5

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.band_rows) < 1 or not (
            0 < self.min_percent < 100 and 0 < self.miss_chance < 1
        ):
            raise ValueError(
                "shingles and bands can't be empty, and percent and chance must lie inside their ranges"
            )

    @property
    def bands(self) -> int:
        """The number of buckets that each text goes into."""
        return math.ceil(
            math.log(self.miss_chance)
            / math.log1p(-((self.min_percent / 100) ** self.band_rows))
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """The full set of a text in UTF-8."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def links(self, first: set, second: set) -> bool:
        """Whether two full sets are alike enough."""
        shared = len(first & second)
        return shared > 0 and 100 * shared >= self.min_percent * (
            len(first) + len(second) - shared
        )


class Sketcher:
    """Makes the sketches of one task."""

    def __init__(self, likeness: SimilarityConfig):
        self._likeness = likeness
        bins = likeness.bands * likeness.band_rows
        self._bin_starts = np.array(
            [(index << 64) // bins for index in range(bins)], np.uint64
        )
        self._bin_salts = _mix_hashes(np.arange(bins, dtype=np.uint64))
        # [i, j] is the turn at which bin i, if empty, tries bin j.
        self._turns = (
            _mix_hashes(np.arange(bins * bins, dtype=np.uint64))
            .reshape(bins, bins)
            .argsort()
            .astype(np.int32)
        )

    def sketch(self, text: bytes) -> dict:
        """The fields of ``SKETCH_TYPE``: the set's size, a digest of it, its band buckets and its parity bits."""
        hashes = self.shingle_hashes(text)
        if not len(hashes):
            return {"n_shingles": 0}
        bands = _mix_hashes(self.signature(hashes) ^ self._bin_salts).reshape(
            -1, self._likeness.band_rows
        )
        return {
            "n_shingles": len(hashes),
            "digest": xxh3_128_digest(hashes),
            "buckets": bands.sum(axis=1).view(np.int64),
            "parity": _build_parity_bitmap(hashes),
        }

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """The distinct 64-bit hashes of the shingles, ascending."""
        words = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
        hashes = words
        for offset in range(1, min(self._likeness.shingle_words, len(words))):
            hashes = hashes[:-1] * _GOLDEN_GAMMA + words[offset:]
        hashes = np.sort(_mix_hashes(hashes))
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """The least of the ascending hashes in every bin, with the empty bins densified."""
        firsts = np.searchsorted(hashes, self._bin_starts)
        filled = firsts < np.append(firsts[1:], len(hashes))
        firsts[~filled] = firsts[filled][self._turns[~filled][:, filled].argmin(axis=1)]
        return hashes[firsts]


def _build_parity_bitmap(hashes: np.ndarray) -> np.ndarray:
    """A bitmap of two to four bits per shingle, in which every shingle flips one bit (Sandes et al., 2020).

    Shared shingles flip the same bits, so two bitmaps differ in no more bits than the sets differ in shingles.
    The width is a power of two: folding a bitmap in half gives exactly the narrower one.
    """
    bits = max(64, 1 << (2 * len(hashes) - 1).bit_length())
    flips = np.bincount(hashes.view(np.int64) & (bits - 1), minlength=bits)
    return np.packbits(flips.astype(np.uint8) & 1).view(np.int64)


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values + _GOLDEN_GAMMA
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)
