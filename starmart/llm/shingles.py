"""MinHash sketching and sequence alignment of word shingles for near-duplicate detection."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from starmart.llm.arrays import combine_hashes, split_words

SKETCH = "struct<digest: binary, size: long, buckets: array<long>>"

_HASHES_AT_ONCE = 2**17
_ROWS_AT_ONCE = 1024
_ROUNDING = 1e-9


@dataclass(frozen=True)
class OrderMinHash:
    """Near-duplicate detection using Order MinHash (Marcais et al., 2019).

    Each text is a sequence of shingles of ``words`` words; shorter texts form a single shingle.
    Texts are aligned using insertions and deletions, and their similarity is the fraction of
    alignment columns that match. This equals Jaccard similarity unless content was reordered.

    Each of the ``sketches`` samples the ``minima`` shingles with the smallest hashes, in text
    order. Texts with similarity ``s`` collide in a sketch with probability about ``s ** minima``,
    so the default false negative rate at ``threshold`` is about one in a million.
    """

    words: int = 5
    threshold: float = 0.8
    sketches: int = 20
    minima: int = 3
    seed: int = 0

    @property
    def matching_share(self) -> float:
        """Minimum matches for a near-duplicate pair, as a fraction of its total shingle count."""
        return self.threshold / (1 + self.threshold) - _ROUNDING

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute each text's digest, shingle count and one LSH bucket per sketch."""
        rng = np.random.default_rng(self.seed)
        multipliers = rng.integers(2**64, size=(self.sketches, 1), dtype=np.uint64) | 1
        digests, sizes = [], []
        samples = np.zeros((self.minima, len(texts), self.sketches), np.uint64)
        for row, shingles in enumerate(self._shingles(texts)):
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            sizes.append(len(shingles))
            positions = _min_hash_positions(
                _hash_with_occurrence(shingles),
                multipliers,
                min(self.minima, len(shingles)),
            )
            samples[: len(positions), row] = shingles[np.sort(positions, axis=0)]
        buckets = multipliers.T
        for sample in samples:
            buckets = combine_hashes(buckets, sample)
        bucket_lists = pa.FixedSizeListArray.from_arrays(
            buckets.view(np.int64).ravel(), self.sketches
        )
        columns = [
            pa.array(digests),
            pa.array(sizes),
            bucket_lists.cast(pa.list_(pa.int64())),
        ]
        return pa.StructArray.from_arrays(columns, ["digest", "size", "buckets"])

    def labelled(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle hashes, with repeats disambiguated by occurrence index."""
        hashes = [
            _hash_with_occurrence(shingles).view(np.int64)
            for shingles in self._shingles(texts)
        ]
        return pa.array(hashes, pa.list_(pa.int64()))

    def parities(self, texts: pa.Array) -> pa.Array:
        """Build a parity bitmap per text, with 2-4 bits per shingle. Each shingle flips one bit."""
        bitmaps = []
        for shingles in self._shingles(texts):
            num_bits = max(64, 2 << len(shingles).bit_length())
            positions = (
                _hash_with_occurrence(shingles) & np.uint64(num_bits - 1)
            ).astype(np.int64)
            bitmaps.append(
                np.packbits(np.bincount(positions, minlength=num_bits) & 1).tobytes()
            )
        return pa.array(bitmaps, pa.binary())

    def aligned(self, texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        """Return whether each pair of texts meets the similarity threshold."""
        is_match = map(self._align, self._shingles(texts), self._shingles(other_texts))
        return pa.array(is_match, pa.bool_())

    def _shingles(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words = split_words(texts)
        # Pad texts shorter than one shingle with a sentinel that cannot occur as a word.
        padding = np.maximum(0, self.words - np.diff(words.offsets))
        hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
        shingles = hashes
        for shift in range(1, self.words):
            shingles = combine_hashes(shingles[:-1], hashes[shift:])
        for start, end in pairwise(
            [0, *(words.offsets[1:] + padding.cumsum()).tolist()]
        ):
            yield shingles[start : end - self.words + 1]

    def _align(self, first: np.ndarray, second: np.ndarray) -> bool:
        min_length = int(np.ceil(self.matching_share * (len(first) + len(second))))
        shared = np.intersect1d(
            _hash_with_occurrence(first),
            _hash_with_occurrence(second),
            assume_unique=True,
        )
        return (
            len(shared) >= min_length
            and banded_lcs_length(first, second, min_length) >= min_length
        )


def banded_lcs_length(first: np.ndarray, second: np.ndarray, min_length: int) -> int:
    """Return the longest common subsequence (LCS) length if it is at least ``min_length``.

    Otherwise, return some value below ``min_length``. A qualifying alignment skips few enough
    symbols to stay within a band around the diagonal. The band is computed row by row with one bit
    per cell, where 0 marks an increase in the row's score (Hyyro, 2004).
    """
    lower_width = len(first) - min_length
    upper_width = len(second) - min_length
    if min(lower_width, upper_width) < 0:
        return 0
    matches = row_bits = left = right = 0
    for top in range(0, len(first), _ROWS_AT_ONCE):
        symbols = first[top : top + _ROWS_AT_ONCE].tolist()
        start = max(0, top - lower_width)
        end = min(len(second), top + len(symbols) + upper_width)
        row_bits |= ((1 << (end - right)) - 1) << (right - left)
        shift = start - left
        matches += shift - (row_bits & ((1 << shift) - 1)).bit_count()
        row_bits = row_bits >> shift
        left = start
        right = end

        match_masks = dict.fromkeys(symbols, 0)
        for idx, symbol in enumerate(second[left:right].tolist()):
            if symbol in match_masks:
                match_masks[symbol] |= 1 << idx
        band_mask = (1 << (right - left)) - 1
        for symbol in symbols:
            match_bits = row_bits & match_masks[symbol]
            row_bits = ((row_bits + match_bits) | (row_bits - match_bits)) & band_mask
    return matches + right - left - row_bits.bit_count()


def _hash_with_occurrence(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence index so that repeated shingles are distinct."""
    sorted_shingles = np.sort(shingles)
    if (sorted_shingles[1:] != sorted_shingles[:-1]).all():
        return shingles
    occurrence_idx = np.empty(len(shingles), np.uint64)
    run_starts = np.searchsorted(sorted_shingles, sorted_shingles)
    occurrence_idx[np.argsort(shingles, kind="stable")] = (
        np.arange(len(shingles)) - run_starts
    )
    return np.where(
        occurrence_idx > 0, combine_hashes(shingles, occurrence_idx), shingles
    )


def _min_hash_positions(
    hashes: np.ndarray, multipliers: np.ndarray, count: int
) -> np.ndarray:
    """Return the positions of the ``count`` smallest hashes, with one column per multiplier."""
    min_positions = np.empty((count, len(multipliers)), np.int64)
    batch_size = max(1, _HASHES_AT_ONCE // len(hashes))
    for start in range(0, len(multipliers), batch_size):
        permuted = multipliers[start : start + batch_size] * hashes
        rows = np.arange(len(permuted))
        for positions in min_positions[:, start : start + batch_size]:
            positions[:] = permuted.argmin(axis=1)
            permuted[rows, positions] = 2**64 - 1
    return min_positions
