"""Flat array representations of text batches: bytes, words and their hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    The words of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, word_lists: pa.ListArray) -> "Words":
        """Dictionary-encode one list of words per text, dropping empty words."""
        words = word_lists.flatten()
        is_nonempty = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(is_nonempty).dictionary_encode()
        offsets = lengths_to_offsets(is_nonempty)[
            lengths_to_offsets(word_lists.value_lengths().to_numpy())
        ]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, in text order."""
        vocab = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        return hashes[self.codes]


def split_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split each text on ASCII whitespace."""
    return Words.from_lists(
        pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets."""
    binary = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, binary.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``data`` and 64-bit ``offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def gather_segments(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated segments of ``values`` at ``indices`` and their new offsets."""
    segments = pa.LargeListArray.from_arrays(offsets, values).take(indices)
    return segments.values.to_numpy(), segments.offsets.to_numpy()


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair."""
    # The multipliers are the odd constants of the SplitMix64 generator.
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(27))
