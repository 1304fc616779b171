"""Byte-level BPE encoding and decoding, with a segment tree over the ranks of adjacent pairs."""

import hashlib
import json
import os
import re
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    from_byte_buffer,
    gather_segments,
    lengths_to_offsets,
    to_byte_buffer,
)
from starmart.llm.merging import MERGED_MARKER, MergeRules
from starmart.llm.runtime import make_batch_udf

# Splits text into pre-tokens. BPE merges never cross pre-token boundaries.
_PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# BPE model options that would change how tokens are merged.
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


class BytePairTokenizer:
    """Column functions for a byte-level BPE vocabulary in the ``tokenizers`` JSON format.

    The file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``, is read on the driver and
    broadcast. Special tokens in the input are encoded as their ids. No tokens are added, and no
    truncation or padding is applied.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        content = Path(
            path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        ).read_bytes()
        _require_byte_level(json.loads(content))
        self._digest = hashlib.sha256(content).hexdigest()
        self._content = spark.sparkContext.broadcast(content)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null or empty text yields an empty array."""
        return make_batch_udf(self._encode, "array<int>")(F.make_valid_utf8(text))

    def count(self, text: Column | str) -> Column:
        """Count the tokens that ``encode`` produces, without sending the ids back to the JVM."""
        return make_batch_udf(self._count, "long")(F.make_valid_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text.

        Null and unknown ids are skipped, a null array yields an empty string, and invalid UTF-8
        is replaced with U+FFFD.
        """
        return make_batch_udf(self._decode, "string")(ids)

    def encode_and_check(self, text: Column | str) -> Column:
        """Return a struct of token ``ids`` and a round-trip flag, computed in one Python worker."""
        return_type = "struct<ids: array<int>, round_trip: boolean>"
        return make_batch_udf(self._encode_and_check, return_type)(
            F.make_valid_utf8(text)
        )

    def _encode_and_check(self, texts: pa.Array) -> pa.Array:
        ids = self._encode(texts)
        round_trip_ok = pc.equal(self._decode(ids), texts.fill_null(""))
        return pa.StructArray.from_arrays([ids, round_trip_ok], ["ids", "round_trip"])

    def _encode(self, texts: pa.Array) -> pa.Array:
        return self._vocabulary().encode(texts)

    def _count(self, texts: pa.Array) -> pa.Array:
        return self._encode(texts).value_lengths().cast(pa.int64())

    def _decode(self, ids: pa.Array) -> pa.Array:
        return self._vocabulary().decode(ids)

    def _vocabulary(self) -> "_Vocabulary":
        if self._digest not in _worker_vocabulary_cache:
            _worker_vocabulary_cache[self._digest] = _Vocabulary(
                json.loads(self._content.value)
            )
        return _worker_vocabulary_cache[self._digest]


class _Vocabulary:
    """Lookup tables built from a tokenizer file."""

    def __init__(self, config: dict):
        vocab = config["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        alphabet = _build_byte_alphabet()
        self._byte_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._merges = MergeRules(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
        )

        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._special = {
            token.encode(): token_id for token, token_id in special_tokens.items()
        }
        longest_first = map(re.escape, sorted(self._special, key=len, reverse=True))
        self._special_pattern = re.compile(b"|".join(longest_first) or b"(?!)")
        self._is_boundary = _build_safe_split_table()

        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        regular_tokens = (token for token in vocab if token not in special_tokens)
        id_to_bytes = {
            vocab[token]: token.translate(char_to_byte).encode("latin-1")
            for token in regular_tokens
        }
        id_to_bytes |= {token_id: token for token, token_id in self._special.items()}
        # The last entry is an empty placeholder for unknown ids.
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each distinct word in the batch once, then gather the ids in text order."""
        data, offsets = to_byte_buffer(texts)
        is_split = np.ones(len(data) + 1, bool)
        is_split[1:-1] = self._is_boundary[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_split[offsets] = True
        if self._special_pattern.search(data):
            for text_start, text_end in pairwise(offsets.tolist()):
                for token in self._special_pattern.finditer(data, text_start, text_end):
                    is_split[token.start() : token.end()] = False
                    is_split[[*token.span()]] = True
        split_offsets = np.flatnonzero(is_split)
        words = from_byte_buffer(data, split_offsets).dictionary_encode()
        ids, word_offsets = gather_segments(
            *self._encode_words(words.dictionary), words.indices.to_numpy()
        )
        text_offsets = word_offsets[np.searchsorted(split_offsets, offsets)]
        return pa.ListArray.from_arrays(pa.array(text_offsets, pa.int32()), ids)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Concatenate the token bytes of each list and decode them as UTF-8."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        data, token_offsets = to_byte_buffer(tokens)
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        texts = from_byte_buffer(data, token_offsets[offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and their offsets."""
        data, offsets = to_byte_buffer(words)
        symbols = self._byte_ids[data]
        is_split = np.zeros(len(data) + 1, bool)
        is_split[offsets] = True
        is_alpha = pc.match_substring_regex(words.cast(pa.large_string()), r"^ ?\pL+$")
        non_alpha_indices = np.flatnonzero(~is_alpha.to_numpy(zero_copy_only=False))
        pretoken_offsets = []
        for start, word in zip(
            offsets[non_alpha_indices].tolist(),
            words.take(non_alpha_indices).to_pylist(),
        ):
            if word in self._special:
                symbols[start : start + len(word)] = MERGED_MARKER
                symbols[start] = self._special[word]
            else:
                lengths = map(
                    len, map(str.encode, _PRETOKENIZE_PATTERN.findall(word.decode()))
                )
                pretoken_offsets += accumulate(lengths, initial=start)
        is_split[pretoken_offsets] = True
        self._merges.apply(symbols, np.flatnonzero(is_split))
        keep_mask = symbols != MERGED_MARKER
        return symbols[keep_mask], lengths_to_offsets(keep_mask)[offsets]


_worker_vocabulary_cache: dict[str, _Vocabulary] = {}


def _build_safe_split_table() -> np.ndarray:
    """Build a lookup table of byte pairs that can be split without changing pre-tokenization.

    A split is safe between an ASCII letter and an ASCII non-letter, and at the start of a
    whitespace run.
    """
    is_letter, is_ascii, is_space = (
        np.array([predicate(bytes([byte])) for byte in range(256)])
        for predicate in (bytes.isalpha, bytes.isascii, bytes.isspace)
    )
    is_space_end = np.zeros(256, bool)
    is_space_end[[c.encode()[-1] for c in map(chr, range(0x3001)) if c.isspace()]] = (
        True
    )
    return (
        np.outer(is_letter, is_ascii & ~is_letter) | np.outer(~is_space_end, is_space)
    ).ravel()


def _build_byte_alphabet() -> list[str]:
    """Map visible Latin-1 bytes to themselves and others to consecutive code points from U+0100."""
    extra_code_points = iter(range(256, 512))
    visible_bytes = {
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    }
    return [
        chr(byte if byte in visible_bytes else next(extra_code_points))
        for byte in range(256)
    ]


def _require_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    special_tokens_supported = not any(
        " " in token["content"]
        or token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        for token in config["added_tokens"]
    )
    if not (
        model.get("type") == "BPE"
        and not any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
        and not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and special_tokens_supported
    ):
        raise ValueError("The file is not a plain byte-level BPE tokenizer.")
