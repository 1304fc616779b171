"""Counts keyed by 64-bit hash, aggregated in Spark and stored as sorted, memory-mapped arrays.

Hashes are sharded by prefix, and a task aggregates one shard at a time. Each shard is a sorted
array of 8-byte entries: the hash with its shard prefix removed and its low bits replaced by a
dictionary code. The code indexes the shard's few distinct count rows, which are stored separately.

Sending every batch to every shard would make the work quadratic in the input size. Instead,
partial counts are split into a bounded number of hash ranges, then repeatedly aggregated and split
down to shard level. Consecutive shards share a file and are searched in a single pass.
"""

import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import lru_cache, partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starmart.llm.arrays import combine_hashes, lengths_to_offsets
from starmart.llm.runtime import eager_shuffle_cleanup, prepare_workers

# Sorted distinct hashes, plus one array of increments per count column.
HashCounts = tuple[np.ndarray, Sequence[np.ndarray]]

_Batches = Iterator[pa.RecordBatch]

# A block holds partial counts for one hash range, keyed by the first shard in that range.
_BLOCKS = "shard int, block binary"
_BYTES_ADDED_AT_ONCE = 8 << 20
_MAPPED_FILES = 16_384


class Distinct(NamedTuple):
    """Sorted unique ``hashes``, an index of each (``example``) and inverse indices (``place``)."""

    hashes: np.ndarray
    example: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> "Distinct":
        """Deduplicate like ``np.unique``, by sorting with row indices packed into the low bits."""
        index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
        packed = np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        order = (packed & index_mask).view(np.int64)
        sorted_hashes = hashes[order]
        if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
            order = order[np.argsort(sorted_hashes, kind="stable")]
            sorted_hashes = hashes[order]
        is_first = np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
        first_idx = np.flatnonzero(is_first)
        inverse = np.empty_like(order)
        inverse[order] = is_first.cumsum() - 1
        return cls(sorted_hashes[first_idx], order[first_idx], inverse)


class ShardLayout(NamedTuple):
    """Layout of ``2**shard_bits`` shards, with at most ``2**fan_bits`` ranges per split or file."""

    shard_bits: int
    fan_bits: int

    @property
    def file_bits(self) -> int:
        """The number of hash prefix bits that identify a file."""
        return max(min(self.shard_bits, self.fan_bits), self.shard_bits - self.fan_bits)

    @property
    def shards_per_file(self) -> int:
        """The number of consecutive shards that one task writes."""
        return 2 ** (self.shard_bits - self.file_bits)


@dataclass(frozen=True)
class HashArrays:
    """A sharded table stored in ``folder``, with ``width`` count columns per hash."""

    folder: str
    layout: ShardLayout
    width: int
    _opening: uuid.UUID = field(default_factory=uuid.uuid4, repr=False)

    def write(
        self,
        rows: DataFrame,
        count_fn: Callable[[pa.RecordBatch], HashCounts],
        stats_fn: Callable[[np.ndarray], Sequence[int]],
        stat_names: Sequence[str],
    ) -> Row:
        """Apply ``count_fn`` to each batch of ``rows`` and write the aggregated counts.

        Returns the statistics in ``stat_names``, computed per shard by ``stats_fn`` and summed.
        """
        prepare_workers(rows.sparkSession)

        def write_files(batches: _Batches) -> _Batches:
            shards_per_file = self.layout.shards_per_file
            for number, shards in groupby(
                _group_by_shard(batches), lambda item: item[0] // shards_per_file
            ):
                for counts in self.write_file(number, shards):
                    yield pa.record_batch(
                        [[int(x)] for x in stats_fn(counts)], list(stat_names)
                    )

        blocks_df = self._shard_blocks(rows, count_fn).sortWithinPartitions("shard")
        stats_df = blocks_df.mapInArrow(
            write_files, ", ".join(f"`{name}` long" for name in stat_names)
        )
        with eager_shuffle_cleanup(rows.sparkSession):
            return stats_df.agg(*map(F.sum, stat_names)).first()

    def blocks(self, hash_counts: HashCounts, prefix_bits: int) -> pa.RecordBatch:
        """Partition counts by hash prefix and serialise each range as a compressed block."""
        hashes, counts = hash_counts
        count_cols = [f"amount_{i}" for i in range(self.width)]
        table = pa.table([hashes, *counts], ["hash", *count_cols])
        shards, blocks = [], []
        for prefix, span in _iter_prefix_ranges(hashes, prefix_bits):
            sink = pa.BufferOutputStream()
            pq.write_table(
                table[span],
                sink,
                compression="zstd",
                use_dictionary=count_cols,
                column_encoding={"hash": "DELTA_BINARY_PACKED"},
                write_statistics=False,
                store_schema=False,
            )
            shards.append(prefix << (self.layout.shard_bits - prefix_bits))
            blocks.append(sink.getvalue().to_pybytes())
        return _to_shard_batch(shards, blocks)

    def write_file(
        self, number: int, shards: Iterable[tuple[int, Iterable[bytes]]]
    ) -> Iterator[np.ndarray]:
        """Aggregate each shard's blocks in turn and write the sums, rounded to integers.

        Yields each shard's counts by column. The file contains the entries of all its shards,
        then their count rows, then a footer with the number of entries and rows per shard.
        """
        sizes = np.zeros((2, self.layout.shards_per_file), np.int64)
        # Row 0 is all zeros and serves as the default for missing hashes.
        count_rows = [np.zeros((self.width, 1), np.int64)]
        with _atomic_write(self._file(number)) as stream:
            for shard, blocks in shards:
                hashes, sums = self._add_up(blocks)
                counts = np.rint(sums, out=sums).astype(np.int64)
                codes, dictionary = _dictionary_encode_counts(counts)
                count_rows.append(dictionary)
                sizes[:, shard % sizes.shape[1]] = len(hashes), dictionary.shape[1]
                stream.write(
                    np.sort(
                        self._remainders(hashes) & _hash_mask(dictionary.shape[1])
                        | codes
                    )
                )
                yield counts
            stream.write(np.append(np.concatenate(count_rows, axis=1), sizes))

    def lookup(self, hashes: np.ndarray, columns: Sequence[int]) -> np.ndarray:
        """Return the given count ``columns`` for sorted ``hashes``, with zeros for missing ones."""
        result = np.empty((len(columns), len(hashes)), np.int64)
        shards_per_file = self.layout.shards_per_file
        for number, span in _iter_prefix_ranges(hashes, self.layout.file_bits):
            file = _open_cached(
                self._file(number), self._opening, shards_per_file, self.width
            )
            shards = _hash_prefixes(hashes[span], self.layout.shard_bits) & (
                shards_per_file - 1
            )
            row_ids = file.rows_of(shards, self._remainders(hashes[span]))
            for values, column in zip(result, columns):
                values[span] = file.counts[column].take(row_ids)
        return result

    def _shard_blocks(
        self, rows: DataFrame, count_fn: Callable[[pa.RecordBatch], HashCounts]
    ) -> DataFrame:
        """Compute partial counts as single-shard blocks, partitioned by output file."""
        layout = self.layout
        num_files = 2**layout.file_bits
        file_id = F.expr(f"int(shard DIV {layout.shards_per_file})")
        stage_bits = range(layout.file_bits, 0, -layout.fan_bits)[::-1]

        def count_batches(batches: _Batches) -> _Batches:
            for batch in batches:
                yield self.blocks(count_fn(batch), stage_bits[0])

        def split_blocks(blocks_df: DataFrame, prefix_bits: int) -> DataFrame:
            sorted_df = blocks_df.sortWithinPartitions("shard")
            return sorted_df.mapInArrow(partial(self._cut_finer, prefix_bits), _BLOCKS)

        blocks_df = rows.mapInArrow(count_batches, _BLOCKS)
        for coarse_bits, fine_bits in pairwise(stage_bits):
            # Salt each range across as many tasks as it has output files.
            salt = F.pmod(F.hash("block"), num_files >> coarse_bits)
            blocks_df = split_blocks(
                blocks_df.repartitionById(num_files, file_id + salt), fine_bits
            )
        first_shards_df = rows.sparkSession.range(
            0, 2**layout.shard_bits, layout.shards_per_file
        )
        placeholders_df = first_shards_df.selectExpr("int(id)", "binary(NULL)")
        blocks_df = blocks_df.union(placeholders_df).repartitionById(num_files, file_id)
        return (
            split_blocks(blocks_df, layout.shard_bits)
            if layout.shards_per_file > 1
            else blocks_df
        )

    def _cut_finer(self, prefix_bits: int, batches: _Batches) -> _Batches:
        for shard, blocks in _group_by_shard(batches):
            # Emit a placeholder so that the file is written even if the range has no counts.
            yield _to_shard_batch([shard], [None])
            for block_batch in _batch_blocks(blocks):
                yield self.blocks(self._add_up(block_batch), prefix_bits)

    def _add_up(self, blocks: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
        tables = [
            pq.ParquetFile(pa.BufferReader(block)).read(use_threads=False)
            for block in blocks
        ]
        if not tables:
            return np.zeros(0, np.uint64), np.zeros((self.width, 0))
        keys, *count_cols = pa.concat_tables(tables).columns
        hashes, _, inverse = Distinct.of(keys.to_numpy())
        sums = np.empty((self.width, len(hashes)))
        for total, column in zip(sums, count_cols):
            total[:] = np.bincount(inverse, column.to_numpy())
        return hashes, sums

    def _remainders(self, hashes: np.ndarray) -> np.ndarray:
        return hashes << np.uint64(self.layout.shard_bits)

    def _file(self, number: int) -> str:
        return f"{self.folder}/{number:06d}.hashes"


class _MappedFile(NamedTuple):
    """A memory-mapped file's entries and count rows, with per-shard offsets and hash masks."""

    entries: np.ndarray
    counts: np.ndarray
    entry_offsets: np.ndarray
    row_offsets: np.ndarray
    masks: np.ndarray

    def rows_of(self, shards: np.ndarray, remainders: np.ndarray) -> np.ndarray:
        start = self.entry_offsets.take(shards)
        end = self.entry_offsets[1:].take(shards)
        masks = self.masks.take(shards)
        keys = remainders & masks
        pos, found = _interpolation_search(self.entries, keys, start, end)
        codes = found ^ keys
        is_match = (pos < end) & (codes & masks == 0)
        return (self.row_offsets.take(shards) + codes.view(np.int64)) * is_match


def _hash_prefixes(hashes: np.ndarray, prefix_bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - prefix_bits)).view(np.int64)


def _iter_prefix_ranges(
    hashes: np.ndarray, prefix_bits: int
) -> Iterator[tuple[int, slice]]:
    """Yield ``(prefix, slice)`` for each run of sorted hashes that share a prefix."""
    prefixes = _hash_prefixes(hashes, prefix_bits)
    starts = np.flatnonzero(np.diff(prefixes, prepend=-1)).tolist()
    for start, end in pairwise([*starts, len(hashes)]):
        yield int(prefixes[start]), slice(start, end)


def _to_shard_batch(shards: list[int], blocks: list[bytes | None]) -> pa.RecordBatch:
    columns = [pa.array(shards, pa.int32()), pa.array(blocks, pa.binary())]
    return pa.record_batch(columns, ["shard", "block"])


def _group_by_shard(batches: _Batches) -> Iterator[tuple[int, Iterator[bytes]]]:
    """Yield each shard with its non-null blocks. The input must be sorted by shard."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for shard, shard_rows in groupby(rows, itemgetter(0)):
        yield shard, (block for _, block in shard_rows if block is not None)


def _batch_blocks(blocks: Iterable[bytes]) -> Iterator[list[bytes]]:
    batch, batch_bytes = [], 0
    for block in blocks:
        batch.append(block)
        batch_bytes += len(block)
        if batch_bytes >= _BYTES_ADDED_AT_ONCE:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _dictionary_encode_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's dictionary code and the distinct count rows in columnar form."""
    signature = np.zeros(counts.shape[1], np.uint64)
    for column in counts:
        signature = combine_hashes(signature, column.view(np.uint64))
    encoded = pa.array(signature).dictionary_encode()
    codes = encoded.indices.to_numpy()
    unique_idx = np.zeros(len(encoded.dictionary), np.int64)
    unique_idx[codes] = np.arange(len(codes))
    return codes.astype(np.uint64), counts[:, unique_idx]


def _hash_mask(rows: int) -> np.uint64:
    """Return the mask for an entry's hash bits in a shard with ``rows`` distinct count rows."""
    return np.uint64(2**64 - 2 ** rows.bit_length())


def _interpolation_search(
    entries: np.ndarray, keys: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's insertion point within its ``start:end`` range, and the entry there.

    On uniformly distributed entries, interpolation touches two pages where binary search touches
    ten. The few misses fall back to binary search.
    """
    density = (end - start) * 2.0**-64
    pos = start + (keys * density).astype(np.int64)
    for _ in range(3):
        pos += (
            (keys - entries.take(pos, mode="clip")).view(np.int64) * density
        ).astype(np.int64)
    pos -= 8
    for step in (8, 4, 2, 1):
        pos += step * (entries.take(pos + (step - 1), mode="clip") < keys)
    pos = np.minimum(np.maximum(pos, start), end)
    found = entries.take(pos)
    is_miss = (found < keys) & (pos < end) | (entries.take(pos - 1) >= keys) & (
        pos > start
    )
    for i in np.flatnonzero(is_miss).tolist():
        pos[i] = start[i] + entries[start[i] : end[i]].searchsorted(keys[i])
        found[i] = entries[pos[i]]
    return pos, found


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://"), safe=":/@"))


@contextmanager
def _atomic_write(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and then rename it, so that task retries are safe."""
    filesystem, path = _resolve(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    tmp_path = f"{path}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(tmp_path) as stream:
        yield stream
    filesystem.move(tmp_path, path)


@lru_cache(_MAPPED_FILES)
def _open_cached(
    uri: str, instance_id: uuid.UUID, num_shards: int, width: int
) -> _MappedFile:
    """Memory-map a file, cached per worker across tasks with the same table ``instance_id``."""
    data = np.frombuffer(_memory_map(uri, instance_id), np.int64)
    num_entries, num_rows = data[-2 * num_shards :].reshape(2, num_shards)
    counts = data[num_entries.sum() : -2 * num_shards].reshape(width, -1)
    masks = np.array(list(map(_hash_mask, num_rows.tolist())))
    # The trailing data acts as padding, so a search can safely read just past the last entry.
    padded = data.view(np.uint64)
    return _MappedFile(
        padded,
        counts,
        lengths_to_offsets(num_entries),
        lengths_to_offsets(num_rows) + 1,
        masks,
    )


def _memory_map(uri: str, instance_id: uuid.UUID) -> pa.Buffer:
    """Memory-map a file, first copying it to the executor if it is on a remote filesystem."""
    filesystem, path = _resolve(uri)
    if not isinstance(filesystem, fs.LocalFileSystem):
        local_path = os.path.join(
            SparkFiles.getRootDirectory(), uuid.uuid5(instance_id, uri).hex
        )
        if not os.path.exists(local_path):
            tmp_path = f"{local_path}.{uuid.uuid4().hex}"
            fs.copy_files(path, tmp_path, source_filesystem=filesystem)
            os.replace(tmp_path, local_path)
        path = local_path
    # Unlike NumPy's memmap, Arrow's does not keep a file descriptor open for every file.
    with pa.memory_map(path) as mapped:
        return mapped.read_buffer()
