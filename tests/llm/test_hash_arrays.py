import numpy as np
import pytest
from pyarrow import fs

from starmart.llm import hash_arrays
from starmart.llm.hash_arrays import Distinct, HashArrays, ShardLayout


def write_files_three_times(table, partial_counts):
    blocks = table.blocks(partial_counts, table.layout.shard_bits).to_pydict()
    shards = [
        (shard, [block] * 3) for shard, block in zip(blocks["shard"], blocks["block"])
    ]
    for file_index in range(2**table.layout.file_bits):
        file_shards = [
            shard
            for shard in shards
            if shard[0] // table.layout.shards_per_file == file_index
        ]
        list(table.write_file(file_index, file_shards))


def test_hashes_differing_only_in_low_bits_remain_distinct():
    hashes = np.random.default_rng(0).integers(40, size=500, dtype=np.uint64)
    distinct, indices, inverse = Distinct.of(hashes)
    assert distinct.tolist() == hashes[indices].tolist() == list(range(40))
    assert (distinct[inverse] == hashes).all()


@pytest.mark.parametrize("mounted", [True, False])
@pytest.mark.parametrize(
    "layout", [ShardLayout(2, 7), ShardLayout(6, 3), ShardLayout(2, 1)]
)
def test_lookup_returns_summed_partial_counts(tmp_path, monkeypatch, mounted, layout):
    if not mounted:
        remote_fs = fs.SubTreeFileSystem("/", fs.LocalFileSystem())
        monkeypatch.setattr(
            hash_arrays, "_resolve", lambda uri: (remote_fs, uri.partition(":/")[2])
        )
    table = HashArrays(f"file:{tmp_path}", layout, width=2)
    hashes = np.sort(
        np.random.default_rng(0).integers(3 << 62, size=20_000, dtype=np.uint64)
    )
    stored_hashes = hashes[::2].copy()
    write_files_three_times(
        table, (stored_hashes, [np.arange(10_000) / 3, np.ones(10_000)])
    )

    counts = table.lookup(np.append(hashes, np.uint64(2**64 - 1)), [0, 1])
    assert counts[:, :-1:2].tolist() == [list(range(10_000)), [3] * 10_000]
    assert not counts[:, 1::2].any() and not counts[:, -1].any()


def test_hashes_with_same_suffix_in_adjacent_shards_do_not_collide(tmp_path):
    table = HashArrays(f"file:{tmp_path}", ShardLayout(4, 2), width=1)
    suffixes = [i << 12 for i in range(300)] + [2**60 - 2**12]
    lookup_keys = [shard << 60 | suffix for shard in range(16) for suffix in suffixes]
    stored = {
        key: position
        for position, key in enumerate(lookup_keys, 1)
        if key >> 60 in (1, 2, 7, 8, 15)
    }
    write_files_three_times(
        table, (np.array(list(stored), np.uint64), [np.array(list(stored.values()))])
    )
    [counts] = table.lookup(np.array(lookup_keys, np.uint64), [0])
    assert counts.tolist() == [3 * stored.get(key, 0) for key in lookup_keys]


def test_batching_keeps_all_blocks_and_flushes_at_size_threshold(monkeypatch):
    monkeypatch.setattr(hash_arrays, "_BYTES_ADDED_AT_ONCE", 3)
    batches = hash_arrays._batch_blocks([b"a", b"bc", b"defg", b"h"])
    assert list(batches) == [[b"a", b"bc"], [b"defg"], [b"h"]]
