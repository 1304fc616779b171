"""Select candidate text pairs for alignment within a bounded-size tile of an LSH bucket.

The Hamming distance between two texts' parity bitmaps is a lower bound on the number of shingles
they differ in. Pairs whose distance is too large can therefore be pruned without false negatives.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from operator import attrgetter
from types import SimpleNamespace as Member

import pyarrow as pa

PAIRS_SCHEMA = "array<struct<node: long, partner: long, place: int>>"

_PAIR_ARROW_TYPE = pa.struct(
    {"node": pa.int64(), "partner": pa.int64(), "place": pa.int32()}
)
_Pairs = Iterator[tuple[int, int, int]]


@dataclass(frozen=True)
class CandidatePairFilter:
    """Finds candidate pairs in tiles: lists of structs with ``node``, ``size`` and ``parity``.

    Each pair contains two node IDs and ``place``, the index of the second node in the tile.
    """

    matching_share: float

    def spanning_pairs(self, tiles: pa.Array) -> pa.Array:
        """Return a spanning forest of each tile's candidate graph, with fewer pairs than members.

        Members with the fewest ``unshared`` shingles come first, as they are most likely originals.
        """
        return _find_pairs_by_tile(tiles, self._span)

    def remaining_pairs(self, tiles: pa.Array) -> pa.Array:
        """Return all candidate pairs that differ in ``label`` and together cover both ``sides``.

        Pairs that share an ``earlier`` bucket are skipped because that bucket handles them.
        """
        return _find_pairs_by_tile(tiles, self._remaining)

    def _span(self, members: list[Member]) -> _Pairs:
        members.sort(key=attrgetter("unshared", "size", "node"))
        components: list[list[int]] = []
        for idx, member in enumerate(members):
            merged, unmerged = [], []
            for component in components:
                match_idx = next(
                    (i for i in component if self._passes(member, members[i])), None
                )
                if match_idx is None:
                    unmerged.append(component)
                else:
                    merged += component
                    yield member.node, members[match_idx].node, match_idx
            components = [*unmerged, [*merged, idx]]

    def _remaining(self, members: list[Member]) -> _Pairs:
        for idx, left in enumerate(members):
            for right in members[idx + 1 :]:
                if (
                    left.label != right.label
                    and left.sides | right.sides == 3
                    and self._passes(left, right)
                    and set(left.earlier).isdisjoint(right.earlier)
                ):
                    yield right.node, left.node, idx

    def _passes(self, left: Member, right: Member) -> bool:
        max_distance = (1 - 2 * self.matching_share) * (left.size + right.size)
        if abs(left.size - right.size) > max_distance:
            return False
        # XOR-folding a bitmap in half is equivalent to building it at half the width.
        diff_bits = left.bitmap ^ right.bitmap
        width = max(left.width, right.width)
        while width > left.width or width > right.width:
            width //= 2
            diff_bits = (diff_bits >> width) ^ (diff_bits & ((1 << width) - 1))
        return diff_bits.bit_count() <= max_distance


def _find_pairs_by_tile(
    tiles: pa.Array, find_pairs: Callable[[list[Member]], _Pairs]
) -> pa.Array:
    rows = tiles.flatten()
    columns = (
        column.to_numpy(zero_copy_only=False).tolist() for column in rows.flatten()
    )
    members = [Member(**dict(zip(rows.type.names, row))) for row in zip(*columns)]
    for member in members:
        member.bitmap, member.width = int.from_bytes(member.parity), 8 * len(
            member.parity
        )
    offsets = (tiles.offsets.to_numpy() - tiles.offsets[0].as_py()).tolist()
    pairs = [list(find_pairs(members[start:end])) for start, end in pairwise(offsets)]
    return pa.array(pairs, pa.list_(_PAIR_ARROW_TYPE))
