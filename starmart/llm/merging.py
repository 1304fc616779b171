"""Apply BPE merges using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` of a piece's tree stores ``rank * width + i`` for the pair starting at position ``i``.
Internal nodes store the minimum of their children, so the root gives the leftmost lowest-rank pair.
Each merge updates three leaves, so a piece of ``n`` bytes takes ``O(n log n)`` steps.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

# Tombstone for a position whose symbol has been merged into its left neighbour.
MERGED_MARKER = -1

_NO_MERGE = 2**62
# Below this many trees, processing them one by one is faster than vectorising.
_MIN_FOREST_SIZE = 24
# Sized so that a forest (a batch of trees) fits in the CPU cache.
_LEAVES_PER_FOREST = 2**15


class MergeRules:
    """A vocabulary's BPE merge rules, as ``(left, right, merged)`` symbols in rank order."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]):
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(rules)
        }
        self._merged = np.array([merged for *_, merged in rules], np.int64)
        pairs = sorted(self._ranks)
        self._sorted_pairs = np.array(
            [left << 32 | right for left, right in pairs] + [_NO_MERGE]
        )
        self._sorted_ranks = np.array([self._ranks[pair] for pair in pairs] + [0])

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        """Merge symbols in place in each piece delimited by ``offsets`` until no rule applies."""
        starts, lengths = offsets[:-1], np.diff(offsets)
        depths = np.ceil(np.log2(lengths)).astype(int)
        for depth in np.unique(depths[depths > 0]).tolist():
            piece_ids = np.flatnonzero(depths == depth)
            batch_size = max(1, _LEAVES_PER_FOREST >> depth)
            for batch in np.split(
                piece_ids, range(batch_size, len(piece_ids), batch_size)
            ):
                if len(batch) >= _MIN_FOREST_SIZE:
                    self._merge_forest(symbols, starts[batch], lengths[batch], depth)
                    continue
                for start, end in zip(starts[batch], offsets[batch + 1]):
                    symbols[start:end] = self._merge_piece(
                        symbols[start:end].tolist(), 2**depth
                    )

    def _merge_piece(self, symbols: list[int], width: int) -> list[int]:
        tree = [_NO_MERGE] * (2 * width)

        def update(position: int, pair: tuple[int, int] | None) -> None:
            node = width + position
            rank = self._ranks.get(pair)
            min_value = _NO_MERGE if rank is None else rank * width + position
            while node and tree[node] != min_value:
                tree[node] = min_value
                min_value = min(min_value, tree[node ^ 1])
                node >>= 1

        for position, pair in enumerate(pairwise(symbols)):
            update(position, pair)
        # Active positions form a doubly linked list; the trailing sentinel never merges.
        tokens = [*symbols, MERGED_MARKER]
        prev_idx = list(range(-1, len(symbols)))
        next_idx = list(range(1, len(tokens)))
        while tree[1] != _NO_MERGE:
            rank, position = divmod(tree[1], width)
            right = next_idx[position]
            predecessor = prev_idx[position]
            successor = next_idx[right]
            tokens[position], tokens[right] = int(self._merged[rank]), MERGED_MARKER
            next_idx[position], prev_idx[successor] = successor, position
            update(right, None)
            update(position, (tokens[position], tokens[successor]))
            if predecessor >= 0:
                update(predecessor, (tokens[predecessor], tokens[position]))
        return tokens[:-1]

    def _merge_forest(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, depth: int
    ) -> None:
        """Run a vectorised ``_merge_piece`` on trees of equal depth, one merge per tree per step.

        Each piece occupies a row of ``2 * width`` slots. Symbols use the same indices as their
        leaves, so the slots on either side are padding and merges cannot cross pieces.
        """
        width = 2**depth
        rows, positions = np.nonzero(np.arange(width) < lengths[:, None])
        source_idx = starts[rows] + positions
        slots = (2 * rows + 1) * width + positions
        tokens = np.full(2 * width * len(starts) + 1, MERGED_MARKER)
        tokens[slots] = symbols[source_idx]
        prev_idx = np.arange(-1, len(tokens) - 1)
        next_idx = np.arange(1, len(tokens) + 1)

        def compute_leaves(slots: np.ndarray) -> np.ndarray:
            pairs = tokens[slots] << 32 | tokens[next_idx[slots]]
            rule_idx = np.searchsorted(self._sorted_pairs, pairs)
            leaf_values = self._sorted_ranks[rule_idx] << depth | slots & (width - 1)
            return np.where(
                self._sorted_pairs[rule_idx] == pairs, leaf_values, _NO_MERGE
            )

        tree = np.full(len(tokens) - 1, _NO_MERGE)
        tree[slots] = compute_leaves(slots)
        forest = tree.reshape(-1, 2 * width)
        for level_start in (2**level for level in reversed(range(depth))):
            children = forest[:, 2 * level_start : 4 * level_start]
            forest[:, level_start : 2 * level_start] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        tree_offsets = np.arange(0, len(tree), 2 * width)
        while len(tree_offsets := tree_offsets[tree[tree_offsets + 1] != _NO_MERGE]):
            roots = tree[tree_offsets + 1]
            left = tree_offsets + width + (roots & (width - 1))
            right = next_idx[left]
            successor = next_idx[right]
            tokens[left], tokens[right] = self._merged[roots >> depth], MERGED_MARKER
            next_idx[left], prev_idx[successor] = successor, left
            changed = np.stack(
                [np.maximum(prev_idx[left], tree_offsets + width), left, right]
            )
            tree[changed[:2]], tree[right] = compute_leaves(changed[:2]), _NO_MERGE
            for _ in range(depth):
                min_values = np.minimum(tree[changed], tree[changed ^ 1])
                changed = (changed + tree_offsets) >> 1
                tree[changed] = min_values
        symbols[source_idx] = tokens[slots]
