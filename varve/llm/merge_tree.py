"""Apply BPE merges using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` stores ``rank * n + i`` for the pair starting at symbol ``i``, and each internal node stores the
minimum of its children, so the root identifies the leftmost pair with the lowest rank. Each merge updates
three leaves, and merging repeats until no pair has a rank. A piece of n symbols takes O(n log n) time.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

from varve.llm.tasks import lengths_to_offsets

NO_SYMBOL = -1

_NO_MERGE = 1 << 22
# Pieces shorter than one of these widths are merged in vectorised batches. Longer ones are too rare to benefit.
_BUCKET_WIDTHS = (4, 8, 16, 32, 64, 128, 256)


class MergeTable:
    """BPE merge rules: symbol pairs in rank order, and the merged symbol for each pair."""

    def __init__(self, pairs: Sequence[tuple[int, int]], merged: Sequence[int]):
        self._ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self._merged = np.array(merged, np.int32)
        self._packed_pairs = pd.Index(
            [left << 32 | right for left, right in self._ranks], np.int64
        )
        self._packed_ranks = np.array([*self._ranks.values(), _NO_MERGE], np.int32)

    def apply(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each piece ``symbols[bounds[i]:bounds[i + 1]]`` and return the new symbols and bounds."""
        symbols = symbols.copy()
        bucket_ids = np.searchsorted(_BUCKET_WIDTHS, np.diff(bounds), side="right")
        for bucket_id, width in enumerate(_BUCKET_WIDTHS):
            pieces = np.flatnonzero(bucket_ids == bucket_id)
            positions = bounds[pieces] + np.arange(width)[:, None]
            in_bounds = positions < bounds[pieces + 1]
            padded = np.full(positions.shape, NO_SYMBOL, np.int32)
            padded[in_bounds] = symbols[positions[in_bounds]]
            symbols[positions[in_bounds]] = self._merge_side_by_side(padded)[in_bounds]
        for piece in np.flatnonzero(bucket_ids == len(_BUCKET_WIDTHS)):
            piece_slice = slice(bounds[piece], bounds[piece + 1])
            symbols[piece_slice] = self._merge_alone(symbols[piece_slice])
        return (
            symbols[symbols != NO_SYMBOL],
            lengths_to_offsets(symbols != NO_SYMBOL)[bounds],
        )

    def _merge_side_by_side(self, symbols: np.ndarray) -> np.ndarray:
        """Merge a batch in vectorised steps. Each column is a piece that ends in padding and has its own tree."""
        n, n_pieces = symbols.shape
        leaves, pieces = np.arange(n, dtype=np.int32)[:, None], np.arange(n_pieces)
        tree = _build_segment_tree(
            self._ranks_of(symbols, np.roll(symbols, -1, axis=0)) * n + leaves
        )

        def update(leaf: np.ndarray, rank: np.ndarray | int) -> None:
            node, min_key = n + leaf, rank * n + leaf
            for _ in range(n.bit_length()):
                tree[node, pieces] = min_key
                node, min_key = node >> 1, np.minimum(min_key, tree[node ^ 1, pieces])

        next_pos, prev_pos = (
            np.tile((leaves + step) % n, n_pieces) for step in (1, -1)
        )
        while len(pieces := pieces[tree[1, pieces] < _NO_MERGE * n]):
            rank, left = np.divmod(tree[1, pieces], n)
            right = next_pos[left, pieces]
            before = prev_pos[left, pieces]
            after = next_pos[left, pieces] = next_pos[right, pieces]
            prev_pos[after, pieces] = left
            symbols[left, pieces], symbols[right, pieces] = (
                self._merged[rank],
                NO_SYMBOL,
            )
            update(right, _NO_MERGE)
            update(before, self._ranks_of(symbols[before, pieces], self._merged[rank]))
            update(left, self._ranks_of(self._merged[rank], symbols[after, pieces]))
        return symbols

    def _merge_alone(self, piece: np.ndarray) -> np.ndarray:
        """Merge a single piece.

        The tree and links use packed arrays because a piece may be an entire text, such as a gene sequence.
        """
        n = len(piece)
        padded = np.append(piece, np.int32(NO_SYMBOL))
        symbols = memoryview(padded)
        tree = memoryview(
            _build_segment_tree(
                self._ranks_of(piece, padded[1:]).astype(np.int64) * n + np.arange(n)
            )
        )
        next_pos, prev_pos = (
            memoryview(np.arange(n + 1, dtype=np.int32) + step) for step in (1, -1)
        )

        def update(leaf: int) -> None:
            rank = self._ranks.get((symbols[leaf], symbols[next_pos[leaf]]), _NO_MERGE)
            node, min_key = n + leaf, rank * n + leaf
            while node and tree[node] != min_key:
                tree[node] = min_key
                node, min_key = node >> 1, min(min_key, tree[node ^ 1])

        while tree[1] < _NO_MERGE * n:
            rank, left = divmod(tree[1], n)
            right = next_pos[left]
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            symbols[left], symbols[right] = self._merged.item(rank), NO_SYMBOL
            for leaf in (right, max(prev_pos[left], 0), left):
                update(leaf)
        return padded[:n]

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_indices = self._packed_pairs.get_indexer(
            (left.astype(np.int64) << 32 | right).ravel()
        )
        return self._packed_ranks[pair_indices].reshape(left.shape)


def _build_segment_tree(leaves: np.ndarray) -> np.ndarray:
    """Build a min segment tree along axis 0. Node 1 is the root, and node i has children 2i and 2i + 1."""
    tree = np.concatenate([np.zeros_like(leaves), leaves])
    end = len(leaves)
    while end > 1:
        start = (end + 1) // 2
        children = tree[2 * start : 2 * end]
        np.minimum(children[0::2], children[1::2], out=tree[start:end])
        end = start
    return tree
