"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), on sequences of word hashes."""

from __future__ import annotations

from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from varve.llm.tasks import lengths_to_offsets
from varve.llm.words import RollingHash


class Tile(NamedTuple):
    """A contiguous span of words shared by an item and a text."""

    item_start: int
    text_start: int
    length: int


def find_greedy_tiles(
    item: np.ndarray, text: np.ndarray, min_length: int
) -> list[Tile]:
    """Find tiles of at least ``min_length`` words by repeatedly marking the longest unmarked common span.

    Tiles never overlap and may appear in any order in either sequence. Ties are broken by earliest position
    in the item, then in the text. The longest match length is found by binary search, comparing the hashes
    of all windows at each step, so that repetitive texts cost no more than others.
    """
    sequences = _TilingSequence(item), _TilingSequence(text)
    tiles, max_length = [], min(len(item), len(text))
    while length := _longest_match_length(*sequences, min_length, max_length):
        tiles += _mark_matches(*sequences, length)
        max_length = length - 1
    return tiles


class _TilingSequence:
    def __init__(self, words: np.ndarray):
        self.words = words
        self.hashes = RollingHash(words)
        self.marked = np.zeros(len(words), bool)

    def free_windows(self, length: int) -> tuple[list[int], list[int]]:
        """Return the start positions and hashes of the windows that contain no marked words."""
        n_marked = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(n_marked[length:] == n_marked[:-length])
        return starts.tolist(), self.hashes.between(starts, starts + length).tolist()

    def is_free(self, start: int, length: int) -> bool:
        # Checking the endpoints is enough: earlier tiles are at least this long, so none fits strictly inside.
        return not (self.marked[start] or self.marked[start + length - 1])


def _longest_match_length(
    item: _TilingSequence, text: _TilingSequence, low: int, high: int
) -> int:
    def has_match(length: int) -> bool:
        return not set(item.free_windows(length)[1]).isdisjoint(
            text.free_windows(length)[1]
        )

    if low > high or not has_match(low):
        return 0
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (mid, high) if has_match(mid) else (low, mid - 1)
    return low


def _mark_matches(
    item: _TilingSequence, text: _TilingSequence, length: int
) -> list[Tile]:
    text_starts_by_hash = defaultdict(deque)
    for start, window_hash in zip(*text.free_windows(length)):
        text_starts_by_hash[window_hash].append(start)
    tiles = []
    for item_start, window_hash in zip(*item.free_windows(length)):
        while text_starts_by_hash[window_hash] and item.is_free(item_start, length):
            text_start = text_starts_by_hash[window_hash].popleft()
            item_span = slice(item_start, item_start + length)
            text_span = slice(text_start, text_start + length)
            if text.is_free(text_start, length) and np.array_equal(
                item.words[item_span], text.words[text_span]
            ):
                item.marked[item_span] = text.marked[text_span] = True
                tiles.append(Tile(item_start, text_start, length))
    return tiles
