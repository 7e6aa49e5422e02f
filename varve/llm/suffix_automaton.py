"""Suffix automaton construction and vectorized greedy parsing of texts against an automaton."""

from __future__ import annotations

import numpy as np

from varve.llm.tasks import concat_ranges

# Texts are parsed in parallel in segments of this many bytes, so that a long text does not become a straggler.
# Phrases cannot cross segment boundaries, which adds at most one phrase per segment for any automaton.
SEGMENT_BYTES = 1024

EDGE_DTYPE = np.dtype([("source", np.int32), ("byte", np.uint8), ("target", np.int32)])


def build_automaton(text: bytes) -> np.ndarray:
    """Build the suffix automaton of ``text``, rooted at state 0, and return its edges (at most three per byte)."""
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0
    for byte in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][byte]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    return np.array(
        [
            (source, *edge)
            for source, edges in enumerate(transitions)
            for edge in edges.items()
        ],
        EDGE_DTYPE,
    )


class CrossParser:
    """Vectorized parser that advances every segment of every text by one byte per array operation."""

    def __init__(self, data: np.ndarray, text_offsets: np.ndarray):
        n_segments = -(-np.diff(text_offsets) // SEGMENT_BYTES)
        text_indices = np.repeat(np.arange(len(n_segments)), n_segments)
        starts = (
            text_offsets[text_indices] + concat_ranges(0, n_segments) * SEGMENT_BYTES
        )
        lengths = np.minimum(text_offsets[text_indices + 1] - starts, SEGMENT_BYTES)
        longest_first = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[longest_first], lengths[longest_first]
        n_active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        self._n_texts = len(n_segments)
        self._owners = text_indices[longest_first]
        self._steps = [data[starts[:n] + offset] for offset, n in enumerate(n_active)]

    def count_phrases(self, edges: np.ndarray) -> np.ndarray:
        """Count the phrases in a greedy longest-match parse of each text against the automaton.

        A byte that does not occur in the automaton counts as a separate phrase.
        """
        byte_to_column, table, start_state = _build_transition_table(edges)
        states = np.full(len(self._owners), start_state)
        phrase_counts = np.zeros(len(self._owners), np.int32)
        for step_bytes in self._steps:
            entries = table.take(
                states[: len(step_bytes)] + byte_to_column.take(step_bytes)
            )
            phrase_counts[: len(step_bytes)] += entries & 1
            states = entries >> 1
        return np.bincount(self._owners, phrase_counts, self._n_texts)


def _build_transition_table(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Build a dense table where each entry is twice the next state's offset, plus 1 if the byte starts a phrase.

    The last state is a sentinel with no edges. Parsing starts there and returns there after an unknown byte.
    """
    in_alphabet = np.bincount(edges["byte"], minlength=256) > 0
    byte_to_column = np.cumsum(in_alphabet) * in_alphabet
    width = int(in_alphabet.sum()) + 1
    sentinel_state = int(edges["target"].max(initial=0)) + 1
    columns = byte_to_column[edges["byte"]]
    entries = edges["target"] * (2 * width)
    restart_row = np.full(width, 2 * width * sentinel_state + 1, np.int32)
    from_root = edges["source"] == 0
    restart_row[columns[from_root]] = entries[from_root] + 1
    table = np.tile(restart_row, sentinel_state + 1)
    table[edges["source"] * width + columns] = entries
    return byte_to_column, table, sentinel_state * width
