"""Word shingling, MinHash signatures and exact Jaccard similarity comparison."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa

from varve.llm.tasks import lengths_to_offsets, concat_ranges
from varve.llm.words import (
    WHITESPACE_SPLIT_TABLE,
    RollingHash,
    concat_utf8,
    mix64,
    split_words,
)

N_TOKENS = 128


def build_shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes in one flat array, plus each set's offsets.

    Words are split on ASCII whitespace and ASCII letters are lower-cased. A text with fewer than
    ``n_words`` words has one shingle, and a text without words has none.
    """
    words = split_words(*concat_utf8(texts), WHITESPACE_SPLIT_TABLE)
    word_counts = np.diff(words.bounds)
    n_shingles = np.maximum(word_counts - n_words + 1, word_counts > 0)
    starts = concat_ranges(words.bounds[:-1], n_shingles)
    ends = starts + np.repeat(np.minimum(word_counts, n_words), n_shingles)
    shingles = RollingHash(words.hashes).between(starts, ends)
    offsets = lengths_to_offsets(n_shingles)
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    is_new = shingles != np.roll(shingles, 1)
    is_new[offsets[:-1][n_shingles > 0]] = True
    return shingles[is_new], lengths_to_offsets(is_new)[offsets]


def compute_minhash_tokens(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute each set's MinHash signature: one 16-bit token for each of ``N_TOKENS`` permutations.

    The probability that two sets match on a token equals their Jaccard similarity.
    """
    non_empty = np.flatnonzero(np.diff(offsets))
    values = (shingles >> 32).astype(np.uint32)
    starts = offsets[non_empty]
    seeds = mix64(np.arange(1, N_TOKENS + 1, dtype=np.uint64))
    min_hashes = np.zeros((len(offsets) - 1, N_TOKENS), np.uint64)
    permuted = np.empty_like(values)
    for i, (mask, factor) in enumerate(
        zip(seeds.astype(np.uint32), (seeds >> 32).astype(np.uint32) | 1)
    ):
        np.multiply(np.bitwise_xor(values, mask, out=permuted), factor, out=permuted)
        min_hashes[non_empty, i] = np.minimum.reduceat(permuted, starts)
    return mix64(min_hashes).astype(np.uint16)


def merge_similar(
    differences: Sequence[np.ndarray],
    sizes: np.ndarray,
    labels: np.ndarray,
    probes: Sequence[int],
    threshold: Fraction,
) -> np.ndarray:
    """Compare each probe with all sets and return cluster labels, merged where Jaccard similarity meets ``threshold``.

    Each set is represented by its size and its symmetric difference from a shared reference set. Two sets
    have the same symmetric difference as their ``differences`` do, and those are small for near-duplicates.
    """
    lengths = np.array([len(difference) for difference in differences])
    shingles = np.concatenate(differences)
    order = np.argsort(shingles)
    shingles, set_indices = (
        shingles[order],
        np.repeat(np.arange(len(lengths)), lengths)[order],
    )
    labels = labels.copy()
    for probe in probes:
        in_other_cluster = labels != labels[probe]
        if not in_other_cluster.any():
            break
        starts, ends = (
            shingles.searchsorted(differences[probe], side)
            for side in ("left", "right")
        )
        n_shared = np.bincount(
            set_indices[concat_ranges(starts, ends - starts)], minlength=len(lengths)
        )
        n_different = lengths + lengths[probe] - 2 * n_shared
        n_total = sizes + sizes[probe]
        is_similar = (n_total - n_different) * threshold.denominator >= (
            n_total + n_different
        ) * threshold.numerator
        if (is_similar & in_other_cluster).any():
            labels[np.isin(labels, labels[is_similar])] = labels[is_similar].min()
    return labels
