"""Tokenize a chunk of texts into hashed words and compute rolling hashes over word spans."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, whitespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from varve.llm.tasks import lengths_to_offsets

# Byte translation tables for ``split_words``. Both lowercase ASCII letters and map delimiters to spaces.
WHITESPACE_SPLIT_TABLE = bytes.maketrans(
    (ascii_uppercase + whitespace).encode(),
    (ascii_lowercase + " " * len(whitespace)).encode(),
)
PUNCTUATION_SPLIT_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """A tokenized chunk. Text ``i`` has words ``bounds[i]:bounds[i + 1]``; starts and ends are byte offsets."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts as newline-terminated UTF-8 and return the bytes and text offsets."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return b"\n".join([*encoded, b""]), lengths_to_offsets(
        pc.binary_length(texts).to_numpy() + 1
    )


def normalize_unicode(texts: pa.Array) -> pa.Array:
    """Lowercase all scripts and replace non-ASCII punctuation with spaces, preserving code point offsets."""
    return pc.utf8_lower(
        pc.replace_substring_regex(texts, r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " ")
    )


def split_words(
    data: bytes, text_offsets: np.ndarray, translation_table: bytes
) -> Words:
    """Split the output of ``concat_utf8`` into words. A word has the same 64-bit hash in every chunk."""
    normalized = data.translate(translation_table)
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(normalized, np.uint8) != ord(" "), prepend=False)
    )
    starts, ends = boundaries[0::2], boundaries[1::2]
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(normalized.translate(None, b" ")),
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return Words(
        hashes[words.indices.to_numpy()],
        starts,
        ends,
        np.searchsorted(starts, text_offsets),
    )


class RollingHash:
    """Constant-time Karp-Rabin hashing, modulo 2**64, of any span in a sequence of word hashes."""

    def __init__(self, words: np.ndarray):
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(
            words * np.cumprod(np.full(len(words), _HASH_BASE, np.uint64)),
            out=self._sums[1:],
        )
        self._shifts = np.cumprod(
            np.full(len(words) + 1, _HASH_BASE_INVERSE, np.uint64)
        )

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the hash of each ``start:end`` span."""
        return (self._sums[ends] - self._sums[starts]) * self._shifts[starts]

    def windows(self, length: int) -> np.ndarray:
        """Return the hashes of all sliding windows of ``length`` words, indexed by start position."""
        return self.between(slice(None, -length), slice(length, None))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom bijection on 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
