"""Line-level features for the quality classifier, independent of any language's vocabulary."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from varve.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    RollingHash,
    Words,
    concat_utf8,
    split_words,
)

N_FEATURES = 14
N_LEVELS = 16

_SYMBOL, _LETTER, _CAPITAL, _DIGIT, _BLANK, _STOP, _PAUSE, _UNCOUNTED = range(8)
# A non-ASCII character counts as one letter, based on its UTF-8 leading byte.
_BYTES_BY_CLASS = {
    _LETTER: ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    _CAPITAL: ascii_uppercase.encode(),
    _DIGIT: digits.encode(),
    _BLANK: b" \t\v\f\r",
    _STOP: b".?!",
    _PAUSE: b",;:'\"()-",
    _UNCOUNTED: b"\n" + bytes(range(0x80, 0xC0)),
}
_CLASS_BY_BYTE = bytes(
    next((kind for kind in _BYTES_BY_CLASS if byte in _BYTES_BY_CLASS[kind]), _SYMBOL)
    for byte in range(256)
)
_SHORT_WORD_BYTES = 3
_PHRASE_WORDS = 4


class LineFeatures(NamedTuple):
    """Per-line features for a chunk. Text ``i`` spans lines ``bounds[i]:bounds[i + 1]`` (at least one)."""

    features: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Split texts on newlines and quantize each line's features to levels 0 to ``N_LEVELS - 1``.

    Lengths are in characters, and are 0 for whitespace-only lines.
    """
    data, text_bounds = concat_utf8(pc.replace_substring(texts, "\r\n", "\n"))
    classes = np.frombuffer(data.translate(_CLASS_BY_BYTE), np.uint8)
    line_offsets = np.append(
        0, np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n")) + 1
    )
    n_lines = len(line_offsets) - 1
    bounds = np.searchsorted(line_offsets, text_bounds)
    bin_indices = np.repeat(np.arange(n_lines) * 8, np.diff(line_offsets)) + classes
    counts = np.bincount(bin_indices, minlength=n_lines * 8).reshape(n_lines, 8).T
    n_chars = counts[:_UNCOUNTED].sum(axis=0)

    words = split_words(data, text_bounds, PUNCTUATION_SPLIT_TABLE)
    n_words = np.diff(np.searchsorted(words.starts, line_offsets))
    line_indices = np.repeat(np.arange(n_lines), n_words)
    word_bytes = words.ends - words.starts

    def sum_per_line(values: np.ndarray) -> np.ndarray:
        return np.bincount(line_indices, values, n_lines)

    levels = [
        np.log2(n_chars + 1),
        *[
            _quantize_ratio(counts[kind], n_chars)
            for kind in (_SYMBOL, _CAPITAL, _DIGIT, _BLANK, _STOP, _PAUSE)
        ],
        classes[line_offsets[:-1]] == _CAPITAL,
        (n_chars > 0) & (classes[line_offsets[1:] - 2] == _STOP),
        sum_per_line(word_bytes) / np.maximum(n_words, 1),
        _quantize_ratio(sum_per_line(word_bytes <= _SHORT_WORD_BYTES), n_words),
        _quantize_ratio(
            sum_per_line(_repeats_previous_word(words, line_indices)), n_words
        ),
        _quantize_ratio(sum_per_line(_starts_repeated_phrase(words)), n_words),
        np.repeat(2 * np.log2(np.diff(words.bounds) + 1), np.diff(bounds)),
    ]
    features = np.minimum(np.column_stack(levels), N_LEVELS - 1).astype(np.uint8)
    return LineFeatures(
        features, np.where(n_chars > counts[_BLANK], n_chars, 0), bounds
    )


def _quantize_ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Map a ratio to a level on a square-root scale, which has finer resolution near zero."""
    return np.sqrt(count / np.maximum(total, 1)) * N_LEVELS


def _repeats_previous_word(words: Words, line_indices: np.ndarray) -> np.ndarray:
    return (words.hashes == np.roll(words.hashes, 1)) & (
        np.diff(line_indices, prepend=-1) == 0
    )


def _starts_repeated_phrase(words: Words) -> np.ndarray:
    """Return a mask of the words that start an n-gram occurring elsewhere in the same text."""
    ngrams = RollingHash(words.hashes).windows(_PHRASE_WORDS)
    is_repeated = np.zeros(len(words.hashes), bool)
    for start, end in zip(words.bounds, words.bounds[1:] - _PHRASE_WORDS + 1):
        text_ngrams = ngrams[start : max(start, end)]
        sorted_ngrams = np.sort(text_ngrams)
        duplicates = sorted_ngrams[1:][sorted_ngrams[1:] == sorted_ngrams[:-1]]
        if len(duplicates):
            is_repeated[start:end] = (
                duplicates.take(duplicates.searchsorted(text_ngrams), mode="clip")
                == text_ngrams
            )
    return is_repeated
