"""Byte-level BPE encoding and decoding.

Text is split into pre-tokens: contractions and runs of letters, digits, other symbols or whitespace.
``varve.llm.merge_tree`` then applies the BPE merges once per distinct pre-token in each chunk.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce

from varve.llm.merge_tree import NO_SYMBOL, MergeTable
from varve.llm.rows import sanitize_text
from varve.llm.tasks import (
    lengths_to_offsets,
    iter_chunks,
    to_list_array,
    broadcast_model,
)

_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_SIGN, _LETTER, _DIGIT, _WHITE, _END = range(5)
_CLASS_PATTERNS = {_LETTER: r"\p{L}+", _DIGIT: r"\p{N}+", _WHITE: r"\s+"}
_PLANE_SIZE = 1 << 16
# Terminates each text in a chunk. This byte never occurs in valid UTF-8 and maps to no symbol.
_END_BYTE = b"\xff"
# Larger chunks have a higher share of duplicate pre-tokens, but working arrays take 20x the chunk size.
_CHUNK_BYTES = 2 << 20


class Vocabulary:
    """A byte-level BPE model loaded from a ``tokenizers`` JSON file.

    Files that require other features, such as a normaliser, are rejected. Truncation, padding and
    post-processing settings are ignored. ``tokenizers`` is only used to classify letters, digits and
    whitespace; pre-tokenization and merging are implemented here.
    """

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        merges = config["model"]["merges"]
        char_to_byte = _byte_alphabet()
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in merges]
        self._merges = MergeTable(
            [(vocab[a], vocab[b]) for a, b in pairs], [vocab[a + b] for a, b in pairs]
        )
        self._byte_ids = np.array(
            [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            np.int32,
        )
        self._byte_ids[ord(_END_BYTE)] = NO_SYMBOL
        self._class_of = _character_classes()
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        id_to_bytes = {
            i: bytes(map(char_to_byte.get, token))
            for token, i in vocab.items()
            if token not in self._added
        }
        id_to_bytes |= {i: token.encode() for token, i in self._added.items()}
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)], pa.binary()
        )

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token ids of each text. Literal occurrences of an added token map to its id."""
        split_texts = [self._added_pattern.split(text) for text in texts]
        plain_ids = iter(
            self._encode_plain([part for parts in split_texts for part in parts[0::2]])
        )

        def get_part_ids(index: int, part: str) -> np.ndarray:
            return np.int32([self._added[part]]) if index % 2 else next(plain_ids)

        return [
            np.concatenate([get_part_ids(*part) for part in enumerate(parts)])
            for parts in split_texts
        ]

    def decode(self, ids: np.ndarray) -> str:
        """Decode ids, skipping unknown ones. Invalid UTF-8, such as a truncated character, becomes U+FFFD."""
        tokens = self._spellings.take(ids[(ids >= 0) & (ids < len(self._spellings))])
        return (
            pc.binary_join(to_list_array(tokens, [0, len(tokens)]), b"")[0]
            .as_py()
            .decode(errors="replace")
        )

    def _encode_plain(self, texts: Sequence[str]) -> list[np.ndarray]:
        data = np.frombuffer(
            b"".join(text.encode() + _END_BYTE for text in texts), np.uint8
        )
        is_start = data & 0xC0 != 0x80
        is_start[is_start.copy()] = _find_pretoken_boundaries(texts, self._class_of)
        offsets = np.append(np.flatnonzero(is_start), len(data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        pretokens = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).dictionary_encode()

        dict_offsets = lengths_to_offsets(
            pc.binary_length(pretokens.dictionary).to_numpy()
        )
        symbols = self._byte_ids[
            np.frombuffer(pretokens.dictionary.buffers()[2], np.uint8, dict_offsets[-1])
        ]
        ids = to_list_array(*self._merges.apply(symbols, dict_offsets)).take(
            pretokens.indices
        )
        text_ends = ids.offsets.to_numpy()[:-1][data[offsets[:-1]] == ord(_END_BYTE)]
        return np.split(ids.values.to_numpy(), text_ends[:-1])


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, *, round_trip: bool = False
) -> DataFrame:
    """Tokenize each document in full, returning ``doc_id``, ``ids`` and ``n_tokens`` without a shuffle.

    Null or empty text yields no ids. Duplicate rows are each encoded, ``doc_id`` may be null, other
    columns are ignored, and empty input returns no rows.

    Args:
        round_trip: also return the decoded ``text``. Equivalent to calling ``decode``, but avoids
            a second Python worker per task.
    """
    broadcast_vocab = broadcast_model(docs_df.sparkSession, vocabulary)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_chunks(batch["text"], _CHUNK_BYTES)
        ):
            encoded = broadcast_vocab.value.encode(chunk["text"].to_pylist())
            n_tokens = np.array([len(ids) for ids in encoded], np.int64)
            columns = {
                "ids": to_list_array(
                    np.concatenate(encoded), lengths_to_offsets(n_tokens)
                ),
                "n_tokens": n_tokens,
            }
            if round_trip:
                columns["text"] = [broadcast_vocab.value.decode(ids) for ids in encoded]
            yield pa.record_batch({"doc_id": chunk["doc_id"], **columns})

    schema = f"doc_id {docs_df.schema['doc_id'].dataType.simpleString()}, ids array<int>, n_tokens long"
    texts_df = docs_df.select("doc_id", sanitize_text().alias("text"))
    return texts_df.mapInArrow(
        encode_batches, f"{schema}, text string" if round_trip else schema
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``text`` by decoding ``ids``. Null ids are skipped and null arrays yield empty text."""
    broadcast_vocab = broadcast_model(df.sparkSession, vocabulary)

    @arrow_udf("string")
    def decode_batch(sequences: pa.Array) -> pa.Array:
        texts = (
            broadcast_vocab.value.decode(ids.values.to_numpy()) for ids in sequences
        )
        return pa.array(texts, pa.string(), size=len(sequences))

    ids = coalesce(array_compact("ids"), array()).cast("array<int>")
    return df.withColumn("text", decode_batch(ids))


def _find_pretoken_boundaries(
    texts: Sequence[str], class_table: np.ndarray
) -> np.ndarray:
    """Return a mask of pre-token starts, with one entry per character and per text terminator."""
    code_points = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    classes = class_table[code_points]
    classes[np.cumsum([len(text) + 1 for text in texts]) - 1] = _END
    is_start = (classes != np.roll(classes, 1)) | (classes == _END)
    # Split the last whitespace character before a word from its run. If it is a space, attach it to the word.
    is_leading_ws = (classes == _WHITE) & (np.roll(classes, -1) < _WHITE)
    is_start = (is_start | is_leading_ws) & ~np.roll(
        is_leading_ws & (code_points == ord(" ")), 1
    )
    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    for contraction in _CONTRACTIONS:
        lookahead = code_points.take(
            apostrophes[:, None] + np.arange(len(contraction)), mode="clip"
        )
        matches = apostrophes[(lookahead == list(map(ord, contraction))).all(axis=1)]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True
    return is_start


def _character_classes() -> np.ndarray:
    """Classify every code point using ``tokenizers``, since regex engines differ in Unicode version."""
    # Import lazily: executors receive the precomputed table and do not need the library installed.
    from tokenizers import Regex
    from tokenizers.pre_tokenizers import Split

    matchers = {
        kind: Split(Regex(pattern), "removed", invert=True)
        for kind, pattern in _CLASS_PATTERNS.items()
    }
    classes = np.full(sys.maxunicode + 1, _SIGN, np.uint8)
    for offset in range(0, len(classes), _PLANE_SIZE):
        # Surrogates cannot be encoded as UTF-8, so replace them with question marks to preserve positions.
        plane = (
            "".join(map(chr, range(offset, offset + _PLANE_SIZE)))
            .encode(errors="replace")
            .decode()
        )
        for kind, matcher in matchers.items():
            for _, (start, end) in matcher.pre_tokenize_str(plane):
                classes[offset + start : offset + end] = kind
    return classes


def _byte_alphabet() -> dict[str, int]:
    """Map token characters to bytes. Printable bytes keep their code point; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("the tokenizer file does not describe plain byte-level BPE")
