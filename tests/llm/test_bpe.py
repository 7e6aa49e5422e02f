import json
import os
import random
import tracemalloc
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from varve.llm.bpe import Vocabulary, decode, encode
from varve.llm.merge_tree import MergeTable
from varve.llm.queries import TOKENIZER_FILE
from varve.llm.tasks import lengths_to_offsets

FRAGMENTS = st.characters(exclude_categories=["Cs"]) | st.sampled_from(
    [" ", "\n", "'", "'re", "'ve", "'t", "'m", "'d", "the", "1", "<|endoftext|>"]
)
EDGE_CASE_TEXTS = [
    "it's  we'll I'M 'tis   \n\n x \t",
    "a<|endoftext|> b <|endoftext|><|endoftext|<|endoftext|>",
    "naïve 日本語 👩‍👩‍👧 e\u0301 \u00a0\u2003\x1c\x85\x00 ½ ٣",
    "a" * 50_001,
    "".join(random.Random(1).choices("etaoin", k=50_000)),
]


@pytest.fixture(scope="module")
def path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE


@pytest.fixture(scope="module")
def vocabulary(path):
    return Vocabulary(path)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(str(path))


@settings(deadline=None)
@given(st.lists(st.integers(0, 20) | st.integers(250, 300), max_size=6), st.integers())
def test_merge_tree_matches_leftmost_lowest_rank_scan(lengths, seed):
    rng = random.Random(seed)
    pairs = rng.sample([(a, b) for a in range(6) for b in range(6)], 15)
    ranks = {pair: rank for rank, pair in enumerate(pairs)}
    merged_ids = [rng.randrange(6) for _ in pairs]
    pretokens = [rng.choices(range(3), k=length) for length in lengths]
    symbols, offsets = MergeTable(pairs, merged_ids).apply(
        np.int32(sum(pretokens, [])), lengths_to_offsets(lengths)
    )
    for pretoken in pretokens:
        while candidates := [
            (ranks[pair], i)
            for i, pair in enumerate(zip(pretoken, pretoken[1:]))
            if pair in ranks
        ]:
            rank, i = min(candidates)
            pretoken[i : i + 2] = [merged_ids[rank]]
    assert [
        symbols[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == pretokens


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.lists(FRAGMENTS).map("".join), min_size=1))
def test_encode_matches_tokenizers_library(vocabulary, library, texts):
    assert [ids.tolist() for ids in vocabulary.encode(texts)] == [
        library.encode(text).ids for text in texts
    ]


def test_pretoken_boundaries_match_library_on_short_texts(vocabulary, library):
    texts = [
        "".join(chars) for n in range(6) for chars in product(" \n'sl1.", repeat=n)
    ]
    expected = [encoded.ids for encoded in library.encode_batch(texts)]
    assert [ids.tolist() for ids in vocabulary.encode(texts)] == expected


def test_peak_memory_is_bounded_for_single_long_pretoken(vocabulary, library):
    text = "".join(random.Random(1).choices("ACGT", k=20_000))
    vocabulary.encode(["lookup tables are built on first use"])
    tracemalloc.start()
    [ids] = vocabulary.encode([text])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert ids.tolist() == library.encode(text).ids
    assert peak_bytes < 64 * len(text)


def test_recent_unicode_letters_and_digits_match_library(vocabulary, library):
    # The apostrophe starts a contraction unless it follows a symbol, which reveals the character's class.
    texts = [
        "".join(f"{chr(start + i)}'s\n" for i in range(256))
        for start in range(0x10000, 0x40000, 256)
    ]
    results = zip(texts, vocabulary.encode(texts), library.encode_batch(texts))
    assert [
        hex(ord(text[0]))
        for text, ids, expected in results
        if ids.tolist() != expected.ids
    ] == []


def test_documents_round_trip_without_truncation(spark, vocabulary, library):
    rows = [*enumerate(EDGE_CASE_TEXTS), *EDGE_CASE_ROWS]
    docs = make_documents_df(spark, rows)
    expected_ids = [library.encode(text or "").ids for _, text in rows]
    expected = [
        (doc_id, ids, len(ids), text or "")
        for (doc_id, text), ids in zip(rows, expected_ids)
    ]
    for result_df in (
        decode(encode(docs, vocabulary), vocabulary),
        encode(docs, vocabulary, round_trip=True),
    ):
        assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
            expected, key=repr
        )


def test_decode_matches_library_for_unknown_ids_and_truncated_characters(
    spark, vocabulary, library
):
    truncated_ids = library.encode("日本 ok").ids[1:]
    sequences = [(truncated_ids, 0), ([64, 99_999, None, -1, 65], 1), (None, 2)]
    encoded_df = spark.createDataFrame(sequences, "ids array<long>, text int")
    assert [row.text for row in decode(encoded_df, vocabulary).collect()] == [
        library.decode(truncated_ids),
        "ab",
        "",
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        decode(encode(make_documents_df(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_rejects_unsupported_tokenizer(path, tmp_path):
    unsupported_path = tmp_path / "other.json"
    unsupported_path.write_text(
        json.dumps(json.loads(path.read_text()) | {"normalizer": {"type": "NFC"}})
    )
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(unsupported_path)
