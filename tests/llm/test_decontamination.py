import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_rows,
    make_documents_df,
    make_prose,
    table,
    words,
)
from varve.llm import decontamination
from varve.llm.decontamination import drop_contaminated, find_leaks
from varve.llm.tiling import find_greedy_tiles
from varve.llm.words import mix64

BENCHMARK_ITEM = words("item", 30)
SEQUENCES = st.lists(st.integers(1, 3), max_size=25)


def make_benchmark_df(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


@settings(max_examples=300, deadline=None)
@given(SEQUENCES, SEQUENCES, st.integers(1, 4))
def test_greedy_tiles_match_brute_force(item, text, min_match):
    hashed = (mix64(np.array(sequence, np.uint64)) for sequence in (item, text))
    assert find_greedy_tiles(*hashed, min_match) == brute_force.greedy_string_tiling(
        item, text, min_match
    )


def test_finds_spans_of_reordered_and_reformatted_item(spark):
    parts = [
        " ".join(BENCHMARK_ITEM[20:]).upper(),
        ",\n".join(BENCHMARK_ITEM[:10]),
        "\u00a0".join(BENCHMARK_ITEM[10:20]),
    ]
    text = f"Él 😀 dijo «{parts[0]}» xx {parts[1]}. yy {parts[2]}"
    docs = make_documents_df(
        spark,
        [
            (1, text),
            (2, " ".join(BENCHMARK_ITEM[:14])),
            (3, " ".join(BENCHMARK_ITEM[:8] * 9)),
        ],
    )
    leaks_by_doc = dict(
        find_leaks(
            docs, make_benchmark_df(spark, [(7, " ".join(BENCHMARK_ITEM))])
        ).collect()
    )
    [leak] = leaks_by_doc[1]
    assert (leak.item_id, leak.coverage) == (7, 1)
    assert [text[start:end] for start, end in leak.spans] == parts
    assert leaks_by_doc[2] == leaks_by_doc[3] == []


@pytest.mark.parametrize("crowded", [False, True])
def test_finds_all_pairs_meeting_coverage_threshold(
    spark, monkeypatch, request, crowded
):
    if crowded:
        request.getfixturevalue("without_broadcasts")
        monkeypatch.setattr(decontamination, "MAX_BITMAP_BITS", 64)
        monkeypatch.setattr(decontamination, "ITEM_WORDS_PER_GROUP", 30)
    rng = random.Random(3)
    common_prefix = "which of the following is true".split()
    items = [common_prefix + words(i, rng.randint(0, 20)) for i in range(8)]

    def sample_fragment() -> list[str]:
        return rng.choice(items)[rng.randint(0, 10) :][: rng.randint(2, 12)] + words(
            rng.random(), 2
        )

    texts = [
        " ".join(word for _ in range(4) for word in sample_fragment())
        for _ in range(80)
    ]
    items = [" ".join(item) for item in items]
    actual = find_leaks(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, enumerate(items)),
    ).collect()
    coverage_by_pair = {
        (d, i): brute_force.coverage(items[i], texts[d])
        for d in range(80)
        for i in range(8)
    }
    expected = {
        pair: coverage for pair, coverage in coverage_by_pair.items() if coverage >= 0.5
    }
    assert {
        (row.doc_id, leak.item_id): leak.coverage
        for row in actual
        for leak in row.leaks
    } == expected
    assert 10 < len(expected) < 300


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = " ".join(BENCHMARK_ITEM)
    benchmark_df = make_benchmark_df(
        spark, [*[(i, item) for i in (2, 2, 1, None)], (3, None), (4, ""), (5, "ba de")]
    )
    contaminated_rows = [
        (1, item),
        (1, item),
        (None, item),
        (1004, make_prose(1, 12_000) + " " + item),
    ]
    docs = make_documents_df(spark, [*EDGE_CASE_ROWS, *contaminated_rows])
    actual = [
        (row.doc_id, [leak.item_id for leak in row.leaks])
        for row in find_leaks(docs, benchmark_df).collect()
    ]
    assert len(actual) == len(EDGE_CASE_ROWS) + 4
    flagged = sorted((row for row in actual if row[1]), key=str)
    assert flagged == [(i, [None, 1, 2]) for i in (1, 1, 1004, None)]
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert count_rows(clean_df, "doc_id", "text") == count_rows(
        make_documents_df(spark, EDGE_CASE_ROWS), "doc_id", "text"
    )


def test_handles_empty_tables(spark):
    assert (
        find_leaks(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, make_prose(1))])
        ).collect()
        == []
    )
    assert find_leaks(
        make_documents_df(spark, [(1, make_prose(1))]), make_benchmark_df(spark, [])
    ).collect() == [(1, [])]
