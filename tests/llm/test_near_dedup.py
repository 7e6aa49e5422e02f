from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import udf

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_rows,
    make_documents_df,
    edited,
    make_prose,
    words,
)
from varve.llm import clusters, near_dedup
from varve.llm.chosen_path import LEVELS_PER_PASS, Forest
from varve.llm.near_dedup import SimilarityConfig, drop_near_copies, find_near_copies
from varve.llm.shingles import compute_minhash_tokens, build_shingle_sets


def assert_equals_brute_force(spark, texts, threshold_pct):
    actual = find_near_copies(
        make_documents_df(spark, enumerate(texts)),
        SimilarityConfig(threshold_pct / 100),
    ).collect()
    expected = brute_force.find_near_duplicates(dict(enumerate(texts)), threshold_pct)
    assert {
        row.doc_id: (row.n_shingles, row.component_id) for row in actual
    } == expected
    assert all(row.kept == (row.doc_id == row.component_id) for row in actual)
    return expected


@given(st.lists(st.text("aAbÉé \n\u00a0", max_size=30), min_size=1))
def test_hashed_shingle_overlaps_match_brute_force(texts):
    hashes, offsets = build_shingle_sets(pa.array(texts), 5)
    actual = [set(doc_hashes) for doc_hashes in np.split(hashes, offsets[1:-1])]
    expected = list(map(brute_force.shingles, texts))
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@pytest.mark.parametrize("recall", [0.9, 0.99])
def test_achieves_target_recall_at_similarity_threshold(recall):
    forest, n_pairs = Forest(0.8, recall), 3000
    shingles = np.random.default_rng(1).integers(0, 2**64, (n_pairs, 100), np.uint64)
    offsets = np.arange(n_pairs + 1) * 90
    signatures = [
        compute_minhash_tokens(side.ravel(), offsets)
        for side in (shingles[:, 10:], shingles[:, :90])
    ]
    pair_ids = np.repeat(np.arange(n_pairs), forest.n_trees)
    roots = np.tile(np.arange(1, forest.n_trees + 1, dtype=np.uint64), n_pairs)
    depth = forest.n_passes * LEVELS_PER_PASS
    left, right = (
        set(zip(*forest.descend(tokens, pair_ids, roots, depth)))
        for tokens in signatures
    )
    meets_min_agreement = (signatures[0] == signatures[1]).sum(
        axis=1
    ) >= forest.min_agreement
    assert (
        meets_min_agreement[list({pair_id for pair_id, _ in left & right})].sum()
        >= recall * n_pairs - 15
    )


@pytest.mark.parametrize("percent", [80, 85])
def test_connected_components_match_brute_force(spark, percent):
    chain_words = words("chain", 400)
    texts = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        edited(words(seed, 90), (seed, i), i % 4)
        for seed in range(25)
        for i in range(6)
    ]
    threshold_words = words("threshold", 104)
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[: percent + 4]),
        " ".join(threshold_words[-percent - 3 :]),
    ]
    texts += ["One two", "one\nTWO", "one two one", "É", "é", "x " * 5, "x " * 50]
    expected = assert_equals_brute_force(spark, texts, percent)
    assert [expected[i][1] for i in (49, 200, 201, 202)] == [0, 200, 200, 202]


def test_splitting_large_cluster_into_blocks_preserves_connectivity(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(clusters, "TEXTS_PER_BLOCK", 16)
    monkeypatch.setattr(clusters, "DIFFERENCES_PER_BLOCK", 64)
    monkeypatch.setattr(clusters, "UNPRUNED_BLOCKS", 2)
    base_words = words("base", 150)
    variants = [edited(base_words, i, 1 + i % 5) for i in range(500)]
    second_order_variants = [
        edited(text.split(), f"again{i}", 1) for i, text in enumerate(variants[:100])
    ]
    templated_texts = [" ".join(base_words + words(("own", i), 40)) for i in range(100)]
    texts = [*variants, *second_order_variants, *templated_texts, *variants[:1] * 300]
    expected = assert_equals_brute_force(spark, texts, 85)
    assert 200 < len({component for _, component in expected.values()}) < 500


def test_splitting_shared_passage_buckets_preserves_near_duplicate_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "Forest", partial(Forest, leaf_size=4))
    originals = [words("passage", 40) + words(i, 60) for i in range(150)]
    texts = [
        edited(original, i, n_edits)
        for i, original in enumerate(originals)
        for n_edits in (0, 1)
    ]
    expected = assert_equals_brute_force(spark, texts, 85)
    assert len({component for _, component in expected.values()}) == 150


def test_handles_edge_case_rows(spark):
    docs = make_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (7, make_prose("no id") + " end"),
            (2000, make_prose("long", 11_900)),
        ],
    )
    assert count_rows(find_near_copies(docs), "doc_id", "component_id", "kept") == {
        **{(doc_id, doc_id, True): 1 for doc_id in (7, 1001, 1002, 1003, 1005, None)},
        (None, 7, False): 1,
        (1004, 1004, True): 3,
        (2000, 1005, False): 1,
    }
    deduped_df = drop_near_copies(docs)
    assert deduped_df.columns == docs.columns
    assert count_rows(deduped_df, "doc_id") == {
        (i,): 1 for i in (7, 1001, 1002, 1003, 1005, None)
    } | {(1004,): 2}


def test_task_retries_do_not_change_results(spark):
    @udf("boolean", useArrow=False)
    def inject_task_failure(doc_id: int) -> bool:
        if doc_id % 20 == 19 and TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")
        return True

    texts = {i: edited(words(i % 10, 90), i, i % 3) for i in range(60)}
    result_df = find_near_copies(
        make_documents_df(spark, texts.items()).filter(
            inject_task_failure.asNondeterministic()("doc_id")
        )
    )
    assert {
        row.doc_id: row[1:3] for row in result_df.collect()
    } == brute_force.find_near_duplicates(texts, 80)


def test_empty_input_returns_no_rows(spark):
    assert find_near_copies(make_documents_df(spark, [])).collect() == []
