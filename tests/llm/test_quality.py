from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_rows,
    make_documents_df,
    make_low_quality_text,
    make_prose,
    table,
)
from varve.llm.crf import fit_crf, forward_backward
from varve.llm.line_features import N_FEATURES, extract_line_features
from varve.llm.quality import drop_low_quality, train_quality_model, score_quality


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), quality=pa.int32())


@pytest.fixture(scope="module")
def examples(spark):
    docs_df = make_documents_df(
        spark,
        [
            *[
                (i, make_prose(i) if i % 4 else make_low_quality_text(i))
                for i in range(200)
            ],
            *EDGE_CASE_ROWS,
        ],
    )
    edge_case_labels = [
        (None, 1),
        (3, None),
        (1001, 0),
        (1004, 1),
        (1004, 1),
        (1005, 1),
        (5555, 0),
    ]
    return docs_df, make_labels_df(
        spark, [*[(i, int(i % 4 > 0)) for i in range(200)], *edge_case_labels]
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_quality_model(*examples)


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    bounds = np.array([0, 1, 8, 10, 15])
    emissions = rng.normal(0, 2, 15)
    transitions = rng.normal(0, 2, (2, 2))
    marginals = []
    transition_counts = np.zeros((2, 2))
    log_partition = 0
    for doc_emissions in np.split(emissions, bounds[1:-1]):
        paths = np.array(list(product([0, 1], repeat=len(doc_emissions))))
        weights = np.exp(
            paths @ doc_emissions + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        log_partition += np.log(weights.sum())
        marginals += list(weights @ paths / weights.sum())
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            weights[:, None] / weights.sum(),
        )
    for actual, expected in zip(
        forward_backward(emissions, transitions, bounds),
        (marginals, transition_counts, log_partition),
    ):
        assert actual == pytest.approx(expected)


def test_crf_infers_ambiguous_line_label_from_neighbours():
    sequences = [[9, 9, 5, 9, 9], [1, 1, 5, 1, 1]] * 20
    features = np.repeat(
        np.array(sequences, np.uint8).reshape(-1, 1), N_FEATURES, axis=1
    )
    bounds = np.arange(0, 201, 5)
    marginals = fit_crf(features, np.repeat([1, 0] * 20, 5), bounds).marginals(
        features, bounds
    )
    assert marginals[2] > 0.9 and marginals[7] < 0.1


def test_features_are_independent_of_other_texts_in_batch():
    texts = [
        "",
        "a",
        make_prose(1),
        "a b",
        make_low_quality_text(1),
        "x\r\n\ny é\n",
        make_low_quality_text(2),
        "a a a a a a",
    ]
    unbatched_features = np.vstack(
        [extract_line_features(pa.array([text])).features for text in texts]
    )
    assert (extract_line_features(pa.array(texts)).features == unbatched_features).all()


def test_classifies_held_out_documents_correctly(spark, model):
    docs_df = make_documents_df(
        spark,
        [
            (i, make_prose(i) if i % 2 else make_low_quality_text(i))
            for i in range(300, 400)
        ],
    )
    assert all(
        (row.score >= 0.3) == row.doc_id % 2
        for row in score_quality(docs_df, model).collect()
    )


def test_mixed_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    lines = [
        *make_prose("a", 6).split("\n"),
        *make_low_quality_text(900, 12).split("\n"),
        *make_prose("b", 6).split("\n"),
    ]
    result = score_quality(
        make_documents_df(spark, [(1, "\n".join(lines))]), model
    ).first()
    assert [score > 0.5 for score in result.line_scores] == [True] * 6 + [
        False
    ] * 12 + [True] * 6
    assert result.score == pytest.approx(
        np.average(result.line_scores, weights=list(map(len, lines)))
    )


def test_scores_and_filters_edge_case_rows(spark, model):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    assert (
        count_rows(score_quality(docs_df, model).filter("score = 0"), "doc_id").total()
        == 4
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert count_rows(filtered_df, "doc_id") == {(None,): 1, (1004,): 3, (1005,): 1}


def test_training_is_independent_of_partitioning(examples, model):
    retrained_model = train_quality_model(*(df.repartition(7) for df in examples))
    assert (retrained_model.table == model.table).all()


def test_handles_empty_tables(spark, model):
    assert score_quality(make_documents_df(spark, []), model).collect() == []
    docs_df = make_documents_df(spark, [(1, make_prose(1))])
    assert (
        score_quality(docs_df, train_quality_model(docs_df, make_labels_df(spark, [])))
        .first()
        .score
        == 0.5
    )
