"""All names, addresses and numbers in this module are synthetic test data."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, make_prose, words
from varve.llm.pii import detect_pii, train_span_model, extract_candidate_spans
from varve.llm.weak_labels import fit_label_model

EXTRA_PII_CASES = {
    "name": ("Dear ", "Maria Schmidt"),
    "local_phone": ("call me on ", "(212) 555-0142"),
    "spelled_email": ("write to ", "jane [at] example [dot] org"),
    "national_id": ("the SSN is ", "123-45-6789"),
    "iban": ("IBAN: ", "GB82 WEST 1234 5698 7654 32"),
    "address": ("the owner lives at ", "12 Imaginary Street"),
}
PII_FREE_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "The General Public License, version 3, of 2007-06-29.",
    "See order 4711 0815 123 and ISBN 978-3-16-148410-1 in Northern Europe.",
    "Bla Bla Bla Bla costs 1 200 300 400 in all; build 10.20.300.4000.",
    make_prose("clean"),
]


def generate_letters():
    rng = random.Random(1)
    for i in range(150):
        first_name = rng.choice(["John", "Anna", "Luis"])
        last_name = rng.choice(["Miller", "Weber", "Dubois"])
        place = " ".join(words(i, 2)).title()
        yield f"{rng.choice(['Dear', 'Dear', 'ask'])} {first_name} {last_name}, we went to {place} and {make_prose(i, 1)}"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        *generate_letters(),
        *PII_FREE_TEXTS,
        *map("".join, EXTRA_PII_CASES.values()),
    ]
    return train_span_model(
        extract_candidate_spans(make_documents_df(spark, enumerate(texts)))
    )


def test_label_model_recovers_reliabilities_without_labels():
    rng = np.random.default_rng(1)
    accuracy = np.array([0.95, 0.9, 0.85, 0.7, 0.55])
    true_labels = rng.random(50_000) < 0.4
    is_correct = rng.random((50_000, 5)) < accuracy
    has_vote = rng.random((50_000, 5)) < 0.8
    votes = np.where(is_correct == true_labels[:, None], 1, -1) * has_vote
    patterns, inverse, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    label_model = fit_label_model(patterns, counts)
    assert label_model.reliability == pytest.approx(accuracy, abs=0.02)
    majority_vote_accuracy = ((votes.sum(axis=1) > 0) == true_labels).mean()
    assert (
        (label_model.positive[inverse] > 0.5) == true_labels
    ).mean() > majority_vote_accuracy + 0.02


def test_base_spans_match_reference_patterns(spark):
    fragments = [
        "4111 1111 1111 1111",
        "1",
        "25",
        "256",
        "007",
        "10.0.",
        "1.2.3.4",
        ".",
        ".",
        "-",
        " ",
        " ",
    ]
    fragments += [
        "+",
        "+49 ",
        "(030) ",
        "1234567",
        "@",
        "a@b.c",
        "x",
        "_",
        "é😀",
        "\n",
        "٣",
    ]
    rng = random.Random(2)
    rows = [
        *[(i, "".join(rng.choices(fragments, k=20))) for i in range(800)],
        *EDGE_CASE_ROWS,
    ]
    results = detect_pii(make_documents_df(spark, rows)).collect()
    base_spans = Counter(
        (row.doc_id, *(span[:3] for span in row.spans if span.base)) for row in results
    )
    assert base_spans == Counter(
        (doc_id, *brute_force.base_personal_data(text)) for doc_id, text in rows
    )
    assert {span.kind for row in results for span in row.spans if span.base} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_long_runs_and_many_spans_take_linear_time(spark, model):
    runs = [
        "a" * 300_000 + " @",
        "7" * 300_000,
        "1 " * 150_000,
        "+1" + "(" * 300_000,
        "Ab " * 100_000,
    ]
    texts = [f"{run}\nx@y.z" for run in runs] + [
        "a@" + "b." * 100_000 + "c",
        "é 1.2.3.4 " * 20_000,
    ]
    results = sorted(
        detect_pii(make_documents_df(spark, enumerate(texts)), model).collect()
    )
    assert [sum(span.base for span in row.spans) for row in results] == [1] * 6 + [
        20_000
    ]
    assert results[-1].spans[-1][:3] == ("ip", 199_992, 199_999)


def test_detects_extra_pii_kinds_without_false_positives(spark, model):
    texts = [
        f"So {prefix}{value}, and so on." for prefix, value in EXTRA_PII_CASES.values()
    ] + PII_FREE_TEXTS
    results = sorted(
        detect_pii(make_documents_df(spark, enumerate(texts)), model).collect()
    )
    spans = [
        [(span.kind, texts[row.doc_id][span.start : span.end]) for span in row.spans]
        for row in results
    ]
    assert spans == [
        [(kind, value)] for kind, (_, value) in EXTRA_PII_CASES.items()
    ] + [[]] * len(PII_FREE_TEXTS)


def test_detects_adjacent_card_and_phone_numbers(spark):
    result = detect_pii(
        make_documents_df(spark, [(1, "+1 (212) 555-0142 4111 1111 1111 1111")])
    ).first()
    assert [span[:3] for span in result.spans] == [
        ("adjoined_card", 18, 37),
        ("adjoined_phone", 0, 17),
    ]


def test_classifier_accepts_name_with_partial_gazetteer_match(spark, model):
    docs_df = make_documents_df(
        spark, [(1, "Dear Anna Zyxwa, we went to Qwerty Uiop and back")]
    )
    assert [span[:3] for span in detect_pii(docs_df, model).first().spans] == [
        ("name", 5, 15)
    ]
    assert model.reliabilities["name"]["gazetteer_start"] > 0.95


def test_empty_input_returns_no_rows(spark):
    assert detect_pii(make_documents_df(spark, [])).collect() == []
