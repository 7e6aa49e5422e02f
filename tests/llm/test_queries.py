"""Test the named queries against a sample of the tables."""

import os
import re
import zlib
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.results import assert_matches_sql, read_records
from varve.llm import queries, queries_sql


@pytest.fixture(scope="module")
def folder(extracts) -> str:
    return extracts["larger"]


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in read_records(folder, "documents")}


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.chat_transcripts, queries_sql.CHAT_TRANSCRIPTS),
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES),
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATES),
    ],
    ids=["chats", "exact", "near"],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    assert_matches_sql(query(spark, folder), statement, folder)


def test_all_pages_are_classified_and_mined_rules_cover_blocked_sections(spark, folder):
    results = queries.url_verdicts(spark, folder).collect()
    verdict_by_rule = {
        rule.host + rule.path: rule.verdict for rule in queries.LISTED_RULES
    }
    assert len(results) == len(read_records(folder, "pages"))
    assert all(row.verdict == verdict_by_rule[row.rule] for row in results if row.rule)
    assert all(row.mined_rule for row in results if row.rule == "example.com/en/")


def test_token_digests_match_tokenizers_library(spark, folder, texts):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )
    token_ids_by_doc = {
        doc_id: tokenizer.encode(text).ids for doc_id, text in texts.items()
    }
    assert sorted(queries.bpe_tokens(spark, folder).collect()) == [
        (
            doc_id,
            len(token_ids),
            brute_force.sha256(",".join(map(str, token_ids))),
            brute_force.sha256(texts[doc_id]),
        )
        for doc_id, token_ids in sorted(token_ids_by_doc.items())
    ]


def test_held_out_language_predictions_are_accurate(spark, folder):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_records(folder, "documents")
    }
    results = queries.document_languages(spark, folder).filter("held_out").collect()
    assert {row.doc_id for row in results} == {
        doc_id for doc_id in true_labels if assign_fold(doc_id, 3) == 1
    }
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in results
    ) >= 0.98 * len(results)


def test_held_out_quality_predictions_have_high_recall_for_both_classes(spark, folder):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_records(folder, "labels")
    }
    results = queries.document_quality(spark, folder).collect()
    assert all(
        row.held_out == (assign_fold(row.doc_id, 5) == 0) and 0 <= row.score <= 1
        for row in results
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in results
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


@pytest.mark.parametrize(
    ("query", "plain"),
    [
        (queries.secret_spans, brute_force.base_secrets),
        (queries.personal_data_spans, brute_force.base_personal_data),
    ],
)
def test_span_counts_and_digests_match_reference_patterns(
    spark, folder, texts, query, plain
):
    results = query(spark, folder).collect()
    assert len(results) == len(texts) and any(row.spans for row in results)
    for row in results:
        expected_spans = [":".join(map(str, span)) for span in plain(texts[row.doc_id])]
        assert row.base_sha256 == brute_force.sha256(",".join(expected_spans))
        assert sum(row[1:-2]) == len(expected_spans) and set(expected_spans) <= set(
            row.spans.split(",")
        )


def test_only_documents_containing_benchmark_items_are_contaminated(
    spark, folder, texts
):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalize(row["text"]) for row in read_records(folder, "benchmark")]
    expected_ids = {
        i
        for i, text in zip(texts, map(normalize, texts.values()))
        if any(item in text for item in items)
    }
    results = queries.benchmark_leaks(spark, folder).filter("contaminated").collect()
    assert expected_ids and {row.doc_id for row in results} == expected_ids


@pytest.mark.parametrize(
    "query",
    [queries.url_verdicts, queries.chat_transcripts, queries.personal_data_spans],
)
def test_sql_operators_do_not_serialize_python_to_executors(
    spark, extracts, monkeypatch, query
):
    monkeypatch.setattr(
        "pyspark.serializers.CloudPickleSerializer.dumps",
        lambda *_: pytest.fail("pickled"),
    )
    assert query(spark, extracts["sample"]).count()
