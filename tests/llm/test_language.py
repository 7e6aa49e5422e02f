import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    count_rows,
    make_documents_df,
    make_prose,
    table,
)
from varve.llm.language import identify_languages, fit_language_profiles
from varve.llm.suffix_automaton import SEGMENT_BYTES, CrossParser, build_automaton
from varve.llm.tasks import lengths_to_offsets

# Synthetic languages. The first two share an alphabet and differ only in their letter sequences.
LANGUAGES = {
    "ba": SYLLABLES,
    "bu": "bu da fe gi ho ku la me ni po ru sa te vi wo zu".split(),
    "ру": "ра ше ни ко ду ля ст ов".split(),
}


def make_labelled_df(spark, rows):
    return table(spark, rows, lang=pa.string(), text=pa.string())


@pytest.fixture(scope="module")
def languages(spark):
    sample_sizes = {"ba": 300, "bu": 10, "ру": 40}
    rows = [
        (name, make_prose(i, 5, LANGUAGES[name]))
        for name, size in sample_sizes.items()
        for i in range(size)
    ]
    rows += [("tiny", "a"), (None, "ba de"), ("xx", None), ("yy", "1 2")]
    return fit_language_profiles(make_labelled_df(spark, rows))


def phrases(texts, reference):
    parser = CrossParser(
        np.frombuffer(b"".join(texts), np.uint8),
        lengths_to_offsets([len(text) for text in texts]),
    )
    return parser.count_phrases(build_automaton(reference)).tolist()


@given(
    st.lists(st.text("abcd", max_size=30).map(str.encode)),
    st.text("abc", max_size=60).map(str.encode),
)
def test_automaton_phrase_counts_match_brute_force(texts, reference):
    assert phrases(texts, reference) == [
        brute_force.count_phrases(text, reference) for text in texts
    ]


def test_long_text_adds_at_most_one_phrase_per_segment():
    text = make_prose(1, 200).encode()
    reference = make_prose(2, 50).encode()
    assert (
        0
        <= phrases([text], reference)[0] - brute_force.count_phrases(text, reference)
        <= len(text) // SEGMENT_BYTES
    )


def test_identifies_held_out_texts_despite_class_imbalance(spark, languages):
    expected_labels = [name for name in LANGUAGES for _ in range(30)]
    texts = [
        make_prose(("new", i), 2, LANGUAGES[name]).upper()
        for i, name in enumerate(expected_labels)
    ]
    docs = make_documents_df(spark, enumerate(texts))
    predictions = sorted(identify_languages(docs, languages).collect())
    assert [language.name for language in languages] == ["ba", "bu", "tiny", "ру"]
    assert [row.lang_pred for row in predictions] == expected_labels
    assert all(0.5 < row.score <= 1 for row in predictions)


def test_prediction_uses_full_text(spark, languages):
    text = (
        make_prose(1, 300, LANGUAGES["ру"])
        + "\n"
        + make_prose(2, 3000, LANGUAGES["bu"])
    )
    assert (
        identify_languages(make_documents_df(spark, [(1, text)]), languages)
        .first()
        .lang_pred
        == "bu"
    )


def test_texts_without_letters_are_undetermined(spark, languages):
    result_df = identify_languages(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (7, "12 … 😀")]), languages
    )
    assert count_rows(
        result_df.filter("lang_pred = 'und' AND score = 0"), "doc_id"
    ) == {(doc_id,): 1 for doc_id in (1001, 1002, 1003, None, 7)}
    assert count_rows(result_df.filter("lang_pred = 'ba'"), "doc_id") == {
        (None,): 1,
        (1004,): 3,
        (1005,): 1,
    }


def test_breaks_ties_by_language_order(spark):
    identical_profiles = fit_language_profiles(
        make_labelled_df(
            spark, [("b", "same text"), ("a", "same text"), ("a", "same text")]
        )
    )
    assert count_rows(
        identify_languages(make_documents_df(spark, [(1, "text")]), identical_profiles),
        "lang_pred",
        "score",
    ) == {("a", 0.5): 1}


def test_training_sample_respects_max_passages(spark):
    labelled_df = make_labelled_df(
        spark, [(name, make_prose(i)) for name in "abcd" for i in range(100)]
    )
    assert (
        sum(
            language.n_bytes
            for language in fit_language_profiles(labelled_df, max_passages=8)
        )
        <= 8 * 257
    )
    with pytest.raises(ValueError, match="4 languages"):
        fit_language_profiles(labelled_df, max_passages=3)


def test_handles_empty_tables(spark, languages):
    assert identify_languages(make_documents_df(spark, []), languages).collect() == []
    empty_profiles = fit_language_profiles(make_labelled_df(spark, []))
    assert (
        identify_languages(make_documents_df(spark, [(1, "text")]), empty_profiles)
        .first()
        .lang_pred
        == "und"
    )
