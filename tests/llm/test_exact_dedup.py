import random
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.brute_force import sha256
from tests.llm.corpus import EDGE_CASE_ROWS, count_rows, make_documents_df
from varve.llm import exact_dedup
from varve.llm.cuckoo import RefCountedFilter
from varve.llm.exact_dedup import DuplicateIndex, drop_copies, find_exact_duplicates

ROWS = [
    (1, "ab c"),
    (2, "a\tb\r\nc"),
    (3, "a\vb\fc "),
    (4, "abc"),
    (5, "a\u00a0bc"),
    (6, "ABC"),
]
EXPECTED_GROUPS = {
    (1, 2, 4): 1,
    (2, 2, 4): 1,
    (3, 2, 4): 1,
    (4, 2, 4): 1,
    (5, 5, 1): 1,
    (6, 6, 1): 1,
}


@given(
    st.lists(
        st.tuples(st.booleans(), st.integers(-3, 40) | st.integers(-(2**63), 2**63 - 1))
    )
)
def test_cuckoo_filter_has_no_false_negatives(operations):
    counted_filter = RefCountedFilter()
    expected = Counter()
    for is_delete, digest in operations:
        if is_delete and expected[digest]:
            counted_filter.delete(digest)
            expected[digest] -= 1
        else:
            counted_filter.insert(digest)
            expected[digest] += 1
    assert counted_filter.counts == +expected
    assert all(digest in counted_filter.filter for digest in counted_filter.counts)


def test_cuckoo_filter_resizes_with_few_false_positives_and_empties_on_delete():
    rng = random.Random(1)
    counted_filter = RefCountedFilter()
    digests = [rng.getrandbits(64) - 2**63 for _ in range(30_000)]
    for digest in digests:
        counted_filter.insert(digest)
    assert all(digest in counted_filter.filter for digest in digests)
    assert len(counted_filter.filter.slots) <= 65_536
    assert sum(rng.getrandbits(63) in counted_filter.filter for _ in range(30_000)) < 15
    for digest in digests:
        counted_filter.delete(digest)
    assert not any(counted_filter.filter.slots)


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    result_df = find_exact_duplicates(make_documents_df(spark, ROWS))
    assert count_rows(result_df, "doc_id", "keep_id", "group_size") == EXPECTED_GROUPS
    assert sorted(
        result_df.filter("kept").select("doc_id", "text_sha256").collect()
    ) == [
        (2, sha256("abc")),
        (5, sha256("a\u00a0bc")),
        (6, sha256("ABC")),
    ]


def test_resolves_hash_collisions_by_content(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_digest", lambda: lit(7).cast("long"))
    docs = make_documents_df(spark, ROWS)
    assert (
        count_rows(find_exact_duplicates(docs), "doc_id", "keep_id", "group_size")
        == EXPECTED_GROUPS
    )
    assert sorted(count_rows(drop_copies(docs), "doc_id")) == [(2,), (5,), (6,)]
    assert (
        not DuplicateIndex.of(docs)
        .contains(make_documents_df(spark, [(9, "other")]))
        .first()
        .known
    )


def test_saved_index_supports_insert_and_delete(spark, tmp_path):
    DuplicateIndex.of(make_documents_df(spark, ROWS[:3])).save(f"{tmp_path}/index")
    index = DuplicateIndex.load(spark, f"{tmp_path}/index").insert(
        make_documents_df(spark, ROWS[3:])
    )
    assert (
        count_rows(index.groups(), "doc_id", "keep_id", "group_size") == EXPECTED_GROUPS
    )

    index_after_delete = index.delete(
        make_documents_df(
            spark, [(2, None), (2, None), (4, None), (6, None), (99, None)]
        )
    )
    remaining = count_rows(
        index_after_delete.groups(), "doc_id", "keep_id", "group_size"
    )
    assert sorted(remaining) == [(1, 3, 2), (3, 3, 2), (5, 5, 1)]
    query_df = make_documents_df(spark, [(10, "a b c"), (11, "A B C"), (12, None)])
    assert sorted(index.contains(query_df).collect()) == [
        (10, True),
        (11, True),
        (12, False),
    ]
    assert sorted(index_after_delete.contains(query_df).collect()) == [
        (10, True),
        (11, False),
        (12, False),
    ]


def test_handles_edge_case_rows(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    assert count_rows(
        find_exact_duplicates(docs), "doc_id", "keep_id", "group_size", "kept"
    ) == {
        (1001, 1003, 4, False): 1,
        (1002, 1003, 4, False): 1,
        (1003, 1003, 4, True): 1,
        (None, 1003, 4, False): 1,
        (None, None, 1, True): 1,
        (1004, 1004, 2, True): 2,
        (1004, 1004, 1, True): 1,
        (1005, 1005, 1, True): 1,
    }
    deduped_df = drop_copies(docs)
    assert deduped_df.columns == docs.columns
    assert count_rows(deduped_df, "doc_id") == {
        (1003,): 1,
        (None,): 1,
        (1004,): 2,
        (1005,): 1,
    }


def test_deduplicates_skewed_input_without_broadcast_joins(spark, without_broadcasts):
    docs = make_documents_df(
        spark, [(i, f"text {i if i % 3 else 0}") for i in range(6000)]
    )
    row_counts = count_rows(find_exact_duplicates(docs), "group_size", "kept")
    assert row_counts == {(1, True): 4000, (2000, True): 1, (2000, False): 1999}
    assert drop_copies(docs).count() == 4001


def test_empty_input_returns_no_rows(spark):
    assert (
        find_exact_duplicates(make_documents_df(spark, [])).collect()
        == drop_copies(make_documents_df(spark, [])).collect()
        == []
    )
