"""Test the filters' query plans when their join keys exceed the broadcast limit."""

import re

import pytest

from tests.test_scale import LARGE_SCALE_CONF
from varve.llm.exact_dedup import DuplicateIndex, drop_copies
from varve.llm.near_dedup import drop_near_copies
from varve.llm.rows import text_hash_key, get_texts_by_key


@pytest.fixture
def docs(spark, settings, without_broadcasts, tmp_path):
    """Build a skewed corpus in which a third of the rows share one text.

    As with its default config, Spark does not add an extra shuffle to split a hot key.
    """
    settings(
        {**LARGE_SCALE_CONF, "spark.sql.adaptive.forceOptimizeSkewedJoin": "false"}
    )
    text_expr = "sha2(string(IF(id % 3 = 0, 0, id)), 256) AS text"
    df = spark.range(0, 9000, 1, 4).selectExpr(
        "id AS doc_id", text_expr, "sha2(string(-id), 512) AS source"
    )
    df.write.parquet(f"{tmp_path}/docs")
    return spark.read.parquet(f"{tmp_path}/docs")


@pytest.fixture
def any_partition_is_skewed(settings):
    """Make AQE treat every partition as skewed.

    Duplicates without a unique column compress too well to be detected as skew in such a small shuffle.
    """
    size_keys = (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    )
    settings({f"spark.sql.adaptive.{key}": "1" for key in size_keys})
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "0",
            "spark.sql.shuffle.partitions": "2",
        }
    )


@pytest.mark.parametrize("drop", [drop_copies, drop_near_copies])
def test_dedup_shuffles_corpus_once_and_uses_skew_joins(docs, plan_of, drop):
    deduped_df = drop(docs)
    plan = plan_of(deduped_df)
    assert len(re.findall(r"FileScan parquet \[doc_id#\d+L,text", plan)) == 1
    assert plan.count("SortMergeJoin") == plan.count("SortMergeJoin(skew=true)") == 2
    assert sorted(row.doc_id for row in deduped_df.collect()) == [
        i for i in range(9000) if i % 3 or not i
    ]


def test_index_hit_verification_uses_skew_join(docs, any_partition_is_skewed, plan_of):
    result_df = DuplicateIndex.of(docs).contains(docs.filter("doc_id = 3"))
    assert re.search(
        r"SortMergeJoin\(skew=true\).*(Inner|LeftSemi)", plan_of(result_df)
    )
    assert result_df.collect() == [(3, True)]


def test_candidate_text_lookup_uses_skew_join(docs, any_partition_is_skewed, plan_of):
    texts_df = get_texts_by_key(
        docs, docs.filter("doc_id < 2").select(text_hash_key().alias("key"))
    )
    assert "SortMergeJoin(skew=true)" in plan_of(texts_df)
    assert len(texts_df.collect()) == 2
