from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.brute_force import sha256
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_rows,
    make_documents_df,
    make_low_quality_text,
    make_prose,
    table,
)

ITEM = make_prose("item", 2)
SHARED = make_prose("shared", 4)
CLEAN_DOCS = [
    *[(i, f"{make_prose(i, 8)}\n{SHARED}") for i in range(60)],
    (60, make_prose("short", 2)),
]
LOW_QUALITY_DOCS = [(i, make_low_quality_text(i)) for i in range(100, 130)]
EXACT_DUPLICATES = [(200, CLEAN_DOCS[0][1]), (201, CLEAN_DOCS[1][1].replace("\n", " "))]
NEAR_DUPLICATES = [
    (300, CLEAN_DOCS[2][1] + " Ba de fi."),
    (301, "Go hu ka. " + CLEAN_DOCS[2][1]),
]
CONTAMINATED_DOCS = [
    (400, f"{make_prose(400)}\n{ITEM}"),
    (401, "\n".join([*reversed(ITEM.split("\n")), make_prose(401)])),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(doc_id < 100)) for doc_id, _ in CLEAN_DOCS + LOW_QUALITY_DOCS
    ]
    tables = {
        "documents": make_documents_df(
            spark,
            CLEAN_DOCS
            + LOW_QUALITY_DOCS
            + EXACT_DUPLICATES
            + NEAR_DUPLICATES
            + CONTAMINATED_DOCS
            + EDGE_CASE_ROWS,
        ),
        "labels": table(spark, labels, doc_id=pa.int64(), quality=pa.int32()),
        "benchmark": table(
            spark, [(1, ITEM), (2, None)], item_id=pa.int64(), text=pa.string()
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_drops_only_expected_documents(spark, folder, monkeypatch):
    stage_inputs = []

    def spy_on(stage):
        return lambda session, docs_df, sf_dir: stage_inputs.append(
            docs_df.collect()
        ) or stage(session, docs_df, sf_dir)

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    tokens_df = corpus_pipeline.run(spark, folder)
    assert len({tuple(row.asDict()) for rows in stage_inputs for row in rows}) == 1
    input_counts = [
        Counter((row.doc_id, row.text) for row in rows) for rows in stage_inputs
    ]
    expected_drops = [
        LOW_QUALITY_DOCS + EDGE_CASE_ROWS[:4],
        [*EXACT_DUPLICATES, EDGE_CASE_ROWS[5]],
        NEAR_DUPLICATES,
        CONTAMINATED_DOCS,
    ]
    assert [
        before - after for before, after in zip(input_counts, input_counts[1:])
    ] == list(map(Counter, expected_drops))
    assert count_rows(tokens_df, "doc_id", "decoded_sha256") == {
        (i, sha256(text)): 1 for i, text in input_counts[-1]
    }


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_returns_no_rows_for_empty_input(spark, folder, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, make_documents_df(spark, []), folder
        ).collect()
        == []
    )


def test_pipeline_resumes_from_failed_stage(spark, folder, tmp_path, monkeypatch):
    def run_pipeline(**conditions: str) -> dict[str, str]:
        def make_filter_stage(condition):
            return lambda session, docs_df, sf_dir: docs_df.filter(condition)

        stages = [
            (name, make_filter_stage(condition))
            for name, condition in conditions.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run_to_output(spark, folder, str(tmp_path))

    failing_condition = "assert_true(doc_id != 3, 'stopped') IS NULL"
    with pytest.raises(Exception, match="stopped"):
        run_pipeline(first="doc_id < 5", second=failing_condition)
    output_paths = run_pipeline(
        first=failing_condition, second="doc_id > 2", third="false"
    )
    output_ids = [
        sorted(row.doc_id for row in spark.read.parquet(path).collect())
        for path in output_paths.values()
    ]
    assert output_ids == [[0, 1, 2, 3, 4], [3, 4], []]
