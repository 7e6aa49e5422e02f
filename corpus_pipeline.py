"""Corpus preprocessing: quality filtering, exact and near deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. All but the last stage filter rows without modifying them. Null text is
treated as empty, ids may be null or duplicated, extra columns may have any name, and empty input produces
empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from varve.llm.decontamination import drop_contaminated
from varve.llm.exact_dedup import drop_copies
from varve.llm.near_dedup import drop_near_copies
from varve.llm.quality import drop_low_quality
from varve.llm.queries import build_quality_model, read_table, tokenize_documents
from varve.session import start_session
from varve.sources.location import FreshFolder, Location
from varve.sources.scratch import ScratchFolder, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty and low-quality texts using a classifier trained on the ``labels`` table."""
    return drop_low_quality(docs, build_quality_model(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest-id row per near-duplicate cluster (similarity >= 0.8) and all texts without words."""
    return drop_near_copies(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, in any order."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded text."""
    return tokenize_documents(docs)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", decontaminate),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with ScratchFolder(spark, "corpus") as scratch:
        for _, stage in filter_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def run_to_output(spark: SparkSession, sf_dir: str, output: str) -> dict[str, str]:
    """Like ``run``, but write each stage to a new directory under ``output`` and return the paths by stage.

    A completed stage records its directory name in a ``<stage>.done`` marker file. An interrupted run resumes
    at the first stage without a marker, so different input tables need a different ``output``. Existing data
    is never overwritten.
    """
    root = Location(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    stage_paths = {}
    for name, stage in STAGES:
        done_marker = root / f"{name}.done"
        if not done_marker.exists():
            stage_df = stage(spark, docs, sf_dir)
            attempt_dir = FreshFolder(root, name)
            stage_df.write.mode("append").parquet(attempt_dir.uri)
            done_marker.create(attempt_dir.name)
        stage_paths[name] = (root / done_marker.text()).uri
        docs = spark.read.parquet(stage_paths[name])
    return stage_paths


def main() -> None:
    """Run or resume the pipeline, and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and tokenize a corpus."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="folder for the stages' results; name it again to resume a run"
    )
    args = parser.parse_args()
    with start_session("varve-corpus") as spark:
        for name, path in run_to_output(spark, args.tables, args.output).items():
            print(name, spark.read.parquet(path).count(), path, sep="\t")


if __name__ == "__main__":
    main()
