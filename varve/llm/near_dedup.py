"""Near-duplicate detection using MinHash sketches, a chosen-path join and verification on full shingle sets.

Identical texts have the same sketch and are deduplicated before the search. Full texts are shuffled only
for candidates, and only once, regardless of how many trees they collide in.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    struct,
)

from varve.llm.chosen_path import Forest, find_candidate_edges
from varve.llm.clusters import split_clusters
from varve.llm.rows import (
    get_first_row_per_group,
    pack_rows,
    split_by_keys,
    text_hash_key,
    get_texts_by_key,
)
from varve.llm.shingles import compute_minhash_tokens, build_shingle_sets
from varve.llm.tasks import apply_text_udf, to_struct_array
from varve.operators.components import connected_components
from varve.operators.skew import lookup_join
from varve.sources.scratch import ScratchFolder, materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard similarity of their ``n_words``-shingles is at least ``threshold``.

    There are no false positives. A pair exactly at the threshold is found with probability at least
    ``recall``, and more similar pairs are far less likely to be missed.
    """

    threshold: float = 0.8
    n_words: int = 5
    recall: float = 0.9999

    def __post_init__(self) -> None:
        if not (
            0.5 <= self.threshold <= 1 and 0 < self.recall < 1 and self.n_words > 0
        ):
            raise ValueError(
                "threshold must be from 0.5 to 1, recall between 0 and 1, and n_words positive"
            )


def find_near_copies(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the row's connected component, and the row with that id is kept.
    Null, empty and blank texts have no shingles and never match. Duplicate rows are reported individually,
    with the same result. Null ids sort last. Texts are compared without truncation, other columns are
    ignored, and empty input produces empty output.
    """
    with ScratchFolder(docs.sparkSession, "near-copies") as scratch:
        doc_sketches, groups = _cluster_texts(docs, similarity, scratch)
        min_ids = groups.groupBy("label").agg(F.min("first_id").alias("component_id"))
        components = lookup_join(groups, min_ids, ["label"]).select(
            "key", "component_id"
        )
        component_id = coalesce("component_id", "doc_id")
        return materialize(
            lookup_join(doc_sketches, components, ["key"], "left").select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("doc_id")).alias("kept"),
            )
        )


def drop_near_copies(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per connected component, chosen by smallest id, plus all rows with no words."""
    with ScratchFolder(docs.sparkSession, "near-copies") as scratch:
        _, groups = _cluster_texts(docs, similarity, scratch)
        matched, unmatched = split_by_keys(
            pack_rows(docs, key=text_hash_key()), groups.select("key", "label"), "key"
        )
    return unmatched.select("row.*").union(
        get_first_row_per_group(matched, ["label"], [asc_nulls_last("row.doc_id")])
    )


def _cluster_texts(
    docs: DataFrame, similarity: SimilarityConfig, scratch: ScratchFolder
) -> tuple[DataFrame, DataFrame]:
    """Return each row's sketch and text ``key``, and a ``label`` and ``first_id`` for keys that may have duplicates."""

    def sketch_chunk(texts: pa.Array) -> pa.Array:
        shingles, bounds = build_shingle_sets(texts, similarity.n_words)
        tokens = [
            signature.tobytes()
            for signature in compute_minhash_tokens(shingles, bounds)
        ]
        return to_struct_array(
            n_shingles=np.diff(bounds), tokens=pa.array(tokens, pa.binary())
        )

    sketch = apply_text_udf(sketch_chunk, "n_shingles long, tokens binary")
    doc_sketches = docs.select(
        "doc_id", text_hash_key().alias("key"), sketch.alias("sketch")
    )
    doc_sketches = scratch.keep(doc_sketches.select("doc_id", "key", "sketch.*"))
    unique_sketches = scratch.keep(
        doc_sketches.filter("n_shingles > 0")
        .groupBy("key", "n_shingles", "tokens")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("n_rows"))
        .withColumn("member", monotonically_increasing_id())
    )

    edges, centrality = find_candidate_edges(
        unique_sketches, Forest(similarity.threshold, similarity.recall), scratch
    )
    members = scratch.keep(
        connected_components(edges)
        .toDF("member", "cluster")
        .join(centrality, "member")
        .join(unique_sketches, "member")
        .withColumn("centrality", struct("centrality", "n_rows"))
        .select("member", "key", "cluster", "n_shingles", "centrality")
    )
    threshold = Fraction(similarity.threshold).limit_denominator(1_000_000)
    labels = split_clusters(
        members, get_texts_by_key(docs, members), similarity.n_words, threshold, scratch
    )

    groups = unique_sketches.join(labels, "member", "left").filter(
        "label IS NOT NULL OR n_rows > 1"
    )
    return doc_sketches, groups.select(
        "key", coalesce("label", "member").alias("label"), "first_id"
    )
