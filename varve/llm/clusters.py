"""Split candidate clusters into connected components using exact similarity on full shingle sets.

A cluster may hold a third of the corpus, so it is partitioned into blocks rather than collected in one task.
The cluster's *hub*, its most central text, is replicated to every block. Most clusters fit in one block, and
in the others most texts connect to the hub within their block. Only the remaining *outliers* are then
compared with the whole cluster, block by block. No match within a cluster is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from varve.llm.shingles import merge_similar, build_shingle_sets
from varve.operators.components import connected_components
from varve.operators.skew import lookup_join
from varve.sources.scratch import ScratchFolder

# Approximate limits on texts and shingles per block. They only affect partitioning, not the result.
TEXTS_PER_BLOCK = 128
DIFFERENCES_PER_BLOCK = 8192
SHINGLES_PER_BLOCK = 500_000
# Pruning shuffles one row per shingle, which costs about as much as replicating the texts to this many blocks.
UNPRUNED_BLOCKS = 8

_IS_OUTLIER = "label != hub"


def split_clusters(
    members_df: DataFrame,
    texts: DataFrame,
    n_words: int,
    threshold: Fraction,
    scratch: ScratchFolder,
) -> DataFrame:
    """Assign each ``member`` a ``label`` identifying its connected component in the similarity graph.

    ``members_df`` has ``member``, ``key``, ``cluster``, ``n_shingles`` and ``centrality``, and ``texts`` has
    one ``text`` per ``key``.
    """
    clusters_df = members_df.groupBy("cluster").agg(
        max_by("member", struct("centrality", "key")).alias("hub"),
        _n_blocks(col("n_shingles"), TEXTS_PER_BLOCK).alias("n_blocks"),
    )
    block_ids = when(col("member") == col("hub"), _all_block_ids("n_blocks")).otherwise(
        array(_assign_block_id("n_blocks"))
    )
    compared_df = scratch.keep(
        lookup_join(members_df, clusters_df, ["cluster"])
        .withColumn("block", explode(block_ids))
        .join(texts, "key")
        .groupBy("hub", "n_blocks", "block")
        .agg(collect_list(struct("member", "text")).alias("texts"))
        .mapInArrow(
            partial(_compare_blocks, n_words=n_words, threshold=threshold),
            "hub long, member long, label long, size long, difference array<long>",
        )
    )
    labels_df = compared_df.select("member", "label")
    diffs_df = compared_df.filter(col("difference").isNotNull())
    max_outlier_blocks = _compute_block_grids(diffs_df).agg(F.max("n_rows")).first()[0]
    if not max_outlier_blocks:
        return labels_df
    if max_outlier_blocks > UNPRUNED_BLOCKS:
        oversized_df = scratch.keep(
            _compute_block_grids(diffs_df)
            .filter(col("n_rows") > UNPRUNED_BLOCKS)
            .select("hub")
        )
        pruned_df = _prune_unmatchable_texts(
            lookup_join(diffs_df, oversized_df, ["hub"], "left_semi"), threshold
        )
        diffs_df = scratch.keep(
            pruned_df.unionByName(
                lookup_join(diffs_df, oversized_df, ["hub"], "left_anti")
            )
        )
    components_df = connected_components(_find_outlier_edges(diffs_df, threshold))
    return lookup_join(
        labels_df, components_df.withColumnRenamed("node", "label"), ["label"], "left"
    ).select("member", coalesce("component", "label").alias("label"))


def _prune_unmatchable_texts(diffs_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Drop texts that provably have no match, such as pages that only share a site's template.

    Matching sets differ in at most ``(1 - t) / (1 + t)`` of their combined size. If only one text differs
    from the hub in a shingle, it also differs from every other text there, which counts against that budget.
    """
    unique_counts_df = (
        diffs_df.select("hub", "member", explode("difference").alias("shingle"))
        .groupBy("hub", "shingle")
        .agg(count("*").alias("n_texts"), F.min("member").alias("member"))
        .filter("n_texts = 1")
        .groupBy("member")
        .agg(count("*").alias("n_own"))
    )
    max_ratio = (1 - threshold) / (1 + threshold)
    slack = (
        col("size") * max_ratio.numerator
        - coalesce("n_own", lit(0)) * max_ratio.denominator
    )
    non_hub_df = (
        diffs_df.filter("member != hub")
        .join(unique_counts_df, "member", "left")
        .withColumn("room", slack)
    )
    max_slack_df = non_hub_df.groupBy("hub").agg(F.max("room").alias("most_room"))
    return (
        lookup_join(non_hub_df, max_slack_df, ["hub"])
        .filter("room + most_room >= 0")
        .select(*diffs_df.columns)
    )


def _compute_block_grids(diffs_df: DataFrame) -> DataFrame:
    """For each cluster with outliers, count blocks of outliers (``n_rows``) and of all texts (``n_columns``)."""
    return (
        diffs_df.groupBy("hub")
        .agg(
            _n_blocks(
                when(expr(_IS_OUTLIER), F.size("difference")), DIFFERENCES_PER_BLOCK
            ).alias("n_rows"),
            _n_blocks(F.size("difference"), DIFFERENCES_PER_BLOCK).alias("n_columns"),
        )
        .filter("n_rows > 0")
    )


def _find_outlier_edges(diffs_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Compare each outlier block with every block in its cluster and return edges between labels to merge."""
    grid_df = lookup_join(diffs_df, _compute_block_grids(diffs_df), ["hub"])

    def build_entry(is_probe: bool) -> Column:
        return struct(
            "label", "size", "difference", lit(is_probe).alias("probes")
        ).alias("entry")

    outliers_df = grid_df.filter(_IS_OUTLIER)
    outliers_df = outliers_df.select(
        "hub",
        _assign_block_id("n_rows"),
        explode(_all_block_ids("n_columns")),
        build_entry(True),
    )
    members_df = grid_df.select(
        "hub",
        explode(_all_block_ids("n_rows")),
        _assign_block_id("n_columns"),
        build_entry(False),
    )
    return (
        outliers_df.union(members_df)
        .toDF("hub", "row", "column", "entry")
        .groupBy("hub", "row", "column")
        .agg(collect_list("entry").alias("entries"))
        .mapInArrow(partial(_compare_outliers, threshold=threshold), "a long, b long")
        .distinct()
    )


def _n_blocks(n_shingles: Column, rows_per_block: int) -> Column:
    """Return the number of blocks needed for a group's rows with non-null ``n_shingles``."""
    required_blocks = greatest(
        count(n_shingles) / rows_per_block, F.sum(n_shingles) / SHINGLES_PER_BLOCK
    )
    return least(ceil(required_blocks), count(n_shingles))


def _assign_block_id(n_blocks_col: str) -> Column:
    return pmod(xxhash64("member"), col(n_blocks_col))


def _all_block_ids(n_blocks_col: str) -> Column:
    return sequence(lit(0), col(n_blocks_col) - 1)


def _compare_blocks(
    batches: Iterator[pa.RecordBatch], n_words: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Label the components within each block, keeping differences from the hub for multi-block clusters."""
    for batch in batches:
        results = []
        keys = (batch[name].to_pylist() for name in ("hub", "n_blocks", "block"))
        for hub, n_blocks, block_id, block in zip(*keys, batch["texts"]):
            members = block.values.field("member").to_numpy()
            shingles, offsets = build_shingle_sets(block.values.field("text"), n_words)
            sets, sizes = np.split(shingles.view(np.int64), offsets[1:-1]), np.diff(
                offsets
            )
            hub_index = np.argmax(members == hub)
            differences = [
                np.setxor1d(shingle_set, sets[hub_index], assume_unique=True)
                for shingle_set in sets
            ]
            labels = merge_similar(
                differences,
                sizes,
                members,
                [hub_index, *range(len(members))],
                threshold,
            )
            labels[labels == labels[hub_index]] = hub
            results += [
                (hub, member, label, size, difference if n_blocks > 1 else None)
                for member, label, size, difference in zip(
                    members, labels, sizes, differences
                )
                if member != hub or block_id == 0
            ]
        fields = dict.fromkeys(["hub", "member", "label", "size"], pa.int64())
        result_type = pa.struct(fields | {"difference": pa.list_(pa.int64())})
        yield pa.RecordBatch.from_struct_array(pa.array(results, result_type))


def _compare_outliers(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for cell in batch["entries"]:
            labels, sizes, differences, is_probe = (
                field.to_numpy(zero_copy_only=False) for field in cell.values.flatten()
            )
            # Differences shared by most texts in this cell are specific to the hub and need not be matched.
            shingles, counts = np.unique(
                np.concatenate(differences), return_counts=True
            )
            majority_diff = shingles[counts > len(labels) / 2]
            differences = [
                np.setxor1d(diff, majority_diff, assume_unique=True)
                for diff in differences
            ]
            merged = merge_similar(
                differences, sizes, labels, np.flatnonzero(is_probe), threshold
            )
            yield pa.record_batch(
                [merged[merged != labels], labels[merged != labels]], ["a", "b"]
            )
