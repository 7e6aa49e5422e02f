"""Set similarity search with the Chosen Path algorithm (Christiani, Pagh and Sivertsen, 2018).

Each tree node samples ``1 / threshold`` MinHash positions on average and has one child per token value
that its members have at those positions. A pair at the threshold therefore shares one child on average,
while less similar pairs separate quickly. Members of small nodes are compared pairwise, and large nodes
keep branching as long as that splits them. Independent trees recover pairs that any single tree misses.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from varve.llm.shingles import N_TOKENS
from varve.llm.tasks import concat_ranges
from varve.llm.words import mix64
from varve.operators.skew import lookup_join
from varve.sources.scratch import ScratchFolder

# Levels between node size counts. Their 48 token bits are enough to separate unrelated texts in any corpus.
LEVELS_PER_PASS = 3


@dataclass(frozen=True)
class Forest:
    """A Chosen Path forest sized to find a pair exactly at ``threshold`` with probability ``recall``."""

    threshold: float
    recall: float
    leaf_size: int = 128
    n_passes: int = 2

    @property
    def min_agreement(self) -> int:
        """Minimum number of matching tokens for a candidate pair. Uses 1% of the false negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_odds()), (1 - self.recall) / 100)
        )

    @property
    def n_trees(self) -> int:
        """Minimum number of trees to reach the target recall, even if a pair must collide at full depth."""
        miss_prob = np.zeros(N_TOKENS + 1)
        agreement = np.arange(N_TOKENS + 1) / N_TOKENS
        extra_prob, min_children = math.modf(1 / self.threshold)
        for _ in range(self.n_passes * LEVELS_PER_PASS):
            child_miss_prob = 1 - agreement * (1 - miss_prob)
            miss_prob = child_miss_prob**min_children * (
                1 - extra_prob + extra_prob * child_miss_prob
            )
        miss_prob[: self.min_agreement] = 1
        agreement_pmf, n_trees = self._agreement_odds(), 1
        while (agreement_pmf * miss_prob**n_trees).sum() > 1 - self.recall:
            n_trees += 1
        return n_trees

    def descend(
        self, tokens: np.ndarray, members: np.ndarray, nodes: np.ndarray, levels: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route ``members`` (row indices into ``tokens``) down ``levels`` levels; return members and nodes."""
        if not levels:
            return members, nodes
        node_hashes = mix64(nodes)
        n_selected = (1 / self.threshold + node_hashes / 2.0**64).astype(int)
        members = np.repeat(members, n_selected)
        selected = mix64(
            np.repeat(node_hashes, n_selected)
            + concat_ranges(1, n_selected).astype(np.uint64)
        )
        return self.descend(
            tokens, members, selected ^ tokens[members, selected % N_TOKENS], levels - 1
        )

    def _agreement_odds(self) -> np.ndarray:
        p = self.threshold
        return np.array(
            [
                math.comb(N_TOKENS, k) * p**k * (1 - p) ** (N_TOKENS - k)
                for k in range(N_TOKENS + 1)
            ]
        )


def find_candidate_edges(
    sketches_df: DataFrame, forest: Forest, scratch: ScratchFolder
) -> tuple[DataFrame, DataFrame]:
    """Build the forest over ``sketches_df`` (``member``, ``tokens``) and return edges and centralities.

    The first DataFrame has edges ``a``-``b`` that connect each candidate pair, possibly transitively, since
    a node emits at most one edge per member. If a large node stops branching because it is dense or at full
    depth, all of its members become candidates. The second DataFrame has each member's ``centrality``, the
    total size of its nodes. Centrality is highest for a text from which many variants derive.
    """
    pending_df = sketches_df.select(
        "member", "tokens", sequence(lit(1), lit(forest.n_trees)).alias("nodes")
    )
    is_small = col("size") <= forest.leaf_size
    pass_dfs = []
    terminal_dfs = []
    while True:
        assigned_df = pending_df.mapInArrow(
            partial(_branch, forest=forest), "member long, node long"
        )
        node_stats_df = assigned_df.groupBy("node").agg(
            count("*").alias("size"), F.min("member").alias("first")
        )
        pass_dfs.append(
            scratch.keep(
                lookup_join(assigned_df, node_stats_df.filter("size > 1"), ["node"])
            )
        )
        oversized_df = pass_dfs[-1].filter(~is_small)
        if len(pass_dfs) == forest.n_passes or oversized_df.isEmpty():
            terminal_dfs.append(oversized_df)
            break
        splittable_df = scratch.keep(
            _find_splittable_nodes(
                oversized_df, forest, len(pass_dfs) * LEVELS_PER_PASS
            )
        )
        terminal_dfs.append(
            lookup_join(oversized_df, splittable_df, ["node"], "left_anti")
        )
        pending_df = (
            lookup_join(oversized_df, splittable_df, ["node"], "left_semi")
            .groupBy("member")
            .agg(collect_list("node").alias("nodes"))
            .join(sketches_df.select("member", "tokens"), "member")
        )

    memberships_df = reduce(DataFrame.union, pass_dfs)
    # Near-duplicates collide in most trees, so compare each distinct member set only once.
    leaf_edges_df = (
        memberships_df.filter(is_small)
        .groupBy("node")
        .agg(sort_array(collect_set("member")).alias("members"))
        .select("members")
        .distinct()
        .select(xxhash64("members").alias("leaf"), explode("members").alias("member"))
        .join(sketches_df, "member")
        .groupBy("leaf")
        .agg(sort_array(collect_list(struct("member", "tokens"))).alias("sketches"))
        .mapInArrow(
            partial(_compare_leaves, min_agreement=forest.min_agreement),
            "a long, b long",
        )
    )
    edges_df = leaf_edges_df.union(
        reduce(DataFrame.union, terminal_dfs).select("first", "member")
    ).distinct()
    return edges_df, memberships_df.groupBy("member").agg(
        F.sum("size").alias("centrality")
    )


def _find_splittable_nodes(
    oversized_df: DataFrame, forest: Forest, depth: int
) -> DataFrame:
    """Return the oversized nodes that further branching would split rather than just replicate.

    Two texts with similarity s share about ``n_trees * (s / threshold) ** depth`` nodes, so the number of
    oversized nodes that a node's members belong to estimates their similarity without reading any sketches.
    """
    node_cutoff = (
        forest.n_trees * (forest.min_agreement / N_TOKENS / forest.threshold) ** depth
    )
    counts_df = oversized_df.withColumn(
        "n_nodes", count("*").over(Window.partitionBy("member"))
    )
    nodes_df = counts_df.groupBy("node").agg(avg("n_nodes").alias("n_nodes"))
    return nodes_df.filter(col("n_nodes") < node_cutoff).select("node")


def _token_matrix(tokens: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(tokens.to_pylist()), np.uint16).reshape(-1, N_TOKENS)


def _branch(
    batches: Iterator[pa.RecordBatch], forest: Forest
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch["nodes"].value_parent_indices().to_numpy()
        nodes = batch["nodes"].flatten().to_numpy().astype(np.uint64)
        rows, nodes = forest.descend(
            _token_matrix(batch["tokens"]), rows, nodes, LEVELS_PER_PASS
        )
        yield pa.record_batch(
            [batch["member"].take(rows), nodes.view(np.int64)], ["member", "node"]
        )


def _compare_leaves(
    batches: Iterator[pa.RecordBatch], min_agreement: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [np.empty((2, 0), np.int64)]
        for leaf in batch["sketches"]:
            members = leaf.values.field("member").to_numpy()
            tokens = _token_matrix(leaf.values.field("tokens"))
            roots = members[
                _label_connected_components(
                    (tokens[:, None] == tokens).sum(axis=2) >= min_agreement
                )
            ]
            edges.append(np.stack([roots, members])[:, roots != members])
        yield pa.record_batch(list(np.ascontiguousarray(np.hstack(edges))), ["a", "b"])


def _label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while (
        (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) < labels
    ).any():
        labels = min_labels[min_labels]
    return labels
