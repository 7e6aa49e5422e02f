"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from varve.sources.scratch import ScratchFolder, materialize

# Callers link the nodes of a group to its minimum node. Ranking by node id collapses these star graphs in
# one pass, whereas ranking by hash would only halve them, so the first passes rank by id.
_UNSEEDED_PASSES = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``a``-``b`` with its ``component``, identified by one member node.

    Each pass merges every node into the node with the smallest hash among itself and its neighbours.
    This removes a constant fraction of the nodes for any graph shape, so a chain of n nodes takes about
    log n passes, each on a smaller graph. Neighbours are only aggregated, never collected into a list.
    """
    with ScratchFolder(edges.sparkSession, "components") as scratch:
        mappings = []
        remaining_edges = scratch.keep(edges.filter("a != b"))
        while not mappings or not remaining_edges.isEmpty():
            mappings.append(
                scratch.keep(_find_min_neighbours(remaining_edges, seed=len(mappings)))
            )
            remaining_edges = scratch.keep(
                _contract_edges(remaining_edges, mappings[-1])
            )

        labels = mappings.pop()
        for mapping in reversed(mappings):
            next_labels = labels.toDF("component", "merged_into")
            labels = mapping.join(next_labels, "component", "left").select(
                "node", coalesce("merged_into", "component").alias("component")
            )
        return materialize(labels)


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def rank(endpoint: str) -> Column:
        return lit(0) if seed < _UNSEEDED_PASSES else xxhash64(lit(seed), endpoint)

    ranked = [
        struct(rank(endpoint).alias("rank"), col(endpoint).alias("end"))
        for endpoint in "ab"
    ]
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), least(*ranked).alias("least")
    )
    return endpoints.groupBy("node").agg(F.min("least")["end"].alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        edges.join(mapping.toDF("a", "new_a"), "a")
        .join(mapping.toDF("b", "new_b"), "b")
        .filter("new_a != new_b")
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )
