"""Graph algorithms implemented as iterative joins. Both run to convergence, with no iteration limit."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from matchlytics.operators.joins import SizedFrame
from matchlytics.scratch import Scratch, materialize

PASSES_IN_NODE_ORDER = 3
FIRST_COMPACTION = 3
MAX_HOPS_BETWEEN_COMPACTIONS = 32


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of a two-column edge list with a ``component``, identified by one of its nodes.

    Each pass maps every node to the minimum-hash node among itself and its neighbours, then drops the resulting
    self-loops. The hash is salted per pass, so the graph shrinks by a constant factor regardless of its
    shape, and a long chain needs only a logarithmic number of passes (randomised contraction:
    Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). The first passes order by
    node ID instead, which contracts a star centred on its minimum node in a single pass.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges, mappings = edges.toDF("a", "b"), []
        while True:
            mappings.append(
                SizedFrame.saved(
                    _find_min_neighbours(edges, salt=len(mappings)), scratch
                )
            )
            contracted = SizedFrame.saved(
                _contract_edges(edges, mappings[-1].join_side), scratch
            )
            if contracted.count == 0:
                break
            edges = contracted.rows
        return materialize(
            reduce(_compose_mappings, (mapping.rows for mapping in reversed(mappings)))
        )


def hop_distances(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute the minimum ``hops`` from any source to each reachable ``node``, with sources at 0.

    ``memberships`` has two columns, a group and a node; nodes that share a group are neighbours.
    The breadth-first search joins from nodes to groups and back, so it never generates all pairs in a group.
    Visited nodes behind the frontier are pruned periodically to keep late iterations cheap.
    """
    with Scratch(memberships.sparkSession) as scratch:
        remaining = SizedFrame.saved(memberships.toDF("group", "node"), scratch)
        frontier = SizedFrame.saved(
            sources.toDF("node").distinct().withColumn("hops", lit(0)), scratch
        )
        compacted_levels, levels, hops, next_compaction = (
            [],
            [frontier.rows],
            1,
            FIRST_COMPACTION,
        )
        while frontier.count > 0:
            if hops == next_compaction:
                visited = scratch.save(_union(levels[:-1]))
                remaining = SizedFrame.saved(
                    remaining.rows.join(visited, "node", "left_anti"), scratch
                )
                compacted_levels, levels = [*compacted_levels, visited], [frontier.rows]
                next_compaction += min(hops, MAX_HOPS_BETWEEN_COMPACTIONS)
            neighbours = _find_neighbours(remaining, frontier, scratch).withColumn(
                "hops", lit(hops)
            )
            # Any already visited neighbour of the frontier must be in one of the last two levels.
            min_hops_df = (
                _union([neighbours, *levels[-2:]])
                .groupBy("node")
                .agg(F.min("hops").alias("hops"))
            )
            frontier = SizedFrame.saved(
                min_hops_df.filter(col("hops") == hops), scratch
            )
            levels.append(frontier.rows)
            hops += 1
        return materialize(_union([*compacted_levels, *levels]))


def _find_neighbours(
    memberships: SizedFrame, nodes: SizedFrame, scratch: Scratch
) -> DataFrame:
    """Return the members of every group that contains one of ``nodes``, without deduplicating."""
    matched_groups = memberships.rows.join(nodes.join_side, "node", "left_semi").select(
        "group"
    )
    if memberships.fits_broadcast:
        groups = broadcast(matched_groups)
    else:
        groups = SizedFrame.saved(matched_groups.distinct(), scratch).join_side
    return memberships.rows.join(groups, "group", "left_semi").select("node")


def _find_min_neighbours(edges: DataFrame, salt: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        node_hash = (
            lit(0) if salt < PASSES_IN_NODE_ORDER else xxhash64(node_col, lit(salt))
        )
        return struct(node_hash.alias("hash"), col(node_col).alias("component"))

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        least(sort_key("a"), sort_key("b")).alias("to"),
    )
    return endpoints.groupBy("node").agg(F.min("to")["component"].alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    mapped_edges = edges.join(mapping.toDF("a", "new_a"), "a").join(
        mapping.toDF("b", "new_b"), "b"
    )
    return (
        mapped_edges.filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )


def _compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Map each node of an earlier pass to its component after the later passes."""
    joined_df = earlier.join(later.toDF("component", "final"), "component", "left")
    return joined_df.select("node", coalesce("final", "component").alias("component"))


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
