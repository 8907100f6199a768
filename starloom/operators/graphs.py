"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the neighbour with the smallest hash, which shrinks the graph by a
constant factor on average. The number of iterations is therefore logarithmic, even for a single long path.
Neighbours are only aggregated, never collected into adjacency lists.
"""

from itertools import count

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
    min_by,
    when,
    xxhash64,
)

from starloom.operators.joins import salted_join
from starloom.storage.scratch import Scratch, checkpoint


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each ``node`` that has an edge to another node, labelled with the smallest node in its ``component``."""
    with Scratch(edges.sparkSession) as scratch:
        graph, _ = scratch.save(_normalize_edges(edges, src_col, dst_col))
        leader_mappings = []
        for seed in count():
            leaders, _ = scratch.save(_select_leaders(graph, seed))
            leader_mappings.append(leaders)
            graph, metrics = scratch.save(_contract_edges(graph, leaders))
            if metrics["row_count"] == 0:
                break

        # Compose the mappings in reverse order, so that only the last join is as large as the input.
        labels = leader_mappings.pop()
        for leaders in reversed(leader_mappings):
            final_leaders = labels.select(
                col("node").alias("leader"), col("leader").alias("final")
            )
            joined_df = salted_join(leaders, final_leaders, ["leader"], "left")
            labels, _ = scratch.save(
                joined_df.select("node", coalesce("final", "leader").alias("leader"))
            )
        component_ids = labels.groupBy("leader").agg(F.min("node").alias("component"))
        return checkpoint(
            salted_join(labels, component_ids, ["leader"]).select("node", "component")
        )


def with_group_size(df: DataFrame, group_col: str, size_col: str) -> DataFrame:
    """Add the row count of each row's group. Safe for heavily skewed groups."""
    checkpointed_df = checkpoint(df)
    return salted_join(
        checkpointed_df,
        checkpointed_df.groupBy(group_col).agg(F.count("*").alias(size_col)),
        [group_col],
    )


def _normalize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return the distinct undirected edges as ``a < b``, dropping self-loops."""
    return (
        edges.select(
            least(src_col, dst_col).alias("a"), greatest(src_col, dst_col).alias("b")
        )
        .filter("a < b")
        .distinct()
    )


def _select_leaders(graph: DataFrame, seed: int) -> DataFrame:
    """Map each node to its leader: the node with the smallest hash among itself and its neighbours."""

    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    min_hash_node = when(hash_node("a") <= hash_node("b"), col("a")).otherwise(col("b"))
    candidates = graph.select(
        explode(array("a", "b")).alias("node"), min_hash_node.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer", hash_node("offer")).alias("leader")
    )


def _contract_edges(graph: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace both endpoints of every edge with their leaders."""
    edges = graph
    for endpoint in ("a", "b"):
        edges = salted_join(
            edges,
            leaders.toDF(endpoint, f"{endpoint}_leader"),
            [endpoint],
            profile=graph,
        )
    return _normalize_edges(edges, "a_leader", "b_leader")
