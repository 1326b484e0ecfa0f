"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and the iteration count scales with the logarithm of a component's size, not its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from rillworks.operators.hubs import aggregate_by_key, join_group_aggregates
from rillworks.storage import create_scratch_folder, write_and_reload


def find_connected_components(
    edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Root nodes are omitted.

    Each iteration is checkpointed to shared storage to truncate the lineage, so losing an executor
    costs only one iteration.
    """
    scratch_dir = create_scratch_folder(edges.sparkSession, "components")
    checkpoint_dir = scratch_dir.new_folder("edges")
    oriented_edges = edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("peer")
    )
    current_edges = write_and_reload(oriented_edges.distinct(), checkpoint_dir)
    while True:
        total_degree, needs_contraction = _compute_edge_stats(current_edges)
        if not needs_contraction:
            return current_edges.select("node", col("peer").alias("root"))
        previous_dir = checkpoint_dir
        checkpoint_dir = scratch_dir.new_folder("edges")
        current_edges = write_and_reload(
            _contract_edges(current_edges, total_degree), checkpoint_dir
        )
        previous_dir.remove()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("peer").alias("node"), col("node").alias("peer"))
    return edges.select(inline(array(struct("node", "peer"), reversed_edge)))


def _compute_edge_stats(edges: DataFrame) -> tuple[int, bool]:
    """Return the total degree and whether any node is neither the root nor a leaf of a star."""
    node_stats_df = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("peer").alias("least"))
    )
    is_internal = (col("least") < col("node")) & (col("degree") > 1)
    return tuple(node_stats_df.agg(F.sum("degree"), bool_or(is_internal)).first())


def _contract_edges(edges: DataFrame, total_degree: int) -> DataFrame:
    """Run one large-star/small-star iteration on edges from ``node`` to a smaller ``peer``."""
    node = col("node")
    peer = col("peer")
    min_node = col("least")

    # Large-star: link each node's larger neighbours to the minimum of the node and its neighbours.
    min_nodes_df = aggregate_by_key(
        _symmetrize_edges(edges), "peer", least=F.min(least(node, peer))
    )
    large_star = join_group_aggregates(
        edges, min_nodes_df, "peer", total_degree
    ).select("node", min_node.alias("peer"))

    # Small-star: link each node and its other smaller neighbours to its smallest neighbour.
    min_peers_df = aggregate_by_key(large_star, "node", least=F.min(peer))
    small_star = join_group_aggregates(
        large_star, min_peers_df, "node", total_degree // 2
    ).select(
        when(peer == min_node, node).otherwise(peer).alias("node"),
        min_node.alias("peer"),
    )
    return small_star.distinct()
