"""Jobs that build and analyse snapshot graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flowloom.analytics import components, pagerank, propagation, shapes
from flowloom.operators.columns import PACKET_COLUMN
from flowloom.operators.endpoints import aggregate_host_activity
from flowloom.operators.graph import build_nodes
from flowloom.operators.splits.stratified import get_majority_class
from flowloom.plans.state import scale_packets, prepare_session_endpoints
from flowloom.queries import inputs

_ACTIVITY_COLUMNS = ("in_degree", "out_degree", "priv_ratio", "pkt_sum")


def snapshot_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active hosts in each ``net_flows`` window with their IDs, degrees, port usage and packet sums."""
    nodes = inputs.flow_recipe(spark, data_dir, measures=[PACKET_COLUMN]).nodes()
    return nodes.select(
        "window_start",
        "ip",
        "split",
        "node_idx",
        "node_id",
        "subnet_id",
        *_ACTIVITY_COLUMNS,
    )


def snapshot_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flow in ``net_flows`` as a labelled edge between window-local node indices."""
    recipe = inputs.flow_recipe(spark, data_dir)
    nodes = recipe.nodes().select(
        "split", "window_start", "ip", "node_idx", "node_id", "in_degree", "out_degree"
    )
    return recipe.edges(nodes).select(
        "row_id",
        "split",
        "window_start",
        "edge_idx",
        "src_idx",
        "dst_idx",
        "src_id",
        "dst_id",
        "label_id",
        "edge_attr",
    )


def session_snapshot_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session hosts per minute and final split, indexed in address order, with raw packet sums."""
    recipe = inputs.session_recipe(
        spark, data_dir, columns=("src_ip", "dst_ip", "src_port", "src_packets")
    )
    nodes = build_nodes(
        prepare_session_endpoints(recipe.resplit, recipe.presence.kept),
        recipe.layout,
        crowded=recipe.crowded,
    )
    return nodes.select(
        "split", "window_start", "ip", "node_idx", "node_id", *_ACTIVITY_COLUMNS
    )


def hub_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hosts with more than 50 flows in a one-minute window of ``tunnel_flows``."""
    return shapes.hub_hosts(inputs.tunnel_recipe(spark, data_dir).clean.rows)


def snapshot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the size and structure of each ``net_flows`` snapshot to identify oversized or sparse graphs."""
    recipe = inputs.flow_recipe(spark, data_dir, measures=())
    count_columns = ("n_nodes", "n_edges", "n_pairs", "n_self_loops", "n_classes")
    profile = recipe.in_snapshots(shapes.snapshot_profile(recipe.clean))
    return profile.select(
        "window_start", "split", *count_columns, "max_degree", "top_ip", "n_hubs"
    )


def host_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each appearance of a host in ``net_flows`` to its previous appearance in the same split."""
    recipe = inputs.flow_recipe(spark, data_dir, measures=())
    return shapes.host_timeline(
        build_nodes(recipe.flows, recipe.layout, crowded=recipe.crowded)
    )


def subnet_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ``net_flows`` traffic by subnet pair and split; ID 0 covers all subnets unseen in train."""
    recipe = inputs.flow_recipe(spark, data_dir, measures=())
    return shapes.subnet_traffic(recipe.flows, recipe.subnets)


def snapshot_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the connected components of the host graph in each ``net_flows`` window."""
    members = components.compute_snapshot_components(
        inputs.flow_recipe(spark, data_dir, stage=False).clean.rows
    )
    return members.select("window_start", "ip", "component_ip", "component_size")


def host_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's PageRank over the full ``net_flows`` train graph, using 20 iterations."""
    return pagerank.compute_host_pagerank(
        inputs.flow_recipe(spark, data_dir, measures=()).train
    )


def propagate_node_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply two rounds of neighbourhood averaging to the node features of each ``net_flows`` snapshot."""
    recipe = inputs.flow_recipe(spark, data_dir, measures=[PACKET_COLUMN])
    flows = scale_packets(recipe.clean.rows, recipe.scaler, recipe.table.packet_column)
    return propagation.propagate_node_features(
        flows, aggregate_host_activity(flows, ["window_start"])
    )


def attack_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ``net_flows`` hosts reachable from an attack within four hops with increasing timestamps."""
    clean = inputs.flow_recipe(spark, data_dir, measures=()).clean
    return propagation.compute_attack_reachability(
        clean.rows, col("label") != lit(get_majority_class(clean.classes).label)
    )
