"""Build one directed multigraph per snapshot, represented as node and edge DataFrames.

Each node is an IP address and each flow is a labelled edge; parallel edges and self-loops are preserved. All
snapshots are built at once. The rows of a non-skewed snapshot are shuffled once, to a single task that joins
and indexes them. Only skewed snapshots need extra stages, so that they never have to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    first,
    floor,
    isnull,
    lit,
    log1p,
    struct,
)

from flowloom.functions.addresses import node_id
from flowloom.functions.times import epoch_seconds
from flowloom.names import SNAPSHOT, TIME_ORDER
from flowloom.operators.endpoints import aggregate_host_activity, is_hub
from flowloom.operators.joins import can_broadcast, lookup_join
from flowloom.operators.numbering import number_large_groups
from flowloom.operators.subnets import attach_subnets
from flowloom.runtime.limits import max_group_rows
from flowloom.runtime.staging import materialize, get_size

# Node columns added to every edge for both endpoints, keyed by their suffix in the edge table.
NODE_ID_COLUMNS = {"idx": "node_idx", "id": "node_id"}


@dataclass(frozen=True)
class GraphLayout:
    """Configuration for grouping and ordering flows into graphs.

    Attributes:
        snapshot: The key columns that identify a snapshot.
        edge_order: The sort columns for flows, which together must be unique within a snapshot.
        node_order: The sort columns for the nodes of a snapshot.
        hub_feature: Whether to append a hub indicator to the node features.
    """

    snapshot: tuple[str, ...] = SNAPSHOT
    edge_order: tuple[str, ...] = TIME_ORDER
    node_order: tuple[str, ...] = ("node_id", "ip")
    hub_feature: bool = False


def node_features(hub_feature: bool = False) -> dict[str, Column]:
    """Return the node feature expressions by name. No further scaling is applied to them."""
    features = {
        "log_in": log1p("in_degree"),
        "log_out": log1p("out_degree"),
        "priv_ratio": col("priv_ratio"),
        "pkt_sum": col("pkt_sum"),
    }
    return {**features, "is_hub": is_hub().cast("double")} if hub_feature else features


def select_skewed_windows(window_sizes: DataFrame) -> list[int]:
    """Return the start times, in epoch seconds, of windows whose ``n_flows`` exceeds the per-task row limit."""
    skewed_windows = window_sizes.where(
        col("n_flows") > max_group_rows(window_sizes.sparkSession)
    )
    return [
        start
        for (start,) in skewed_windows.select(
            epoch_seconds(col("window_start"))
        ).collect()
    ]


def find_skewed_windows(flows: DataFrame, layout: GraphLayout) -> list[int]:
    """Count flows per snapshot and apply `select_skewed_windows`. The aggregation is skipped for small tables."""
    if get_size(flows).rows <= max_group_rows(flows.sparkSession):
        return []
    return select_skewed_windows(
        flows.groupBy(*layout.snapshot).agg(count("*").alias("n_flows"))
    )


def build_nodes(
    flows: DataFrame,
    layout: GraphLayout,
    subnets: DataFrame | None = None,
    *,
    crowded: Sequence[int] | None = None,
    keep_sorted: bool = False,
) -> DataFrame:
    """Build one row per snapshot and ``ip``, with ``node_id``, ``node_idx`` and the feature vector ``x``.

    Rows include the `aggregate_host_activity` metrics, plus ``subnet_id`` if a subnet vocabulary is given.
    ``crowded`` is an optional precomputed result of `select_skewed_windows`. With ``keep_sorted``, the output
    partitions are ordered by snapshot and index.
    """
    crowded = find_skewed_windows(flows, layout) if crowded is None else crowded
    passthrough_columns = [name for name in ("snapshot_idx",) if name in flows.columns]
    nodes = aggregate_host_activity(
        flows, [*layout.snapshot, *passthrough_columns]
    ).withColumn("node_id", node_id("ip"))
    if subnets is not None:
        nodes = attach_subnets(nodes, subnets)
    if crowded:
        non_skewed, skewed = _split_by_skew(materialize(nodes), crowded)
        skewed = number_large_groups(
            skewed, "node_idx", layout.node_order, layout.snapshot
        )
        nodes = non_skewed.unionByName(skewed, allowMissingColumns=True)
    indexed = _assign_index(
        _repartition_by_snapshot(nodes, "node_idx", layout, keep_sorted),
        "node_idx",
        layout.node_order,
        layout,
    )
    return indexed.withColumn(
        "x", array(*node_features(layout.hub_feature).values()).cast("array<float>")
    )


def build_edges(
    flows: DataFrame,
    nodes: DataFrame,
    layout: GraphLayout,
    node_columns: Mapping[str, str] = NODE_ID_COLUMNS,
    *,
    crowded: Sequence[int] | None = None,
    keep_sorted: bool = False,
) -> DataFrame:
    """Add ``edge_idx`` and the ``node_columns`` of the source and destination nodes to each flow.

    See `build_nodes` for ``crowded`` and ``keep_sorted``.
    """
    crowded = find_skewed_windows(flows, layout) if crowded is None else crowded
    nodes = materialize(nodes)
    endpoint_columns = [
        f"{endpoint}_{suffix}" for endpoint in ("src", "dst") for suffix in node_columns
    ]
    output_columns = [
        *flows.drop("src_ip", "dst_ip").columns,
        *endpoint_columns,
        "edge_idx",
    ]
    use_broadcast = can_broadcast(
        nodes, [*layout.snapshot, "ip", *node_columns.values()]
    )
    if use_broadcast:
        flows = join_endpoint_nodes(flows, nodes, layout, {"ip": "ip"}, node_columns)
    if crowded:
        (flows, skewed), (nodes, skewed_nodes) = _split_by_skew(
            flows, crowded
        ), _split_by_skew(nodes, crowded)
        skewed = (
            skewed
            if use_broadcast
            else join_endpoint_nodes(
                skewed, skewed_nodes, layout, {"ip": "ip"}, node_columns
            )
        )
        skewed = number_large_groups(
            skewed, "edge_idx", layout.edge_order, layout.snapshot
        )
        flows = flows.unionByName(skewed, allowMissingColumns=True)
    if use_broadcast:
        edges = _repartition_by_snapshot(flows, "edge_idx", layout, keep_sorted)
    else:
        edges = _copartition_with_nodes(flows, nodes, layout, node_columns, keep_sorted)
    return _assign_index(edges, "edge_idx", layout.edge_order, layout).select(
        *output_columns
    )


def build_graph(
    flows: DataFrame, layout: GraphLayout, subnets: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Build the node and edge tables. Each edge includes the `get_node_attribute_columns` of both endpoints."""
    flows = materialize(flows)
    skewed_windows = find_skewed_windows(flows, layout)
    nodes = materialize(build_nodes(flows, layout, subnets, crowded=skewed_windows))
    return nodes, build_edges(
        flows.drop("src_port", "packets"),
        nodes,
        layout,
        get_node_attribute_columns(nodes),
        crowded=skewed_windows,
    )


def get_node_attribute_columns(nodes: DataFrame) -> dict[str, str]:
    """Return the node columns that a model needs on each edge: identifiers, features and the subnet, if present."""
    return NODE_ID_COLUMNS | {
        name: name for name in ("subnet_id", "x") if name in nodes.columns
    }


def join_endpoint_nodes(
    edges: DataFrame,
    nodes: DataFrame,
    layout: GraphLayout,
    on: Mapping[str, str],
    node_columns: Mapping[str, str],
) -> DataFrame:
    """Join each edge to its source and destination nodes.

    ``on`` and ``node_columns`` map the suffix after ``src_`` or ``dst_`` to a node column. A node's degree is the
    exact number of matching edges, so `lookup_join` can detect hot keys without another pass over the edges.
    """
    nodes = materialize(nodes)
    for endpoint, degree_column in (("src", "out_degree"), ("dst", "in_degree")):
        join_keys = {name: name for name in layout.snapshot} | {
            f"{endpoint}_{suffix}": name for suffix, name in on.items()
        }
        value_columns = {
            f"{endpoint}_{suffix}": name for suffix, name in node_columns.items()
        }
        edges = lookup_join(edges, nodes, join_keys, value_columns, usage=degree_column)
    return edges


def _split_by_skew(
    df: DataFrame, crowded: Sequence[int]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into non-skewed and skewed rows, given the skewed window starts in ``crowded``."""
    is_skewed = epoch_seconds(col("window_start")).isin(list(crowded))
    return df.where(~is_skewed), df.where(is_skewed)


def _repartition_by_snapshot(
    df: DataFrame, index_column: str, layout: GraphLayout, keep_sorted: bool
) -> DataFrame:
    """Shuffle each non-skewed snapshot into one partition. Already indexed rows are sliced by index range."""
    row_index = (
        col(index_column) if index_column in df.columns else lit(None).cast("long")
    )
    slice_id = coalesce(floor(row_index / max_group_rows(df.sparkSession)), lit(0))
    sliced = df.withColumns({index_column: row_index, "_slice": slice_id})
    partition_keys = (
        [*layout.snapshot, "_slice"] if index_column in df.columns else layout.snapshot
    )
    return (
        sliced.repartitionByRange(*partition_keys)
        if keep_sorted
        else sliced.repartition(*partition_keys)
    )


def _copartition_with_nodes(
    flows: DataFrame,
    nodes: DataFrame,
    layout: GraphLayout,
    node_columns: Mapping[str, str],
    keep_sorted: bool,
) -> DataFrame:
    """Co-partition flows and nodes by snapshot, then attach both endpoints by sorting within each partition."""
    node_struct = struct(
        *(col(name).alias(suffix) for suffix, name in node_columns.items())
    )
    hosts = nodes.select(
        *layout.snapshot,
        expr("ip AS src_ip"),
        expr("ip AS dst_ip"),
        node_struct.alias("_node"),
    )
    df = _repartition_by_snapshot(
        flows.unionByName(hosts, allowMissingColumns=True),
        "edge_idx",
        layout,
        keep_sorted,
    )
    for endpoint in ("src", "dst"):
        window_spec = Window.partitionBy(
            *layout.snapshot, "_slice", f"{endpoint}_ip"
        ).orderBy(isnull("_node"))
        df = df.withColumn(
            "_end",
            first("_node").over(window_spec.rowsBetween(Window.unboundedPreceding, 0)),
        )
        attributes = {
            f"{endpoint}_{suffix}": col("_end")[suffix] for suffix in node_columns
        }
        prejoined = {
            name: coalesce(name, value)
            for name, value in attributes.items()
            if name in flows.columns
        }
        df = df.withColumns(attributes | prejoined)
    return df.where("_node IS NULL")


def _assign_index(
    df: DataFrame, index_column: str, order_by: Sequence[str], layout: GraphLayout
) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*layout.snapshot, "_slice").orderBy(*order_by)
    )
    return df.withColumn(
        index_column, coalesce(index_column, row_number.cast("long") - 1)
    ).drop("_slice")
