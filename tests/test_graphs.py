"""Tests for nodes, edges, subnet ids and packed snapshots, using small graphs with hand-computed results."""

import pytest

from flowloom.operators.graph import GraphLayout, build_edges, build_graph, build_nodes
from flowloom.operators.subnets import (
    attach_subnets,
    find_new_subnets,
    build_subnet_vocabulary,
)
from flowloom.runtime.session import changed_settings
from flowloom.runtime.staging import local_table, materialize
from flowloom.sinks.packed import pack_parts, pack_snapshots
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_table,
    collect_column,
    minute,
    get_physical_plan,
)

EXAMPLE_FLOWS = [
    ("10.0.0.1", "10.0.0.2", 80, 2.0),
    ("10.0.0.1", "10.0.0.2", 1024, 3.0),
    ("192.168.10.5", "10.0.0.1", 0, 5.0),
    ("10.0.0.1", "10.0.0.1", 1023, 1.0),
]


def snapshot(spark, flows):
    rows = [(row_id, minute(0), minute(0), *flow) for row_id, flow in enumerate(flows)]
    schema = (
        "row_id long, ts timestamp_ntz, window_start timestamp_ntz,"
        " src_ip string, dst_ip string, src_port long, packets double"
    )
    key_exprs = ("'train' AS split", "0L AS snapshot_idx")
    edge_exprs = ("row_id % 2 AS label_id", "array(float(row_id)) AS edge_attr")
    return local_table(spark, rows[::-1], schema).selectExpr(
        "*", *key_exprs, *edge_exprs
    )


def test_node_features_count_flows_and_aggregate_only_outbound_traffic(spark):
    nodes = build_nodes(snapshot(spark, EXAMPLE_FLOWS), GraphLayout())
    assert sorted(
        nodes.select(
            "node_idx", "ip", "node_id", "in_degree", "out_degree", "pkt_sum"
        ).collect()
    ) == [
        (0, "10.0.0.1", 112830761024292518, 2, 3, 6),
        (1, "192.168.10.5", 350067753169263337, 0, 1, 5),
        (2, "10.0.0.2", 687411199077366421, 2, 0, 0),
    ]
    assert collect_column(nodes, "priv_ratio", by="node_idx") == [
        2 / 3.000001,
        1 / 1.000001,
        0,
    ]
    assert collect_column(nodes, "x", by="node_idx")[0] == pytest.approx(
        [1.098612, 1.386294, 0.666666, 6], abs=1e-6
    )


@pytest.mark.parametrize(
    "node_order, sources, targets",
    [
        (("node_id", "ip"), [0, 0, 1, 0], [2, 2, 0, 0]),
        (("ip",), [0, 0, 2, 0], [1, 1, 0, 0]),
    ],
)
def test_edges_use_local_node_indices_for_each_node_order(
    spark, either_plan, node_order, sources, targets
):
    flows = snapshot(spark, EXAMPLE_FLOWS)
    layout = GraphLayout(node_order=node_order)
    edges = build_edges(flows, build_nodes(flows, layout), layout)
    rows = sorted(edges.select("edge_idx", "row_id", "src_idx", "dst_idx").collect())
    assert rows == list(zip(range(4), range(4), sources, targets))


def test_hub_feature_requires_degree_above_50(spark):
    flows = snapshot(
        spark,
        [("fifty", "fifty", 0, 0.0)] * 25
        + [("hub", "hub", 0, 0.0)] * 25
        + [("x", "hub", 0, 0.0)],
    )
    nodes = build_nodes(flows, GraphLayout(hub_feature=True))
    assert [x[4] for x in collect_column(nodes, "x", by="ip")] == [0, 1, 0]


def test_subnet_ids_are_assigned_to_sources_before_destinations(spark, either_plan):
    train = snapshot(
        spark, [("10.0.1.3", "10.0.0.1", 0, 0.0), ("192.168.10.5", "fe80::1", 0, 0.0)]
    )
    vocabulary = build_subnet_vocabulary(train)
    assert collect_column(vocabulary, "subnet_key", by="subnet_id") == [
        "10.0.1",
        "192.168.10",
        "10.0.0",
        "0.0.0",
    ]

    new_flows = snapshot(
        spark, [("010.0.1.9", "8.8.8.8", 0, 0.0), ("9.9.9.9", "nan", 0, 0.0)]
    )
    assert collect_column(
        attach_subnets(new_flows, vocabulary, "src_ip"), "subnet_id", by="row_id"
    ) == [1, 0]
    new_subnets = find_new_subnets(vocabulary, new_flows).select(
        "subnet_id", "subnet_key"
    )
    assert dict(new_subnets.collect()) == {5: "9.9.9", 6: "8.8.8"}


def test_snapshot_is_packed_as_one_record_or_self_contained_parts(spark, either_plan):
    flows = snapshot(spark, EXAMPLE_FLOWS * 2)
    nodes, edges = build_graph(flows, GraphLayout())
    (packed,) = pack_snapshots(nodes, materialize(edges)).collect()
    assert packed.edge_index == [[0, 0, 1, 0] * 2, [2, 2, 0, 0] * 2]
    assert packed.edge_attr == [[row_id] for row_id in range(8)]

    snapshots = (
        flows.groupBy("split", "window_start")
        .count()
        .withColumnRenamed("count", "n_flows")
    )
    parts = sorted(pack_parts(edges, snapshots, edges_per_part=3).collect())
    assert [
        (part.part, part.n_parts, part.node_idx, part.edge_index, part.edge_labels)
        for part in parts
    ] == [
        (0, 3, [0, 1, 2], [[0, 0, 1], [2, 2, 0]], [0, 1, 0]),
        (1, 3, [0, 2], [[0, 0, 0], [0, 1, 1]], [1, 0, 1]),
        (2, 3, [0, 1], [[1, 0], [0, 0]], [0, 1]),
    ]
    assert (parts[1].n_id, parts[1].x) == (packed.n_id[::2], packed.x[::2])


def test_regular_snapshot_edges_are_shuffled_once_without_node_broadcast(spark):
    flows = snapshot(spark, EXAMPLE_FLOWS)
    layout = GraphLayout()
    nodes = materialize(build_nodes(flows, layout))
    with changed_settings(spark, LARGE_DATA_CONF):
        edges = build_edges(flows, nodes, layout, keep_sorted=True)
        assert get_physical_plan(edges).count("Exchange") == 1
    assert_same_table(edges, build_edges(flows, nodes, layout))
