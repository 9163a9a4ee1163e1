"""Tests that compare graph algorithms and sketches with brute-force results."""

import bisect
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from flowloom.analytics import sketches
from flowloom.analytics.components import compute_snapshot_components
from flowloom.analytics.pagerank import compute_host_pagerank
from flowloom.analytics.propagation import compute_attack_reachability
from flowloom.queries import inputs, reports
from flowloom.runtime.staging import local_table
from tests.support import minute


def create_flows_df(spark, edges):
    rows = [(minute(window), src_ip, dst_ip) for window, src_ip, dst_ip in edges]
    return local_table(
        spark, rows, "window_start timestamp_ntz, src_ip string, dst_ip string"
    )


def test_long_chain_and_star_each_form_one_connected_component(spark, either_plan):
    chain = random.Random(0).sample([f"c{i:03d}" for i in range(60)], 60)
    edges = [(0, a, b) for a, b in zip(chain, chain[1:])] + [
        (0, f"s{i}", "z") for i in range(30)
    ]
    edges += [(0, "alone", "alone"), (1, "z", "c005"), (1, "c005", "z"), (1, "", "")]
    members = compute_snapshot_components(create_flows_df(spark, edges)).collect()
    assert Counter(
        (row.window_start.minute, row.component_ip, row.component_size)
        for row in members
    ) == {
        (0, "c000", 60): 60,
        (0, "s0", 31): 31,
        (0, "alone", 1): 1,
        (1, "c005", 2): 2,
        (1, "", 1): 1,
    }


def test_pagerank_matches_power_iteration(spark, either_plan):
    rng, n = random.Random(0), 30
    edges = [(0, target) for target in range(n)] + [
        (rng.randrange(20), rng.randrange(n)) for _ in range(80)
    ]
    adjacency = np.zeros((n, n))
    np.add.at(adjacency, tuple(zip(*edges)), 1)
    adjacency[adjacency.sum(axis=1) == 0] = 1
    expected = np.full(n, 1 / n)
    for _ in range(4):
        expected = 0.15 / n + 0.85 * expected @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )
    ranks = dict(
        compute_host_pagerank(
            create_flows_df(spark, [(0, str(a), str(b)) for a, b in edges]),
            iterations=4,
        ).collect()
    )
    assert [ranks[str(host)] for host in range(n)] == pytest.approx(expected, rel=1e-12)


def test_attack_reachability_respects_time_order_and_four_hop_limit(spark):
    chain = [
        (1, "evil", "a"),
        (2, "a", "b"),
        (3, "b", "c"),
        (4, "c", "d"),
        (5, "d", "too far"),
    ]
    flows_df = create_flows_df(spark, [*chain, (1, "a", "too early"), (9, "evil", "c")])
    reachable_hosts = compute_attack_reachability(
        flows_df, col("src_ip") == "evil"
    ).collect()
    assert {
        row.ip: (row.min_hops, row.first_reached.minute) for row in reachable_hosts
    } == {
        "a": (1, 1),
        "b": (2, 2),
        "c": (1, 3),
        "d": (4, 4),
    }


def test_fanout_is_within_tolerance_for_scanner_and_exact_for_low_traffic_host(spark):
    scanner_df = spark.range(300_000).selectExpr(
        "'scanner' AS src_ip",
        "IF(id < 200000, 'train', 'val') AS split",
        "string(id % 250000) AS dst_ip",
        "id % 9000 AS dst_port",
    )
    low_traffic_df = spark.range(3).selectExpr("'quiet'", "'val'", "''", "NULL")
    fanout = {
        (row.src_ip, row.split): row[2:]
        for row in sketches.estimate_host_fanout(
            scanner_df.union(low_traffic_df)
        ).collect()
    }
    assert fanout == {
        ("scanner", "train"): pytest.approx((200_000, 200_000, 9000), rel=0.03),
        ("scanner", "val"): pytest.approx((100_000, 100_000, 9000), rel=0.03),
        ("scanner", "all"): pytest.approx((300_000, 250_000, 9000), rel=0.03),
        ("quiet", "val"): (3, 1, 0),
        ("quiet", "all"): (3, 1, 0),
    }


def test_fanout_matches_exact_counts_on_edge_case_flows(spark, odd_dir):
    flows = inputs.flow_recipe(spark, odd_dir).flows.collect()
    estimates = reports.approx_host_fanout(spark, odd_dir).collect()
    assert {row[:2] for row in estimates} == {
        (flow.src_ip, split) for flow in flows for split in (flow.split, "all")
    }
    for src_ip, split, n_flows, n_targets, n_ports in estimates:
        outbound_flows = [
            flow
            for flow in flows
            if flow.src_ip == src_ip and split in (flow.split, "all")
        ]
        assert (n_flows, n_targets) == (
            len(outbound_flows),
            len({flow.dst_ip for flow in outbound_flows}),
        )
        assert n_ports == len({flow.dst_port for flow in outbound_flows} - {None})


def test_vocabulary_sizes_match_exact_counts_on_edge_case_sessions(spark, odd_dir):
    sessions = inputs.session_recipe(spark, odd_dir).sessions.collect()
    estimates = reports.approx_vocabulary_sizes(spark, odd_dir).collect()
    assert len(estimates) == 4 * 6
    for split, column, n_non_null, n_distinct in estimates:
        values = [
            row[column]
            for row in sessions
            if split in (row.split, "all") and row[column] is not None
        ]
        assert (n_non_null, n_distinct) == (len(values), len(set(values)))


def assert_within_rank_error(estimates, get_values):
    for row in estimates:
        values = sorted(
            value
            for value in get_values(row)
            if value is not None and math.isfinite(value)
        )
        min_rank = bisect.bisect_left(values, row.estimate) + 1
        max_rank = bisect.bisect_right(values, row.estimate)
        tolerance = 0.001 * len(values) + 1
        assert row.n_values == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(values) * row.percent / 100
            <= max_rank + tolerance
        )


def test_quantiles_are_within_rank_error_on_edge_case_measures(spark, odd_dir):
    recipe = inputs.flow_recipe(spark, odd_dir)
    flows = recipe.flows.collect()
    measure_names = recipe.table.measure_names
    estimates = reports.approx_measure_quantiles(spark, odd_dir).collect()
    assert {row.feature for row in estimates} == set(measure_names) - {
        "clock_skew",
        "idle_mean",
    }
    assert_within_rank_error(
        estimates,
        lambda row: (
            flow.measures[measure_names.index(row.feature)]
            for flow in flows
            if flow.split == row.split
        ),
    )


def test_quantiles_are_within_rank_error_when_merged_across_many_partitions(spark):
    range_df = spark.range(0, 200_000, numPartitions=40)
    flows_df = range_df.selectExpr(
        "'train' AS split", "array(double(id * id)) AS measures"
    )
    estimates = sketches.estimate_quantiles(flows_df, ["x"]).collect()
    assert len(estimates) == 5
    assert_within_rank_error(estimates, lambda _: (i * i for i in range(200_000)))
