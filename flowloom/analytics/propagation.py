"""Node feature propagation within a snapshot, and temporal attack reachability across snapshots."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, lit

from flowloom.operators.endpoints import explode_endpoints, total_degree
from flowloom.operators.graph import node_features
from flowloom.operators.joins import lookup_join
from flowloom.runtime.staging import materialize

AVERAGING_STEPS = 2
MAX_ATTACK_HOPS = 4


def propagate_node_features(
    flows: DataFrame, nodes: DataFrame, steps: int = AVERAGING_STEPS
) -> DataFrame:
    """Average each node's features with those of its distinct neighbours, repeating ``steps`` times."""
    features = node_features()
    neighbours = materialize(
        explode_endpoints(flows, "window_start")
        .where("ip != peer")
        .drop("sent")
        .distinct()
    )
    initial_cols = {**features, "n_readers": total_degree()}
    node_state = nodes.withColumns(initial_cols).select(
        "window_start", "ip", *initial_cols
    )
    for _ in range(steps):
        node_state = materialize(node_state)
        join_keys = {"window_start": "window_start", "peer": "ip"}
        messages = lookup_join(
            neighbours, node_state, join_keys, list(features), usage="n_readers"
        ).drop("peer")
        node_state = (
            messages.unionByName(node_state.drop("n_readers"))
            .groupBy("window_start", "ip")
            .agg(
                count("*").alias("n_readers"),
                *(avg(name).alias(name) for name in features),
            )
        )
    return node_state.drop("n_readers")


def compute_attack_reachability(
    flows: DataFrame, is_attack: Column, max_hops: int = MAX_ATTACK_HOPS
) -> DataFrame:
    """Find hosts reachable by a path that starts with an attack flow and follows strictly increasing windows.

    Returns ``min_hops`` and the ``first_reached`` window per ``ip``. Paths are never enumerated: for a given
    host and hop count, the earliest arrival can reach everything that later arrivals can.
    """
    edges = materialize(
        flows.groupBy("src_ip", "dst_ip", "window_start").agg(
            bool_or(is_attack).alias("attack")
        )
    )
    arrivals = []
    frontier_edges = edges.where("attack")
    for hops in range(1, max_hops + 1):
        reached = frontier_edges.groupBy(col("dst_ip").alias("ip")).agg(
            F.min("window_start").alias("reached")
        )
        if hops < max_hops:
            reached = materialize(reached)
            outgoing_edges = lookup_join(
                edges, reached, {"src_ip": "ip"}, ["reached"], how="inner"
            )
            frontier_edges = outgoing_edges.where("window_start > reached")
        arrivals.append(reached.withColumn("hops", lit(hops)))
    return (
        reduce(DataFrame.union, arrivals)
        .groupBy("ip")
        .agg(F.min("hops").alias("min_hops"), F.min("reached").alias("first_reached"))
    )
