"""Graph size and structure statistics.

Each report aggregates in stages, from fine-grained keys to coarse ones, so a skewed window or host is
pre-aggregated across many tasks before the final aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lag,
    lit,
    min_by,
    row_number,
    struct,
)

from flowloom.functions.addresses import node_id
from flowloom.functions.times import floor_time, seconds_between
from flowloom.operators.cleaning import CleanFlows
from flowloom.operators.endpoints import (
    HUB_DEGREE,
    explode_endpoints,
    is_hub,
    total_degree,
)
from flowloom.operators.joins import lookup_join
from flowloom.operators.numbering import number_rows
from flowloom.operators.splits.chronological import split_by_rank
from flowloom.operators.subnets import attach_endpoint_subnets
from flowloom.runtime.staging import materialize


def _compute_host_stats(flows: DataFrame) -> DataFrame:
    """Compute in- and out-degree, distinct peers and destinations, and self-loops per window and host."""
    pair_counts = (
        explode_endpoints(flows, "window_start")
        .groupBy("window_start", "ip", "peer")
        .agg(expr("count_if(NOT sent) AS received"), expr("count_if(sent) AS sent"))
    )
    return pair_counts.groupBy("window_start", "ip").agg(
        expr("sum(received) AS in_degree"),
        expr("sum(sent) AS out_degree"),
        expr("count_if(peer != ip) AS n_peers"),
        expr("count_if(sent > 0) AS n_destinations"),
        expr("sum(IF(peer = ip, sent, 0)) AS n_self_loops"),
    )


def hub_hosts(flows: DataFrame, threshold: int = HUB_DEGREE) -> DataFrame:
    """Return hosts whose degree in a window exceeds ``threshold``, with their distinct peer count."""
    hubs = _compute_host_stats(flows).where(is_hub(threshold))
    return hubs.select(
        "window_start",
        "ip",
        node_id("ip").alias("node_id"),
        "in_degree",
        "out_degree",
        "n_peers",
    )


def snapshot_profile(clean: CleanFlows) -> DataFrame:
    """Count nodes, edges, host pairs, self-loops, classes and hubs per window, and find its highest-degree host."""
    window_stats = (
        _compute_host_stats(clean.rows)
        .groupBy("window_start")
        .agg(
            count("*").alias("n_nodes"),
            F.sum("out_degree").alias("n_edges"),
            F.sum("n_destinations").alias("n_pairs"),
            F.sum("n_self_loops").alias("n_self_loops"),
            F.max(total_degree()).alias("max_degree"),
            min_by("ip", struct(-total_degree(), "ip")).alias("top_ip"),
            count_if(is_hub()).alias("n_hubs"),
        )
    )
    class_counts = clean.label_counts.groupBy("window_start").agg(
        count("*").alias("n_classes")
    )
    return window_stats.join(class_counts, "window_start")


def host_timeline(nodes: DataFrame) -> DataFrame:
    """Link each node to the previous node for the same host and split.

    A host has one node per window regardless of flow count, so partition size is bounded by the number of windows.
    """
    host_window = Window.partitionBy("split", "ip").orderBy("window_start")
    return nodes.select(
        "window_start",
        "ip",
        "split",
        "snapshot_idx",
        "node_idx",
        lag("snapshot_idx").over(host_window).alias("prev_snapshot_idx"),
        lag("node_idx").over(host_window).alias("prev_node_idx"),
        seconds_between(
            lag("window_start").over(host_window), col("window_start")
        ).alias("gap_seconds"),
        (total_degree() - lag(total_degree()).over(host_window)).alias("degree_change"),
        (row_number().over(host_window) - 1).cast("long").alias("n_earlier"),
    )


def subnet_traffic(flows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return flow, host pair and window counts and the most frequent label per split and directed subnet pair."""
    flows = attach_endpoint_subnets(flows, vocabulary)
    keys = ["split", "src_subnet_id", "dst_subnet_id"]
    dimensions = (["src_ip", "dst_ip"], ["window_start"], ["label"])
    grouped = flows.groupingSets(
        [keys + dimension for dimension in dimensions], *keys, *sum(dimensions, [])
    )
    # Cleaned columns are never null, so a row's non-null dimension identifies its grouping set.
    return (
        grouped.count()
        .groupBy(*keys)
        .agg(
            expr("sum(IF(label IS NULL, 0, count)) AS n_flows"),
            count("src_ip").alias("n_host_pairs"),
            count("window_start").alias("n_windows"),
            expr(
                "min_by(label, IF(label IS NULL, NULL, struct(-count, label))) AS top_label"
            ),
        )
    )


def window_width_sweep(clean: CleanFlows, widths: Sequence[int]) -> DataFrame:
    """Compute graph statistics per chronological split for each candidate window width.

    Flows are aggregated once, at the window width of ``clean``, which must divide all ``widths``.
    """
    if any(width % clean.rules.window_seconds for width in widths):
        raise ValueError(
            f"Every width must be a multiple of {clean.rules.window_seconds} seconds"
        )

    def explode_widths(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("width_seconds", explode(lit(list(widths))))
        return exploded.withColumn(
            "window_start", floor_time(col("window_start"), col("width_seconds"))
        )

    keys = ["width_seconds", "window_start"]
    hosts = (
        explode_endpoints(clean.rows, "window_start")
        .groupBy("window_start", "ip")
        .agg(expr("count_if(sent) AS n"))
    )
    nodes = explode_widths(hosts).groupBy(*keys, "ip").agg(F.sum("n").alias("n"))
    windows = materialize(
        nodes.groupBy(*keys).agg(
            count("*").alias("n_nodes"), F.sum("n").alias("n_edges")
        )
    )
    ranked = number_rows(windows, "rank", ["window_start"], ["width_seconds"])
    with_counts = lookup_join(
        ranked, windows.groupBy("width_seconds").count(), ["width_seconds"], ["count"]
    )
    window_splits = materialize(split_by_rank(with_counts, col("rank"), col("count")))

    labels = lookup_join(
        explode_widths(clean.label_counts), window_splits, keys, ["split"]
    )
    class_counts = labels.groupBy("width_seconds", "split").agg(
        count_distinct("label").alias("n_classes")
    )
    split_stats = window_splits.groupBy("width_seconds", "split").agg(
        count("*").alias("n_windows"),
        F.sum("n_edges").alias("n_edges"),
        F.sum("n_nodes").alias("n_nodes"),
        F.max("n_nodes").alias("max_nodes"),
        F.max("n_edges").alias("max_edges"),
    )
    return split_stats.join(class_counts, ["width_seconds", "split"])
