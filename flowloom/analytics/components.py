"""Per-snapshot connected components, for graphs of any diameter.

A snapshot with few edges is processed in a single task. A large one is first reduced in Spark using the
randomised contraction of Bögeholz, Brand and Todor ("In-database connected component analysis",
2020), which takes a number of steps logarithmic in the graph size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, greatest, least

from flowloom.operators.endpoints import explode_endpoints
from flowloom.operators.joins import lookup_join
from flowloom.runtime.limits import max_group_rows
from flowloom.runtime.staging import materialize, get_size


def compute_snapshot_components(flows: DataFrame) -> DataFrame:
    """Return the minimum address and size of the weakly connected component for each window and ``ip``."""
    members = materialize(
        _find_roots(_distinct_edges(flows, "src_ip", "dst_ip"), step=0)
    )
    components = members.groupBy("window_start", "root").agg(
        F.min("ip").alias("component_ip"), count("*").alias("component_size")
    )
    value_cols = ["component_ip", "component_size"]
    return lookup_join(
        members,
        components,
        ["window_start", "root"],
        value_cols,
        usage="component_size",
    ).drop("root")


def _distinct_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = least(src_col, dst_col).alias("src_ip"), greatest(
        src_col, dst_col
    ).alias("dst_ip")
    return materialize(df.select("window_start", *endpoints).distinct())


def _find_roots(links: DataFrame, step: int) -> DataFrame:
    """Label each endpoint with a ``root`` that identifies its connected component."""
    max_rows = max_group_rows(links.sparkSession)
    if get_size(links).rows <= max_rows:
        return _find_roots_per_window(links)
    large_windows = materialize(
        links.groupBy("window_start").count().where(F.col("count") > max_rows)
    )
    if get_size(large_windows).rows == 0:
        return _find_roots_per_window(links)
    flagged = lookup_join(
        links, large_windows, ["window_start"], {"crowd": "count"}, usage="count"
    )
    small, large = (
        flagged.where(f"crowd IS {null_check}").drop("crowd")
        for null_check in ("NULL", "NOT NULL")
    )
    return _find_roots_per_window(small).unionByName(
        _find_roots_by_contraction(large, step)
    )


def _find_roots_by_contraction(links: DataFrame, step: int) -> DataFrame:
    """Contract each host into its leader (the lowest hash among itself and its neighbours), then recurse."""
    host_key, peer_key = (
        expr(f"struct(xxhash64({col}, {step}) AS lot, {col} AS ip)")
        for col in ("ip", "peer")
    )
    leaders = materialize(
        explode_endpoints(links, "window_start")
        .groupBy("window_start", "ip")
        .agg(
            F.min(least(host_key, peer_key))["ip"].alias("leader"),
            count("*").alias("n_links"),
        )
    )
    for side in ("src", "dst"):
        join_keys = {"window_start": "window_start", f"{side}_ip": "ip"}
        links = lookup_join(
            links, leaders, join_keys, {f"{side}_leader": "leader"}, usage="n_links"
        )
    contracted = _distinct_edges(
        links.where("src_leader != dst_leader"), "src_leader", "dst_leader"
    )
    join_keys = {"window_start": "window_start", "leader": "ip"}
    with_roots = lookup_join(
        leaders, _find_roots(contracted, step + 1), join_keys, ["root"]
    )
    return with_roots.select(
        "window_start", "ip", coalesce("root", "leader").alias("root")
    )


def _find_roots_per_window(links: DataFrame) -> DataFrame:
    return links.groupBy("window_start").applyInArrow(
        _union_find, "window_start timestamp_ntz, ip string, root string"
    )


def _union_find(links: pa.Table) -> pa.Table:
    """Run vectorised union-find: attach each edge's larger root to the smaller and compress paths until convergence."""
    endpoints = pa.concat_arrays(
        [*links["src_ip"].chunks, *links["dst_ip"].chunks]
    ).dictionary_encode()
    hosts = endpoints.dictionary
    edges = endpoints.indices.to_numpy().reshape(2, -1)
    parent = np.arange(len(hosts))
    while (parent[edges[0]] != parent[edges[1]]).any():
        np.minimum.at(parent, parent[edges].max(axis=0), parent[edges].min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    window_starts = pa.repeat(links["window_start"][0], len(hosts))
    return pa.table(
        {"window_start": window_starts, "ip": hosts, "root": hosts.take(parent)}
    )
