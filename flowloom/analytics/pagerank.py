"""PageRank on the host graph, with one edge per flow.

Parallel flows are aggregated into weighted edges, which are partitioned once and cached, so each
iteration shuffles only one row per host. To limit skew, the edges of a host with very high fan-out are
salted into shards, and its rank is replicated to each shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, col, count, expr, lit

from flowloom.operators.endpoints import explode_endpoints
from flowloom.operators.joins import can_broadcast, with_shuffle_join_hint, lookup_join
from flowloom.runtime.limits import max_group_rows, shuffle_partitions
from flowloom.runtime.staging import materialize, materialize_with, get_size

DAMPING = 0.85
ITERATIONS = 20


def compute_host_pagerank(
    flows: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return ``pagerank`` per ``ip`` after a fixed number of iterations. Dangling mass is redistributed uniformly."""
    max_rows = max_group_rows(flows.sparkSession)
    pairs = materialize(
        flows.groupBy("src_ip", "dst_ip").agg(count("*").alias("weight"))
    )
    hosts = materialize(
        explode_endpoints(pairs, "weight")
        .groupBy("ip")
        .agg(
            expr("sum(IF(sent, weight, 0)) AS n_sent"),
            expr("count_if(sent) AS n_targets"),
        )
        .withColumn("n_shards", ceil(col("n_targets") / max_rows))
    )
    n_hosts = max(1, get_size(hosts).rows)
    is_small = get_size(pairs).rows <= max_rows and can_broadcast(hosts)
    edges = (
        lookup_join(
            pairs, hosts, {"src_ip": "ip"}, ["n_sent", "n_shards"], usage="n_targets"
        )
        .selectExpr(
            "src_ip",
            "pmod(xxhash64(dst_ip), n_shards) AS shard",
            "dst_ip",
            "weight / n_sent AS share",
        )
        .repartition(
            1 if is_small else shuffle_partitions(flows.sparkSession), "src_ip", "shard"
        )
        .persist()
    )
    try:
        ranks, dangling_mass = _materialize_ranks(
            hosts.select("ip", "n_shards", lit(1 / n_hosts).alias("pagerank"))
        )
        for _ in range(iterations):
            base_rank = (1 - damping + damping * dangling_mass) / n_hosts
            rank_expr = f"{base_rank!r}D + {damping!r}D * received AS pagerank"
            ranks, dangling_mass = _materialize_ranks(
                _sum_contributions(ranks, edges, is_small).selectExpr(
                    "ip", "n_shards", rank_expr
                )
            )
    finally:
        edges.unpersist()
    return ranks.select("ip", "pagerank")


def _materialize_ranks(ranks: DataFrame) -> tuple[DataFrame, float]:
    """Materialise the ranks and sum the rank of dangling hosts (no outgoing edges) in the same pass."""
    materialized, metrics = materialize_with(
        ranks, unsent=expr("sum(IF(n_shards = 0, pagerank, 0))")
    )
    return materialized, metrics["unsent"] or 0.0


def _sum_contributions(ranks: DataFrame, edges: DataFrame, is_small: bool) -> DataFrame:
    """Return every host with the sum of its incoming rank contributions as ``received``."""
    src_ranks = ranks.where("n_shards > 0").selectExpr(
        "ip AS src_ip", "explode(sequence(0L, n_shards - 1)) AS shard", "pagerank"
    )
    src_ranks = (
        broadcast(src_ranks)
        if is_small
        else with_shuffle_join_hint(src_ranks, get_size(ranks).bytes_of(ranks.columns))
    )
    contributions = edges.join(src_ranks, ["src_ip", "shard"]).selectExpr(
        "dst_ip", "0L", "share * pagerank"
    )
    return (
        ranks.selectExpr("ip", "n_shards", "0D AS received")
        .union(contributions)
        .groupBy("ip")
        .agg(expr("max(n_shards) AS n_shards"), expr("sum(received) AS received"))
    )
