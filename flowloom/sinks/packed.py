"""Pack snapshots into records with array columns, the format expected by graph model data loaders.

A record is either a whole snapshot, which must fit in memory and within Spark's 2 GB row limit, or a
self-contained part of one with a bounded number of edges. Use parts for traffic that contains flood attacks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    dense_rank,
    floor,
    inline,
    lit,
    rank,
    row_number,
    sort_array,
    struct,
    when,
)

from flowloom.names import SNAPSHOT
from flowloom.operators.joins import lookup_join
from flowloom.runtime.limits import max_group_rows
from flowloom.runtime.staging import get_size

_KEYS = (*SNAPSHOT, "snapshot_idx")
_GROUPS_PER_TASK = 4


def pack_snapshots(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one record per snapshot, with its nodes and edges in index order."""
    subnet_cols = ["subnet_id"] if "subnet_id" in nodes.columns else []
    node_rows = nodes.select(
        *_KEYS, struct("node_idx", "node_id", *subnet_cols, "x").alias("node")
    )
    edge_rows = edges.select(
        *_KEYS,
        struct("edge_idx", "src_idx", "dst_idx", "edge_attr", "label_id").alias("edge"),
    )
    rows = _repartition_and_sort(
        node_rows.unionByName(edge_rows, allowMissingColumns=True),
        get_size(edges).rows,
        *SNAPSHOT,
    )
    packed_df = rows.groupBy(*_KEYS).agg(
        _collect_sorted("node").alias("nodes"), _collect_sorted("edge").alias("edges")
    )
    return packed_df.selectExpr(
        *_KEYS,
        "nodes.node_id AS n_id",
        *(f"nodes.{name} AS {name}" for name in (*subnet_cols, "x")),
        "array(edges.src_idx, edges.dst_idx) AS edge_index",
        "edges.edge_attr AS edge_attr",
        "edges.label_id AS edge_labels",
    )


def pack_parts(
    edges: DataFrame, snapshots: DataFrame, edges_per_part: int
) -> DataFrame:
    """Return one record per snapshot ``part``: up to ``edges_per_part`` consecutive edges and their endpoint nodes.

    ``edges`` must include the `get_node_attribute_columns` of both endpoints. ``edge_index`` indexes the part's
    node arrays, and ``node_idx`` maps those nodes back to the snapshot. ``x`` still holds snapshot-level features.
    """
    if edges_per_part < 1:
        raise ValueError("A part needs at least one edge")
    subnet_cols = ["subnet_id"] if "src_subnet_id" in edges.columns else []
    keys = [*SNAPSHOT, "part", "snapshot_idx", "n_parts"]
    edges_with_part = lookup_join(
        edges, snapshots, SNAPSHOT, ["n_flows"], usage="n_flows"
    ).withColumns(
        {
            "part": floor(col("edge_idx") / edges_per_part),
            "n_parts": ceil(col("n_flows") / edges_per_part),
        }
    )

    def build_endpoint(prefix: str) -> Column:
        node = struct(
            *(
                col(f"{prefix}_{name}").alias(name)
                for name in ("idx", "id", *subnet_cols, "x")
            )
        )
        return struct(lit(prefix == "src").alias("sent"), node.alias("node"))

    n_edges = snapshots.agg(F.sum("n_flows")).first()[0] or 0
    endpoints = _repartition_and_sort(
        edges_with_part, n_edges, *SNAPSHOT, "part"
    ).select(
        *keys,
        "edge_idx",
        "edge_attr",
        "label_id",
        inline(array(build_endpoint("src"), build_endpoint("dst"))),
    )
    window = Window.partitionBy(*keys).orderBy("node.idx")
    is_first = row_number().over(window) == rank().over(window)
    indexed_df = endpoints.withColumns(
        {"place": dense_rank().over(window).cast("long") - 1, "is_first": is_first}
    )
    packed_df = indexed_df.groupBy(*keys).agg(
        _collect_sorted(when(col("is_first"), col("node"))).alias("nodes"),
        _collect_sorted(
            when(col("sent"), struct("edge_idx", "place", "edge_attr", "label_id"))
        ).alias("sources"),
        _collect_sorted(when(~col("sent"), struct("edge_idx", "place"))).alias(
            "targets"
        ),
    )
    return packed_df.selectExpr(
        *keys,
        "nodes.idx AS node_idx",
        "nodes.id AS n_id",
        *(f"nodes.{name} AS {name}" for name in (*subnet_cols, "x")),
        "array(sources.place, targets.place) AS edge_index",
        "sources.edge_attr AS edge_attr",
        "sources.label_id AS edge_labels",
    )


def _collect_sorted(column: Column | str) -> Column:
    return sort_array(collect_list(column))


def _repartition_and_sort(frame: DataFrame, n_edges: int, *keys: str) -> DataFrame:
    """Range-partition by ``keys``, keeping partitions small because ``collect_list`` buffers cannot spill."""
    spark = frame.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        n_edges // (_GROUPS_PER_TASK * max_group_rows(spark)),
    )
    return frame.repartitionByRange(n_partitions, *keys)
