"""Dataset storage layout.

::

    <output>/v000001/                 one build; the latest complete build is the current dataset
        state/v000001/                classes, scaler and vocabularies
        snapshots/v000001/            the windows of each split
        report/v000001/               edge counts per split and class
        dropped/v000001/              counts of input rows dropped during cleaning, by reason
        flat/v000001/names/           feature names and positions
        flat/v000001/rows/split=*/    features and labels
        nodes/v000001/rows/split=*/
        edges/v000001/rows/split=*/   includes source and destination host features

An output gets a second version only if an earlier write was interrupted.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_distinct,
    desc,
    lit,
    xxhash64,
)

from flowloom.errors import StorageError
from flowloom.names import IDENTITY, SNAPSHOT
from flowloom.plans.state import FlowState, SessionState
from flowloom.runtime.concurrency import run_concurrently
from flowloom.runtime.files import read_parquet
from flowloom.runtime.staging import local_table
from flowloom.sinks.packed import pack_parts, pack_snapshots
from flowloom.sinks.state import load_state
from flowloom.sinks.versions import Versions

log = logging.getLogger(__name__)


def write_by_split(frame: DataFrame, path: str, order: Sequence[str]) -> None:
    """Write Parquet partitioned by split. If ``frame`` is range-partitioned, file name order follows ``order``."""
    frame.sortWithinPartitions("split", *order).write.partitionBy("split").parquet(path)


class Dataset:
    """The outputs of a single build, stored in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @classmethod
    def open(cls, spark: SparkSession, output: str) -> Dataset:
        """Open the latest complete build in an output directory."""
        return cls(spark, Versions(spark, output).current().path)

    @property
    def state_root(self) -> str:
        return f"{self.folder}/state"

    def has(self, name: str) -> bool:
        """Return whether the output ``name`` has a complete version."""
        return bool(self._versions(name).complete())

    def state(self) -> FlowState | SessionState:
        return load_state(self.spark, self.state_root)

    def table(self, name: str, part: str = "rows") -> DataFrame:
        """Read an output, such as ``flat``, ``nodes`` or ``edges``. Filters on ``split`` prune partitions."""
        return read_parquet(self.spark, f"{self._versions(name).current().path}/{part}")

    def feature_names(self) -> list[str]:
        return [row.name for row in sorted(self.table("flat", "names").collect())]

    def write(
        self, name: str, frame: DataFrame, order: Sequence[str] | None = None
    ) -> None:
        """Write an output. If ``order`` is given, partition by split and sort within partitions by those columns."""
        with self._versions(name).writing() as folder:
            if order is None:
                frame.write.parquet(f"{folder}/rows")
            else:
                write_by_split(frame, f"{folder}/rows", order)

    def write_flat(self, flat: DataFrame, feature_names: Sequence[str]) -> None:
        names_df = local_table(
            self.spark, enumerate(feature_names), "position int, name string"
        ).coalesce(1)
        with self._versions("flat").writing() as folder:
            run_concurrently(
                self.spark,
                lambda: names_df.write.parquet(f"{folder}/names"),
                lambda: write_by_split(flat, f"{folder}/rows", ["position"]),
            )

    def write_packed(self, nodes: DataFrame, edges: DataFrame) -> None:
        """Write the optional output ``packed``; see `pack_snapshots`."""
        self.write("packed", pack_snapshots(nodes, edges), ["window_start"])

    def write_parts(
        self, edges: DataFrame, snapshots: DataFrame, edges_per_part: int
    ) -> None:
        """Write the optional output ``parts``; see `pack_parts`."""
        self.write(
            "parts",
            pack_parts(edges, snapshots, edges_per_part),
            ["window_start", "part"],
        )

    def log_drops(self) -> None:
        if log.isEnabledFor(logging.INFO):
            for reason, n_rows in sorted(self.table("dropped").collect()):
                log.info("%d rows were dropped for their %s", n_rows, reason)

    def log_report(self) -> None:
        if not log.isEnabledFor(logging.INFO):
            return
        log.info("The dataset in %s has these edges:", self.folder)
        for row in (
            self.table("report")
            .orderBy(desc("stage"), "split", "label_id")
            .toLocalIterator()
        ):
            log.info(
                "%(stage)s %(split)s, %(n_snapshots)d snapshots: %(n_edges)d of %(label)s",
                row.asDict(),
            )

    def verify(self) -> None:
        """Raise `StorageError` unless the written flat rows match the edges and every edge endpoint is a node."""
        flat, nodes, edges = (self.table(name) for name in ("flat", "nodes", "edges"))
        checks = {
            "flat rows do not match edges": _reconcile_rows_with_edges(
                flat, edges, self._edge_only_positions(edges)
            ),
            "edges do not match nodes": _reconcile_node_degrees(nodes, edges),
        }
        examples = run_concurrently(
            self.spark, *(mismatches.first for mismatches in checks.values())
        )
        for message, example in zip(checks, examples):
            if example is not None:
                raise StorageError(f"In {self.folder}, {message}: {example.asDict()}")

    def snapshot_sizes(self) -> DataFrame:
        """Count the flat rows, edges, nodes and classes per snapshot in the written tables."""
        keys = [*SNAPSHOT, "snapshot_idx"]
        flat_counts = (
            self.table("flat").groupBy(*SNAPSHOT).agg(count("*").alias("n_flat_rows"))
        )
        node_counts = (
            self.table("nodes").groupBy(*keys).agg(count("*").alias("n_nodes"))
        )
        edge_counts = (
            self.table("edges")
            .groupBy(*keys)
            .agg(
                count("*").alias("n_edges"),
                count_distinct("label_id").alias("n_classes"),
            )
        )
        sizes = edge_counts.join(node_counts, keys, "full").join(
            flat_counts, list(SNAPSHOT), "full"
        )
        return sizes.select(
            "window_start",
            "split",
            "snapshot_idx",
            "n_flat_rows",
            "n_edges",
            "n_nodes",
            "n_classes",
        )

    def _edge_only_positions(self, edges: DataFrame) -> list[int]:
        """Return ``edge_attr`` indices absent from flat rows. Only session graphs, which lack subnets, have any."""
        return (
            []
            if "src_subnet_id" in edges.columns
            else list(self.state().encoder.packet_positions.values())
        )

    def _versions(self, name: str) -> Versions:
        return Versions(self.spark, f"{self.folder}/{name}")


def _reconcile_rows_with_edges(
    flat: DataFrame, edges: DataFrame, edge_only: list[int]
) -> DataFrame:
    """Return snapshots whose flat rows and edges differ in count or in a checksum of identity, label and features."""
    id_cols = [name for name in IDENTITY if name in flat.columns]
    features = (
        F.filter("edge_attr", lambda _, idx: ~idx.isin(edge_only))
        if edge_only
        else col("edge_attr")
    )
    rows = flat.select(
        *SNAPSHOT,
        lit(1),
        xxhash64(*id_cols, "label_id", col("features").cast("array<float>")),
    )
    signed_df = rows.union(
        edges.select(*SNAPSHOT, lit(-1), xxhash64(*id_cols, "label_id", features))
    )
    aggregates = (
        F.sum("sign").alias("surplus_flat_rows"),
        (bit_xor("hash") != 0).alias("values_differ"),
    )
    diff_df = (
        signed_df.toDF(*SNAPSHOT, "sign", "hash").groupBy(*SNAPSHOT).agg(*aggregates)
    )
    return diff_df.where("surplus_flat_rows != 0 OR values_differ")


def _reconcile_node_degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return snapshots whose node degrees do not match their edge endpoints, using a checksum to avoid a join."""
    endpoints_sql = "inline(array(struct(src_idx AS idx, src_id AS id), struct(dst_idx AS idx, dst_id AS id)))"
    degrees_df = nodes.selectExpr(
        *SNAPSHOT, "node_idx", "node_id", "in_degree + out_degree AS ends"
    )
    signed_df = degrees_df.union(edges.selectExpr(*SNAPSHOT, endpoints_sql, "-1L"))
    weighted_hash = col("ends").cast("decimal(18,0)") * F.hash("node_idx", "node_id")
    aggregates = (
        F.sum("ends").alias("missing_ends"),
        (F.sum(weighted_hash) != 0).alias("ends_differ"),
    )
    return (
        signed_df.groupBy(*SNAPSHOT)
        .agg(*aggregates)
        .where("missing_ends != 0 OR ends_differ")
    )
