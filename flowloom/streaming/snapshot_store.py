"""Versioned graph tables with incremental merges that handle late and duplicate flows."""

from __future__ import annotations

from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from flowloom.functions.times import EPOCH, epoch_seconds, time_literal
from flowloom.names import WINDOW
from flowloom.operators.graph import build_edges, build_nodes, find_skewed_windows
from flowloom.operators.joins import lookup_join
from flowloom.plans.apply import feed_layout, prepare_graph_flows
from flowloom.plans.state import FlowState
from flowloom.runtime.concurrency import run_concurrently
from flowloom.runtime.files import read_json, read_parquet, write_json
from flowloom.runtime.staging import Size, materialize_with, get_size, with_size
from flowloom.sinks.growing import read_versions, write_parts
from flowloom.sinks.versions import Version, Versions


class _WindowRange(NamedTuple):
    """Row count and first and last window start (in epoch seconds) of a set of flows."""

    rows: int
    first: int | None
    last: int | None

    def overlaps(self, other: _WindowRange) -> bool:
        return (
            self.rows > 0
            and other.rows > 0
            and self.first <= other.last
            and other.first <= self.last
        )

    def covers(self, window_start: Column) -> Column:
        return window_start.between(
            *(
                time_literal(EPOCH + timedelta(seconds=bound))
                for bound in (self.first, self.last)
            )
        )


class SnapshotStore:
    """Per-window edge and node tables for a feed, scaled and indexed using a saved state.

    Each merged delivery adds a version containing its new records and all nodes of the affected
    windows. A window's nodes are read from the latest version that contains it. Edges and nodes are
    committed atomically, so an interrupted write is never visible and can be retried safely.
    """

    def __init__(self, spark: SparkSession, root: str, state: FlowState):
        self.spark = spark
        self.state = state
        self.layout = feed_layout(state)
        self._versions = Versions(spark, root)
        self._spans: dict[Version, _WindowRange] = {}

    def merge(self, *deliveries: DataFrame) -> int:
        """Merge ``deliveries`` in order and return the number of new records.

        Each delivery is cleaned and scaled while the previous one is being merged.
        """
        n_new, pending_merges = 0, []
        for delivery in deliveries:
            prepared, *new_counts = run_concurrently(
                self.spark, partial(self._prepare, delivery), *pending_merges
            )
            n_new += sum(new_counts)
            pending_merges = [partial(self._add, *prepared)]
        return n_new + sum(run_merge() for run_merge in pending_merges)

    def nodes(self) -> DataFrame:
        history = read_versions(self.spark, self._versions.complete(), "nodes")
        latest_versions = history.groupBy(*WINDOW).agg(
            F.max("version").alias("newest"), count("*").alias("n")
        )
        current_nodes = lookup_join(
            history, latest_versions, WINDOW, ["newest"], usage="n"
        ).where("version = newest")
        return current_nodes.drop("version", "newest")

    def edges(self) -> DataFrame:
        """Return the edges with their local indices, which are computed on read because late flows shift them."""
        flows = read_versions(self.spark, self._versions.complete(), "edges").drop(
            "src_port", "packets"
        )
        return build_edges(
            flows,
            self.nodes(),
            self.layout,
            crowded=find_skewed_windows(flows, self.layout),
        )

    def _prepare(self, delivery: DataFrame) -> tuple[DataFrame, _WindowRange]:
        return _materialize_with_window_range(prepare_graph_flows(delivery, self.state))

    def _add(self, new_flows: DataFrame, window_range: _WindowRange) -> int:
        """Insert the flows that are not already stored and return their count.

        Duplicates fall in the same window, so only versions with an overlapping window range are read.
        """
        versions = self._versions.complete()
        overlapping = [
            version
            for version in versions
            if self._span_of(version).overlaps(window_range)
        ]
        affected_flows = new_flows
        if overlapping:
            existing = read_parquet(
                self.spark,
                *(f"{version.path}/edges" for version in overlapping),
                schema=new_flows.schema,
            )
            existing = existing.where(window_range.covers(col("window_start")))
            new_flows, window_range = _materialize_with_window_range(
                new_flows.join(existing, "record_id", "left_anti")
            )
            affected_windows = with_size(
                new_flows.select(*WINDOW).distinct(), Size(window_range.rows)
            )
            affected_flows = lookup_join(
                existing, affected_windows, WINDOW, [], how="inner"
            ).unionByName(new_flows)
            with_size(
                affected_flows,
                Size(
                    window_range.rows
                    + sum(self._span_of(version).rows for version in overlapping)
                ),
            )
        # Write the first version even if it is empty, so that the tables can be read.
        if window_range.rows or not versions:
            self._write(new_flows, window_range, affected_flows)
        return window_range.rows

    def _write(
        self,
        new_flows: DataFrame,
        window_range: _WindowRange,
        affected_flows: DataFrame,
    ) -> None:
        nodes = build_nodes(
            affected_flows,
            self.layout,
            self.state.subnets,
            crowded=find_skewed_windows(affected_flows, self.layout),
        )
        version = self._versions.begin()
        nodes = nodes.withColumn("version", lit(version.number))
        write_parts(
            version.path,
            {"edges": new_flows.sortWithinPartitions(*WINDOW), "nodes": nodes},
        )
        write_json(self.spark, f"{version.path}/span.json", window_range._asdict())
        self._versions.finish(version)

    def _span_of(self, version: Version) -> _WindowRange:
        if version not in self._spans:
            self._spans[version] = _WindowRange(
                **read_json(self.spark, f"{version.path}/span.json")
            )
        return self._spans[version]


def _materialize_with_window_range(flows: DataFrame) -> tuple[DataFrame, _WindowRange]:
    bounds = {
        "first": epoch_seconds(F.min("window_start")),
        "last": epoch_seconds(F.max("window_start")),
    }
    materialized, bounds = materialize_with(flows, **bounds)
    return materialized, _WindowRange(get_size(materialized).rows, **bounds)
