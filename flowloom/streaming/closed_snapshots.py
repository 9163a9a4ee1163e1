"""Publish each window's graph exactly once, after its grace period expires."""

from __future__ import annotations

from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, lit, when
from pyspark.sql.streaming import DataStreamWriter

from flowloom.functions.numbers import zero_non_finite
from flowloom.functions.times import epoch_micros, floor_time, add_seconds
from flowloom.operators.cleaning import (
    EXPORT_RULES,
    CleaningRules,
    validate_flows,
    filter_valid_flows,
)
from flowloom.operators.columns import FlowTable
from flowloom.operators.endpoints import total_degree
from flowloom.operators.graph import build_graph
from flowloom.plans.apply import feed_layout
from flowloom.runtime.files import base_name, read_json, read_parquet, write_json
from flowloom.runtime.staging import materialize_with
from flowloom.sinks.growing import read_versions, write_parts
from flowloom.sinks.versions import Versions
from flowloom.streaming.job import StreamJob

GRACE_SECONDS = 600


@dataclass(frozen=True)
class _Progress:
    """Job progress after a batch. Timestamps are microseconds since the Unix epoch.

    Attributes:
        clock: The maximum ``exported_at`` seen so far. Windows with an earlier deadline are closed.
        waiting: The earliest and latest deadline for each version that buffers flows of open windows.
    """

    clock: int = -(2**63)
    waiting: dict[str, list[int]] = field(default_factory=dict)

    def due_by(self, clock: int) -> list[str]:
        return [
            version
            for version, (min_deadline, _) in self.waiting.items()
            if min_deadline < clock
        ]

    def advanced(
        self, clock: int, version: str, deadlines: list[int | None]
    ) -> _Progress:
        deadline_ranges = (
            self.waiting if None in deadlines else {**self.waiting, version: deadlines}
        )
        return _Progress(
            clock,
            {
                version: bounds
                for version, bounds in deadline_ranges.items()
                if bounds[1] >= clock
            },
        )


class ClosedSnapshotPublisher(StreamJob):
    """Reads a feed in ``exported_at`` order and publishes the nodes and edges of each closed window.

    A window's deadline is ``grace_seconds`` after its end. It closes once any row exported after the
    deadline has been read, and flows exported after the deadline are late. Both rules depend only on the
    data, unlike a watermark, which also depends on micro-batch boundaries.

    Each batch writes one version with four parts: ``nodes`` and ``edges`` for the windows it closed, its
    ``late`` flows, and its ``waiting`` flows, whose windows are still open. Waiting flows are written once and
    read back only by the batches that close their windows, so the job holds no state in memory.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        grace_seconds: int = GRACE_SECONDS,
        cleaning: CleaningRules = EXPORT_RULES,
    ):
        super().__init__(spark, output)
        self.grace_seconds = grace_seconds
        self.cleaning = cleaning
        self._versions = Versions(spark, f"{output}/table")

    def writer(self, source: DataFrame) -> DataStreamWriter:
        window_size = self.cleaning.window_seconds
        deadline = epoch_micros(
            add_seconds(
                floor_time(col("ts"), window_size), window_size + self.grace_seconds
            )
        )
        validated = validate_flows(FlowTable.from_columns(source).rows, self.cleaning)
        with_deadline = validated.withColumns(
            {"deadline": deadline, "packets": zero_non_finite(col("packets"))}
        )
        return with_deadline.writeStream.foreachBatch(self._advance)

    def nodes(self) -> DataFrame:
        return self._read("nodes")

    def edges(self) -> DataFrame:
        return self._read("edges")

    def late_flows(self) -> DataFrame:
        """Return the distinct records that missed their snapshot, excluding late duplicates of published records."""
        return (
            self._read("late").distinct().join(self.edges(), "record_id", "left_anti")
        )

    def table(self) -> DataFrame:
        """Return the edge count, node count and maximum degree of each published snapshot."""
        edge_counts = (
            self.edges().groupBy("window_start").agg(count("*").alias("n_edges"))
        )
        node_aggs = (
            count("*").alias("n_nodes"),
            F.max(total_degree()).alias("max_degree"),
        )
        return edge_counts.join(
            self.nodes().groupBy("window_start").agg(*node_aggs), "window_start"
        )

    def _read(self, part: str) -> DataFrame:
        return read_versions(self.spark, self._versions.complete(), part)

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        tag = f"batch{batch_id}"
        committed = self._versions.complete()
        if committed and committed[-1].tag == tag:
            return
        progress = (
            _Progress(**read_json(spark, f"{committed[-1].path}/progress.json"))
            if committed
            else _Progress()
        )

        deadline = col("deadline")
        exported_at = epoch_micros(col("exported_at"))
        is_on_time = (exported_at <= deadline) & _is_open(progress.clock)
        batch_df, metrics = materialize_with(
            batch_df,
            clock=greatest(F.max(exported_at), lit(progress.clock)),
            deadlines=array(
                F.min(when(is_on_time, deadline)), F.max(when(is_on_time, deadline))
            ),
        )
        clock = metrics["clock"]
        flows = filter_valid_flows(batch_df, self.cleaning)
        pending = flows.where(is_on_time)
        if due_paths := [
            f"{self._versions.root}/{version}/waiting"
            for version in progress.due_by(clock)
        ]:
            buffered = read_parquet(spark, *due_paths, schema=flows.schema)
            pending = pending.unionByName(buffered.where(_is_open(progress.clock)))
        nodes, edges = build_graph(
            pending.where(~_is_open(clock)).drop("deadline").distinct(), feed_layout()
        )

        parts = {
            "nodes": nodes,
            "edges": edges,
            "late": flows.where(~is_on_time).drop("deadline"),
            "waiting": flows.where(is_on_time & _is_open(clock)),
        }
        with self._versions.writing(tag) as folder:
            write_parts(folder, parts)
            new_progress = progress.advanced(
                clock, base_name(folder), metrics["deadlines"]
            )
            write_json(spark, f"{folder}/progress.json", asdict(new_progress))


def _is_open(clock: int) -> Column:
    return col("deadline") >= clock
