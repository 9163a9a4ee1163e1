"""Streaming aggregations over a feed. Flows are assigned to windows by event time, not arrival time."""

from __future__ import annotations

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, posexplode
from pyspark.sql.streaming import DataStreamWriter

from flowloom.functions.addresses import node_id
from flowloom.functions.numbers import zero_non_finite
from flowloom.functions.text import name_at
from flowloom.functions.times import HOUR_SECONDS, floor_time
from flowloom.operators.endpoints import aggregate_host_activity, is_hub
from flowloom.operators.reports import feature_moments
from flowloom.plans.state import FlowState
from flowloom.sinks.growing import UpsertTable
from flowloom.streaming.feed import EVENT_TIME, FeedJob


class RunningAggregate(FeedJob):
    """Maintains an aggregate in Spark's state store and upserts each batch's changed rows into an `UpsertTable`."""

    keys: tuple[str, ...]

    @property
    def stored(self) -> UpsertTable:
        return UpsertTable(self.spark, f"{self.output}/table", self.keys)

    @abstractmethod
    def aggregate(self, feed: DataFrame) -> DataFrame:
        """Aggregate a streaming or batch DataFrame to one row per combination of ``keys``."""

    def writer(self, source: DataFrame) -> DataStreamWriter:
        update_writer = (
            self.aggregate(source).drop(EVENT_TIME).writeStream.outputMode("update")
        )
        return update_writer.foreachBatch(
            lambda batch_df, batch_id: self.stored.upsert(batch_df, f"batch{batch_id}")
        )

    def table(self) -> DataFrame:
        return self.stored.read()


class WindowClassCounts(RunningAggregate):
    """Counts flows per window and label, for use in assigning dataset splits."""

    keys = ("window_start", "label")

    def aggregate(self, feed: DataFrame) -> DataFrame:
        deduplicated = self.once_per_record(self.flows(feed), "label")
        return deduplicated.groupBy(EVENT_TIME, *self.keys).agg(
            count("*").alias("n_flows")
        )


class NodeFeatures(RunningAggregate):
    """Computes degrees, port usage, unscaled packet count and hub flag per window and host."""

    keys = ("window_start", "ip")

    def aggregate(self, feed: DataFrame) -> DataFrame:
        flows = self.flows(feed).withColumn("packets", zero_non_finite(col("packets")))
        deduplicated = self.once_per_record(
            flows, "src_ip", "dst_ip", "src_port", "packets"
        )
        return aggregate_host_activity(
            deduplicated, [EVENT_TIME, "window_start"]
        ).select(
            *self.keys,
            node_id("ip").alias("node_id"),
            "in_degree",
            "out_degree",
            "priv_ratio",
            col("pkt_sum").alias("packets"),
            is_hub().alias("is_hub"),
        )


class FeatureDrift(RunningAggregate):
    """Computes the hourly mean and standard deviation of each feature after applying a saved scaler."""

    keys = ("hour_start", "feature")
    period = "hour_start"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        state: FlowState,
        *,
        max_lateness: timedelta | None = None,
    ):
        super().__init__(spark, output, max_lateness=max_lateness)
        self.state = state

    def flows(self, feed: DataFrame) -> DataFrame:
        return (
            super()
            .flows(feed)
            .withColumn("hour_start", floor_time(col("ts"), HOUR_SECONDS))
        )

    def aggregate(self, feed: DataFrame) -> DataFrame:
        scaler = self.state.scaler
        scaled = scaler.transform(self.once_per_record(self.flows(feed), "measures"))
        return (
            scaled.select(
                EVENT_TIME,
                "hour_start",
                posexplode("features").alias("position", "value"),
            )
            .groupBy(EVENT_TIME, "hour_start", "position")
            .agg(name_at(scaler.names, "position").alias("feature"), *feature_moments())
            .drop("position")
        )
