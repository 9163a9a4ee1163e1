"""Streaming and incremental jobs that replay stored traffic and restart between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from flowloom.models.forest import Classifier, train_flow_classifier
from flowloom.queries import inputs
from flowloom.runtime.staging import scratch_folder
from flowloom.streaming.aggregates import FeatureDrift, NodeFeatures, WindowClassCounts
from flowloom.streaming.closed_snapshots import ClosedSnapshotPublisher
from flowloom.streaming.features import FlowScoring, ScaledFlows
from flowloom.streaming.job import StreamJob
from flowloom.streaming.replay import (
    iter_hourly_deliveries,
    replay_captures,
    replay_feed,
)
from flowloom.streaming.snapshot_store import SnapshotStore


def stream_capture_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the capture files as they arrive and count the appended flows per file, window and label."""
    flows = replay_captures(
        *inputs.capture_tables(spark, data_dir), scratch_folder(spark, "stream")
    )
    return flows.groupBy("file_name", "window_start", "label").agg(
        count("*").alias("n_flows"),
        count_distinct("src_ip").alias("n_sources"),
        count_distinct("dst_ip").alias("n_targets"),
    )


def stream_window_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update flow counts per window and label from the ``flow_feed`` stream."""
    return _replay(spark, data_dir, WindowClassCounts)


def stream_node_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each window's host features and hub flags from the ``flow_feed`` stream."""
    return _replay(spark, data_dir, NodeFeatures)


def stream_scaled_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the ``flow_feed`` stream into feature rows using the state saved from ``net_flows``."""
    return _replay(
        spark, data_dir, ScaledFlows, inputs.fit_and_save_flow_state(spark, data_dir)
    )


def stream_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor hourly feature drift in ``flow_feed`` against the scaler saved from ``net_flows``."""
    return _replay(
        spark, data_dir, FeatureDrift, inputs.fit_and_save_flow_state(spark, data_dir)
    )


def stream_closed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each ``flow_feed`` snapshot ten minutes after its window ends and return the snapshot sizes."""
    return _replay(spark, data_dir, ClosedSnapshotPublisher)


def stream_flow_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the ``flow_feed`` stream with a model trained on ``net_flows`` and loaded from storage."""
    model_dir = scratch_folder(spark, "model")
    train_flow_classifier(inputs.flow_recipe(spark, data_dir), model_dir)
    return _replay(spark, data_dir, FlowScoring, Classifier.load(spark, model_dir))


def upsert_feed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert hourly ``flow_feed`` batches into the stored graph tables and return the final nodes."""
    store = SnapshotStore(
        spark,
        scratch_folder(spark, "graphs"),
        inputs.flow_recipe(spark, data_dir).state,
    )
    store.merge(*iter_hourly_deliveries(inputs.feed(spark, data_dir)))
    return store.nodes().select(
        "window_start",
        "ip",
        "node_idx",
        "node_id",
        "subnet_id",
        "in_degree",
        "out_degree",
        "priv_ratio",
        "pkt_sum",
    )


def _replay(
    spark: SparkSession, data_dir: str, job: type[StreamJob], *arguments
) -> DataFrame:
    return replay_feed(
        inputs.feed(spark, data_dir),
        job(spark, scratch_folder(spark, "stream"), *arguments),
    )
