"""Jobs that build and export datasets and apply their fitted state to new flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from flowloom.analytics.builds import compare_builds
from flowloom.operators.columns import FlowTable
from flowloom.operators.graph import get_node_attribute_columns
from flowloom.operators.joins import lookup_join
from flowloom.operators.reports import union_with_key
from flowloom.operators.splits.by_file import UNUSED
from flowloom.plans import build
from flowloom.plans.apply import (
    FEED_ORDER,
    apply_session_state,
    apply_state,
    clean_feed,
)
from flowloom.plans.flow_recipes import ChronologicalRecipe, FlowRecipe
from flowloom.plans.session_recipe import SessionRecipe
from flowloom.plans.state import SessionState
from flowloom.queries import inputs
from flowloom.runtime.concurrency import run_concurrently
from flowloom.runtime.staging import materialize, scratch_folder
from flowloom.sinks.dataset import Dataset
from flowloom.sinks.state import load_state, save_state
from flowloom.sinks.subnets import SubnetStore
from flowloom.sources.layout import (
    write_capture_files,
    write_csv_export,
    write_session_files,
)
from flowloom.sources.tables import load_table

_EDGE_COLUMNS = (
    *(
        "split",
        "window_start",
        "snapshot_idx",
        "edge_idx",
        "src_idx",
        "dst_idx",
        "src_id",
        "dst_id",
    ),
    *("src_subnet_id", "dst_subnet_id", "src_x", "dst_x", "label_id", "edge_attr"),
)


def chronological_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chronological dataset from a CSV export of ``net_flows`` and return the written edges."""
    export_path, csv = write_csv_export(load_table(spark, data_dir, "net_flows"))
    dataset = build.build_chronological_dataset(
        spark, export_path, scratch_folder(spark, "dataset"), csv=csv
    )
    return _select_edge_columns(dataset.table("edges"), "row_id")


def stratified_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the class-stratified dataset from the capture files and return the written edges."""
    capture_dir = write_capture_files(*inputs.capture_tables(spark, data_dir))
    dataset = build.build_stratified_dataset(
        spark, capture_dir, scratch_folder(spark, "dataset")
    )
    return _select_edge_columns(dataset.table("edges"), "file_name", "record_no")


def coverage_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rare-class coverage dataset from a CSV export of ``tunnel_flows`` and return the written edges."""
    export_path, csv = write_csv_export(load_table(spark, data_dir, "tunnel_flows"))
    dataset = build.build_coverage_dataset(
        spark, export_path, scratch_folder(spark, "dataset"), csv=csv
    )
    return _select_edge_columns(dataset.table("edges"), "row_id")


def file_split_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the binary classification dataset from the daily session files and return the written edges."""
    session_dir, csv = write_session_files(
        *(
            load_table(spark, data_dir, name)
            for name in ("session_files", "net_sessions")
        )
    )
    dataset = build.build_file_split_dataset(
        spark, session_dir, scratch_folder(spark, "dataset"), csv=csv
    )
    return _select_edge_columns(dataset.table("edges"), "row_id")


def resume_dataset_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a ``net_flows`` build before the graphs are written, resume it, and return the snapshot sizes."""
    export_path, csv = write_csv_export(load_table(spark, data_dir, "net_flows"))
    output_dir = scratch_folder(spark, "dataset")
    build.build_chronological_dataset(
        spark, export_path, output_dir, csv=csv, only=("state", "report", "flat")
    )
    return build.build_chronological_dataset(
        spark, export_path, output_dir, csv=csv, resume=True
    ).snapshot_sizes()


def export_flat_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the time-ordered features and labels of each ``net_flows`` split and read them back."""
    flat = _export_flat(inputs.flow_recipe(spark, data_dir))
    return flat.select("row_id", "split", "position", "ts", "label_id", "features")


def session_flat_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the session features and labels by final split, in file order, and read them back."""
    flat = _export_flat(inputs.session_recipe(spark, data_dir))
    return flat.select("row_id", "split", "position", "label_id", "features")


def export_packed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the graphs of each ``net_flows`` split as array columns and read back one row per snapshot."""
    recipe = inputs.flow_recipe(spark, data_dir)
    nodes = materialize(recipe.nodes())
    dataset = Dataset(spark, scratch_folder(spark, "packed"))
    dataset.write_packed(nodes, materialize(recipe.edges(nodes)))
    packed = dataset.table("packed")
    return packed.select("split", *packed.drop("split").columns)


def export_snapshot_parts(
    spark: SparkSession, data_dir: str, edges_per_part: int = 64
) -> DataFrame:
    """Export the graphs of each ``net_flows`` split as self-contained, size-limited parts and read them back."""
    recipe = inputs.flow_recipe(spark, data_dir)
    nodes = materialize(recipe.nodes())
    dataset = Dataset(spark, scratch_folder(spark, "parts"))
    dataset.write_parts(
        recipe.edges(nodes, get_node_attribute_columns(nodes)),
        recipe.snapshots,
        edges_per_part,
    )
    parts = dataset.table("parts")
    return parts.select("split", *parts.drop("split").columns)


def compare_dataset_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``net_flows`` dataset with and without ``flow_feed`` and report the differences per window."""
    flows = inputs.flow_table(spark, data_dir)
    feed = FlowTable.from_columns(
        inputs.feed(spark, data_dir).distinct().withColumnRenamed("record_id", "row_id")
    )

    def build_from_table(table: FlowTable) -> Dataset:
        return build.build_dataset(
            spark, lambda: ChronologicalRecipe(table), scratch_folder(spark, "dataset")
        )

    old, new = run_concurrently(
        spark,
        lambda: build_from_table(flows),
        lambda: build_from_table(flows.followed_by(feed)),
    )
    return compare_builds(old, new, scratch_folder(spark, "comparison"))


def dataset_label_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edges per split and class in the chronological, coverage and session datasets."""
    chronological, coverage, sessions = run_concurrently(
        spark,
        lambda: inputs.flow_recipe(spark, data_dir, stage=False).report(),
        lambda: inputs.tunnel_recipe(spark, data_dir).report(),
        lambda: inputs.session_recipe(spark, data_dir, stage=False).report(),
    )
    reports = union_with_key(
        {"chronological": chronological, "coverage": coverage, "file_split": sessions},
        "dataset",
    )
    return reports.withColumn(
        "dataset", expr("concat_ws('_', dataset, nullif(stage, 'final'))")
    ).drop("stage")


def apply_saved_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build edges for ``flow_feed`` using the classes, scaler and subnet IDs saved from ``net_flows``."""
    _, edges = apply_state(
        inputs.feed(spark, data_dir), inputs.fit_and_save_flow_state(spark, data_dir)
    )
    return _select_edge_columns(edges, "record_id")


def apply_saved_session_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build edges for the session files outside train, val and test, using the saved encoding fitted on train."""
    sessions, files = inputs.session_tables(spark, data_dir)
    state_dir = scratch_folder(spark, "state")
    save_state(spark, SessionRecipe(sessions, files).state, state_dir)
    unused_sessions = (
        lookup_join(sessions, files, ["file_id"], ["split"])
        .where(col("split") == UNUSED)
        .drop("split")
    )
    _, edges = apply_session_state(
        unused_sessions, load_state(spark, state_dir, SessionState)
    )
    return _select_edge_columns(edges, "row_id")


def extend_subnet_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new subnets from ``flow_feed`` to the saved ``net_flows`` vocabulary, preserving existing IDs."""
    store = SubnetStore(spark, scratch_folder(spark, "subnets"))
    store.save(inputs.flow_recipe(spark, data_dir, measures=()).subnets)
    previous_max_id = store.extend(clean_feed(inputs.feed(spark, data_dir)), FEED_ORDER)
    return store.load().select(
        "subnet_key", "subnet_id", (col("subnet_id") > previous_max_id).alias("is_new")
    )


def _export_flat(recipe: FlowRecipe | SessionRecipe) -> DataFrame:
    scaler, _ = run_concurrently(
        recipe.spark, lambda: recipe.scaler, lambda: recipe.snapshots
    )
    dataset = Dataset(recipe.spark, scratch_folder(recipe.spark, "flat"))
    dataset.write_flat(recipe.flat(), scaler.names)
    return dataset.table("flat")


def _select_edge_columns(edges: DataFrame, *key_columns: str) -> DataFrame:
    available_columns = edges.columns
    return edges.select(
        *key_columns, *(name for name in _EDGE_COLUMNS if name in available_columns)
    )
