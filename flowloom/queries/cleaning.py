"""Jobs that read and clean the four source formats."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowloom.analytics.inputs import (
    get_dropped_flows,
    get_dropped_lines,
    get_dropped_sessions,
    write_quarantine,
)
from flowloom.operators.cleaning import (
    CAPTURE_RULES,
    EXPORT_RULES,
    TUNNEL_RULES,
    CleanFlows,
    normalize_endpoints,
)
from flowloom.operators.reports import union_with_key
from flowloom.queries import inputs
from flowloom.runtime.concurrency import run_concurrently
from flowloom.runtime.staging import scratch_folder
from flowloom.sources import exports
from flowloom.sources.captures import Captures
from flowloom.sources.layout import write_capture_files, write_csv_export
from flowloom.sources.tables import load_table

_RAW_COLUMNS = ("src_ip", "dst_ip", "src_port", "time_text", "label", "packets")
_FLOW_COLUMNS = (
    "row_id",
    "ts",
    "window_start",
    "src_ip",
    "dst_ip",
    "src_port",
    "label",
    "label_id",
)


def read_flow_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a CSV export of ``net_flows`` without a schema, inferring the measure columns from their values."""
    export_path, csv = write_csv_export(load_table(spark, data_dir, "net_flows"))
    rows = exports.read_flow_export(spark, export_path, replace(csv, schema=None)).rows
    return rows.select("row_id", *_RAW_COLUMNS, col("measures").alias("features"))


def admit_capture_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and normalised column names of each capture file."""
    return (
        inputs.captures(spark, data_dir)
        .admission()
        .select("file_name", "status", "column_names", "n_records")
    )


def infer_capture_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the merged schema of the valid capture files, flagging numeric, feature and packet count columns."""
    return inputs.captures(spark, data_dir).schema_table()


def read_capture_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the files in the capture folder into a single typed DataFrame."""
    capture_dir = write_capture_files(*inputs.capture_tables(spark, data_dir))
    rows = Captures.from_folder(spark, capture_dir).flow_table().rows
    return rows.select(
        "file_name", "record_no", *_RAW_COLUMNS, col("measures").alias("features")
    )


def clean_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows of ``net_flows`` with timestamps, 20-second windows and label IDs."""
    return inputs.flow_recipe(spark, data_dir, measures=()).clean.labelled.select(
        *_FLOW_COLUMNS
    )


def clean_tunnel_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows of ``tunnel_flows`` with their first label and one-minute windows."""
    return inputs.tunnel_recipe(spark, data_dir).clean.labelled.select(*_FLOW_COLUMNS)


def clean_capture_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the capture records that have a label, a timestamp and both IP addresses."""
    flows = CleanFlows(
        inputs.captures(spark, data_dir).numbered().records(), CAPTURE_RULES, stage=True
    ).labelled
    return flows.select(
        "file_name",
        "record_no",
        "ts",
        "window_start",
        "src_ip",
        "dst_ip",
        "label",
        "label_id",
    )


def clean_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid sessions from the train, val and test files, with durations and binary labels."""
    return normalize_endpoints(
        inputs.session_recipe(spark, data_dir, stage=False).sessions
    ).select(
        "row_id",
        "file_rank",
        "split",
        "window_start",
        "duration_minutes",
        "src_ip",
        "dst_ip",
        "src_port",
        "label_id",
    )


def label_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the classes of each flow source, including those with no flows after cleaning."""
    output_dir = scratch_folder(spark, "classes")
    loaders = {
        "net_flows": lambda: inputs.flow_recipe(spark, data_dir, stage=False).classes,
        "tunnel_flows": lambda: inputs.tunnel_recipe(spark, data_dir).classes,
        "capture_lines": lambda: inputs.capture_flows(spark, data_dir).classes,
    }

    def save_classes(source: str) -> DataFrame:
        classes = loaders[source]().select("label_id", "label", "n_flows", "n_windows")
        classes.write.parquet(f"{output_dir}/{source}")
        return classes

    return union_with_key(
        dict(
            zip(
                loaders,
                run_concurrently(
                    spark, *(partial(save_classes, name) for name in loaders)
                ),
            )
        ),
        "source_table",
    )


def quarantine_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows dropped during cleaning and return each with its rejection reason."""
    dropped_by_source = {
        "net_flows": get_dropped_flows(
            load_table(spark, data_dir, "net_flows"), EXPORT_RULES
        ),
        "tunnel_flows": get_dropped_flows(
            load_table(spark, data_dir, "tunnel_flows"), TUNNEL_RULES
        ),
        "capture_lines": get_dropped_lines(inputs.captures(spark, data_dir)),
        "net_sessions": get_dropped_sessions(*inputs.session_tables(spark, data_dir)),
    }
    return write_quarantine(
        spark, dropped_by_source, scratch_folder(spark, "quarantine")
    )
