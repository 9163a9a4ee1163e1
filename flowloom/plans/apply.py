"""Build graphs from new rows using a saved state, without fitting or splitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowloom.names import WINDOW
from flowloom.operators.cleaning import EXPORT_RULES, clean_rows
from flowloom.operators.columns import FlowTable, require_columns
from flowloom.operators.graph import GraphLayout, build_graph
from flowloom.operators.sessions import clean_sessions
from flowloom.plans.state import FlowState, SessionState
from flowloom.sinks.dataset import Dataset
from flowloom.sinks.versions import Versions
from flowloom.sources.exports import (
    FLOW_HEADERS,
    SESSION_HEADERS,
    CsvFormat,
    read_export,
)

FEED_ORDER = ("ts", "record_id")

_GRAPH_INPUTS = (
    "window_start",
    "src_ip",
    "dst_ip",
    "src_port",
    "packets",
    "label_id",
    "edge_attr",
)


def feed_layout(state: FlowState | None = None) -> GraphLayout:
    """Return the graph layout for a feed, with one snapshot per window."""
    return GraphLayout(
        WINDOW, FEED_ORDER, hub_feature=state is not None and state.hub_feature
    )


def clean_feed(feed: DataFrame, state: FlowState | None = None) -> DataFrame:
    """Clean a batch or streaming feed of flows without deduplicating it.

    If ``state`` is given, its cleaning rules apply and the feed must contain all of its features.
    """
    require_columns(feed.columns, ["record_id"], "the column")
    table = FlowTable.from_columns(feed)
    if state is None:
        return clean_rows(table.rows, EXPORT_RULES)
    return clean_rows(table.with_measures(state.scaler.names).rows, state.cleaning)


def prepare_graph_flows(feed: DataFrame, state: FlowState) -> DataFrame:
    """Return deduplicated flows with the columns needed to build edges and nodes.

    Rows that share a ``record_id`` are exact duplicates, so they can be dropped with a hash aggregate
    over whole rows. This combines them before the shuffle and avoids a sort.
    """
    scaled = state.edge_inputs(state.node_inputs(clean_feed(feed, state)))
    return scaled.select(*FEED_ORDER, *_GRAPH_INPUTS).distinct()


def apply_state(feed: DataFrame, state: FlowState) -> tuple[DataFrame, DataFrame]:
    """Build nodes and edges from new flows; see `build_graph`.

    Classes missing from the state get a null ``label_id``, and unknown subnets get id 0.
    """
    return build_graph(
        prepare_graph_flows(feed, state), feed_layout(state), state.subnets
    )


def apply_session_state(
    raw: DataFrame, state: SessionState
) -> tuple[DataFrame, DataFrame]:
    """Build nodes and edges from new sessions; see `build_graph`. Unseen categories are encoded as 0."""
    require_columns(raw.columns, state.encoder.kept, "the saved columns")
    cleaned = clean_sessions(raw, time_formats=state.time_formats)
    sessions = state.edge_inputs(cleaned).select("row_id", *_GRAPH_INPUTS)
    return build_graph(
        sessions, GraphLayout(WINDOW, edge_order=("row_id",), node_order=("ip",))
    )


def apply_to_export(
    spark: SparkSession,
    state: FlowState | SessionState,
    source: str,
    output: str,
    csv: CsvFormat = CsvFormat(),
) -> Dataset:
    """Write the ``nodes`` and ``edges`` of a CSV export as a new version under ``output``."""
    if isinstance(state, SessionState):
        sessions = read_export(spark, source, SESSION_HEADERS, csv)
        nodes, edges = apply_session_state(sessions, state)
    else:
        flows = read_export(spark, source, FLOW_HEADERS, csv)
        if "record_id" not in flows.columns:
            flows = flows.withColumnRenamed("row_id", "record_id")
        nodes, edges = apply_state(flows, state)
    with Versions(spark, output).writing() as version_dir:
        dataset = Dataset(spark, version_dir)
        dataset.write("nodes", nodes)
        dataset.write("edges", edges)
    return dataset
