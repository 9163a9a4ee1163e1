"""Helpers that load the raw tables in a data directory and create their recipes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flowloom.operators.cleaning import CAPTURE_RULES, CleanFlows
from flowloom.operators.columns import FlowTable
from flowloom.operators.splits.by_file import split_by_file
from flowloom.plans.flow_recipes import ChronologicalRecipe, CoverageRecipe
from flowloom.plans.session_recipe import SessionRecipe
from flowloom.plans.state import FlowState
from flowloom.runtime.staging import scratch_folder
from flowloom.sinks.state import load_state, save_state
from flowloom.sources.captures import Captures
from flowloom.sources.tables import load_table


def flow_table(
    spark: SparkSession, data_dir: str, table_name: str = "net_flows"
) -> FlowTable:
    return FlowTable.from_columns(load_table(spark, data_dir, table_name))


def flow_recipe(
    spark: SparkSession,
    data_dir: str,
    *,
    measures: Sequence[str] | None = None,
    **settings,
) -> ChronologicalRecipe:
    """Create the ``net_flows`` recipe. If ``measures`` is given, only those measures are read and stored."""
    table = flow_table(spark, data_dir)
    return ChronologicalRecipe(
        table if measures is None else table.with_measures(measures), **settings
    )


def tunnel_recipe(spark: SparkSession, data_dir: str, **settings) -> CoverageRecipe:
    return CoverageRecipe(flow_table(spark, data_dir, "tunnel_flows"), **settings)


def session_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the raw sessions and the per-file split assignments from `split_by_file`."""
    return load_table(spark, data_dir, "net_sessions"), split_by_file(
        load_table(spark, data_dir, "session_files")
    )


def session_recipe(spark: SparkSession, data_dir: str, **settings) -> SessionRecipe:
    return SessionRecipe(*session_tables(spark, data_dir), **settings)


def capture_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "capture_files"), load_table(
        spark, data_dir, "capture_lines"
    )


def captures(spark: SparkSession, data_dir: str) -> Captures:
    return Captures.from_tables(*capture_tables(spark, data_dir))


def capture_flows(spark: SparkSession, data_dir: str) -> CleanFlows:
    return CleanFlows(captures(spark, data_dir).records(), CAPTURE_RULES)


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "flow_feed")


def fit_and_save_flow_state(spark: SparkSession, data_dir: str) -> FlowState:
    """Fit and save the ``net_flows`` state, then reload it as a downstream job would."""
    state_dir = scratch_folder(spark, "state")
    save_state(spark, flow_recipe(spark, data_dir).state, state_dir)
    return load_state(spark, state_dir, FlowState)
