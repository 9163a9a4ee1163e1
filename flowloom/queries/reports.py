"""Reports on the raw tables and their splits."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from flowloom.analytics import inputs as input_reports
from flowloom.analytics import novelty, shapes, sketches, split_audits
from flowloom.operators.cleaning import EXPORT_RULES, normalize_endpoints
from flowloom.operators.encoding import CATEGORICAL_COLUMNS, FLAG_COLUMNS
from flowloom.operators.reports import union_with_key
from flowloom.operators.splits.stratified import split_stratified
from flowloom.plans.flow_recipes import compute_strata
from flowloom.queries import inputs
from flowloom.runtime.concurrency import run_concurrently
from flowloom.runtime.staging import scratch_folder
from flowloom.sinks.dataset import Dataset

SWEEP_WINDOW_SECONDS = (10, 20, 60, 300)


def host_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a lookup table from node ID to IP address across all four sources, reporting ID collisions."""
    source_dfs = run_concurrently(
        spark,
        lambda: inputs.flow_recipe(spark, data_dir, stage=False).clean.rows,
        lambda: inputs.tunnel_recipe(spark, data_dir).clean.rows,
        lambda: inputs.capture_flows(spark, data_dir).rows,
        lambda: normalize_endpoints(
            inputs.session_recipe(spark, data_dir, stage=False).sessions
        ),
    )
    dataset = Dataset(spark, scratch_folder(spark, "directory"))
    dataset.write("hosts", input_reports.host_directory(source_dfs))
    return dataset.table("hosts")


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values, infinite values and finite range of each raw measure in both flow exports."""
    tables = {
        name: inputs.flow_table(spark, data_dir, name)
        for name in ("net_flows", "tunnel_flows")
    }
    return union_with_key(
        {name: input_reports.measure_profile(table) for name, table in tables.items()},
        "source_table",
    )


def split_causality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each split method for temporal leakage: held-out windows that precede or overlap an earlier split."""

    def get_session_snapshots() -> dict[str, DataFrame]:
        recipe = inputs.session_recipe(spark, data_dir, stage=False)
        return {
            "file_split_initial": recipe.initial_counts,
            "file_split": recipe.final_counts,
        }

    chronological, coverage, sessions = run_concurrently(
        spark,
        lambda: inputs.flow_recipe(spark, data_dir, stage=False).split_windows(),
        lambda: inputs.tunnel_recipe(spark, data_dir).split_windows(),
        get_session_snapshots,
    )
    return split_audits.audit_temporal_leakage(
        {"chronological": chronological, "coverage": coverage, **sessions}
    )


def stratified_split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class balance of the stratified split and how many flows precede the end of the train split."""
    clean = inputs.capture_flows(spark, data_dir)
    balance = split_audits.compute_class_balance(
        clean.class_counts, clean.classes, split_stratified(compute_strata(clean))
    )
    return balance.select(
        "split",
        "label_id",
        "label",
        "class_flows",
        "n_flows",
        "n_windows",
        "n_early_flows",
    )


def compare_split_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare class representation under the chronological and coverage splits in each ``tunnel_flows`` block."""
    return split_audits.compare_split_methods(inputs.tunnel_recipe(spark, data_dir))


def unseen_in_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ``net_flows`` hosts, subnets, host pairs and classes in val and test that are absent from train."""
    recipe = inputs.flow_recipe(spark, data_dir, measures=())
    return novelty.unseen_in_train(
        recipe.flows, recipe.in_snapshots(recipe.clean.label_counts)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each scaled ``net_flows`` feature in val and test relative to train."""
    recipe = inputs.flow_recipe(spark, data_dir)
    return novelty.feature_drift(recipe.flows, recipe.scaler)


def attack_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each attack's runs of consecutive ``net_flows`` windows and flag those crossing a split boundary."""
    return split_audits.attack_episodes(
        inputs.flow_recipe(spark, data_dir, measures=())
    ).select(
        "label",
        "first_window",
        "last_window",
        "n_windows",
        "n_flows",
        "n_sources",
        "n_targets",
        "crosses_split",
    )


def window_width_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ``net_flows`` graphs and splits for window sizes of 10, 20, 60 and 300 seconds."""
    base_window_rules = replace(
        EXPORT_RULES, window_seconds=math.gcd(*SWEEP_WINDOW_SECONDS)
    )
    recipe = inputs.flow_recipe(
        spark, data_dir, measures=(), cleaning=base_window_rules
    )
    return shapes.window_width_sweep(recipe.clean, SWEEP_WINDOW_SECONDS)


def approx_host_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct hosts and ports each ``net_flows`` source host contacts, per split and overall."""
    return sketches.estimate_host_fanout(
        inputs.flow_recipe(spark, data_dir, measures=()).flows
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each raw ``net_flows`` measure per split to show the tails of its distribution."""
    recipe = inputs.flow_recipe(spark, data_dir)
    return sketches.estimate_quantiles(recipe.flows, recipe.table.measure_names)


def approx_vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each session vocabulary, per split and overall."""
    sessions = inputs.session_recipe(spark, data_dir, stage=False).sessions
    return sketches.vocabulary_sizes(sessions, (*CATEGORICAL_COLUMNS, *FLAG_COLUMNS))


def approx_heavy_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters that skew the graphs: hosts that send or receive at least 0.5% of ``net_flows``."""
    return sketches.find_heavy_hitters(
        inputs.flow_recipe(spark, data_dir, stage=False).clean.rows
    )
