"""Split audits: temporal leakage, class balance, and attack episodes that cross a split boundary."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, count_if, expr, lit, when

from flowloom.functions.times import epoch_seconds
from flowloom.names import SPLITS, TRAIN, VAL
from flowloom.operators.endpoints import explode_endpoints
from flowloom.operators.joins import lookup_join
from flowloom.operators.numbering import number_rows
from flowloom.operators.reports import replicate_per_split, union_with_key
from flowloom.operators.splits.blocks import blocks_table
from flowloom.operators.splits.chronological import split_by_rank
from flowloom.operators.splits.stratified import get_majority_class
from flowloom.plans.flow_recipes import ChronologicalRecipe, CoverageRecipe
from flowloom.runtime.staging import materialize, materialize_with


def audit_temporal_leakage(snapshots: Mapping[str, DataFrame]) -> DataFrame:
    """Count the windows that precede or overlap those of an earlier split, per dataset and split.

    ``snapshots`` maps each dataset name to a DataFrame with ``split``, ``window_start`` and ``n_flows``.
    """
    flow_counts = {
        name: df.select("split", "window_start", "n_flows")
        for name, df in snapshots.items()
    }
    combined = union_with_key(flow_counts, "dataset")
    split_order = array_position(lit(list(SPLITS)), col("split")).alias("step")
    windows = materialize(
        combined.groupBy("dataset", "split", split_order, "window_start").agg(
            F.sum("n_flows").alias("n_flows")
        )
    )
    prior_split_ends = windows.groupBy("dataset").agg(
        expr(
            "array(NULL, max(IF(step = 1, window_start, NULL)), max(IF(step <= 2, window_start, NULL))) AS ends"
        )
    )
    flagged = lookup_join(windows, prior_split_ends, ["dataset"], ["ends"]).withColumns(
        {
            "early": expr("coalesce(window_start <= ends[step - 1], false)"),
            "shared": expr(
                "step > min(step) OVER (PARTITION BY dataset, window_start)"
            ),
        }
    )
    return flagged.groupBy("dataset", "split").agg(
        count("*").alias("n_windows"),
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
        count_if("early").alias("n_early_windows"),
        expr("sum(IF(early, n_flows, 0)) AS n_early_flows"),
        count_if("shared").alias("n_shared_windows"),
    )


def compute_class_balance(
    class_counts: DataFrame, classes: DataFrame, windows: DataFrame
) -> DataFrame:
    """Compute each class's distribution across splits, and count held-out flows before the last train window."""
    in_train = col("split") == TRAIN
    windows, metrics = materialize_with(
        windows, train_end=F.max(when(in_train, epoch_seconds(col("window_start"))))
    )
    is_early = ~in_train & (
        epoch_seconds(col("window_start")) < lit(metrics["train_end"])
    )
    split_counts = (
        lookup_join(class_counts, windows, ["window_start"], ["split"])
        .groupBy("split", "label_id")
        .agg(
            F.sum("n_flows").alias("n_flows"),
            count("*").alias("n_windows"),
            F.sum(when(is_early, col("n_flows"))).alias("n_early_flows"),
        )
    )
    split_class_grid = replicate_per_split(
        classes.select("label_id", "label", col("n_flows").alias("class_flows"))
    )
    return split_class_grid.join(split_counts, ["split", "label_id"], "left").fillna(0)


def compare_split_methods(recipe: CoverageRecipe) -> DataFrame:
    """Compare flow and window counts under coverage and chronological splitting, per block, split and class."""
    blocks = blocks_table(recipe.spark, recipe.blocks)
    ranked = number_rows(recipe.block_windows, "rank", ["window_start"], ["block_id"])
    with_counts = lookup_join(ranked, blocks, ["block_id"], ["n_windows"])
    assignments = {
        "coverage": recipe.split_blocks(recipe.blocks),
        "chronological": split_by_rank(
            with_counts, col("rank"), col("n_windows"), recipe.block_rules.cuts
        ),
    }
    windows = union_with_key(
        {name: df.select("window_start", "split") for name, df in assignments.items()},
        "method",
    )
    assigned_counts = recipe.block_counts.join(
        windows.withColumnRenamed("split", "given_to"), "window_start"
    )
    split_counts = (
        replicate_per_split(assigned_counts)
        .groupBy("method", "block_id", "split", "label")
        .agg(
            expr("sum(IF(split = given_to, n_flows, 0)) AS n_flows"),
            expr("count_if(split = given_to) AS n_windows"),
        )
    )
    rules = recipe.coverage_rules
    quota = when(col("split") == TRAIN, rules.quota(TRAIN)).otherwise(rules.quota(VAL))
    return split_counts.withColumn("meets_quota", col("n_flows") >= quota)


def attack_episodes(recipe: ChronologicalRecipe) -> DataFrame:
    """Find runs of consecutive non-empty windows per attack class, and flag those that cross a split boundary."""
    is_attack = col("label") != lit(get_majority_class(recipe.classes).label)
    attack_counts = recipe.clean.label_counts.where(is_attack)
    attack_windows = lookup_join(
        attack_counts, recipe.snapshots, ["window_start"], ["window_rank", "split"]
    )
    # Gaps and islands: the window rank minus the per-class row number is constant within a run.
    numbered = number_rows(attack_windows, "nth", ["window_rank"], ["label"])
    runs = materialize(numbered.withColumn("episode", expr("window_rank - nth")))
    episodes = runs.groupBy("label", "episode").agg(
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
        count("*").alias("n_windows"),
        F.sum("n_flows").alias("n_flows"),
        expr("min(split) != max(split) AS crosses_split"),
    )
    attacks = lookup_join(
        recipe.clean.rows.where(is_attack),
        runs,
        ["window_start", "label"],
        ["episode"],
        usage="n_flows",
    )
    host_counts = (
        explode_endpoints(attacks, "label", "episode")
        .drop("peer")
        .distinct()
        .groupBy("label", "episode")
        .agg(
            expr("count_if(sent) AS n_sources"), expr("count_if(NOT sent) AS n_targets")
        )
    )
    return episodes.join(host_counts, ["label", "episode"]).drop("episode")
