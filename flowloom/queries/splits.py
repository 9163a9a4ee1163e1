"""Jobs for the four train/val/test split methods and their intermediate steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from flowloom.operators.splits import blocks, coverage, stratified
from flowloom.plans.flow_recipes import compute_strata
from flowloom.queries import inputs


def split_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the non-empty ``net_flows`` windows 80/10/10 in chronological order."""
    windows = inputs.flow_recipe(spark, data_dir, stage=False).split_windows()
    return windows.select(
        "window_start", "window_rank", "split", "snapshot_idx", "n_flows"
    )


def window_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each capture window to a stratum based on its dominant attack class."""
    return compute_strata(inputs.capture_flows(spark, data_dir))


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the capture windows 80/10/10, preserving the proportion of each stratum."""
    windows = stratified.split_stratified(window_strata(spark, data_dir))
    return windows.select(
        "window_start", "stratum", "split", "n_train", "n_val", "n_test"
    )


def select_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time blocks of ``tunnel_flows`` with their split capacities, flagging the selected block."""
    return blocks.blocks_table(spark, inputs.tunnel_recipe(spark, data_dir).blocks)


def window_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled ``tunnel_flows`` counts per window and class, with running totals within each block."""
    recipe = inputs.tunnel_recipe(spark, data_dir)
    return blocks.class_count_grid(
        recipe.block_windows, recipe.clean.class_counts, recipe.classes
    )


def segment_blocks_by_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ``tunnel_flows`` windows into blocks, extending each block until it contains every class."""
    recipe = inputs.tunnel_recipe(
        spark, data_dir, block_rules=blocks.BlockRules(wait_for_classes=True)
    )
    return recipe.block_windows.select(
        "window_start", "window_rank", "block_id", "closed"
    )


def rank_windows_by_rarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the windows in each ``tunnel_flows`` block by their share of the block's rare classes."""
    ranked = coverage.rank_by_rarity(inputs.tunnel_recipe(spark, data_dir).block_counts)
    return ranked.select("window_start", "block_id", "score", "priority")


def split_by_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each ``tunnel_flows`` block, targeting 20 flows per class in val and test."""
    recipe = inputs.tunnel_recipe(spark, data_dir)
    is_selected = col("block_id").isin(
        [block.block_id for block in recipe.blocks if block.selected]
    )
    return recipe.split_blocks(recipe.blocks).select(
        "window_start", "block_id", is_selected.alias("selected"), "split"
    )


def split_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the daily session files to splits in day order: four to train, one to val and one to test."""
    sessions, files = inputs.session_tables(spark, data_dir)
    row_counts = sessions.groupBy("file_id").agg(count("*").alias("n_rows"))
    files_with_counts = files.join(row_counts, "file_id", "left").fillna(0, ["n_rows"])
    return files_with_counts.select(
        "file_id", "file_name", "day_number", "file_rank", "split", "n_rows"
    )


def validation_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and val session snapshots, flagging the fallback boundary if val has too few attacks."""
    positions = inputs.session_recipe(spark, data_dir, stage=False).cut.positions
    return positions.select(
        "position",
        "split",
        "window_start",
        "n_attacks",
        "suffix_attacks",
        "is_candidate",
        "is_cut",
    )


def resplit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's split before and after adjusting the train/val boundary."""
    sessions = inputs.session_recipe(spark, data_dir, stage=False).resplit
    return sessions.select(
        "row_id", "window_start", "label_id", "initial_split", "split"
    )
