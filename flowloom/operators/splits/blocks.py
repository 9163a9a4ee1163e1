"""Segment the timeline into blocks of consecutive windows, and select the block to build from."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    expr,
    floor,
    least,
    lit,
    sequence,
    size,
    when,
)

from flowloom.operators.joins import lookup_join
from flowloom.operators.numbering import running_sum
from flowloom.operators.splits.chronological import SPLIT_CUTOFFS, floor_fraction
from flowloom.runtime.staging import local_table, materialize, get_size

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BlockRules:
    """Configuration for block segmentation, selection and sizing.

    Attributes:
        min_windows: The minimum number of windows before a block can close.
        max_blocks: The maximum number of blocks; the last one includes all remaining windows.
        wait_for_classes: Whether a block must also contain every class before it closes.
        default_block: The fallback block to use when none contains every class.
        cuts: The cumulative fractions of a block's windows available to train, and to train plus val.
    """

    min_windows: int = 30
    max_blocks: int = 10
    wait_for_classes: bool = False
    default_block: int = 8
    cuts: tuple[float, float] = SPLIT_CUTOFFS


class Block(NamedTuple):
    """Summary statistics for one block. Capacities are measured in windows."""

    block_id: int
    first_window: datetime
    last_window: datetime
    n_windows: int
    n_flows: int
    n_classes: int
    complete: bool
    selected: bool
    cap_train: int
    cap_val: int
    cap_test: int


_BLOCK_SCHEMA = (
    "block_id int, first_window timestamp_ntz, last_window timestamp_ntz, n_windows long, n_flows long,"
    " n_classes long, complete boolean, selected boolean, cap_train long, cap_val long, cap_test long"
)


def segment_blocks(windows: DataFrame, rules: BlockRules) -> DataFrame:
    """Add ``block_id`` to ranked windows, using fixed-size blocks."""
    block_id = least(
        floor(col("window_rank") / rules.min_windows), lit(rules.max_blocks - 1)
    )
    return windows.withColumn("block_id", block_id.cast("int"))


def segment_blocks_by_coverage(
    windows: DataFrame, label_counts: DataFrame, rules: BlockRules
) -> DataFrame:
    """Add ``block_id`` and ``closed`` to ranked windows; a block closes only once it also contains every class.

    Each block boundary depends on the previous one, so each block needs one small aggregation: find
    every class's first occurrence at or after the block's start, and take the latest.
    """
    ranked = lookup_join(label_counts, windows, ["window_start"], ["window_rank"])
    occurrences = materialize(ranked.select("label", "window_rank"))
    n_windows = get_size(windows).rows
    rank = col("window_rank")
    block_starts = [0]
    while (
        len(block_starts) < rules.max_blocks
        and block_starts[-1] + rules.min_windows <= n_windows
    ):
        next_occurrence = F.min(
            when(rank >= block_starts[-1], rank).otherwise(n_windows)
        ).alias("next_seen")
        full_coverage_rank = (
            occurrences.groupBy("label")
            .agg(next_occurrence)
            .agg(F.max("next_seen"))
            .first()[0]
        )
        if full_coverage_rank == n_windows:
            break
        block_starts.append(
            max(block_starts[-1] + rules.min_windows, full_coverage_rank + 1)
        )
    block_id = size(F.filter(lit(block_starts), lambda start: start <= rank)) - 1
    return windows.withColumns(
        {"block_id": block_id, "closed": rank < block_starts[-1]}
    )


def split_capacities(
    n_windows: int, cuts: tuple[float, float] = SPLIT_CUTOFFS
) -> tuple[int, int, int]:
    """Return a block's maximum window counts for train, val and test; each is at least one."""
    train_end = max(1, min(n_windows - 2, floor_fraction(n_windows, cuts[0])))
    val_end = max(train_end + 1, min(n_windows - 1, floor_fraction(n_windows, cuts[1])))
    return train_end, val_end - train_end, max(1, n_windows - val_end)


def summarize_blocks(
    block_counts: DataFrame, n_classes: int, rules: BlockRules
) -> list[Block]:
    """Collect a summary of each block (at most ``max_blocks``) and mark one as selected."""
    summaries = block_counts.groupBy("block_id").agg(
        F.min("window_start"),
        F.max("window_start"),
        expr("max(window_rank) - min(window_rank) + 1 AS n_windows"),
        F.sum("n_flows"),
        count_distinct("label_id").alias("n_classes"),
    )
    rows = sorted(summaries.collect())
    has_all_classes = [row.n_classes == n_classes for row in rows]
    selected_id = select_block(has_all_classes, rules.default_block)
    return [
        Block(
            *row,
            has_all_classes[row.block_id],
            row.block_id == selected_id,
            *split_capacities(row.n_windows, rules.cuts),
        )
        for row in rows
    ]


def select_block(has_all_classes: list[bool], default_block: int) -> int:
    """Return the ID of the last block with every class, falling back to ``default_block`` capped at the last ID."""
    if any(has_all_classes):
        return max(
            block_id
            for block_id, is_complete in enumerate(has_all_classes)
            if is_complete
        )
    fallback = min(default_block, len(has_all_classes) - 1)
    log.warning("No block holds every class; using block %d", fallback)
    return fallback


def blocks_table(spark: SparkSession, blocks: list[Block]) -> DataFrame:
    return local_table(spark, blocks, _BLOCK_SCHEMA)


def class_count_grid(
    windows: DataFrame, class_counts: DataFrame, classes: DataFrame
) -> DataFrame:
    """Return ``n_flows`` for every window and non-empty class, with the cumulative ``running_flows`` per block."""
    label_ids = sequence(lit(0).cast("long"), lit(get_size(classes).rows - 1))
    grid = windows.select(
        "window_start", "window_rank", "block_id", explode(label_ids).alias("label_id")
    )
    grid = lookup_join(grid, classes, ["label_id"], {"class_flows": "n_flows"}).where(
        "class_flows > 0"
    )
    grid = grid.join(
        class_counts.drop("label"), ["window_start", "label_id"], "left"
    ).fillna(0, ["n_flows"])
    totals = running_sum(
        grid, "running_flows", "n_flows", "window_rank", ["block_id", "label_id"]
    )
    return totals.select(
        "window_start", "label_id", "block_id", "n_flows", "running_flows"
    )
