"""Assign windows to splits in chronological order."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, when

from flowloom.names import TEST, TRAIN, VAL
from flowloom.runtime.staging import get_size

# Cumulative fractions of the windows at which the train and val splits end.
SPLIT_CUTOFFS = (0.8, 0.9)


def floor_fraction(count: int, fraction: float) -> int:
    """Compute ``floor(fraction * count)`` in decimal arithmetic; with binary floats, 0.7 * 90 would floor to 62."""
    return math.floor(Decimal(str(fraction)) * count)


def split_by_rank(
    windows: DataFrame,
    rank: Column,
    n_windows: Column,
    cutoffs: tuple[float, float] = SPLIT_CUTOFFS,
) -> DataFrame:
    """Add ``split`` and ``snapshot_idx`` based on each window's ``rank`` out of ``n_windows``."""
    val_start, test_start = (
        floor(n_windows * lit(Decimal(str(cutoff)))).cast("long") for cutoff in cutoffs
    )
    in_train = rank < val_start
    in_val = rank < test_start
    return windows.withColumns(
        {
            "split": when(in_train, TRAIN).when(in_val, VAL).otherwise(TEST),
            "snapshot_idx": rank
            - when(in_train, 0).when(in_val, val_start).otherwise(test_start),
        }
    )


def split_chronological(
    windows: DataFrame, cutoffs: tuple[float, float] = SPLIT_CUTOFFS
) -> DataFrame:
    """Split ranked windows. The cutoffs are fractions of the non-empty windows, not of flows or elapsed time."""
    return split_by_rank(
        windows, col("window_rank"), lit(get_size(windows).rows), cutoffs
    )
