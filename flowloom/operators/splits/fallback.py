"""Move the train/val boundary when val has too few attacks to tune a detector."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, when

from flowloom.functions.times import time_literal
from flowloom.names import TEST, TRAIN, VAL
from flowloom.operators.numbering import number_rows, running_sum
from flowloom.operators.splits.chronological import floor_fraction
from flowloom.runtime.staging import materialize_with, get_size

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FallbackRules:
    """Settings for moving the boundary when val has fewer than ``min_attacks`` attacks.

    The search begins at ``start`` and moves backwards by ``step``, both fractions of the snapshot count.
    """

    min_attacks: int = 50
    start: float = 0.9
    step: float = 0.05


class ValidationBoundary(NamedTuple):
    """The scored ``positions`` and the first window of the new val split (None if the split is unchanged)."""

    positions: DataFrame
    boundary: datetime | None


def find_validation_boundary(
    class_counts: DataFrame, rules: FallbackRules = FallbackRules()
) -> ValidationBoundary:
    """Find the train/val boundary from session counts per ``split``, ``window_start`` and ``label_id``.

    Snapshots are ordered train first, then val. The boundary is the latest candidate position with enough
    attacks at or after it. If no candidate qualifies, the latest one with the most attacks is used.
    """
    attack_count = F.sum(col("n_flows") * col("label_id")).alias("n_attacks")
    snapshots = (
        class_counts.where(col("split") != TEST)
        .groupBy("split", "window_start")
        .agg(attack_count)
    )
    is_val = col("split") == VAL
    numbered, totals = materialize_with(
        number_rows(
            snapshots,
            "position",
            [is_val, "window_start"],
            largest_group=get_size(class_counts).rows,
        ),
        overall=F.sum("n_attacks"),
        in_val=F.sum(when(is_val, col("n_attacks"))),
    )
    n_snapshots = get_size(numbered).rows
    val_attacks = totals["in_val"] or 0

    # The running sum restarts per split, so subtract it from the val total in val and the overall total in train.
    total_attacks = when(is_val, val_attacks).otherwise(totals["overall"])
    cumulative = running_sum(numbered, "so_far", "n_attacks", "position", ["split"])
    scored = cumulative.withColumn(
        "suffix_attacks", total_attacks - expr("so_far - n_attacks")
    ).drop("so_far")
    if val_attacks >= rules.min_attacks or n_snapshots < 2:
        if val_attacks < rules.min_attacks:
            log.warning(
                "Val has only %d attacks, and there are too few snapshots to move it",
                val_attacks,
            )
        return ValidationBoundary(
            scored.withColumns({"is_candidate": lit(False), "is_cut": lit(False)}), None
        )

    position = col("position")
    start, step = (
        max(1, floor_fraction(n_snapshots, fraction))
        for fraction in (rules.start, rules.step)
    )
    scored = scored.withColumn(
        "is_candidate", position.between(2, start) & ((start - position) % step == 0)
    )
    capped_attacks = least("suffix_attacks", lit(rules.min_attacks))
    cut = (
        scored.where(col("is_candidate") | (position == start))
        .orderBy(capped_attacks.desc(), position.desc())
        .first()
    )
    log.warning(
        "Val has only %d attacks; it now starts at %s", val_attacks, cut.window_start
    )
    return ValidationBoundary(
        scored.withColumn("is_cut", position == cut.position), cut.window_start
    )


def resplit_at(df: DataFrame, boundary: datetime | None) -> DataFrame:
    """Reassign the ``split`` of train and val rows at ``boundary``, keeping the original as ``initial_split``."""
    split = col("split")
    df = df.withColumn("initial_split", split)
    if boundary is None:
        return df
    is_before_boundary = col("window_start") < time_literal(boundary)
    return df.withColumn(
        "split",
        when(split == TEST, TEST).when(is_before_boundary, TRAIN).otherwise(VAL),
    )
