"""Split the windows of a block so that val and test each get enough flows of every class."""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from flowloom.names import SPLITS, TRAIN
from flowloom.operators.joins import lookup_join
from flowloom.operators.numbering import number_rows
from flowloom.operators.splits.blocks import Block
from flowloom.runtime.staging import get_size

# Round scores and gains before comparing them, so that floating-point error does not break ties.
COMPARED_DECIMALS = 12


@dataclass(frozen=True)
class CoverageRules:
    """Configuration for the class coverage split.

    Attributes:
        min_per_class: The target number of flows per class in val and test.
        fill_penalty: The penalty on a split's gain, weighted by the fraction of its capacity in use.
    """

    min_per_class: int = 20
    fill_penalty: float = 0.05

    def quota(self, split: str) -> int:
        """Return the target number of flows per class for ``split``."""
        return 1 if split == TRAIN else max(1, self.min_per_class)


def rank_by_rarity(block_counts: DataFrame) -> DataFrame:
    """Compute each window's rarity ``score`` and 1-based ``priority`` within its block.

    A class's rarity is ``1 / (flow count in the block + 1)``, and a window's score is the sum of rarity over
    its flows. Ties go to the earlier window. ``classes`` lists the window's per-class counts and rarities.
    """
    totals = block_counts.groupBy("block_id", "label_id").agg(
        expr("1 / (sum(n_flows) + 1) AS rarity"), count("*").alias("n_windows")
    )
    with_rarity = lookup_join(
        block_counts, totals, ["block_id", "label_id"], ["rarity"], usage="n_windows"
    )
    windows = with_rarity.groupBy("block_id", "window_start").agg(
        F.sum("n_flows").alias("n_flows"),
        expr("sort_array(collect_list(struct(label_id, n_flows, rarity))) AS classes"),
    )
    scored = windows.withColumn(
        "score", expr("aggregate(classes, 0D, (sum, c) -> sum + c.n_flows * c.rarity)")
    )
    order_by = [F.round("score", COMPARED_DECIMALS).desc(), "window_start"]
    return number_rows(
        scored,
        "priority",
        order_by,
        ["block_id"],
        start=1,
        largest_group=get_size(block_counts).rows,
    )


def split_by_coverage(
    ranked_windows: DataFrame, blocks: Sequence[Block], rules: CoverageRules
) -> DataFrame:
    """Assign a ``split`` to each window in ``blocks``, given the output of `rank_by_rarity`.

    Each assignment depends on all earlier ones, so a block is processed by a single task. That task reads one
    small row per window (at most 1,440 per day of capture with one-minute windows), never individual flows.
    """
    capacities = {
        block.block_id: (block.cap_train, block.cap_val, block.cap_test)
        for block in blocks
    }

    def split_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("priority")
        window_classes = block["classes"].to_pylist()
        rarity = {
            entry["label_id"]: entry["rarity"]
            for window in window_classes
            for entry in window
        }
        windows = [
            {entry["label_id"]: entry["n_flows"] for entry in window}
            for window in window_classes
        ]
        splits = assign_windows(
            windows, rarity, capacities[block["block_id"][0].as_py()], rules
        )
        return block.select(["block_id", "window_start", "n_flows"]).append_column(
            "split", pa.array(splits)
        )

    selected_windows = ranked_windows.where(col("block_id").isin(list(capacities)))
    schema = "block_id int, window_start timestamp_ntz, n_flows long, split string"
    return selected_windows.groupBy("block_id").applyInArrow(split_block, schema)


class _SplitAccumulator:
    """Tracks a split's window count and per-class flow counts during assignment."""

    def __init__(
        self,
        name: str,
        capacity: int,
        rarity: Mapping[int, float],
        rules: CoverageRules,
    ):
        self.name = name
        self.capacity = capacity
        self.rarity = rarity
        self.quota = rules.quota(name)
        self.penalty = rules.fill_penalty
        self.size = 0
        self.held = Counter()

    @property
    def has_room(self) -> bool:
        return self.size < self.capacity

    def gain(self, classes) -> float:
        coverage_gain = sum(
            self.rarity[label] for label in classes if self.held[label] < self.quota
        )
        return round(
            coverage_gain - self.penalty * self.size / self.capacity, COMPARED_DECIMALS
        )

    def take(self, window: Mapping[int, int]) -> str:
        self.size += 1
        self.held.update(window)
        return self.name


def assign_windows(
    windows: Sequence[Mapping[int, int]],
    rarity: Mapping[int, float],
    capacities: Sequence[int],
    rules: CoverageRules,
) -> list[str]:
    """Return the split for each window, given the windows' per-class flow counts in priority order.

    First val and then test greedily select the windows with the highest gain, as long as it is positive.
    Each remaining window then goes to the split with the highest gain among those with spare capacity.
    """
    accumulators = [
        _SplitAccumulator(name, capacity, rarity, rules)
        for name, capacity in zip(SPLITS, capacities)
    ]
    assignments = {}

    # Gain depends only on which classes a window contains, so among windows with the same
    # classes only the highest-priority one is a candidate.
    queues = defaultdict(deque)
    for index, window in enumerate(windows):
        queues[tuple(window)].append(index)
    for acc in accumulators[1:]:
        while acc.has_room:
            candidates = [
                (acc.gain(classes), -queue[0], classes)
                for classes, queue in queues.items()
                if queue
            ]
            gain, _, classes = max(candidates, default=(0, None, None))
            if gain <= 0:
                break
            index = queues[classes].popleft()
            assignments[index] = acc.take(windows[index])

    def select_best_split(window: Mapping[int, int]) -> _SplitAccumulator:
        return max(
            (acc for acc in accumulators if acc.has_room),
            key=lambda acc: acc.gain(window),
        )

    return [
        assignments.get(index) or select_best_split(window).take(window)
        for index, window in enumerate(windows)
    ]
