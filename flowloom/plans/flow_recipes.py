"""The three recipes for flow exports, which differ in cleaning rules and split strategy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from flowloom.names import COLLECTION, SNAPSHOT, TRAIN
from flowloom.operators.cleaning import (
    CAPTURE_RULES,
    EXPORT_RULES,
    TUNNEL_RULES,
    CleanFlows,
    CleaningRules,
    attach_label_ids,
)
from flowloom.operators.columns import FlowTable
from flowloom.operators.graph import (
    GraphLayout,
    build_edges,
    get_node_attribute_columns,
)
from flowloom.operators.joins import lookup_join
from flowloom.operators.reports import build_label_report
from flowloom.operators.scaling import Scaler
from flowloom.operators.splits import blocks, coverage, stratified
from flowloom.operators.splits.chronological import SPLIT_CUTOFFS, split_chronological
from flowloom.operators.subnets import build_subnet_vocabulary
from flowloom.plans.recipe import Recipe, number_snapshots
from flowloom.plans.state import FlowState
from flowloom.runtime.concurrency import lazy, run_concurrently
from flowloom.runtime.staging import materialize, get_size, stage


class FlowRecipe(Recipe):
    """Base recipe that assigns whole windows to splits and label-encodes the classes in the data.

    If ``stage`` is true, the cleaned flows are staged. Disable it when only splits or reports are needed.
    """

    clamps_infinities = False

    def __init__(self, table: FlowTable, cleaning: CleaningRules, *, stage: bool):
        super().__init__(table.rows.sparkSession)
        self.table = table
        self.clean = CleanFlows(table.rows, cleaning, stage=stage)

    @lazy
    def flows(self) -> DataFrame:
        return self.in_snapshots(self.clean.rows)

    @lazy
    def train(self) -> DataFrame:
        return self.flows.where(col("split") == TRAIN)

    @lazy
    def classes(self) -> DataFrame:
        return self.clean.classes

    @lazy
    def scaler(self) -> Scaler:
        return Scaler.fit(
            self.train, self.table.measure_names, clamp=self.clamps_infinities
        )

    @lazy
    def subnets(self) -> DataFrame:
        return build_subnet_vocabulary(self.train, self.layout.edge_order)

    def fit(self) -> FlowState:
        fitted = run_concurrently(
            self.spark, lambda: self.classes, lambda: self.scaler, lambda: self.subnets
        )
        return FlowState(
            *fitted, self.clean.rules, self.table.packet_column, self.layout.hub_feature
        )

    def reuse_state(self, state: FlowState) -> None:
        super().reuse_state(state)
        self.classes, self.scaler, self.subnets = (
            state.classes,
            state.scaler,
            state.subnets,
        )

    def featured_flows(self) -> DataFrame:
        return self.scaler.transform(attach_label_ids(self.flows, self.classes))

    def report(self) -> DataFrame:
        counts = self.in_snapshots(self.clean.class_counts)
        return build_label_report(counts, self.classes).withColumn(
            "stage", lit("final")
        )

    def dropped(self) -> DataFrame:
        return self.clean.dropped

    def flat_and_edges(self, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Build the flat and edge tables with a single shuffle of the features, since both are sorted by time.

        A flow's position is its edge index plus the number of flows in earlier snapshots of its split.
        """
        offset = F.sum("n_flows").over(
            Window.partitionBy("split").orderBy("window_start")
        ) - col("n_flows")
        snapshot_offsets = self.snapshots.withColumn("position", offset)
        keys = list(dict.fromkeys((*self.identity, *SNAPSHOT, *self.layout.edge_order)))
        flows = lookup_join(
            self.featured_flows(),
            snapshot_offsets,
            ["window_start"],
            ["position"],
            usage="n_flows",
        )
        flows = flows.select(
            *keys,
            "snapshot_idx",
            "src_ip",
            "dst_ip",
            "label_id",
            "features",
            "position",
        )
        edges = build_edges(
            flows,
            nodes,
            self.layout,
            get_node_attribute_columns(nodes),
            crowded=self.crowded,
            keep_sorted=True,
        )
        materialized = materialize(edges)
        flat = materialized.select(
            *keys, "label_id", "features", expr("position + edge_idx AS position")
        )
        float32_edges = materialized.drop("position").withColumn(
            "features", col("features").cast("array<float>")
        )
        return flat, float32_edges.withColumnRenamed("features", "edge_attr")

    def in_snapshots(self, df: DataFrame) -> DataFrame:
        """Keep rows whose window is assigned to a split, and add ``split`` and ``snapshot_idx``."""
        return lookup_join(
            df,
            self.snapshots,
            ["window_start"],
            ["split", "snapshot_idx"],
            how="inner",
            usage="n_flows",
        )


class ChronologicalRecipe(FlowRecipe):
    """Split windows chronologically so that no future data leaks into train."""

    def __init__(
        self,
        table: FlowTable,
        cleaning: CleaningRules = EXPORT_RULES,
        cuts: tuple[float, float] = SPLIT_CUTOFFS,
        *,
        stage: bool = True,
    ):
        super().__init__(table, cleaning, stage=stage)
        self.cuts = cuts
        if COLLECTION in table.rows.columns:
            self.identity = (COLLECTION, "row_id")
            self.layout = GraphLayout(edge_order=("ts", *self.identity))

    def with_cuts(self, cuts: tuple[float, float]) -> ChronologicalRecipe:
        """Return an unfitted recipe that reuses the cleaned flows with different split cutoffs."""
        recipe = ChronologicalRecipe(self.table, self.clean.rules, cuts)
        recipe.clean = self.clean
        return recipe

    def split_windows(self) -> DataFrame:
        return split_chronological(self.clean.windows, self.cuts)


class StratifiedRecipe(FlowRecipe):
    """Randomly split the windows of a capture directory, stratified by dominant attack class."""

    layout = GraphLayout(edge_order=("ts", "file_name", "record_no"))
    identity = ("file_name", "record_no")

    def __init__(
        self,
        table: FlowTable,
        cleaning: CleaningRules = CAPTURE_RULES,
        seed: int = stratified.SEED,
    ):
        super().__init__(table, cleaning, stage=True)
        self.seed = seed

    def split_windows(self) -> DataFrame:
        return number_snapshots(
            stratified.split_stratified(compute_strata(self.clean), self.seed)
        )


def compute_strata(cleaned: CleanFlows) -> DataFrame:
    """Assign strata with `assign_window_strata`, treating the majority class as normal traffic."""
    return stratified.assign_window_strata(
        cleaned.class_counts, stratified.get_majority_class(cleaned.classes).label_id
    )


class CoverageRecipe(FlowRecipe):
    """Select one block that contains every class, and split it so that val and test cover the rare classes."""

    layout = GraphLayout(hub_feature=True)
    clamps_infinities = True

    def __init__(
        self,
        table: FlowTable,
        cleaning: CleaningRules = TUNNEL_RULES,
        block_rules: blocks.BlockRules = blocks.BlockRules(),
        coverage_rules: coverage.CoverageRules = coverage.CoverageRules(),
    ):
        super().__init__(table, cleaning, stage=False)
        self.block_rules = block_rules
        self.coverage_rules = coverage_rules

    @lazy
    def block_windows(self) -> DataFrame:
        """All ranked windows with their ``block_id``."""
        if self.block_rules.wait_for_classes:
            return blocks.segment_blocks_by_coverage(
                self.clean.windows, self.clean.label_counts, self.block_rules
            )
        return blocks.segment_blocks(self.clean.windows, self.block_rules)

    @lazy
    def block_counts(self) -> DataFrame:
        """Flow counts per window and class, with ``window_rank`` and ``block_id``."""
        counts, windows = run_concurrently(
            self.spark, lambda: self.clean.class_counts, lambda: self.block_windows
        )
        return materialize(
            lookup_join(counts, windows, ["window_start"], ["window_rank", "block_id"])
        )

    @lazy
    def blocks(self) -> list[blocks.Block]:
        return blocks.summarize_blocks(
            self.block_counts, get_size(self.classes).rows, self.block_rules
        )

    def split_blocks(self, selected: list[blocks.Block]) -> DataFrame:
        """Split the windows of each ``selected`` block independently."""
        return coverage.split_by_coverage(
            coverage.rank_by_rarity(self.block_counts), selected, self.coverage_rules
        )

    def split_windows(self) -> DataFrame:
        selected = [block for block in self.blocks if block.selected]
        return number_snapshots(
            self.split_blocks(selected), sum(block.n_windows for block in selected)
        )

    @lazy
    def flows(self) -> DataFrame:
        """The flows in the selected block, staged so that later passes do not scan the other blocks."""
        return stage(self.in_snapshots(self.clean.rows), "block")
