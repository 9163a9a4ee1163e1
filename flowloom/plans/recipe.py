"""Shared recipe logic for building the flat, node and edge tables from split flows and fitted state."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowloom.names import SNAPSHOT
from flowloom.operators.graph import (
    NODE_ID_COLUMNS,
    GraphLayout,
    build_edges,
    build_nodes,
    select_skewed_windows,
    get_node_attribute_columns,
)
from flowloom.operators.numbering import number_rows
from flowloom.plans.state import FlowState, SessionState
from flowloom.runtime.concurrency import lazy
from flowloom.runtime.limits import max_group_rows
from flowloom.runtime.staging import materialize_with


def number_snapshots(windows: DataFrame, max_windows: int | None = None) -> DataFrame:
    """Add ``snapshot_idx``, the zero-based chronological index of each window within its split."""
    return number_rows(
        windows, "snapshot_idx", ["window_start"], ["split"], largest_group=max_windows
    )


class _Splits(NamedTuple):
    snapshots: DataFrame
    crowded: list[int]
    n_flows: int

    @classmethod
    def store(cls, snapshots: DataFrame) -> _Splits:
        materialized, metrics = materialize_with(
            snapshots, busiest=F.max("n_flows"), n_flows=F.sum("n_flows")
        )
        has_skew = (metrics["busiest"] or 0) > max_group_rows(materialized.sparkSession)
        return cls(
            materialized,
            select_skewed_windows(materialized) if has_skew else [],
            metrics["n_flows"] or 0,
        )


class Recipe(ABC):
    """Base class for building a dataset from raw rows. Each step is computed lazily and only once."""

    layout = GraphLayout()

    # Key columns that trace an output row back to its input row.
    identity: tuple[str, ...] = ("row_id",)

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def split_windows(self) -> DataFrame:
        """Assign splits, returning ``split``, ``window_start``, ``snapshot_idx`` and ``n_flows`` per snapshot."""

    @property
    @abstractmethod
    def flows(self) -> DataFrame:
        """The cleaned rows of the dataset with their ``split`` and ``snapshot_idx``."""

    @abstractmethod
    def fit(self) -> FlowState | SessionState:
        """Fit the state on the train split."""

    @abstractmethod
    def featured_flows(self) -> DataFrame:
        """Return `flows` with ``label_id`` and the scaled ``features``."""

    @abstractmethod
    def report(self) -> DataFrame:
        """Return the `build_label_report` output for each ``stage`` of splitting; the last stage is ``final``."""

    @abstractmethod
    def dropped(self) -> DataFrame:
        """Return the number of rows (``n_rows``) dropped during cleaning for each ``reason``."""

    @property
    def snapshots(self) -> DataFrame:
        """The materialized result of `split_windows`."""
        return self._splits.snapshots

    @lazy
    def state(self) -> FlowState | SessionState:
        return self.fit()

    def reuse_snapshots(self, snapshots: DataFrame) -> None:
        """Reuse the split assignments from a previous run."""
        self._splits = _Splits.store(snapshots)

    def reuse_state(self, state: FlowState | SessionState) -> None:
        """Reuse the fitted state from a previous run."""
        self.state = state

    @property
    def crowded(self) -> list[int]:
        """The skewed windows; see `select_skewed_windows`."""
        return self._splits.crowded

    def flat(self) -> DataFrame:
        """Return the sorted flows with their features, label and zero-based ``position`` within the split."""
        order_by = self.layout.edge_order
        columns = _deduplicate(
            *self.identity, *SNAPSHOT, *order_by, "label_id", "features"
        )
        df = self.featured_flows().select(*columns)
        return number_rows(
            df,
            "position",
            order_by,
            ["split"],
            largest_group=self._splits.n_flows,
            keep_sorted=True,
        )

    def nodes(self, *, keep_sorted: bool = False) -> DataFrame:
        """Build the node table; see `build_nodes`."""
        inputs = self.state.node_inputs(self.flows)
        return build_nodes(
            inputs,
            self.layout,
            self.state.subnets,
            crowded=self.crowded,
            keep_sorted=keep_sorted,
        )

    def edges(
        self,
        nodes: DataFrame,
        node_columns: Mapping[str, str] = NODE_ID_COLUMNS,
        *,
        keep_sorted: bool = False,
    ) -> DataFrame:
        """Build the edge table; see `build_edges`."""
        keys = _deduplicate(
            *self.identity, *SNAPSHOT, *self.layout.edge_order, "snapshot_idx"
        )
        inputs = self.state.edge_inputs(self.flows).select(
            *keys, "src_ip", "dst_ip", "label_id", "edge_attr"
        )
        return build_edges(
            inputs,
            nodes,
            self.layout,
            node_columns,
            crowded=self.crowded,
            keep_sorted=keep_sorted,
        )

    def flat_and_edges(self, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return `flat` and the sorted `edges` with both endpoints' attributes; see `get_node_attribute_columns`."""
        return self.flat(), self.edges(
            nodes, get_node_attribute_columns(nodes), keep_sorted=True
        )

    @lazy
    def _splits(self) -> _Splits:
        return _Splits.store(self.split_windows())


def _deduplicate(*names: str) -> list[str]:
    return list(dict.fromkeys(names))
