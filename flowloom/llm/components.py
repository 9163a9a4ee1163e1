"""Incremental connected components, updated as edges are added."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from flowloom.operators.joins import lookup_join
from flowloom.runtime.staging import materialize, materialize_with, get_size


@dataclass(frozen=True)
class Components:
    """Connected components identified by their smallest node. ``roots`` maps each non-root ``node`` to its ``root``."""

    roots: DataFrame | None = None

    def label(self, df: DataFrame, node_col: str, output_col: str) -> DataFrame:
        """Set ``output_col`` to the component ID of the node in ``node_col``."""
        if self.roots is None:
            return df.withColumn(output_col, col(node_col))
        joined_df = lookup_join(df, self.roots, {node_col: "node"}, {"_root": "root"})
        return joined_df.withColumn(output_col, coalesce("_root", node_col)).drop(
            "_root"
        )

    def joined_by(self, edges_df: DataFrame) -> Components:
        """Merge the components containing the ``left`` and ``right`` endpoints of each edge.

        Each iteration hooks every component to its smallest neighbor and contracts the resulting trees. Two
        iterations at least halve the number of components that still have an edge, so long chains converge quickly.
        """
        merged = self
        edges_df = self._between_components(edges_df)
        while get_size(edges_df).rows:
            parents_df = edges_df.groupBy(col("right").alias("node")).agg(
                F.min("left").alias("root")
            )
            contracted = Components(_compress_paths(parents_df))
            merged = merged._followed_by(contracted)
            edges_df = contracted._between_components(edges_df)
        return merged

    def _between_components(self, edges_df: DataFrame) -> DataFrame:
        labeled_df = self.label(
            self.label(materialize(edges_df), "left", "left"), "right", "right"
        )
        normalized_df = labeled_df.select(
            least("left", "right").alias("left"),
            greatest("left", "right").alias("right"),
        )
        return materialize(normalized_df.where(col("left") != col("right")))

    def _followed_by(self, next_components: Components) -> Components:
        if self.roots is None:
            return next_components
        relabeled_df = next_components.label(self.roots, "root", "root").select(
            "node", "root"
        )
        return Components(
            materialize(
                relabeled_df.union(next_components.roots.select("node", "root"))
            )
        )


def _compress_paths(parents_df: DataFrame) -> DataFrame:
    """Map every node in a forest to its root by pointer jumping, doubling the distance covered per iteration."""
    parents_df = materialize(parents_df)
    while True:
        joined_df = lookup_join(
            parents_df.select("node", "root"),
            parents_df,
            {"root": "node"},
            {"above": "root"},
        )
        updated_df = joined_df.withColumn("root", coalesce("above", "root"))
        parents_df, metrics = materialize_with(updated_df, moved=count("above"))
        if not metrics["moved"]:
            return parents_df
