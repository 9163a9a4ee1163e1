"""The class distribution report produced by every build, and helpers shared with other reports."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, explode, lit

from flowloom.functions.numbers import stable_stddev_pop
from flowloom.functions.text import string_array_literal
from flowloom.names import SPLITS


def union_with_key(dfs: Mapping[str, DataFrame], key_column: str) -> DataFrame:
    """Union ``dfs`` by column name, prepending each DataFrame's key as ``key_column``."""
    return reduce(
        DataFrame.unionByName,
        (df.select(lit(key).alias(key_column), "*") for key, df in dfs.items()),
    )


def replicate_per_split(df: DataFrame) -> DataFrame:
    """Replicate each row once for each of the three ``split`` values."""
    return df.withColumn("split", explode(string_array_literal(SPLITS)))


def feature_moments() -> list[Column]:
    """Return count, mean and standard deviation aggregates over a feature's scaled ``value``.

    In the train split the mean is 0 and the standard deviation is 1, unless the feature is constant.
    """
    return [
        count("*").alias("n_flows"),
        avg("value").alias("mean"),
        stable_stddev_pop("value").alias("deviation"),
    ]


def build_label_report(
    class_counts: DataFrame, classes: DataFrame, *, keep_zeros: bool = False
) -> DataFrame:
    """Aggregate per-snapshot class counts into ``n_edges`` per split and class, with the split's ``n_snapshots``."""
    edge_counts = class_counts.groupBy("split", "label_id").agg(
        F.sum("n_flows").alias("n_edges")
    )
    snapshot_counts = class_counts.groupBy("split").agg(
        count_distinct("window_start").alias("n_snapshots")
    )
    how = "left" if keep_zeros else "inner"
    report = (
        replicate_per_split(classes)
        .join(edge_counts, ["split", "label_id"], how)
        .join(snapshot_counts, "split", how)
    )
    return report.select("split", "label_id", "label", "n_edges", "n_snapshots").fillna(
        0
    )
