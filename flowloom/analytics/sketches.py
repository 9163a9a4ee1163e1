"""Approximate aggregations using mergeable sketches, where an exact result would shuffle every value."""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode,
    when,
    xxhash64,
)

from flowloom.functions.numbers import finite_or_null
from flowloom.functions.text import name_at
from flowloom.operators.endpoints import explode_endpoints
from flowloom.runtime.staging import materialize_with

ALL_SPLITS = "all"

# 2^14 HyperLogLog registers give a standard error of 0.8%. Low-cardinality sketches are small and nearly exact.
REGISTER_BITS = 14

# Approximate quantiles have a relative rank error of at most 1/5,000.
QUANTILE_ACCURACY = 5_000

PERCENTS = (1, 25, 50, 75, 99)
HEAVY_HITTER_FRACTION = 0.005


def _hash_or_null(value: str) -> Column:
    """Return a 64-bit hash, preserving nulls. Values are hashed because sketches would skip empty strings."""
    return when(isnotnull(value), xxhash64(value))


def _aggregate_per_split_and_overall(
    df: DataFrame, key: str, count: Column, hash_cols: dict[str, Column]
) -> DataFrame:
    """Compute the count ``n`` and approximate distinct counts per ``key`` and split, merging sketches for totals."""
    sketches = [
        hll_sketch_agg(hashed, REGISTER_BITS).alias(name)
        for name, hashed in hash_cols.items()
    ]
    by_split = df.groupBy(key, "split").agg(count.alias("n"), *sketches)
    with_overall = by_split.withColumn(
        "split", explode(array("split", lit(ALL_SPLITS)))
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in hash_cols
    ]
    return with_overall.groupBy(key, "split").agg(F.sum("n").alias("n"), *estimates)


def estimate_host_fanout(flows: DataFrame) -> DataFrame:
    """Count flows and estimate distinct destination hosts and ports per source, to help detect scanners."""
    hash_cols = {
        "approx_targets": _hash_or_null("dst_ip"),
        "approx_ports": _hash_or_null("dst_port"),
    }
    return _aggregate_per_split_and_overall(
        flows, "src_ip", F.count("*"), hash_cols
    ).withColumnRenamed("n", "n_flows")


def vocabulary_sizes(sessions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the non-null values and estimate the cardinality of each string column."""
    hashes = sessions.select(
        "split",
        posexplode(array(*map(_hash_or_null, columns))).alias("position", "hash"),
    )
    sizes = _aggregate_per_split_and_overall(
        hashes, "position", F.count("hash"), {"approx_distinct": col("hash")}
    )
    return sizes.select(
        "split",
        name_at(columns, "position").alias("column_name"),
        col("n").alias("n_present"),
        "approx_distinct",
    )


def estimate_quantiles(
    flows: DataFrame, names: Sequence[str], percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Compute approximate percentiles of the finite values per split and measure."""
    values = flows.select("split", posexplode("measures").alias("position", "value"))
    quantiles = percentile_approx(
        "value", [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    summaries = (
        values.where(finite_or_null(col("value")).isNotNull())
        .groupBy("split", "position")
        .agg(F.count("*").alias("n_values"), quantiles.alias("quantiles"))
    )
    by_percent = explode(map_from_arrays(lit(list(percents)), "quantiles")).alias(
        "percent", "estimate"
    )
    estimates = summaries.select(
        "split", name_at(names, "position").alias("feature"), "n_values", by_percent
    )
    return estimates.select("split", "feature", "percent", "n_values", "estimate")


def find_heavy_hitters(
    flows: DataFrame, min_fraction: float = HEAVY_HITTER_FRACTION
) -> DataFrame:
    """Return hosts that send or receive at least ``min_fraction`` of all flows.

    No sketch is needed: counts are combined map-side, so exact results also take a single pass.
    """
    counts = (
        explode_endpoints(flows)
        .groupBy("sent", "ip")
        .agg(F.count("*").alias("approx_flows"))
    )
    counts, metrics = materialize_with(counts, ends=F.sum("approx_flows"))
    n_flows = (metrics["ends"] or 0) // 2
    return counts.where(
        col("approx_flows") >= math.ceil(Decimal(str(min_fraction)) * n_flows)
    ).select(
        expr("IF(sent, 'src', 'dst') AS side"),
        "ip",
        "approx_flows",
        lit(n_flows).cast("long").alias("total_flows"),
    )
