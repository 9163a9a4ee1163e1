"""Consecutive row numbers and running sums that never process a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    monotonically_increasing_id,
    spark_partition_id,
)

from flowloom.operators.joins import can_broadcast, lookup_join
from flowloom.runtime.limits import max_group_rows
from flowloom.runtime.staging import materialize, get_size


def number_rows(
    df: DataFrame,
    output_column: str,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    *,
    start: int = 0,
    largest_group: int | None = None,
    keep_sorted: bool = False,
) -> DataFrame:
    """Assign row numbers within each ``by`` group, sorted by ``order_by``, which must not have ties.

    Small groups use a window function. If a group may be large, the table is instead range-partitioned,
    which splits large groups into slices, and each slice is offset by the number of preceding rows.
    ``largest_group`` is an upper bound on the group size; without it the table is materialized and
    counted first. With ``keep_sorted``, the output partitions are ordered by ``by`` and ``order_by``,
    so the result can be written without another shuffle.
    """
    if largest_group is None:
        df = materialize(df)
        largest_group = get_size(df).rows
    if largest_group > max_group_rows(df.sparkSession):
        return number_large_groups(
            df, output_column, order_by, by, start=start, keep_sorted=keep_sorted
        )
    if not by:
        sorted_df = df.coalesce(1).sortWithinPartitions(*order_by)
        return sorted_df.withColumn(
            output_column, monotonically_increasing_id() + start
        )
    if keep_sorted:
        df = df.repartitionByRange(*by)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(output_column, row_number.cast("long") + (start - 1))


def number_large_groups(
    df: DataFrame,
    output_column: str,
    order_by: Sequence[Column | str],
    by: Sequence[str],
    *,
    start: int = 0,
    keep_sorted: bool = False,
) -> DataFrame:
    """Assign row numbers as in `number_rows`, range-partitioning groups that are too large for one task."""
    partitioned = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    sliced = partitioned.withColumn("_slice", spark_partition_id())
    return number_slices(
        sliced, output_column, ["_slice"], by, start=start, keep_sorted=keep_sorted
    ).drop("_slice")


def number_slices(
    df: DataFrame,
    output_column: str,
    slice_keys: Sequence[str],
    by: Sequence[str] = (),
    *,
    start: int = 0,
    keep_sorted: bool = False,
    stored: bool = False,
) -> DataFrame:
    """Assign row numbers to presorted rows, using per-slice offsets instead of repartitioning.

    Rows with the same ``by`` and ``slice_keys`` values must be contiguous and sorted within one partition, as
    after a sort or a file scan. ``slice_keys`` orders the slices within their group. Set ``stored`` if ``df``
    only filters a stored table: it then reads deterministically and is not materialized again.
    """
    with_ids = df.withColumn("_serial", monotonically_increasing_id())
    with_ids = with_ids if stored else materialize(with_ids)
    slice_stats = with_ids.groupBy(*by, *slice_keys).agg(
        count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    preceding_rows = F.sum("_rows").over(
        Window.partitionBy(*by).orderBy(*slice_keys)
    ) - col("_rows")
    offsets = materialize(
        slice_stats.withColumn("_shift", preceding_rows - col("_first") + start)
    )
    with_offsets = lookup_join(
        with_ids, offsets, [*by, *slice_keys], ["_shift"], usage="_rows"
    )
    numbered = with_offsets.withColumn(output_column, expr("_serial + _shift")).drop(
        "_serial", "_shift"
    )
    return (
        numbered.orderBy(*by, output_column)
        if keep_sorted and not can_broadcast(offsets)
        else numbered
    )


def running_sum(
    df: DataFrame,
    output_column: str,
    value_column: str,
    order_column: str,
    by: Sequence[str],
) -> DataFrame:
    """Add the cumulative sum of ``value_column`` within each ``by`` group, including the current row.

    ``order_column`` must hold distinct integers. Large tables are summed in range buckets of that column,
    and each bucket is offset by the total of the preceding buckets.
    """
    df = materialize(df)
    max_rows = max_group_rows(df.sparkSession)
    if get_size(df).rows <= max_rows:
        return df.withColumn(
            output_column,
            F.sum(value_column).over(Window.partitionBy(*by).orderBy(order_column)),
        )
    bucketed = df.withColumn("_stretch", floor(col(order_column) / max_rows))
    totals = bucketed.groupBy(*by, "_stretch").agg(
        F.sum(value_column).alias("_total"), count("*").alias("_rows")
    )
    offset = F.sum("_total").over(Window.partitionBy(*by).orderBy("_stretch")) - col(
        "_total"
    )
    bucketed = lookup_join(
        bucketed,
        totals.withColumn("_carry", offset),
        [*by, "_stretch"],
        ["_carry"],
        usage="_rows",
    )
    bucket_running_sum = F.sum(value_column).over(
        Window.partitionBy(*by, "_stretch").orderBy(order_column)
    )
    return bucketed.withColumn(output_column, col("_carry") + bucket_running_sum).drop(
        "_stretch", "_carry"
    )
