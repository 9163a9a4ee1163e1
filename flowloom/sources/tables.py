"""Read raw traffic from a folder of Parquet tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowloom.runtime.files import FileSystem, read_parquet

ROW_GROUP_BYTES = 128 * 1024 * 1024
MIN_BYTES_PER_TASK = 256 * 1024


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table.

    Each row group is read by a single task, so a table with too few row groups to use the available
    cores is repartitioned. Large tables keep their existing partitioning.
    """
    path = f"{folder}/{name}.parquet"
    df = read_parquet(spark, path)
    n_files, n_bytes = FileSystem(spark, path).usage(path)
    n_scan_tasks = max(n_files, n_bytes // ROW_GROUP_BYTES)
    target_partitions = min(
        spark.sparkContext.defaultParallelism, n_bytes // MIN_BYTES_PER_TASK
    )
    return (
        df.repartition(target_partitions, "_metadata.row_index")
        if target_partitions > 2 * n_scan_tasks
        else df
    )
