"""Size thresholds at which operators switch to their execution plan for large data.

A threshold only selects between two exact plans; it never affects the result.
"""

from pyspark.sql import SparkSession

GROUP_ROWS_SETTING = "spark.flowloom.maxGroupRows"
BROADCAST_BYTES_SETTING = "spark.flowloom.maxBroadcastBytes"

DEFAULT_GROUP_ROWS = 100_000
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key for a single task; larger groups are distributed across tasks."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured table size for a broadcast join; larger tables use a shuffle join."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
