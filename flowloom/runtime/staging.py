"""Materialized intermediate DataFrames and their size statistics.

All intermediates are written to the shared directory set by ``spark.checkpoint.dir``, so they survive
executor loss. Size statistics are collected during the write; operators check them before
broadcasting a table or processing one of its groups in a single task.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from flowloom.errors import StorageError
from flowloom.functions.text import quoted
from flowloom.runtime.files import read_parquet
from flowloom.runtime.limits import max_group_rows

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Lets Spark delete unreferenced checkpoints, which would otherwise accumulate with every streaming batch.
CHECKPOINT_CLEANUP_SETTING = "spark.cleaner.referenceTracking.cleanCheckpoints"

FIELD_BYTES = 8

# Spark would coalesce a table this small to one partition after any shuffle. Doing so up front avoids the shuffles.
TINY_BYTES = 512 * 1024


@dataclass(frozen=True)
class Size:
    """A table's row count and the variable-length bytes of its string and array columns, excluding fixed fields."""

    rows: int
    extra_bytes: Mapping[str, int] = field(default_factory=dict)

    def bytes_of(self, columns: Iterable[str]) -> int:
        return sum(
            FIELD_BYTES * self.rows + self.extra_bytes.get(name, 0) for name in columns
        )


_size_cache: WeakKeyDictionary[DataFrame, Size] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a session in local mode may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        root = spark.conf.get(CHECKPOINT_SETTING, None)
        if not root and sc.master.split("[")[0] != "local":
            raise StorageError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(root or tempfile.mkdtemp(prefix="flowloom-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` and cache its size. Return it unchanged if its size is already cached."""
    return frame if frame in _size_cache else materialize_with(frame)[0]


def materialize_with(
    frame: DataFrame, **totals: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also compute the numeric or string aggregates ``totals`` in the same pass.

    The write tasks collect them as observed metrics, and Spark counts each task once regardless of retries.
    """
    shared_folder(frame.sparkSession)
    frame.sparkSession.sparkContext._conf.setIfMissing(
        CHECKPOINT_CLEANUP_SETTING, "true"
    )
    aggregates = [total.alias(name) for name, total in totals.items()]
    observed_df = frame.observe("totals", *_size_aggregates(frame), *aggregates)
    checkpointed_df = observed_df.checkpoint()
    # An `Observation` would wait on the listener bus, which drops events when it is overloaded.
    metrics = json.loads(
        observed_df._jdf.queryExecution().observedMetrics().apply("totals").json()
    )
    size = _size_from_metrics(metrics)
    if (
        size.rows <= max_group_rows(frame.sparkSession)
        and size.bytes_of(frame.columns) <= TINY_BYTES
    ):
        checkpointed_df = checkpointed_df.coalesce(1)
    return with_size(checkpointed_df, size), {name: metrics[name] for name in totals}


def stage(frame: DataFrame, purpose: str) -> DataFrame:
    """Stage ``frame`` as Parquet so that later reads benefit from column pruning and predicate pushdown."""
    path = scratch_folder(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return read_parquet(frame.sparkSession, path, schema=frame.schema)


def with_measured_size(frame: DataFrame) -> DataFrame:
    """Compute and cache the size of a DataFrame that is cheap to rescan, without materializing it."""
    if frame in _size_cache:
        return frame
    return with_size(
        frame, _size_from_metrics(frame.agg(*_size_aggregates(frame)).first().asDict())
    )


def with_size(frame: DataFrame, size: Size) -> DataFrame:
    """Cache a caller-provided upper bound on the size of ``frame``."""
    _size_cache[frame] = size
    return frame


def get_size(frame: DataFrame) -> Size:
    """Return the size of ``frame``, computing it if it is not cached."""
    return _size_cache[with_measured_size(frame)]


def local_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, which Spark can plan without running a job."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    size = Size(
        table.num_rows, {name: table[name].nbytes for name in spark_schema.names}
    )
    return with_size(spark.createDataFrame(table, spark_schema), size)


def _size_aggregates(frame: DataFrame) -> list[Column]:
    aggregates = ["count(1) AS `size:rows`"]
    for column in frame.schema:
        if bytes_sql := _variable_bytes_sql(quoted(column.name), column.dataType):
            aggregates.append(
                f"coalesce(sum({bytes_sql}), 0) AS {quoted('bytes:' + column.name)}"
            )
    return [expr(aggregate) for aggregate in aggregates]


def _variable_bytes_sql(value: str, kind: DataType) -> str | None:
    """Return a SQL expression for the byte size of a string, binary or array value, or None for other types."""
    if isinstance(kind, (StringType, BinaryType)):
        return f"octet_length({value})"
    if not isinstance(kind, ArrayType):
        return None
    string_bytes = (
        f"octet_length(array_join({value}, ''))"
        if isinstance(kind.elementType, StringType)
        else "0"
    )
    return f"{FIELD_BYTES}L * (2 + array_size({value})) + {string_bytes}"


def _size_from_metrics(values: Mapping[str, Any]) -> Size:
    extra_bytes = {
        name.removeprefix("bytes:"): n
        for name, n in values.items()
        if name.startswith("bytes:")
    }
    return Size(values["size:rows"], extra_bytes)
