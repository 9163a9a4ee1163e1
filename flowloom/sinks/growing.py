"""Incremental tables that store each batch as an immutable version."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by

from flowloom.errors import StorageError
from flowloom.runtime.concurrency import run_concurrently
from flowloom.runtime.files import read_parquet
from flowloom.sinks.versions import Version, Versions

_COMPACTED = "compacted"


def write_parts(folder: str, tables: Mapping[str, DataFrame]) -> None:
    """Write tables concurrently, each to a subdirectory of ``folder`` named after it."""
    spark = next(iter(tables.values())).sparkSession
    run_concurrently(
        spark,
        *(partial(df.write.parquet, f"{folder}/{name}") for name, df in tables.items()),
    )


def read_versions(
    spark: SparkSession, versions: Sequence[Version], subdir: str = "rows"
) -> DataFrame:
    """Read ``subdir`` of all ``versions`` into a single DataFrame."""
    if not versions:
        raise StorageError("No batch has been written yet")
    return read_parquet(spark, *(f"{version.path}/{subdir}" for version in versions))


class UpsertTable:
    """A merge-on-read table in which newer rows replace older rows with the same ``keys``.

    Upserts are idempotent and write only the incoming rows. Reads select the latest row
    per key; run `compact` periodically to keep them fast.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str]):
        self.spark = spark
        self.keys = list(keys)
        self._versions = Versions(spark, root)

    def upsert(self, updates_df: DataFrame, tag: str = "") -> None:
        version = self._versions.begin(tag)
        updates_df.withColumn("version", lit(version.number)).write.parquet(
            f"{version.path}/rows"
        )
        self._versions.finish(version)

    def read(self) -> DataFrame:
        versions = self._versions.complete()
        start_idx = max(
            (idx for idx, version in enumerate(versions) if version.tag == _COMPACTED),
            default=0,
        )
        history_df = read_versions(self.spark, versions[start_idx:])
        value_cols = [
            name for name in history_df.columns if name not in (*self.keys, "version")
        ]
        latest_df = history_df.groupBy(*self.keys).agg(
            *(max_by(name, "version").alias(name) for name in value_cols)
        )
        return latest_df.select(*history_df.drop("version").columns)

    def compact(self) -> None:
        """Rewrite the current rows as a single version that supersedes all earlier ones. Stop upserts first."""
        self.upsert(self.read(), _COMPACTED)
