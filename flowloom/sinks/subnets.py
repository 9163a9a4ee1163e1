"""A persisted, append-only subnet vocabulary that keeps IDs stable for trained models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flowloom.operators.subnets import find_new_subnets
from flowloom.runtime.files import read_parquet
from flowloom.runtime.staging import get_size
from flowloom.sinks.state import SUBNET_SCHEMA
from flowloom.sinks.versions import Versions


class SubnetStore:
    """Versioned vocabulary storage under ``root``. Each version contains the full vocabulary."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._versions = Versions(spark, root)

    def save(self, vocabulary: DataFrame) -> None:
        with self._versions.writing() as folder:
            vocabulary.write.parquet(f"{folder}/rows")

    def load(self) -> DataFrame:
        return read_parquet(
            self.spark, f"{self._versions.current().path}/rows", schema=SUBNET_SCHEMA
        )

    def extend(self, flows: DataFrame, order: Sequence[str]) -> int:
        """Append unseen subnets from cleaned ``flows`` and return the previous maximum ID.

        Duplicates do not affect the order of first appearance, so the flows need no deduplication.
        """
        existing_subnets = self.load()
        new_subnets = find_new_subnets(existing_subnets, flows, order)
        if get_size(new_subnets).rows:
            self.save(existing_subnets.union(new_subnets))
        return get_size(existing_subnets).rows
