"""Shared base for jobs that consume a collector's feed of flow records with at-least-once delivery."""

from __future__ import annotations

from abc import ABC
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_seconds
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from flowloom.functions.times import epoch_seconds
from flowloom.plans.apply import clean_feed
from flowloom.plans.state import FlowState
from flowloom.runtime.files import literal_path, read_parquet
from flowloom.streaming.job import StreamJob, file_stream

EVENT_TIME = "event_time"


def read_feed(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that a collector delivers to ``folder``."""
    return (
        file_stream(spark, files_per_batch).schema(schema).parquet(literal_path(folder))
    )


class FeedJob(StreamJob, ABC):
    """A streaming job that deduplicates flows by ``record_id``.

    By default, arbitrarily late flows are accepted, so state is kept on disk indefinitely. For a feed that
    arrives in ``exported_at`` order, ``max_lateness`` bounds the state: a flow goes to the late output if its
    period start and export time differ by more than that limit, and older state is evicted.
    """

    period = "window_start"
    state: FlowState | None = None

    def __init__(
        self, spark: SparkSession, output: str, *, max_lateness: timedelta | None = None
    ):
        super().__init__(spark, output)
        self._limit = (
            None if max_lateness is None else int(max_lateness.total_seconds())
        )

    def flows(self, feed: DataFrame) -> DataFrame:
        """Return the cleaned flows before deduplication, including the column named by `period`."""
        return clean_feed(feed, self.state)

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        writers = super().writers(source)
        if self._limit is not None:
            late = self.flows(source).where(~self._is_in_time())
            writers["late-checkpoint"] = late.writeStream.format("parquet").option(
                "path", f"{self.output}/late"
            )
        return writers

    def late_flows(self) -> DataFrame:
        """Return the distinct records excluded by ``max_lateness``."""
        return read_parquet(self.spark, f"{self.output}/late").distinct()

    def once_per_record(self, flows: DataFrame, *columns: str) -> DataFrame:
        """Deduplicate flows, keeping ``record_id``, the period, ``columns`` and the period start as `EVENT_TIME`.

        Downstream aggregations must also group by `EVENT_TIME` for their state to be evicted.
        """
        event_time = timestamp_seconds(epoch_seconds(col(self.period))).alias(
            EVENT_TIME
        )
        on_time_flows = (
            flows if self._limit is None else flows.where(self._is_in_time())
        )
        records = on_time_flows.select("record_id", self.period, *columns, event_time)
        if self._limit is not None:
            records = records.withWatermark(
                EVENT_TIME, f"{2 * self._limit + 1} seconds"
            )
        return records.dropDuplicates([EVENT_TIME, "record_id"])

    def _is_in_time(self) -> Column:
        """Check whether a flow's period start is within ``max_lateness`` of its export time.

        The limit also applies to future-dated flows, or one skewed clock would push the watermark past all others.
        """
        gap_seconds = F.abs(
            epoch_seconds(col("exported_at")) - epoch_seconds(col(self.period))
        )
        return coalesce(gap_seconds <= self._limit, lit(False))
