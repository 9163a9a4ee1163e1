"""Streaming featurization and scoring: append one row of features or predictions per incoming record."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from flowloom.functions.addresses import node_id
from flowloom.models.forest import Classifier
from flowloom.operators.cleaning import attach_label_ids
from flowloom.operators.joins import lookup_join
from flowloom.operators.subnets import attach_endpoint_subnets
from flowloom.plans.state import FlowState
from flowloom.runtime.staging import materialize
from flowloom.sinks.growing import read_versions
from flowloom.sinks.versions import Versions
from flowloom.streaming.feed import FeedJob


class ScaledFlows(FeedJob):
    """Appends model-ready rows built with a saved `FlowState`.

    Deduplication is the only stateful step. Joins run on each micro-batch as a static DataFrame, so that skewed
    keys can be detected and split. Each batch is written as one version, which a replay does not overwrite.
    """

    columns = ("label", "measures", "src_ip", "dst_ip")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        state: FlowState,
        *,
        max_lateness: timedelta | None = None,
    ):
        super().__init__(spark, output, max_lateness=max_lateness)
        self.state = state
        self._versions = Versions(spark, f"{output}/table")

    def rows(self, feed: DataFrame) -> DataFrame:
        """Return the job's output for a static (batch) feed."""
        return self._finish(self._featured(feed))

    def writer(self, source: DataFrame) -> DataStreamWriter:
        return self._featured(source).writeStream.foreachBatch(self._append)

    def table(self) -> DataFrame:
        return read_versions(self.spark, self._versions.complete())

    def _featured(self, feed: DataFrame) -> DataFrame:
        return self.state.scaler.transform(
            self.once_per_record(self.flows(feed), *self.columns)
        )

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        # Consume the batch even on replay, otherwise the state store is not updated.
        records = materialize(batch_df)
        tag = f"batch{batch_id}"
        if not self._versions.has(tag):
            with self._versions.writing(tag) as folder:
                self._finish(records).write.parquet(f"{folder}/rows")

    def _finish(self, records: DataFrame) -> DataFrame:
        return attach_endpoint_subnets(
            attach_label_ids(records, self.state.classes), self.state.subnets
        ).select(
            "record_id",
            "window_start",
            "label_id",
            node_id("src_ip").alias("src_id"),
            node_id("dst_ip").alias("dst_id"),
            "src_subnet_id",
            "dst_subnet_id",
            "features",
        )


class FlowScoring(ScaledFlows):
    """Appends a saved model's predicted class for each record, using the scaler the model was trained with."""

    columns = ("label", "measures")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        classifier: Classifier,
        *,
        max_lateness: timedelta | None = None,
    ):
        super().__init__(spark, output, classifier.state, max_lateness=max_lateness)
        self.classifier = classifier

    def _finish(self, records: DataFrame) -> DataFrame:
        scored = self.classifier.predict(records)
        labeled = lookup_join(
            scored,
            self.state.classes,
            {"predicted_id": "label_id"},
            {"predicted_label": "label"},
        )
        return labeled.select(
            "record_id", "window_start", "label", "predicted_label", "confidence"
        )
