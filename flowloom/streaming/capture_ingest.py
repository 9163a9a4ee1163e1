"""Incrementally ingest export files from a landing folder."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from flowloom.operators.cleaning import CAPTURE_RULES, CleaningRules, clean_rows
from flowloom.runtime.files import FileSystem, base_name, literal_path
from flowloom.runtime.staging import local_table
from flowloom.sinks.growing import read_versions
from flowloom.sinks.versions import Versions
from flowloom.sources.captures import Captures
from flowloom.sources.lines import is_export_name, list_part_files
from flowloom.streaming.job import StreamJob, file_stream

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_FLOW_SCHEMA = (
    "file_name string, ts timestamp_ntz, window_start timestamp_ntz,"
    " src_ip string, dst_ip string, src_port double, label string"
)


class CaptureIngest(StreamJob):
    """Parses each accepted file in ``folder`` using its own header and appends the cleaned flows exactly once.

    The stream only supplies the paths of new files; each micro-batch reads them as a batch job would. A batch
    replayed after a failure is skipped if its version is already committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        folder: str,
        cleaning: CleaningRules = CAPTURE_RULES,
    ):
        super().__init__(spark, output)
        self.cleaning = cleaning
        self._storage = FileSystem(spark, folder)
        self.folder = self._storage.qualified(folder)
        self._versions = Versions(spark, f"{output}/table")
        self._no_flows = local_table(spark, [], _FLOW_SCHEMA)

    def source(self, files_per_batch: int | None = None) -> DataFrame:
        """Return a stream of the paths of newly arrived files."""
        reader = (
            file_stream(self.spark, files_per_batch)
            .format("binaryFile")
            .schema(_FILE_SCHEMA)
        )
        return reader.load(literal_path(self.folder)).select("path")

    def writer(self, source: DataFrame) -> DataStreamWriter:
        return source.writeStream.foreachBatch(self._append_batch)

    def catch_up(self, source: DataFrame, state_partitions: int | None = None) -> None:
        super().catch_up(source, state_partitions)
        self._append_overlooked()

    def table(self) -> DataFrame:
        versions = self._versions.complete()
        return read_versions(self.spark, versions) if versions else self._no_flows

    def _append_batch(self, new_files: DataFrame, batch_id: int) -> None:
        exports = defaultdict(list)
        for (path,) in sorted(new_files.collect()):
            name = path.removeprefix(self.folder).lstrip("/").split("/")[0]
            if is_export_name(name):
                exports[name].append(path)
        self._append(exports, f"batch{batch_id}")
        self._append_overlooked()

    def _append_overlooked(self) -> None:
        """Ingest each export whose name starts with ``_`` as a separate batch, since Spark's file source skips it."""
        for path in self._storage.children(self.folder):
            name = base_name(path)
            if name.startswith("_") and is_export_name(name):
                self._append(
                    {name: list_part_files(self._storage, path)},
                    hashlib.sha256(name.encode()).hexdigest(),
                )

    def _append(self, exports: Mapping[str, Sequence[str]], tag: str) -> None:
        if not any(exports.values()) or self._versions.has(tag):
            return
        flows = clean_rows(
            Captures.from_files(self.spark, exports).records(), self.cleaning
        )
        with self._versions.writing(tag) as folder:
            flows.select(self._no_flows.columns).write.parquet(f"{folder}/rows")
