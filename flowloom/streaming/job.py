"""Start, stop and resume streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from flowloom.runtime.session import changed_settings

_STATE_STORE = "spark.sql.streaming.stateStore"

# State grows with the number of records seen, so keep it on disk in RocksDB and use changelog checkpointing.
_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def file_stream(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a streaming file reader. Files must be moved into the source folder atomically.

    A moved file keeps its modification time, and by default Spark skips files over a week older than the newest.
    """
    reader = spark.readStream.option("recursiveFileLookup", True).option(
        "maxFileAge", "36500d"
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in the ``output`` folder."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    @abstractmethod
    def writer(self, source: DataFrame) -> DataStreamWriter:
        """Build the stream writer for ``source`` without starting it."""

    @abstractmethod
    def table(self) -> DataFrame:
        """Return the job's current output table."""

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        """Return all of the job's stream writers, keyed by checkpoint folder."""
        return {"checkpoint": self.writer(source)}

    def start(
        self, source: DataFrame, state_partitions: int | None = None, **trigger
    ) -> list[StreamingQuery]:
        """Start or resume the job's queries. The number of state partitions is fixed on the first run."""
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else {}
        )
        queries = []
        for checkpoint_folder, writer in self.writers(source).items():
            writer = writer.option(
                "checkpointLocation", f"{self.output}/{checkpoint_folder}"
            )
            # A query copies the session configuration when it starts.
            with changed_settings(
                source.sparkSession, {**_STATE_SETTINGS, **shuffle_conf}
            ):
                queries.append(
                    (writer.trigger(**trigger) if trigger else writer).start()
                )
        return queries

    def catch_up(self, source: DataFrame, state_partitions: int | None = None) -> None:
        """Process all data that has arrived since the last run, then stop."""
        queries = self.start(source, state_partitions, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
