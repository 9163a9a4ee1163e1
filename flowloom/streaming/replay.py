"""Replay stored traffic through the streaming jobs to backfill their tables or test restart recovery."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, percentile_approx

from flowloom.functions.times import HOUR_SECONDS, epoch_seconds
from flowloom.runtime.files import FileSystem, base_name, read_parquet
from flowloom.runtime.limits import shuffle_partitions
from flowloom.runtime.staging import scratch_folder
from flowloom.sources.layout import write_capture_files
from flowloom.streaming.capture_ingest import CaptureIngest
from flowloom.streaming.feed import read_feed
from flowloom.streaming.job import StreamJob

BATCHES = 3
BYTES_PER_STATE_PARTITION = 1024 * 1024


def replay_feed(feed: DataFrame, job: StreamJob, batches: int = BATCHES) -> DataFrame:
    """Replay ``feed`` in ``exported_at`` order, restarting ``job`` for each batch, and return its output table."""
    spark = feed.sparkSession
    export_time = epoch_seconds(col("exported_at"))
    percentiles = [i / batches for i in range(1, batches + 1)]
    cutoffs = feed.agg(percentile_approx(export_time, percentiles)).first()[0] or []
    root, delivery_paths = _write_deliveries(
        feed, sum(((export_time > cutoff).cast("int") for cutoff in cutoffs), lit(0))
    )

    fs = FileSystem(spark, root)
    num_partitions = min(
        shuffle_partitions(spark), fs.usage(root)[1] // BYTES_PER_STATE_PARTITION + 1
    )
    landing_dir = f"{root}/landing"
    fs.make_folder(landing_dir)
    source = read_feed(spark, landing_dir, feed.schema)
    for i, delivery_path in enumerate(delivery_paths):
        fs.move(delivery_path, f"{landing_dir}/delivery-{i}")
        job.catch_up(source, num_partitions)
    return job.table()


def iter_hourly_deliveries(feed: DataFrame) -> Iterator[DataFrame]:
    """Yield one DataFrame per hour of ``exported_at``, in chronological order. The feed is scanned only once."""
    _, delivery_paths = _write_deliveries(
        feed, floor(epoch_seconds(col("exported_at")) / HOUR_SECONDS)
    )
    for delivery_path in delivery_paths:
        yield read_parquet(feed.sparkSession, delivery_path, schema=feed.schema)


def replay_captures(
    files: DataFrame, lines: DataFrame, output_path: str, batches: int = BATCHES
) -> DataFrame:
    """Replay stored capture files in batches and return the flows ingested to ``output_path``."""
    spark = files.sparkSession
    staging_dir = write_capture_files(files, lines)
    landing_dir = scratch_folder(spark, "landing")
    fs = FileSystem(spark, landing_dir)
    fs.make_folder(landing_dir)
    job = CaptureIngest(spark, output_path, landing_dir)
    paths = fs.children(staging_dir)
    for batch in range(batches):
        for path in paths[batch::batches]:
            fs.move(path, f"{landing_dir}/{base_name(path)}")
        job.catch_up(job.source())
    return job.table()


def _write_deliveries(feed: DataFrame, delivery_id: Column) -> tuple[str, list[str]]:
    """Write ``feed`` to a scratch directory, partitioned by ``delivery_id``.

    Return the directory and the sorted partition paths. An empty feed produces one empty partition.
    """
    root = scratch_folder(feed.sparkSession, "feed")
    fs = FileSystem(feed.sparkSession, root)
    staging_dir = f"{root}/sent"
    feed.withColumn("delivery", delivery_id).write.partitionBy("delivery").parquet(
        staging_dir
    )
    if not fs.paths(staging_dir, "delivery=*"):
        feed.write.parquet(f"{staging_dir}/delivery=0")
    return root, sorted(
        fs.paths(staging_dir, "delivery=*"),
        key=lambda path: int(path.rsplit("=", 1)[1]),
    )
