"""Shared helpers for normalizing corpus input and managing the storage of large intermediate results."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from flowloom.llm.arrays import CHUNK_BYTES
from flowloom.runtime.session import changed_settings

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def valid_utf8_text() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping other columns to avoid name collisions with temporary columns.

    Spark's default Arrow batches of 10,000 rows would be held in memory several times across the JVM and Python.
    Unless already configured, the session's Arrow batch size is set to fit the chunk size that tasks process.
    """
    if docs_df.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        docs_df.sparkSession.conf.set(BATCH_BYTES_SETTING, CHUNK_BYTES * 9 // 10)
    return docs_df.select(
        col("doc_id").cast("long").alias("doc_id"), valid_utf8_text().alias("text")
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which each step's shuffle files are deleted as soon as its result is materialized.

    A job with several corpus-sized steps then needs only enough local disk for its largest step, not all of them combined.
    """
    return changed_settings(spark, {SHUFFLE_CLEANUP_SETTING: "true"})
