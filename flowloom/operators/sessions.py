"""Clean session records, which have start and stop timestamps and a binary label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, lower, when

from flowloom.functions.text import stripped
from flowloom.functions.times import epoch_micros, floor_time, month_first_time
from flowloom.names import SPLITS
from flowloom.operators.columns import with_columns_no_pushdown, require_columns
from flowloom.operators.joins import lookup_join
from flowloom.runtime.staging import local_table

SESSION_WINDOW_SECONDS = 60
SESSION_CLASSES = ("Normal", "Attack")
NORMAL_LABEL = "normal"

REQUIRED_SESSION_COLUMNS = (
    "row_id",
    "src_ip",
    "dst_ip",
    "start_text",
    "stop_text",
    "label",
)

# Raw columns that track a record's lineage or are consumed during cleaning.
METADATA_COLUMNS = (
    "row_id",
    "file_id",
    "created_text",
    "start_text",
    "stop_text",
    "label",
)


def session_classes(spark: SparkSession) -> DataFrame:
    """Return the two session classes with their label IDs."""
    return local_table(spark, enumerate(SESSION_CLASSES), "label_id long, label string")


def binary_label(label: Column | str) -> Column:
    """Encode ``normal`` as 0, ignoring case and surrounding whitespace, and anything else, including null, as 1."""
    return when(lower(stripped(label)) == NORMAL_LABEL, 0).otherwise(1).cast("long")


def value_columns(raw_df: DataFrame) -> list[str]:
    """Return the names of the non-metadata columns, in schema order."""
    return [name for name in raw_df.columns if name not in METADATA_COLUMNS]


def validate_sessions(
    raw_df: DataFrame, files: DataFrame | None = None, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse the start and stop timestamps and add a rejection ``reason``, which is null for valid rows.

    If ``files`` (the output of `split_by_file`) is given, rows also get ``file_rank`` and ``split``, and only rows
    from train, val and test files are valid. ``time_formats`` are fallbacks for timestamps in no default format.
    """
    require_columns(raw_df.columns, REQUIRED_SESSION_COLUMNS, "the columns")
    is_unused_file = lit(False)
    if files is not None:
        raw_df = lookup_join(raw_df, files, ["file_id"], ["file_rank", "split"])
        is_unused_file = isnull("split") | ~col("split").isin(*SPLITS)
    timestamps = {
        name: month_first_time(col(f"{name}_text"), time_formats)
        for name in ("start", "stop")
    }
    parsed_df = with_columns_no_pushdown(raw_df, **timestamps)
    has_invalid_time = isnull("start") | isnull("stop")
    return parsed_df.withColumn(
        "reason", when(is_unused_file, "file").when(has_invalid_time, "time")
    )


def clean_sessions(
    raw_df: DataFrame, files: DataFrame | None = None, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Return the normalized sessions that pass `validate_sessions`."""
    return (
        normalize_sessions(validate_sessions(raw_df, files, time_formats))
        .where("reason IS NULL")
        .drop("reason")
    )


def normalize_sessions(validated_df: DataFrame) -> DataFrame:
    """Replace the timestamps and the label with ``window_start``, ``duration_minutes`` and ``label_id``.

    A session belongs to the window in which it starts. Its value columns are left raw, because their
    missing-value rates determine whether they are used.
    """
    start, stop = col("start"), col("stop")
    derived = {
        "window_start": floor_time(start, SESSION_WINDOW_SECONDS),
        "duration_minutes": (epoch_micros(stop) - epoch_micros(start)) / 1_000_000 / 60,
        "label_id": binary_label("label"),
    }
    return validated_df.withColumns(derived).drop(
        "created_text", "start_text", "stop_text", "label", "start", "stop"
    )
