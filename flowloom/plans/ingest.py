"""Ingest a raw flow export into a clean, typed table, tracking every rejected record."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StringType

from flowloom.functions.text import quoted
from flowloom.operators.cleaning import (
    EXPORT_RULES,
    CleaningRules,
    count_drops,
    validate_flows,
    normalize_flows,
)
from flowloom.operators.columns import REQUIRED_FLOW_COLUMNS, header_of, require_columns
from flowloom.runtime.concurrency import run_concurrently
from flowloom.runtime.staging import local_table, stage
from flowloom.sinks.dataset import Dataset
from flowloom.sinks.versions import Versions
from flowloom.sources.exports import FLOW_HEADERS, CsvFormat, read_export


def ingest_export(
    spark: SparkSession,
    source: str,
    output: str,
    csv: CsvFormat = CsvFormat(),
    cleaning: CleaningRules = EXPORT_RULES,
) -> Dataset:
    """Clean a single- or multi-file export and write it as a new version under ``output``.

    ``csv`` defines the strings to read as null, and ``cleaning`` any additional timestamp formats. The output
    tables are ``flows`` (valid records), ``rejected`` (``row_id`` and ``reason`` of invalid records),
    ``dropped`` (counts per reason) and ``text_columns`` (names of the string columns).
    """
    raw = read_export(spark, source, FLOW_HEADERS, csv)
    require_columns(raw.columns, REQUIRED_FLOW_COLUMNS, "the columns")
    port = col("src_port") if "src_port" in raw.columns else lit(0)
    core_columns = ["row_id", *REQUIRED_FLOW_COLUMNS]
    passthrough = struct(
        "row_id", *map(quoted, raw.drop(*core_columns, "src_port").columns)
    )
    validated = validate_flows(
        raw.select(*core_columns, port.alias("src_port"), passthrough.alias("others")),
        cleaning,
    )
    staged = stage(normalize_flows(validated, cleaning), "ingested")
    cleaned_columns = ["ts", "window_start", "src_ip", "src_port", "dst_ip", "label"]
    text_columns = [
        (header_of(field),)
        for field in raw.schema
        if isinstance(field.dataType, StringType)
    ]
    tables = {
        "flows": staged.where("reason IS NULL").select("others.*", *cleaned_columns),
        "rejected": staged.where("reason IS NOT NULL").select("row_id", "reason"),
        "dropped": count_drops(staged),
        "text_columns": local_table(spark, text_columns, "name string").coalesce(1),
    }
    with Versions(spark, output).writing() as version_dir:
        dataset = Dataset(spark, version_dir)
        run_concurrently(
            spark, *(partial(dataset.write, name, df) for name, df in tables.items())
        )
    dataset.log_drops()
    return dataset
