"""Raw input reports: measure profiles, rows rejected by cleaning, and a host lookup table."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    encode,
    expr,
    lit,
    posexplode,
    when,
)

from flowloom.functions.addresses import node_id, subnet_key
from flowloom.functions.numbers import finite_or_null
from flowloom.operators.cleaning import CAPTURE_RULES, CleaningRules, validate_flows
from flowloom.operators.columns import FlowTable
from flowloom.operators.endpoints import explode_endpoints
from flowloom.operators.sessions import validate_sessions
from flowloom.runtime.concurrency import run_concurrently
from flowloom.runtime.files import read_parquet, write_json
from flowloom.runtime.staging import local_table
from flowloom.sinks.versions import Versions
from flowloom.sources.captures import ADMITTED, Captures
from flowloom.sources.lines import ENCODING

log = logging.getLogger(__name__)


def measure_profile(table: FlowTable) -> DataFrame:
    """Count each measure's null, NaN, infinite, finite and negative values, and find its finite range."""
    values = table.rows.select(posexplode("measures").alias("position", "raw"))
    count_conditions = {
        "n_null": "raw IS NULL",
        "n_nan": "isnan(raw)",
        "n_pos_inf": "raw = double('Infinity')",
        "n_neg_inf": "raw = double('-Infinity')",
        "n_finite": "finite IS NOT NULL",
        "n_negative": "finite < 0",
    }
    profiles = (
        values.withColumn("finite", finite_or_null(col("raw")))
        .groupBy("position")
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            ),
            F.min("finite").alias("finite_min"),
            F.max("finite").alias("finite_max"),
        )
    )
    feature_names = local_table(
        values.sparkSession,
        enumerate(table.measure_names),
        "position int, feature string",
    )
    return (
        feature_names.join(profiles, "position", "left")
        .fillna(0, list(count_conditions))
        .drop("position")
    )


def get_dropped_flows(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return the raw flows rejected by cleaning, with their ``reason``."""
    return (
        validate_flows(raw, rules).where("reason IS NOT NULL").drop("clean_label", "ts")
    )


def get_dropped_sessions(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Return the raw sessions rejected by cleaning, with their ``reason``."""
    return (
        validate_sessions(raw, files)
        .where("reason IS NOT NULL")
        .drop("file_rank", "split", "start", "stop")
    )


def get_dropped_lines(
    captures: Captures, rules: CleaningRules = CAPTURE_RULES
) -> DataFrame:
    """Return the original bytes and rejection ``reason`` of each export line that produces no flow."""
    is_file_skipped = ~col("status").eqNullSafe(ADMITTED)
    reason = (
        when(is_file_skipped, "file")
        .when(col("line") == "", "empty")
        .otherwise(col("reason"))
    )
    validated = validate_flows(captures.all_lines(), rules).select(
        "row_id",
        "file_id",
        encode("line", ENCODING).alias("line_bytes"),
        reason.alias("reason"),
    )
    return validated.where("reason IS NOT NULL")


def write_quarantine(
    spark: SparkSession, dropped: Mapping[str, DataFrame], output_dir: str
) -> DataFrame:
    """Write each source's dropped rows to Parquet, and their counts by reason to ``counts.json``.

    Returns the ``source_table``, ``input_id`` and ``reason`` of every quarantined row.
    """

    def write_source(version_dir: str, source: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{version_dir}/{source}")
        written = read_parquet(spark, f"{version_dir}/{source}", schema=df.schema)
        return written.select(
            lit(source).alias("source_table"), col("row_id").alias("input_id"), "reason"
        )

    with Versions(spark, output_dir).writing() as version_dir:
        per_source = run_concurrently(
            spark,
            *(partial(write_source, version_dir, *item) for item in dropped.items()),
        )
        index = reduce(DataFrame.union, per_source)
        counts = [
            row.asDict()
            for row in sorted(index.groupBy("source_table", "reason").count().collect())
        ]
        write_json(spark, f"{version_dir}/counts.json", counts)
    for count in counts:
        log.info(
            "Set aside %(count)d rows of %(source_table)s, reason: %(reason)s", count
        )
    return index


def host_directory(datasets: Sequence[DataFrame]) -> DataFrame:
    """Build a lookup table from node id to host, with one row per address in the cleaned datasets."""
    tagged = (
        flows.select(
            "window_start",
            "src_ip",
            "dst_ip",
            lit(1 << dataset_idx).alias("dataset_bit"),
        )
        for dataset_idx, flows in enumerate(datasets)
    )
    hosts = (
        explode_endpoints(
            reduce(DataFrame.union, tagged), "window_start", "dataset_bit"
        )
        .groupBy("ip")
        .agg(
            node_id("ip").alias("node_id"),
            subnet_key("ip").alias("subnet_key"),
            bit_count(bit_or("dataset_bit")).alias("n_datasets"),
            expr("count_if(sent) AS n_sent"),
            expr("count_if(NOT sent) AS n_received"),
            F.min("window_start").alias("first_window"),
            F.max("window_start").alias("last_window"),
        )
    )
    return hosts.withColumn(
        "collides", F.count("*").over(Window.partitionBy("node_id")) > 1
    )
