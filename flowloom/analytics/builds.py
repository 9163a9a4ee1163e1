"""Compare two builds of a dataset to check whether a model trained on the old one is still valid."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    zip_with,
)

from flowloom.errors import InputError
from flowloom.names import COLLECTION, IDENTITY, TRAIN
from flowloom.runtime.files import write_json
from flowloom.runtime.staging import materialize_with
from flowloom.sinks.dataset import Dataset
from flowloom.sinks.versions import Versions

log = logging.getLogger(__name__)


def compare_builds(old: Dataset, new: Dataset, output_dir: str) -> DataFrame:
    """Return each window's split and edge count in both builds, and its label, subnet and feature changes.

    The result is written as a new version under ``output_dir``. An accompanying ``summary.json`` counts the
    previously held-out flows that are now in train, and the flows missing from the new build.
    """
    if old.feature_names() != new.feature_names():
        raise InputError("Builds with different features cannot be compared")
    subnet_cols = [
        name
        for name in ("src_subnet_id", "dst_subnet_id")
        if name in old.table("edges").columns
    ]
    if not subnet_cols:
        raise InputError(
            "Only datasets of flows can be compared, since a window of sessions may lie in two splits"
        )

    def count_changed(*names: str) -> Column:
        return count_if(
            expr(" OR ".join(f"old.{name} != new.{name}" for name in names))
        )

    edges_by_window = _join_builds(
        old, new, "edges", "split", "label_id", *subnet_cols
    ).groupBy("window_start")
    counts = edges_by_window.agg(
        F.max("old.split").alias("old_split"),
        F.max("new.split").alias("new_split"),
        count("old").alias("n_old_edges"),
        count("new").alias("n_new_edges"),
        count_changed("label_id").alias("n_label_changed"),
        count_changed(*subnet_cols).alias("n_subnet_changed"),
        count_if(isnull("new")).alias("n_lost"),
        count_if((col("old.split") != TRAIN) & (col("new.split") == TRAIN)).alias(
            "n_held_out_now_in_train"
        ),
    )
    shift = array_max(
        zip_with(
            "old.features", "new.features", lambda before, after: F.abs(after - before)
        )
    )
    shifts = (
        _join_builds(old, new, "flat", "features")
        .groupBy("window_start")
        .agg(F.max(shift).alias("max_shift"))
    )
    metrics = {name: F.sum(name) for name in ("n_held_out_now_in_train", "n_lost")}
    windows, summary = materialize_with(counts.join(shifts, "window_start"), **metrics)
    windows = windows.drop(*metrics)
    with Versions(old.spark, output_dir).writing() as version_dir:
        windows.write.parquet(f"{version_dir}/windows")
        write_json(old.spark, f"{version_dir}/summary.json", summary)
    log.info(
        "%(n_held_out_now_in_train)d held-out flows are now in train, and %(n_lost)d flows are gone",
        summary,
    )
    return windows


def _join_builds(old: Dataset, new: Dataset, table: str, *columns: str) -> DataFrame:
    """Full outer join with ``columns`` as ``old`` and ``new`` structs. The join key is unique, so there is no skew."""

    def prepare_join_side(dataset: Dataset, alias: str) -> DataFrame:
        df = dataset.table(table)
        df = df if COLLECTION in df.columns else df.withColumn(COLLECTION, lit(0))
        key_cols = [column for column in IDENTITY if column in df.columns]
        return df.select("window_start", *key_cols, struct(*columns).alias(alias))

    old_df = prepare_join_side(old, "old")
    new_df = prepare_join_side(new, "new")
    return old_df.join(new_df, old_df.columns[:-1], "full")
