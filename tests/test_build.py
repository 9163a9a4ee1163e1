"""End-to-end tests for the dataset jobs: outputs, reruns, resuming and the CLI."""

import json
import logging
import os
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from flowloom.cli import main
from flowloom.errors import InputError, StorageError
from flowloom.operators.scaling import Scaler
from flowloom.plans.build import OUTPUTS, build_chronological_dataset
from flowloom.queries.datasets import compare_dataset_builds
from flowloom.queries.definitions import get_job_sql
from flowloom.sinks import dataset as dataset_module
from flowloom.sinks.dataset import Dataset
from tests.exports import make_flow_lines, write_flow_export, write_session_folder
from tests.support import assert_same_table, collect_column, get_file_mtimes, run_sql

TABLES = [name for name in OUTPUTS if name != "state"]


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    return write_flow_export(
        tmp_path_factory.mktemp("export") / "flows.csv", make_flow_lines()
    )


@pytest.fixture(scope="module")
def built(spark, export, tmp_path_factory):
    return build_chronological_dataset(
        spark, export, str(tmp_path_factory.mktemp("built"))
    )


def test_build_reports_class_counts_and_feature_names(built):
    assert (
        built.feature_names()
        == built.state().scaler.names
        == ["Protocol", "Total Fwd Packet", "Flow Bytes/s"]
    )
    assert sorted(
        built.table("report")
        .select("split", "label", "n_edges", "n_snapshots")
        .collect()
    ) == [
        ("test", "Benign", 5, 2),
        ("test", "Scan", 1, 2),
        ("train", "Benign", 36, 16),
        ("train", "Scan", 12, 16),
        ("val", "Benign", 4, 2),
        ("val", "Scan", 2, 2),
    ]


@pytest.mark.parametrize(
    "name, order",
    [
        ("flat", ["ts", "position"]),
        ("nodes", ["snapshot_idx", "node_idx"]),
        ("edges", ["snapshot_idx", "edge_idx"]),
    ],
)
def test_split_partition_files_are_sorted_and_independently_readable(
    built, name, order
):
    files = sorted(
        Path(built.folder.removeprefix("file:")).glob(
            f"{name}/*/rows/split=train/*.parquet"
        )
    )
    keys = [
        tuple(row.values())
        for path in files
        for row in pq.read_table(path, columns=order).to_pylist()
    ]
    assert len(keys) >= 48 and keys == sorted(keys)


def test_rerun_overwrites_dataset_without_leaking_held_out_measures_into_train(
    spark, export, built, tmp_path
):
    output = str(tmp_path / "out")
    build_chronological_dataset(spark, export, output)
    modified_export = write_flow_export(
        tmp_path / "flows.csv", make_flow_lines(late_packets=10**6)
    )

    build_chronological_dataset(spark, modified_export, output, only=["flat"])
    assert_same_table(Dataset.open(spark, output).table("flat"), built.table("flat"))

    build_chronological_dataset(spark, modified_export, output, resume=True)
    edges_df = Dataset.open(spark, output).table("edges")
    assert (edges_df.count(), edges_df.where("edge_attr[1] > 1000").count()) == (60, 12)
    assert_same_table(
        edges_df.where("split = 'train'"), built.table("edges").where("split = 'train'")
    )


def test_interrupted_build_resumes_without_recomputing_completed_outputs(
    spark, export, built, tmp_path, monkeypatch
):
    write_by_split = dataset_module.write_by_split

    def fail_during_edges_write(df, path, order):
        if "edge_idx" not in order:
            return write_by_split(df, path, order)
        write_by_split(df.where("split = 'val'"), path, order)
        raise OSError("the cluster went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(dataset_module, "write_by_split", fail_during_edges_write)
        build_chronological_dataset(spark, export, str(tmp_path))
    with pytest.raises(StorageError, match="Nothing complete"):
        Dataset.open(spark, str(tmp_path))
    interrupted_mtimes = get_file_mtimes(tmp_path)

    monkeypatch.setattr(Scaler, "fit", None)
    resumed = build_chronological_dataset(spark, export, str(tmp_path), resume=True)
    resumed_mtimes = get_file_mtimes(tmp_path)
    assert interrupted_mtimes.items() <= resumed_mtimes.items()
    assert all(
        "edges" in path.parts or "_COMPLETE" in path.name
        for path in resumed_mtimes.keys() - interrupted_mtimes.keys()
    )
    for name in TABLES:
        assert_same_table(resumed.table(name), built.table(name))

    build_chronological_dataset(spark, export, str(tmp_path), resume=True)
    assert get_file_mtimes(tmp_path) == resumed_mtimes
    with pytest.raises(InputError, match="cannot be resumed"):
        build_chronological_dataset(
            spark, export, str(tmp_path), resume=True, cuts=(0.5, 0.75)
        )


@pytest.mark.parametrize(
    "damaged, fault",
    [("flat", "flat rows do not match"), ("nodes", "edges do not match nodes")],
)
def test_verify_detects_missing_row(spark, built, tmp_path, damaged, fault):
    corrupt_dataset = Dataset(spark, str(tmp_path))
    for name in ("flat", "nodes", "edges"):
        corrupt_dataset.write(
            name, built.table(name).offset(1) if name == damaged else built.table(name)
        )
    with pytest.raises(StorageError, match=fault):
        corrupt_dataset.verify()


def test_verify_detects_value_mismatch_between_flat_row_and_edge(
    spark, built, tmp_path
):
    corrupt_dataset = Dataset(spark, str(tmp_path))
    corrupt_features = expr("IF(row_id = 7, reverse(features), features)")
    corrupt_dataset.write(
        "flat", built.table("flat").withColumn("features", corrupt_features)
    )
    for name in ("nodes", "edges"):
        corrupt_dataset.write(name, built.table(name))
    with pytest.raises(StorageError, match="'values_differ': True"):
        corrupt_dataset.verify()


def test_resume_rejects_modified_input_of_same_size(spark, tmp_path):
    export = write_flow_export(tmp_path / "flows.csv", make_flow_lines(late_packets=5))
    output = str(tmp_path / "out")
    os.utime(export, (0, 0))
    build_chronological_dataset(spark, export, output, only=[])
    write_flow_export(tmp_path / "flows.csv", make_flow_lines(late_packets=9))
    with pytest.raises(InputError, match="cannot be resumed"):
        build_chronological_dataset(spark, export, output, resume=True)


def test_cli_accepts_extra_time_formats_counts_dropped_rows_and_compares_builds(
    spark, built, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "flowloom")
    times_and_labels = [
        (f"2024-06-13T01:{minute:02d}:00", "Attack") for minute in range(5)
    ] + [("soon", "Scan"), ("", " ")]
    extra_lines = [
        f"x,10.0.0.1,80,10.1.0.0,{time},6,1,1,n,{label},0"
        for time, label in times_and_labels
    ]
    export = write_flow_export(tmp_path / "flows.csv", make_flow_lines() + extra_lines)
    output = str(tmp_path / "out")
    assert (
        main(
            ["chronological", export, output, "--time-format", "yyyy-MM-dd'T'HH:mm:ss"]
        )
        == 0
    )
    assert sorted(Dataset.open(spark, output).table("dropped").collect()) == [
        ("label", 1),
        ("time", 1),
    ]

    assert (
        main(
            [
                "compare",
                str(Path(built.folder).parent),
                output,
                str(tmp_path / "changes"),
            ]
        )
        == 0
    )
    changes_dir = tmp_path / "changes" / "v000001"
    assert json.loads((changes_dir / "summary.json").read_text()) == {
        "n_held_out_now_in_train": 12,
        "n_lost": 0,
    }
    windows = sorted(spark.read.parquet(str(changes_dir / "windows")).collect())
    existing_windows = [
        (split, "train", 3, 3, 3, 0)
        for split in ["train"] * 16 + ["val"] * 2 + ["test"] * 2
    ]
    new_windows = [(None, split, 0, 1, 0, 0) for split in ["val"] * 2 + ["test"] * 3]
    assert [window[1:7] for window in windows] == existing_windows + new_windows
    assert [bool(window.max_shift) for window in windows] == [True] * 20 + [False] * 5


def test_rebuild_with_feed_matches_full_build_of_concatenated_tables(
    spark, odd_dir, tmp_path
):
    union_sql = """
        SELECT * EXCLUDE (record_id, exported_at) REPLACE (coalesce(row_id, (1::BIGINT << 62) + record_id) AS row_id)
        FROM (FROM net_flows UNION ALL BY NAME SELECT DISTINCT * FROM flow_feed)"""
    pq.write_table(run_sql(union_sql, odd_dir), tmp_path / "net_flows.parquet")
    edges_sql = get_job_sql("chronological_dataset")
    flat_sql = get_job_sql("export_flat_matrix")
    flows_sql = f"SELECT edges.*, features FROM ({edges_sql}) edges JOIN ({flat_sql}) USING (row_id)"
    changes_sql = """
        SELECT b.window_start, max(a.split) AS old_split, max(b.split) AS new_split,
               count(a.split) AS n_old_edges, count(*) AS n_new_edges,
               count(*) FILTER (a.label_id != b.label_id) AS n_label_changed,
               count(*) FILTER (a.src_subnet_id != b.src_subnet_id OR a.dst_subnet_id != b.dst_subnet_id)
                   AS n_subnet_changed,
               max(list_max([abs(x - b.features[i]) FOR x, i IN a.features])) AS max_shift
        FROM b LEFT JOIN a USING (row_id) GROUP BY b.window_start"""
    with duckdb.connect() as connection:
        connection.register("a", run_sql(flows_sql, odd_dir)).register(
            "b", run_sql(flows_sql, str(tmp_path))
        )
        assert_same_table(
            compare_dataset_builds(spark, odd_dir),
            connection.sql(changes_sql).to_arrow_table(),
        )


def test_single_window_raises_empty_train_split_error(spark, tmp_path):
    export = write_flow_export(tmp_path / "one.csv", make_flow_lines(3))
    with pytest.raises(InputError, match="train split is empty"):
        build_chronological_dataset(spark, export, str(tmp_path / "out"))


def test_cli_builds_packs_and_verifies(spark, export, tmp_path, caplog):
    caplog.set_level(logging.INFO, "flowloom")
    for command in (
        ["coverage", export],
        ["pack"],
        ["pack", "--edges-per-part", "2"],
        ["verify"],
    ):
        assert main([*command, str(tmp_path)]) == 0
    assert "final train, 16 snapshots" in caplog.text
    packed_df = Dataset.open(spark, str(tmp_path)).table("packed")
    assert (packed_df.count(), len(packed_df.first().x[0])) == (20, 5)
    assert Dataset.open(spark, str(tmp_path)).table("parts").count() == 40


def test_applying_saved_state_reproduces_build_edges(
    spark, export, built, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "flowloom")
    assert main(["apply", str(Path(built.folder).parent), export, str(tmp_path)]) == 0
    edges_df = (
        Dataset.open(spark, str(tmp_path))
        .table("edges")
        .withColumnRenamed("record_id", "row_id")
    )
    assert_same_table(edges_df, built.table("edges").select(edges_df.columns))


def test_cli_builds_from_capture_directory(spark, export, tmp_path, caplog):
    caplog.set_level(logging.INFO, "flowloom")
    assert (
        main(["stratified", str(Path(export).parent), str(tmp_path), "--seed", "7"])
        == 0
    )
    edges_df = Dataset.open(spark, str(tmp_path)).table("edges")
    assert collect_column(edges_df, "record_no", by="record_no") == list(range(1, 61))


def test_cli_builds_from_session_files_and_adjusts_val_boundary(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "flowloom")
    output = str(tmp_path / "out")
    assert (
        main(
            ["file-split", write_session_folder(tmp_path / "few", range(9, 14)), output]
        )
        == 1
    )
    assert "at least 6 CSV files, found 5" in caplog.text

    sessions_dir = write_session_folder(tmp_path / "days")
    assert (
        main(
            [
                "file-split",
                sessions_dir,
                output,
                "--refit",
                "--time-format",
                "d.M.yyyy H:mm",
            ]
        )
        == 0
    )
    assert "it now starts at 2010-06-12 09:00:00" in caplog.text
    dataset = Dataset.open(spark, output)
    val_attacks_df = dataset.table("report").where("split = 'val' AND label = 'Attack'")
    assert collect_column(val_attacks_df, "n_edges", by="stage") == [5, 0]
    assert dataset.feature_names() == [
        *(
            "totalSourceBytes",
            "src_payload_text",
            "direction",
            "protocol_name",
            "duration_minutes",
        ),
        *("src_flags_S,A", "dst_flags_A", "src_payload_length"),
    ]
    assert dataset.state().scaler.features[0].train_max == 114
    assert dataset.table("edges").first().edge_attr[1] == 2

    seventh_day_file = tmp_path / "days" / "siteJun15.csv"
    seventh_day_file.write_text(
        seventh_day_file.read_text().replace("6/15/2010", "15.6.2010")
    )
    assert main(["apply", output, str(seventh_day_file), str(tmp_path / "later")]) == 0
    assert Dataset.open(spark, str(tmp_path / "later")).table("edges").count() == 5


def test_cli_runs_predefined_job(spark, odd_dir, tmp_path, caplog):
    caplog.set_level(logging.INFO, "flowloom")
    assert (
        main(["job", "split_by_file", odd_dir, "--output", str(tmp_path / "files")])
        == 0
    )
    assert (
        spark.read.parquet(str(tmp_path / "files")).where("split = 'train'").count()
        == 4
    )
