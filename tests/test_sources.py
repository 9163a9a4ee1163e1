"""Tests for reading CSV files and for lossless round trips between tables and files."""

import csv
import gzip
import logging
import math
import random
import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from flowloom.cli import main
from flowloom.errors import InputError
from flowloom.operators.cleaning import EXPORT_RULES, clean_rows
from flowloom.operators.columns import FlowTable
from flowloom.queries.inputs import capture_tables, flow_recipe
from flowloom.runtime import staging
from flowloom.runtime.files import FileSystem, base_name
from flowloom.runtime.session import changed_settings
from flowloom.runtime.staging import local_table
from flowloom.sinks.dataset import Dataset
from flowloom.sources.captures import Captures
from flowloom.sources.exports import (
    CsvFormat,
    read_export,
    read_flow_export,
    read_session_folder,
)
from flowloom.sources.layout import (
    write_capture_files,
    write_csv_export,
    write_session_files,
)
from flowloom.sources.tables import load_table
from tests.exports import make_flow_lines, write_flow_export, write_session_folder
from tests.support import assert_same_table, collect_column, get_physical_plan

SMALL_FILE_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": "900",
    "spark.sql.files.openCostInBytes": "1",
}


def test_export_without_schema_infers_types_and_numbers_rows_in_file_order(
    spark, tmp_path
):
    with changed_settings(spark, SMALL_FILE_PARTITIONS_CONF):
        table = read_flow_export(
            spark,
            write_flow_export(
                tmp_path / "flows [1].csv", make_flow_lines(200, late_packets=0)
            ),
        )
    assert table.measure_names == ("Protocol", "Total Fwd Packet", "Flow Bytes/s")
    assert table.packet_column == "Total Fwd Packet"
    rows = sorted(table.rows.collect(), key=lambda row: row.row_id)
    assert [(row.row_id, row.src_port) for row in rows] == [
        (i + 1, 1020 + i % 8) for i in range(200)
    ]
    assert [row.measures[2] for row in rows[:5]] == [
        1000,
        math.inf,
        None,
        math.inf,
        2.5,
    ]
    assert rows[0].label == "Scan"


def test_schema_fields_are_matched_by_name(spark, tmp_path):
    path = write_flow_export(tmp_path / "flows.csv", make_flow_lines(3))
    base_ddl = "Label string, Timestamp string, src_ip string, `Dst IP` string"
    table = read_flow_export(
        spark, path, CsvFormat(StructType.fromDDL(f"{base_ddl}, Protocol int"))
    )
    assert table.rows.first().measures == [6]
    with pytest.raises(InputError, match="Jitter"):
        read_flow_export(
            spark, path, CsvFormat(StructType.fromDDL(f"{base_ddl}, Jitter double"))
        )


@pytest.mark.parametrize(
    "blocks", [{}, SMALL_FILE_PARTITIONS_CONF], ids=["one block", "many blocks"]
)
def test_quoted_and_multiline_fields_parse_regardless_of_file_partitioning(
    spark, tmp_path, blocks
):
    labels = ["plain", "p\r\nq", '"\n\n""\r\n,"', "\n", 'one "line"'] * 30 + [
        "many blocks\n" * 400
    ]
    # The unescaped quote and the truncated line are synthetic test cases.
    with open(tmp_path / "flows.csv", "w", newline="") as file:
        file.write(
            'Label,Src IP,Dst IP,Timestamp,Size (k.B)\r\n\r\n5" disk,a,b,t,-2\r\ncut,a,b,t,-1,"short\r\n'
        )
        csv.writer(file).writerows(
            [label, "a", label, "t", index] for index, label in enumerate(labels)
        )
    with changed_settings(spark, blocks):
        rows = (
            read_flow_export(spark, file.name)
            .rows.select("row_id", "label", "dst_ip", "measures")
            .collect()
        )
    well_formed_rows = [
        (index + 3, label, label, [index]) for index, label in enumerate(labels)
    ]
    assert sorted(rows) == [
        (1, '5" disk', "b", [-2]),
        (2, "cut", "b", [-1]),
        *well_formed_rows,
    ]


def test_part_files_are_merged_by_header_regardless_of_file_name(spark, tmp_path):
    (tmp_path / "10:00.csv.gz").write_bytes(
        gzip.compress(b"Src IP,Dst IP,Timestamp,Label,Size,size\na,b,t,x,1,2\n")
    )
    (tmp_path / "_b.csv").write_text(
        "size,LABEL,Label,Timestamp,Dst IP,Src IP\n4,5,y,t,d,c\n"
    )
    (tmp_path / "_SUCCESS").write_text("not a part")
    table = read_flow_export(spark, str(tmp_path))
    assert table.measure_names == ("Size", "size", "LABEL")
    assert sorted(
        table.rows.select("row_id", "src_ip", "dst_ip", "label", "measures").collect()
    ) == [
        (1, "a", "b", "x", [1, 2, None]),
        (2, "c", "d", "y", [None, 4, 5]),
    ]


def test_ingest_uses_custom_missing_values_and_time_formats(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "flowloom")
    lines = [
        "Src IP,Dst IP,Timestamp,Label,Size,Note",
        " a,?,10.03.2024 02:30:00.250,NA,NaN,1",
        "a,b,?,x,?,word",
    ]
    (tmp_path / "flows.csv").write_text("\n".join(lines))
    options = ["--missing", "?", "--time-format", "dd.MM.yyyy HH:mm:ss.SSS"]
    assert (
        main(["ingest", str(tmp_path / "flows.csv"), str(tmp_path / "out"), *options])
        == 0
    )
    ingested = Dataset.open(spark, str(tmp_path / "out"))
    (flow,) = ingested.table("flows").collect()
    assert flow.ts == datetime(2024, 3, 10, 2, 30, 0, 250_000) and math.isnan(flow.Size)
    assert (flow.src_ip, flow.dst_ip, flow.label, flow.Note) == ("a", "nan", "NA", "1")
    assert (
        ingested.table("rejected").collect(),
        ingested.table("dropped").collect(),
    ) == ([(2, "time")], [("time", 1)])
    assert "The column Note is read as text" in caplog.text


def test_csv_round_trip_preserves_flows(spark, odd_dir, either_plan):
    df = load_table(spark, odd_dir, "net_flows")
    assert_same_table(
        read_flow_export(spark, *write_csv_export(df)).rows,
        FlowTable.from_columns(df).rows,
    )


def test_csv_round_trip_preserves_arbitrary_text(spark, either_plan):
    rng, alphabet = random.Random(0), '""\\,\r\n\t \0#\'a\x1a\x85\u2028\ufeff\U0001f6f0'
    texts = [
        None,
        *("".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(3000)),
    ]
    df = local_table(
        spark,
        zip(range(len(texts)), texts, texts[::-1]),
        "row_id long, inner string, last string",
    )
    path, csv_format = write_csv_export(df)
    assert_same_table(read_export(spark, path, {}, csv_format), df)


def test_csv_round_trip_preserves_sessions(spark, odd_dir):
    listing, source_df = (
        load_table(spark, odd_dir, name) for name in ("session_files", "net_sessions")
    )
    sessions, _ = read_session_folder(spark, *write_session_files(listing, source_df))
    assert_same_table(
        sessions.drop("file_id"), source_df.where("file_id < 6").drop("file_id")
    )


def test_session_columns_are_matched_by_name_and_unused_files_are_not_opened(
    spark, tmp_path
):
    folder = Path(write_session_folder(tmp_path / "days"))
    (folder / "siteJun10.csv").write_text("Label,extra,source\nAttack,1.5,10.9.9.9\n")
    (folder / "siteJun15.csv").write_bytes(b"")
    sessions, _ = read_session_folder(spark, str(folder))
    assert sessions.count() == 26
    assert sessions.where("extra = 1.5").select(
        "label", "src_ip", "dst_ip"
    ).first() == ("Attack", "10.9.9.9", None)
    assert sessions.where("src_packets = 3").first().src_payload_text == 'line\n"3"'


def test_capture_files_are_written_byte_for_byte(spark, odd_dir):
    files, lines = capture_tables(spark, odd_dir)
    folder = Path(write_capture_files(files, lines).removeprefix("file:"))
    listing = FileSystem(spark, str(folder)).children(str(folder))
    assert [base_name(path) for path in listing] == collect_column(
        files, "file_name", by="file_name"
    )
    header = files.where("file_id = 0").first().header_bytes
    expected_lines = [
        header,
        *collect_column(lines.where("file_id = 0"), "line_bytes", by="line_id"),
        b"",
    ]
    assert (folder / "b day.csv").read_bytes() == b"\r\n".join(expected_lines)


def test_path_traversal_in_file_name_is_rejected(spark, odd_dir):
    files = local_table(
        spark,
        [(0, "../x.csv", b"Timestamp")],
        "file_id long, file_name string, header_bytes binary",
    )
    with pytest.raises(InputError, match="name of a file"):
        write_capture_files(files, load_table(spark, odd_dir, "capture_lines"))


def test_multi_partition_folder_read_matches_source_tables(spark, odd_dir):
    tables = capture_tables(spark, odd_dir)
    folder = write_capture_files(*tables)
    with changed_settings(spark, SMALL_FILE_PARTITIONS_CONF):
        from_files = Captures.from_folder(spark, folder)
    from_tables = Captures.from_tables(*tables).numbered()
    assert from_files.columns == from_tables.columns
    assert_same_table(
        *(
            captures.flow_table().rows.drop("row_id")
            for captures in (from_files, from_tables)
        )
    )


def test_folder_without_readable_export_raises(spark, tmp_path):
    with pytest.raises(InputError, match="no CSV file"):
        Captures.from_folder(spark, str(tmp_path))
    (tmp_path / "a.csv").write_text("Label\nx\n")
    with pytest.raises(InputError, match="Timestamp"):
        Captures.from_folder(spark, str(tmp_path)).flow_table()


def test_summary_query_prunes_unused_columns(spark, odd_dir):
    flows = clean_rows(
        FlowTable.from_columns(load_table(spark, odd_dir, "net_flows")).rows,
        EXPORT_RULES,
    )
    plan = (
        flows.groupBy("window_start", "label")
        .count()
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "ReadSchema: struct<time_text:string,label:string>" in plan
    assert plan.count("regexp_replace") == 1 and "Python" not in plan


def test_count_subnet_and_node_scans_prune_measures_column(spark, odd_dir, monkeypatch):
    scans = []
    original_materialize_with = staging.materialize_with

    def record_scans(df, **metrics):
        scans.extend(re.findall(r"FileScan parquet \[(.*?)\]", get_physical_plan(df)))
        return original_materialize_with(df, **metrics)

    monkeypatch.setattr(staging, "materialize_with", record_scans)
    staging.materialize(flow_recipe(spark, odd_dir).nodes())
    assert len(scans) == 3 and not any("measures" in columns for columns in scans)
