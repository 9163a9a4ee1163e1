"""Test the reports on a small set of synthetic flows against hand-computed expected values.

``net_flows`` has one window in each of the minutes 0 to 9, so minute 8 is val and minute 9 is test. Its train
packet counts have mean 2 and standard deviation 1. ``tunnel_flows`` has a 30-minute block and a 3-minute block.
"""

import math

import pytest

from flowloom.queries.catalog import discover_jobs
from tests.odd_tables import write_table
from tests.support import minute

A = "10.0.0.1"
B = "10.0.0.2"
C = "192.168.10.5"
D = "172.16.0.1"


def flow(offset, src_ip, dst_ip, label, packets=1.0, rtt=None):
    endpoints = {"src_ip": src_ip, "src_port": 5000, "dst_ip": dst_ip, "dst_port": 80}
    time_text = None if offset is None else str(minute(offset))
    return {
        **endpoints,
        "time_text": time_text,
        "total_fwd_packets": packets,
        "rtt_ms": rtt,
        "label": label,
    }


NET_FLOWS = [
    flow(0, A, B, "Benign", 1),
    flow(0.1, A, B, "Benign", 3),
    flow(0.25, C, A, "Scan", 1),
    flow(1, A, A, "Scan", 3),
    *(flow(offset, A, B, "Benign", 1 + 2 * (offset % 2)) for offset in range(2, 7)),
    flow(7, A, B, "Scan", 3),
    flow(8, A, B, "Scan", 5),
    flow(8, B, A, "Benign", 1),
    flow(9, D, A, "Worm", None),
    *(
        flow(None, A, B, "Benign", 2, rtt)
        for rtt in (math.nan, math.inf, -math.inf, -4, 7)
    ),
]
TUNNEL_FLOWS = [
    *[flow(0, A, B, "X")] * 49,
    flow(0, B, A, "X"),
    flow(0, C, A, "X"),
    *(flow(offset, A, B, "X") for offset in range(1, 30)),
    *(
        flow(offset, A, B, label)
        for offset, labels in ((30, "XXX"), (31, "XYY"), (32, "XXXXXYYYYYYY"))
        for label in labels
    ),
]
FEED_RECORDS = [(1, 1, flow(0, A, B, "X", 4))] * 2 + [
    (2, 90, flow(5, A, B, "X", 0)),
    (3, 61, flow(60, A, B, "X", math.inf)),
]
HEADERS = {
    "b.csv": " Source IP,Destination IP,Timestamp,Label,Tot Fwd Pkts,Len,Len",
    "a.csv": "Timestamp,Total Fwd Packets",
    "c.csv": "Label",
    "d.CSV": "Timestamp",
}
LINES = [(0, f"{A},{B},{minute(offset)},Benign,1,inf,N/A") for offset in range(10)] + [
    (0, ""),
    (0, ",,?,Lost,,,x"),
    (2, "X"),
]
SESSION_MINUTES = [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3), (4, 4), (5, 5)]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a function that runs a named job on the tables above and returns its filtered, sorted rows."""

    def make_session(file_id, offset):
        times = {"start_text": str(minute(offset)), "stop_text": str(minute(offset))}
        return {
            "file_id": file_id,
            "src_ip": A,
            "src_port": 1,
            "dst_ip": B,
            **times,
            "label": "Normal",
        }

    def add_ids(id_column, rows):
        return [{id_column: index, **row} for index, row in enumerate(rows)]

    capture_files = [
        {"file_name": name, "header_bytes": header.encode()}
        for name, header in HEADERS.items()
    ]
    tables = {
        "net_flows": add_ids("row_id", NET_FLOWS),
        "tunnel_flows": add_ids("row_id", TUNNEL_FLOWS),
        "flow_feed": [
            {"record_id": record_id, "exported_at": minute(offset), **row}
            for record_id, offset, row in FEED_RECORDS
        ],
        "capture_files": add_ids("file_id", capture_files),
        "capture_lines": add_ids(
            "line_id",
            (
                {"file_id": file_id, "line_bytes": line.encode()}
                for file_id, line in LINES
            ),
        ),
        "session_files": add_ids(
            "file_id", ({"file_name": f"Jun{day}.csv"} for day in range(1, 7))
        ),
        "net_sessions": add_ids(
            "row_id", (make_session(*row) for row in SESSION_MINUTES)
        ),
    }
    data_dir = tmp_path_factory.mktemp("worked")
    for name, rows in tables.items():
        write_table(data_dir, name, rows)
    return lambda job_name, condition="true": sorted(
        map(
            tuple,
            discover_jobs()[job_name](spark, str(data_dir)).where(condition).collect(),
        )
    )


def test_capture_file_admission(run):
    assert run("admit_capture_files") == [
        ("a.csv", "admitted", ["Timestamp", "Total Fwd Packets"], 0),
        (
            "b.csv",
            "admitted",
            ["Src IP", "Dst IP", "Timestamp", "Label", "Tot Fwd Pkts", "Len", "Len.1"],
            11,
        ),
        ("c.csv", "no_timestamp", ["Label"], 1),
        ("d.CSV", "not_csv", None, 0),
    ]


def test_infers_merged_capture_schema(run):
    assert sorted(run("infer_capture_schema"), key=lambda row: row[1]) == [
        ("Timestamp", 0, 2, 11, False, None, False),
        ("Total Fwd Packets", 1, 1, 0, True, 0, True),
        ("Src IP", 2, 1, 10, False, None, False),
        ("Dst IP", 3, 1, 10, False, None, False),
        ("Label", 4, 1, 11, False, None, False),
        ("Tot Fwd Pkts", 5, 1, 10, True, 1, False),
        ("Len", 6, 1, 10, True, 2, False),
        ("Len.1", 7, 1, 1, False, None, False),
    ]


def test_class_counts_are_zero_filled_and_reset_per_block(run):
    first_block = [
        row
        for offset in range(30)
        for row in (
            (offset, 0, 0, 1 if offset else 51, 51 + offset),
            (offset, 1, 0, 0, 0),
        )
    ]
    second_block = [
        (30, 0, 1, 3, 3),
        (30, 1, 1, 0, 0),
        (31, 0, 1, 1, 4),
        (31, 1, 1, 2, 2),
    ]
    second_block += [(32, 0, 1, 5, 9), (32, 1, 1, 7, 9)]
    assert run("window_class_counts") == [
        (minute(offset), *rest) for offset, *rest in first_block + second_block
    ]


def test_rarity_scores_equal_to_twelve_decimals_are_tied(run):
    """In floating point, minute 31's score (0.1 + 0.2) exceeds minute 30's (0.3)."""
    ranks = [
        (0, 0, 51 / 81, 1),
        *((offset, 0, 1 / 81, offset + 1) for offset in range(1, 30)),
    ]
    ranks += [(30, 1, 0.3, 2), (31, 1, 0.3, 3), (32, 1, 1.2, 1)]
    expected = [
        (minute(offset), block, pytest.approx(score), priority)
        for offset, block, score, priority in ranks
    ]
    assert run("rank_windows_by_rarity") == expected


def test_hub_hosts_require_more_than_fifty_flows(run):
    assert run("hub_hosts") == [(minute(0), A, 112830761024292518, 2, 49, 2)]


def test_host_lookup_aggregates_all_four_sources(run):
    assert run("host_directory", f"ip != '{D}'") == [
        (
            A,
            112830761024292518,
            "10.0.0",
            4,
            10 + 96 + 10 + 7,
            4 + 2,
            minute(0),
            minute(32),
            False,
        ),
        (
            B,
            687411199077366421,
            "10.0.0",
            4,
            1 + 1,
            9 + 96 + 10 + 7,
            minute(0),
            minute(32),
            False,
        ),
        (C, 350067753169263337, "192.168.10", 2, 2, 0, minute(0), minute(0), False),
    ]


def test_snapshot_profile(run):
    assert run("snapshot_profile") == [
        (minute(0), "train", 3, 3, 2, 0, 2, 3, A, 0),
        (minute(1), "train", 1, 1, 1, 1, 1, 2, A, 0),
        *((minute(offset), "train", 2, 1, 1, 0, 1, 1, A, 0) for offset in range(2, 8)),
        (minute(8), "val", 2, 2, 2, 0, 2, 2, A, 0),
        (minute(9), "test", 2, 1, 1, 0, 1, 1, A, 0),
    ]


def test_host_timeline_skips_inactive_windows_and_resets_per_split(run):
    assert run("host_timeline", f"ip = '{B}'") == [
        (minute(0), B, "train", 0, 2, None, None, None, None, 0),
        (minute(2), B, "train", 2, 1, 0, 2, 120, -1, 1),
        *(
            (minute(offset), B, "train", offset, 1, offset - 1, 1, 60, 0, offset - 1)
            for offset in range(3, 8)
        ),
        (minute(8), B, "val", 0, 1, None, None, None, None, 0),
    ]


def test_traffic_between_subnets(run):
    assert run("subnet_traffic") == [
        ("test", 0, 1, 1, 1, 1, "Worm"),
        ("train", 1, 1, 9, 2, 8, "Benign"),
        ("train", 2, 1, 1, 1, 1, "Scan"),
        ("val", 1, 1, 2, 2, 1, "Benign"),
    ]


def test_measure_profile_includes_dropped_rows(run):
    assert run("measure_profile") == [
        ("net_flows", "rtt_ms", 13, 1, 1, 1, 2, 1, -4, 7),
        ("net_flows", "total_fwd_packets", 1, 0, 0, 0, 17, 0, 1, 5),
        ("tunnel_flows", "rtt_ms", 98, 0, 0, 0, 0, 0, None, None),
        ("tunnel_flows", "total_fwd_packets", 0, 0, 0, 0, 98, 0, 1, 1),
    ]


def test_causality_audit_detects_out_of_order_and_shared_windows(run):
    expected = [
        ("chronological", "test", 1, 9, 9, 0, 0, 0),
        ("chronological", "train", 8, 0, 7, 0, 0, 0),
        ("chronological", "val", 1, 8, 8, 0, 0, 0),
        ("coverage", "test", 1, 31, 31, 1, 3, 0),
        ("coverage", "train", 1, 30, 30, 0, 0, 0),
        ("coverage", "val", 1, 32, 32, 0, 0, 0),
        ("file_split", "test", 1, 5, 5, 0, 0, 0),
        ("file_split", "train", 4, 0, 3, 0, 0, 0),
        ("file_split", "val", 1, 4, 4, 0, 0, 0),
        ("file_split_initial", "test", 1, 5, 5, 0, 0, 0),
        ("file_split_initial", "train", 4, 0, 3, 0, 0, 0),
        ("file_split_initial", "val", 2, 3, 4, 1, 1, 1),
    ]
    assert run("split_causality_audit") == [
        (*row[:3], minute(row[3]), minute(row[4]), *row[5:]) for row in expected
    ]


def test_stratified_report_includes_classes_without_flows(run):
    window_by_split = {
        split: window for window, _, split, *_ in run("split_stratified")
    }
    assert run("stratified_split_report") == [
        (
            "test",
            0,
            "Benign",
            10,
            1,
            1,
            window_by_split["test"] < window_by_split["train"],
        ),
        ("test", 1, "Lost", 0, 0, 0, 0),
        ("train", 0, "Benign", 10, 8, 8, 0),
        ("train", 1, "Lost", 0, 0, 0, 0),
        (
            "val",
            0,
            "Benign",
            10,
            1,
            1,
            window_by_split["val"] < window_by_split["train"],
        ),
        ("val", 1, "Lost", 0, 0, 0, 0),
    ]


def test_only_coverage_split_has_both_classes_in_val(run):
    assert [
        (method, *rest)
        for method, _, *rest in run("compare_split_methods", "block_id = 1")
    ] == [
        ("chronological", "test", "X", 5, 1, False),
        ("chronological", "test", "Y", 7, 1, False),
        ("chronological", "train", "X", 4, 2, True),
        ("chronological", "train", "Y", 2, 1, True),
        ("chronological", "val", "X", 0, 0, False),
        ("chronological", "val", "Y", 0, 0, False),
        ("coverage", "test", "X", 1, 1, False),
        ("coverage", "test", "Y", 2, 1, False),
        ("coverage", "train", "X", 3, 1, True),
        ("coverage", "train", "Y", 0, 0, False),
        ("coverage", "val", "X", 5, 1, False),
        ("coverage", "val", "Y", 7, 1, False),
    ]


def test_counts_values_unseen_in_train(run):
    assert run("unseen_in_train") == [
        ("test", "class", 1, 1, 1, 1),
        ("test", "host", 2, 1, 1, 1),
        ("test", "pair", 1, 1, 1, 1),
        ("test", "subnet", 2, 1, 1, 1),
        ("val", "class", 2, 0, 2, 0),
        ("val", "host", 2, 0, 2, 0),
        ("val", "pair", 2, 1, 2, 1),
        ("val", "subnet", 1, 0, 2, 0),
    ]


def test_feature_drift_zero_fills_missing_values_before_scaling(run):
    rows = run("feature_drift", "feature = 'total_fwd_packets'")
    assert [row[0] for row in rows] == ["test", "val"]
    assert [row[2:] for row in rows] == [
        pytest.approx((1, -2, 0, 1, 0)),
        pytest.approx((2, 1, 2, 0, 1)),
    ]


def test_hourly_drift_deduplicates_and_groups_late_records_by_event_time(run):
    rows = run("stream_feature_drift", "feature = 'total_fwd_packets'")
    assert [row[0] for row in rows] == [minute(0), minute(60)]
    assert [row[2:] for row in rows] == [
        pytest.approx((2, 0, 2)),
        pytest.approx((1, -2, 0)),
    ]


def test_attack_episode_ends_at_window_without_the_attack(run):
    assert run("attack_episodes") == [
        ("Scan", minute(0), minute(1), 2, 2, 2, 1, False),
        ("Scan", minute(7), minute(8), 2, 2, 1, 1, True),
        ("Worm", minute(9), minute(9), 1, 1, 1, 1, False),
    ]


def test_window_width_sweep(run):
    by_minute = [
        ("test", 1, 1, 2, 2, 1, 1),
        ("train", 8, 10, 16, 3, 3, 2),
        ("val", 1, 2, 2, 2, 2, 2),
    ]
    assert run("window_width_sweep") == [
        (10, "test", 2, 3, 4, 2, 2, 3),
        (10, "train", 8, 9, 15, 2, 2, 2),
        (10, "val", 1, 1, 2, 2, 1, 1),
        *((width, *row) for width in (20, 60) for row in by_minute),
        (300, "test", 1, 6, 3, 3, 6, 3),
        (300, "train", 1, 7, 3, 3, 7, 2),
    ]


def test_heavy_hitter_hosts(run):
    counts = [
        ("dst", A, 4),
        ("dst", B, 9),
        ("src", A, 10),
        ("src", B, 1),
        ("src", D, 1),
        ("src", C, 1),
    ]
    assert run("approx_heavy_hosts") == [(*row, 13) for row in counts]


def test_propagates_node_features_with_two_rounds_of_averaging(run):
    rows = run("propagate_node_features")
    assert {row[1]: row[5] for row in rows[:3]} == pytest.approx(
        {A: -5 / 18, B: -1 / 6, C: -5 / 12}
    )
    assert rows[1][2] == pytest.approx(5 / 12 * math.log(6))
    assert rows[3][2:] == pytest.approx((math.log(2), math.log(2), 0, 1))
