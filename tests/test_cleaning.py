"""Tests for the cleaning rules of the three flow export types. The invalid rows are synthetic test data."""

import pytest

from flowloom.analytics.inputs import get_dropped_flows
from flowloom.errors import InputError
from flowloom.operators.cleaning import (
    CAPTURE_RULES,
    EXPORT_RULES,
    TUNNEL_RULES,
    CleanFlows,
)
from flowloom.operators.columns import FlowTable
from flowloom.runtime.staging import local_table
from tests.support import collect_column

TIMESTAMP = "1/1/2024 0:00"
RAW_ROWS = [
    (0, " b ", TIMESTAMP, "h"),
    (1, "B", TIMESTAMP, "h"),
    (2, " ", TIMESTAMP, "h"),
    (3, None, TIMESTAMP, "h"),
    (4, "NONE", TIMESTAMP, "h"),
    (5, "mistimed", "later", "h"),
    (6, "untimed", None, "h"),
    (7, "a", TIMESTAMP, None),
    (8, "", None, None),
]
EXPECTED_DROP_REASONS = {
    2: "label",
    3: "label",
    4: "label",
    5: "time",
    6: "time",
    8: "label",
}


@pytest.fixture
def raw(spark):
    df = local_table(
        spark, RAW_ROWS, "row_id long, label string, time_text string, src_ip string"
    )
    return df.selectExpr("*", "'g' AS dst_ip", "CAST(NULL AS LONG) AS src_port")


@pytest.mark.parametrize("stage", [False, True])
@pytest.mark.parametrize(
    "rules, classes, reasons",
    [
        (
            EXPORT_RULES,
            "B NONE a b mistimed nan",
            {2: "label", 5: "time", 6: "time", 8: "label"},
        ),
        (TUNNEL_RULES, "B a b mistimed", EXPECTED_DROP_REASONS),
        (
            CAPTURE_RULES,
            "B a b mistimed untimed",
            EXPECTED_DROP_REASONS | {7: "address"},
        ),
    ],
)
def test_every_row_is_kept_or_has_a_drop_reason(raw, rules, classes, reasons, stage):
    clean_flows = CleanFlows(raw, rules, stage=stage)
    assert (
        collect_column(clean_flows.classes, "label", by="label_id") == classes.split()
    )
    assert {
        row.row_id: row.reason for row in get_dropped_flows(raw, rules).collect()
    } == reasons
    assert collect_column(clean_flows.labelled, "row_id", by="row_id") == [
        row_id for row_id, *_ in RAW_ROWS if row_id not in reasons
    ]
    assert clean_flows.classes.where("label = 'mistimed'").first().n_flows == 0


def test_dropped_rows_preserve_raw_values(raw):
    dropped_df = get_dropped_flows(raw, EXPORT_RULES)
    assert dropped_df.columns == [*raw.columns, "reason"]
    assert dropped_df.where("row_id = 2").first().label == " "


def test_measures_are_inferred_from_non_reserved_numeric_columns(raw):
    extra_columns = (
        "6 AS Protocol",
        "'x' AS note",
        "2D AS `Fwd Packets`",
        "3D AS `Tot Fwd Pkts`",
    )
    table = FlowTable.from_columns(raw.selectExpr("*", *extra_columns))
    assert table.measure_names == ("Protocol", "Fwd Packets", "Tot Fwd Pkts")
    assert table.rows.select("packets", "measures").first() == (3, [6, 2, 3])
    assert table.with_measures(["Tot Fwd Pkts", "Protocol"]).rows.first().measures == [
        3,
        6,
    ]
    with pytest.raises(InputError, match="saved features: Bytes"):
        table.with_measures(["Bytes"])


def test_missing_port_and_packet_columns_default_to_zero(raw):
    assert FlowTable.from_columns(raw.drop("src_port")).rows.select(
        "src_port", "packets"
    ).first() == (0, 0)
    with pytest.raises(InputError, match="time_text"):
        FlowTable.from_columns(raw.drop("time_text"))
