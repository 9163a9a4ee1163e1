"""Scaling, pruning and encoding are fitted on the train split and only applied to the other splits."""

import math

import pytest
from pyspark.sql.functions import lit

from flowloom.errors import InputError
from flowloom.operators.encoding import ColumnCompleteness, SessionEncoder
from flowloom.operators.scaling import Scaler
from flowloom.plans.state import SessionState, prepare_session_endpoints
from flowloom.runtime.staging import local_table
from flowloom.sinks.state import load_state, save_state
from tests.support import assert_same_table, collect_column

INF = math.inf


def fit_and_scale(spark, train, val=(), **options):
    """Fit a scaler on one measure and return its fitted parameters and the scaled train and val values."""
    values = [("train", value) for value in train] + [("val", value) for value in val]
    rows = [(index, split, [value]) for index, (split, value) in enumerate(values)]
    df = local_table(spark, rows, "place int, split string, measures array<double>")
    scaler = Scaler.fit(df.where("split = 'train'"), ["x"], **options)
    return scaler.features[0], [
        features[0]
        for features in collect_column(scaler.transform(df), "features", by="place")
    ]


def invert_standardisation(feature, scaled):
    return [value * feature.scale + feature.mean for value in scaled]


def test_standardisation_uses_train_population_stddev(spark):
    _, scaled = fit_and_scale(spark, [1, 2, 3], [4])
    assert scaled == pytest.approx([-1.224745, 0, 1.224745, 2.449490], abs=1e-6)


@pytest.mark.parametrize("constant", [7.0, 0.1, 12345.678])
def test_constant_measure_scales_to_exactly_zero(spark, constant):
    feature, scaled = fit_and_scale(spark, [constant] * 999)
    assert feature.scale == 1 and set(scaled) == {0}


def test_missing_and_infinite_values_are_imputed_with_zero(spark):
    feature, scaled = fit_and_scale(spark, [5, None, math.nan, INF, -INF], [INF])
    assert invert_standardisation(feature, scaled) == pytest.approx([5, 0, 0, 0, 0, 0])
    assert (feature.train_max, feature.mean, feature.scale) == pytest.approx((5, 1, 2))


def test_log_transform_applies_only_when_signed_train_max_exceeds_100(spark):
    assert not fit_and_scale(spark, [-500, 100], [1e9])[0].logged
    feature, scaled = fit_and_scale(spark, [-1, 101])
    assert invert_standardisation(feature, scaled) == pytest.approx(
        [0.693147, 4.624973], abs=1e-6
    )


def test_clamping_replaces_infinities_and_preserves_finite_values(spark):
    feature, scaled = fit_and_scale(
        spark, [5, 9, None, INF, -INF], [INF, -INF, 100], clamp=True
    )
    assert invert_standardisation(feature, scaled) == pytest.approx(
        [5, 9, 0, 9, 5, 9, 0, 100]
    )
    assert feature.mean == pytest.approx(5.6)
    feature, scaled = fit_and_scale(spark, [5, 9], [-INF], clamp=True)
    assert invert_standardisation(feature, scaled) == pytest.approx([5, 9, 5])


def test_clamping_defaults_to_zero_without_finite_train_values(spark):
    assert fit_and_scale(spark, [INF, -INF, None], [INF, 3], clamp=True)[1] == [
        0,
        0,
        0,
        0,
        3,
    ]


def test_empty_train_split_raises(spark):
    with pytest.raises(InputError, match="train split is empty"):
        fit_and_scale(spark, [], [1])
    with pytest.raises(InputError, match="train split is empty"):
        ColumnCompleteness.measure(spark.range(0), ["id"])


def test_pruning_keeps_only_columns_over_30_percent_complete(spark):
    df = spark.range(10).selectExpr(
        "IF(id < 3, 1D, double('NaN')) AS three",
        "IF(id < 4, double('inf'), NULL) AS four",
        "IF(id < 4, '', NULL) AS blank",
    )
    assert ColumnCompleteness.measure(df, df.columns).kept == ("four", "blank")


@pytest.fixture
def sessions(spark):
    rows = [
        (0, "train", 10.0, 3, "udp", "S", "A", "QUJD", None),
        (1, "train", 20.0, None, "tcp", "S,A", "A", None, "QQ=="),
        (2, "train", 30.0, 5, None, None, "A", "", None),
        (3, "val", 99.0, 6, "icmp", "R", "a", "QUJDRA==", None),
    ]
    schema = (
        "row_id long, split string, src_bytes double, src_packets long, protocol_name string, src_flags string,"
        " dst_flags string, src_payload_b64 string, dst_payload_b64 string"
    )
    constants = ("'a' AS src_ip", "'b' AS dst_ip", "1.5D AS duration_minutes")
    return local_table(spark, rows, schema).selectExpr("*", *constants)


def fit_encoder(sessions, without=()):
    retained_columns = [name for name in sessions.columns[2:-1] if name not in without]
    return SessionEncoder.fit(sessions.where("split = 'train'"), retained_columns)


def test_sessions_are_encoded_with_train_categories(sessions, either_plan):
    encoder = fit_encoder(sessions)
    assert encoder.feature_names == [
        *("src_bytes", "protocol_name", "duration_minutes"),
        *("src_flags_", "src_flags_S", "src_flags_S,A", "dst_flags_A"),
        *("src_payload_length", "dst_payload_length"),
    ]
    unscaled = [
        [10, 3, 1.5, 0, 1, 0, 1, 4, 3],
        [20, 2, 1.5, 0, 0, 1, 1, 3, 4],
        [30, 1, 1.5, 1, 0, 0, 1, 0, 3],
        [99, 0, 1.5, 0, 0, 0, 0, 8, 3],
    ]
    dense_df = local_table(
        sessions.sparkSession,
        enumerate(unscaled),
        "row_id long, measures array<double>",
    )
    expected_scaler = Scaler.fit(dense_df.where("row_id < 3"), encoder.feature_names)
    encoded = encoder.with_measures(sessions)
    scaler = encoder.fit_scaler(encoded.where("split = 'train'"))
    assert_same_table(
        scaler.table(sessions.sparkSession),
        expected_scaler.table(sessions.sparkSession),
    )
    assert_same_table(
        encoder.with_features(encoded, scaler).select("row_id", "features"),
        expected_scaler.transform(dense_df),
    )


def test_one_hot_encodes_high_cardinality_flags(spark):
    flag_exprs = ("format_string('%05d', id % 12000) AS src_flags", "'A' AS dst_flags")
    train = spark.range(24_000).selectExpr("id", *flag_exprs, "0D AS duration_minutes")
    encoder = SessionEncoder.fit(train, ["src_flags", "dst_flags"])
    encoded = encoder.with_measures(train)
    scaler = encoder.fit_scaler(encoded)
    assert len(scaler.features) == 12_002 and scaler.features[7].mean == 1 / 12_000
    single_row_df = encoder.with_features(encoded.where("id = 11999"), scaler)
    indicators, features = single_row_df.select(
        encoder.one_hot("src_flags"), "features"
    ).first()
    assert indicators == [0] * 11_999 + [1]
    assert features == pytest.approx([0, *[-(11_999**-0.5)] * 11_999, 11_999**0.5, 0])


def test_indicators_require_both_flag_columns_and_lengths_require_source_payload(
    sessions,
):
    encoder = fit_encoder(
        sessions, without=["dst_flags", "src_payload_b64", "protocol_name"]
    )
    assert encoder.feature_names == ["src_bytes", "duration_minutes"]
    assert sessions.select(encoder.one_hot("src_flags")).first()[0] == []
    assert (
        fit_encoder(sessions, without=["dst_payload_b64"]).feature_names[-1]
        == "src_payload_length"
    )


def test_reloaded_session_state_produces_same_edges_with_raw_packet_totals(
    spark, sessions, tmp_path
):
    encoder = fit_encoder(sessions)
    train = encoder.with_measures(sessions).where("split = 'train'")
    state = SessionState(encoder, encoder.fit_scaler(train))
    save_state(spark, state, str(tmp_path))
    edges = load_state(spark, str(tmp_path)).edge_inputs(sessions)
    assert_same_table(edges, state.edge_inputs(sessions))
    for row in edges.collect():
        assert row.edge_attr == pytest.approx(
            [row.features[0], row.src_packets or 0, *row.features[1:]]
        )


def test_pruned_port_defaults_to_zero_and_pruned_address_raises(sessions):
    with_port = sessions.withColumn("src_port", lit(5000))
    assert prepare_session_endpoints(with_port, ("src_ip", "dst_ip")).select(
        "src_port", "packets"
    ).first() == (0, 0)
    with pytest.raises(InputError, match="dst_ip"):
        prepare_session_endpoints(with_port, ("src_ip",))
