"""Tests for the baseline models: held-out accuracy, saving and loading, and network computations."""

import math
import sys

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from flowloom.models.anomaly import AnomalyDetector, train_anomaly_detector
from flowloom.models.backtest import walk_forward
from flowloom.models.forest import (
    Classifier,
    train_attack_detector,
    train_edge_classifier,
    train_flow_classifier,
)
from flowloom.queries import inputs
from flowloom.streaming.features import FlowScoring
from flowloom.streaming.replay import replay_feed
from tests.support import assert_same_table, minute, sample_dir


@pytest.fixture(scope="module")
def recipe(spark):
    return inputs.flow_recipe(spark, sample_dir("sf0.01"))


def assert_beats_majority_baseline(predictions, recipe, max_error_ratio):
    """Assert all held-out flows are scored, with at most `max_error_ratio` of an always-Benign baseline's test errors."""
    flows = (
        recipe.featured_flows()
        .select("row_id", "split", "label_id", "label")
        .toPandas()
    )
    predictions_pdf = predictions.toPandas()
    assert sorted(predictions_pdf.row_id) == sorted(
        flows[flows.split != "train"].row_id
    )
    assert set(predictions_pdf.predicted_id) <= set(
        flows[flows.split == "train"].label_id
    )
    assert predictions_pdf.confidence.between(0, 1).all()
    n_errors = len(
        predictions_pdf.query("split == 'test' and label_id != predicted_id")
    )
    assert n_errors <= max_error_ratio * len(
        flows.query("split == 'test' and label != 'Benign'")
    )


def test_saved_flow_classifier_scores_match_in_streaming_and_batch(
    spark, recipe, tmp_path
):
    model_dir = str(tmp_path / "model")
    assert_beats_majority_baseline(
        train_flow_classifier(recipe, model_dir), recipe, 0.5
    )
    assert (
        spark.read.parquet(f"{model_dir}/v000001/metrics")
        .where("split = 'test' AND f1 > 0.9")
        .count()
        > 0
    )

    feed = inputs.feed(spark, sample_dir("sf0.01"))
    job = FlowScoring(
        spark, str(tmp_path / "scores"), Classifier.load(spark, model_dir)
    )
    scored = replay_feed(feed, job, batches=2)
    assert_same_table(scored, job.rows(feed))
    assert (
        scored.where("label != predicted_label").count()
        <= 0.5 * scored.where("label != 'Benign'").count()
    )


def test_edge_classifier_beats_majority_baseline(recipe, tmp_path):
    assert_beats_majority_baseline(
        train_edge_classifier(recipe, str(tmp_path)), recipe, 0.4
    )


def test_backtest_folds_train_only_on_earlier_windows(spark, recipe, tmp_path):
    rows = walk_forward(recipe, str(tmp_path)).toPandas().set_index("row_id")
    flows = recipe.clean.labelled.selectExpr(
        "row_id", "window_start", "label_id", "measures[0] AS protocol"
    ).toPandas()
    ranks = flows.window_start.rank(method="dense") - 1
    protocol = flows.protocol.fillna(0)
    n_windows = flows.window_start.nunique()
    n_held_out = 0
    majority_errors = 0
    for fold in range(5):
        is_train = ranks < (5 + fold) * n_windows // 10
        is_held_out = ~is_train & (ranks < (6 + fold) * n_windows // 10)
        fold_rows = rows.loc[flows.row_id[is_held_out]]
        scaled = (protocol[is_held_out] - protocol[is_train].mean()) / protocol[
            is_train
        ].std(ddof=0)
        assert set(fold_rows.fold) == {fold} and set(fold_rows.predicted_id) <= set(
            flows.label_id[is_train]
        )
        assert fold_rows.features.str[0].tolist() == pytest.approx(scaled.tolist())
        n_held_out += len(fold_rows)
        majority_errors += (
            fold_rows.label_id != flows.label_id[is_train].mode()[0]
        ).sum()
    assert (
        len(rows) == n_held_out
        and (rows.label_id != rows.predicted_id).sum() <= majority_errors / 2
    )
    assert (
        Classifier.load(spark, f"{tmp_path}/v000001/fold-3").state.scaler.names
        == recipe.scaler.names
    )


def test_anomaly_detector_ranks_attacks_higher_with_few_false_positives(
    spark, recipe, tmp_path
):
    scored = train_anomaly_detector(recipe, str(tmp_path))
    rows = scored.toPandas()
    normal_val_scores = sorted(rows.query("split == 'val' and not is_attack").score)
    assert set(rows.threshold) == {
        normal_val_scores[math.ceil(99 * len(normal_val_scores) / 100) - 1]
    }
    assert (rows.is_alarm == (rows.score > rows.threshold)).all()
    normal_scores, attack_scores = (
        group.score.to_numpy()
        for _, group in rows.query("split == 'test'").groupby("is_attack")
    )
    assert (attack_scores[:, None] > normal_scores).mean() >= 0.7

    held_out = recipe.featured_flows().where("split != 'train'")
    columns = ("row_id", "score", "is_alarm")
    rescored = AnomalyDetector.load(spark, str(tmp_path)).judge(held_out)
    assert_same_table(rescored.select(*columns), scored.select(*columns))
    assert (
        spark.read.parquet(f"{tmp_path}/v000001/alarms")
        .where("absent_from_train")
        .count()
        > 0
    )


def test_attack_detector_ranks_attacks_higher_and_saves_threshold(spark, tmp_path):
    session_recipe = inputs.session_recipe(spark, sample_dir("sf0.01"))
    rows = train_attack_detector(session_recipe, str(tmp_path)).toPandas()
    assert set(rows.threshold) == {Classifier.load(spark, str(tmp_path)).threshold}
    assert (rows.predicted_id == (rows.score >= rows.threshold)).all()
    attack_scores, normal_scores = (
        rows.query(f"split == 'test' and label_id == {label}").score.to_numpy()
        for label in (1, 0)
    )
    assert (np.sign(attack_scores[:, None] - normal_scores).mean() + 1) / 2 >= 0.85

    for label in (0, 1):
        single_class_df = session_recipe.featured_flows().withColumn(
            "label_id", lit(label)
        )
        model = Classifier.train(single_class_df, ["features"], session_recipe.state)
        assert model.predict(single_class_df).where(col("score") != label).count() == 0
