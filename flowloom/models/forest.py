"""Random forests over flat rows or edges, trained with MLlib on the full train split."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from flowloom.models.metrics import best_threshold, report_metrics
from flowloom.names import TRAIN, VAL
from flowloom.operators.graph import join_endpoint_nodes
from flowloom.operators.sessions import SESSION_CLASSES
from flowloom.plans.flow_recipes import FlowRecipe
from flowloom.plans.session_recipe import SessionRecipe
from flowloom.plans.state import FlowState, SessionState
from flowloom.runtime.concurrency import run_concurrently
from flowloom.runtime.staging import materialize, get_size
from flowloom.sinks.state import load_state, read_json, save_state, write_json
from flowloom.sinks.versions import Versions

# Disable bootstrapping so that no tree misses rare attacks; trees differ through feature subsampling.
FOREST_SETTINGS = {
    "numTrees": 12,
    "maxDepth": 9,
    "impurity": "entropy",
    "featureSubsetStrategy": "0.4",
    "bootstrap": False,
    "seed": 42,
}


@dataclass(frozen=True)
class Classifier:
    """A random forest, its array columns ``inputs`` and the preprocessing ``state`` that produces them.

    With a ``threshold`` it acts as a binary detector, predicting class 1 when ``score >= threshold``.
    """

    forest: RandomForestClassificationModel
    inputs: Sequence[str]
    state: FlowState | SessionState
    threshold: float | None = None

    @classmethod
    def train(
        cls, df: DataFrame, input_cols: Sequence[str], state: FlowState | SessionState
    ) -> Classifier:
        """Fit a classifier for ``label_id`` on the train split of ``df``."""
        n_classes = (
            get_size(state.classes).rows
            if isinstance(state, FlowState)
            else len(SESSION_CLASSES)
        )
        # A binary forest holds the SparkSession in its training summary, which can break serialization
        # to executors. Declaring an unused third class avoids this without changing any probability.
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(3, n_classes)}}
        label = col("label_id").cast("double").alias("_label", metadata=label_metadata)
        train_df = df.where(col("split") == TRAIN).select(
            label, _assemble_vector(input_cols).alias("_inputs")
        )
        column_params = {
            "featuresCol": "_inputs",
            "labelCol": "_label",
            "probabilityCol": "_odds",
            "predictionCol": "_class",
        }
        estimator = RandomForestClassifier(
            **FOREST_SETTINGS, **column_params, rawPredictionCol="_votes"
        )
        return cls(estimator.fit(train_df), input_cols, state)

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> Classifier:
        version_dir = Versions(spark, root).current().path
        forest, state = run_concurrently(
            spark,
            lambda: RandomForestClassificationModel.load(f"{version_dir}/forest"),
            lambda: load_state(spark, f"{version_dir}/state"),
        )
        return cls(forest, state=state, **read_json(spark, f"{version_dir}/model.json"))

    def save(self, root: str, predictions_df: DataFrame) -> None:
        """Save the model, its state and the metrics of ``predictions_df`` as a new version under ``root``."""
        spark = predictions_df.sparkSession
        with Versions(spark, root).writing() as version_dir:
            write_json(
                spark,
                f"{version_dir}/model.json",
                {"inputs": self.inputs, "threshold": self.threshold},
            )
            run_concurrently(
                spark,
                lambda: self.forest.save(f"{version_dir}/forest"),
                lambda: save_state(spark, self.state, f"{version_dir}/state"),
                lambda: report_metrics(predictions_df, version_dir),
            )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_id``, its probability ``confidence`` and the class 1 probability ``score``.

        Supports both batch and streaming DataFrames.
        """
        probabilities = vector_to_array(col("_odds"))
        prediction = (
            col("_class")
            if self.threshold is None
            else probabilities[1] >= self.threshold
        )
        output_cols = {
            "predicted_id": prediction.cast("long"),
            "confidence": probabilities[prediction.cast("int")],
            "score": probabilities[1],
        }
        scored_df = self.forest.transform(
            df.withColumn("_inputs", _assemble_vector(self.inputs))
        )
        return scored_df.withColumns(output_cols).drop(
            "_inputs", "_votes", "_odds", "_class"
        )


def train_flow_classifier(recipe: FlowRecipe, root: str) -> DataFrame:
    """Train on the flat features, save the model under ``root`` and return its val and test predictions."""
    state = recipe.state
    return _train_and_evaluate(
        recipe.featured_flows(), recipe.identity, ["features"], state, root
    )


def train_edge_classifier(recipe: FlowRecipe, root: str) -> DataFrame:
    """Like `train_flow_classifier`, but train on edges joined with their source and destination node features."""
    edges_df = join_endpoint_nodes(
        recipe.state.edge_inputs(recipe.flows),
        recipe.nodes(),
        recipe.layout,
        {"ip": "ip"},
        {"x": "x"},
    )
    return _train_and_evaluate(
        edges_df, recipe.identity, ["edge_attr", "src_x", "dst_x"], recipe.state, root
    )


def train_attack_detector(recipe: SessionRecipe, root: str) -> DataFrame:
    """Like `train_flow_classifier`, but for sessions, with the alarm ``threshold`` tuned on the validation split."""
    state = recipe.state
    return _train_and_evaluate(
        recipe.featured_flows(),
        recipe.identity,
        ["features"],
        state,
        root,
        tune_threshold=True,
    )


def _train_and_evaluate(
    df: DataFrame,
    id_cols: Sequence[str],
    input_cols: Sequence[str],
    state: FlowState | SessionState,
    root: str,
    *,
    tune_threshold: bool = False,
) -> DataFrame:
    df = materialize(df.select(*id_cols, "split", "label_id", *input_cols))
    model = Classifier.train(df, input_cols, state)
    held_out_df = df.where(col("split") != TRAIN)
    if tune_threshold:
        model = replace(
            model,
            threshold=best_threshold(model.predict(df.where(col("split") == VAL))),
        )
        held_out_df = held_out_df.withColumn("threshold", lit(model.threshold))
    predictions_df = materialize(model.predict(held_out_df).drop(*input_cols))
    model.save(root, predictions_df)
    return predictions_df


def _assemble_vector(input_cols: Sequence[str]) -> Column:
    return array_to_vector(concat(*input_cols))
