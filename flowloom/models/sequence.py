"""A recurrent network over the time-ordered flat feature matrix."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, floor, sort_array, struct

from flowloom.models.layers import (
    Weights,
    gru_shapes,
    head,
    head_shapes,
    initial_weights,
)
from flowloom.models.recurrence import gru_forward
from flowloom.models.training import Batch, Schedule, predict, save_network, train_epoch
from flowloom.names import TRAIN
from flowloom.plans.flow_recipes import ChronologicalRecipe
from flowloom.runtime.staging import materialize, get_size, stage

SEQUENCE_LENGTH = 16
SEQUENCE_SCHEDULE = Schedule(batch_size=16)


@dataclass(frozen=True)
class FlowSequenceNet:
    """Classifies each flow in a sequence from its own features and the GRU hidden state at that step."""

    n_features: int
    n_classes: int
    n_state: int = 24
    n_hidden: int = 64

    inputs: ClassVar = ("features",)

    def shapes(self) -> dict[str, tuple[int, int]]:
        classifier_shapes = head_shapes(
            self.n_state + self.n_features, self.n_hidden, self.n_classes
        )
        return gru_shapes(self.n_features, self.n_state) | classifier_shapes

    def forward(self, weights: Weights, batch: Batch) -> tuple[np.ndarray, Callable]:
        # Scaled features are not clipped, so compress outliers with arcsinh.
        features = np.arcsinh(batch["features"]).reshape(
            len(batch["features"]), -1, self.n_features
        )
        states, gru_backward = gru_forward(weights, features.swapaxes(0, 1))
        head_input = np.concatenate([states.swapaxes(0, 1), features], axis=2)
        scores, head_backward = head(
            weights, head_input.reshape(-1, head_input.shape[2])
        )

        def backward(d_scores: np.ndarray, gradients: Weights) -> None:
            d_head_input = head_backward(d_scores, gradients).reshape(head_input.shape)
            gru_backward(d_head_input[..., : self.n_state].swapaxes(0, 1), gradients)

        return scores, backward


def build_flow_sequences(
    flat_df: DataFrame, n_features: int, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Group each split's flat rows into sequences of ``length``, padding the last one with label -1."""
    flow = struct(
        "position",
        "row_id",
        "label_id",
        col("features").cast("array<float>").alias("x"),
    )
    sorted_flows = sort_array(collect_list(flow)).alias("run")
    sequences_df = flat_df.groupBy("split", floor(col("position") / length)).agg(
        sorted_flows
    )
    padding = f"({length} - size(run))"
    return sequences_df.selectExpr(
        "split",
        f"concat(run.row_id, array_repeat(-1L, {padding})) AS row_id",
        f"concat(run.label_id, array_repeat(-1L, {padding})) AS label_id",
        f"concat(flatten(run.x), array_repeat(0F, {padding} * {n_features})) AS features",
    )


def train_sequence_model(
    recipe: ChronologicalRecipe, root: str, schedule: Schedule = SEQUENCE_SCHEDULE
) -> DataFrame:
    """Fit on the train split, save the network under ``root`` and return its val and test predictions."""
    state = recipe.state
    network = FlowSequenceNet(len(state.scaler.features), get_size(state.classes).rows)
    is_train = col("split") == TRAIN
    sequences_df = stage(
        build_flow_sequences(recipe.flat(), network.n_features), "sequences"
    )
    weights = initial_weights(network.shapes(), schedule.seed)
    for epoch in range(schedule.epochs):
        weights = train_epoch(
            network, weights, sequences_df.where(is_train), schedule, epoch
        )
    predictions_df = materialize(
        predict(network, weights, sequences_df.where(~is_train))
    )
    save_network(network, weights, state, predictions_df, root)
    return predictions_df
