"""An anomaly detector trained only on normal traffic, so it can flag attacks absent from the training data.

Normal flows are clustered with k-means, and a flow's anomaly score is its distance to the nearest centre.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    count,
    desc,
    expr,
    isnull,
    lit,
    sqrt,
)

from flowloom.functions.numbers import without_whole_stage_codegen, double_array
from flowloom.names import TRAIN, VAL
from flowloom.operators.joins import lookup_join
from flowloom.operators.numbering import number_rows
from flowloom.plans.flow_recipes import FlowRecipe
from flowloom.plans.state import FlowState
from flowloom.runtime.staging import materialize, get_size
from flowloom.sinks.state import load_state, read_json, save_state, write_json
from flowloom.sinks.versions import Versions

log = logging.getLogger(__name__)

NUM_CENTRES = 32
THRESHOLD_PERCENTILE = 99


@dataclass(frozen=True)
class AnomalyDetector:
    """The cluster ``centres`` of class ``normal_id``, scaled by ``state``, and the alarm ``threshold``."""

    state: FlowState
    normal_id: int
    centres: Sequence[Sequence[float]]
    threshold: float | None = None

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> AnomalyDetector:
        version_dir = Versions(spark, root).current().path
        return cls(
            load_state(spark, f"{version_dir}/state", FlowState),
            **read_json(spark, f"{version_dir}/model.json"),
        )

    def judge(self, df: DataFrame) -> DataFrame:
        """Add ``score``, ``threshold`` and ``is_alarm`` to rows with ``features``; no threshold means no alarm."""
        squared_distances = without_whole_stage_codegen(
            double_array(map(_squared_distance_sql, self.centres)), "features"
        )
        score = sqrt(array_min(squared_distances))
        scored_df = df.withColumns(
            {"score": score, "threshold": lit(self.threshold).cast("double")}
        )
        return scored_df.withColumn(
            "is_alarm", expr("coalesce(score > threshold, false)")
        )


def train_anomaly_detector(
    recipe: FlowRecipe,
    root: str,
    n_centres: int = NUM_CENTRES,
    threshold_percentile: int = THRESHOLD_PERCENTILE,
) -> DataFrame:
    """Fit on the majority training class and score val and test; all other classes are marked ``is_attack``.

    The threshold is the ``threshold_percentile`` of the scores of normal validation flows. The detector is
    saved as a new version under ``root``, with an ``alarms`` table of alarm rates per split and class.
    """
    state = recipe.state
    train_counts_df = materialize(
        recipe.report().where(col("split") == TRAIN).select("label_id", "n_edges")
    )
    normal_id = train_counts_df.orderBy(desc("n_edges"), "label_id").first().label_id
    is_attack = (col("label_id") != normal_id).alias("is_attack")
    flows_df = recipe.featured_flows().select(
        *recipe.identity, "split", "label_id", is_attack, "features"
    )
    normal_df = flows_df.where("NOT is_attack")

    train_df = normal_df.where(col("split") == TRAIN).select(
        array_to_vector("features").alias("features")
    )
    centres = KMeans(k=n_centres, maxIter=10, seed=42).fit(train_df).clusterCenters()
    detector = AnomalyDetector(
        state, normal_id, [centre.tolist() for centre in centres]
    )
    val_scores_df = detector.judge(normal_df.where(col("split") == VAL)).select(
        "score", *recipe.identity
    )
    detector = replace(
        detector, threshold=_exact_percentile(val_scores_df, threshold_percentile)
    )

    scored_df = materialize(
        detector.judge(flows_df.where(col("split") != TRAIN)).drop("features")
    )
    with Versions(recipe.spark, root).writing() as version_dir:
        model_params = {
            name: value for name, value in vars(detector).items() if name != "state"
        }
        write_json(recipe.spark, f"{version_dir}/model.json", model_params)
        save_state(recipe.spark, state, f"{version_dir}/state")
        _report_alarms(scored_df, train_counts_df, f"{version_dir}/alarms")
    return scored_df


def _squared_distance_sql(centre: Sequence[float]) -> str:
    return " + ".join(
        f"pow(features[{index}] - {value!r}D, 2)" for index, value in enumerate(centre)
    )


def _exact_percentile(scores_df: DataFrame, percentile: int) -> float | None:
    """Return the exact ``score`` at rank ceil(n * percentile / 100); the other columns break ties to avoid skew."""
    scores_df = materialize(scores_df)
    position = -(-get_size(scores_df).rows * percentile // 100)
    matches = (
        number_rows(scores_df, "position", scores_df.columns, start=1)
        .where(col("position") == position)
        .collect()
    )
    return matches[0].score if matches else None


def _report_alarms(scored_df: DataFrame, train_counts_df: DataFrame, path: str) -> None:
    alarm_rate = avg(col("is_alarm").cast("int")).alias("alarm_share")
    rates_df = scored_df.groupBy("split", "label_id").agg(
        count("*").alias("n_flows"), alarm_rate
    )
    joined_df = lookup_join(rates_df, train_counts_df, ["label_id"], ["n_edges"])
    alarms_df = joined_df.select(
        *rates_df.columns, isnull("n_edges").alias("absent_from_train")
    )
    alarms_df.write.parquet(path)
    if log.isEnabledFor(logging.INFO):
        for *values, is_unseen in alarms_df.orderBy(
            "split", "label_id"
        ).toLocalIterator():
            log.info(
                "%s, class %d, %d flows: alarms on %.3f%s",
                *values,
                " (absent from train)" if is_unseen else "",
            )
