"""Walk-forward evaluation: test a classifier on successive periods, training only on earlier data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flowloom.models.forest import Classifier
from flowloom.names import TEST, VAL
from flowloom.operators.cleaning import EXPORT_RULES, CleaningRules
from flowloom.plans.flow_recipes import ChronologicalRecipe
from flowloom.runtime.concurrency import run_concurrently
from flowloom.runtime.staging import materialize
from flowloom.sinks.versions import Versions
from flowloom.sources.exports import CsvFormat, read_flow_export

# Boundaries of the held-out periods, as fractions of the number of windows.
PERIODS = (0.5, 0.6, 0.7, 0.8, 0.9, 1.0)


def backtest_export(
    spark: SparkSession,
    source: str,
    output: str,
    csv: CsvFormat = CsvFormat(),
    cleaning: CleaningRules = EXPORT_RULES,
) -> DataFrame:
    """Run `walk_forward` on one flow export."""
    return walk_forward(
        ChronologicalRecipe(read_flow_export(spark, source, csv), cleaning), output
    )


def walk_forward(
    recipe: ChronologicalRecipe, output: str, periods: Sequence[float] = PERIODS
) -> DataFrame:
    """Predict each period with a scaler and a random forest fitted on all earlier windows.

    Returns every held-out flow with its ``fold``, ``label_id``, ``features`` and ``predicted_id``. Each fold's
    model, state and class metrics are written to ``fold-<number>`` in a new version under ``output``. The flows
    are cleaned once, and the folds run concurrently.
    """

    def run_fold(
        version_dir: str, fold_index: int, cuts: tuple[float, float]
    ) -> DataFrame:
        fold = recipe.with_cuts(cuts)
        state = fold.state
        flows_df = fold.featured_flows().where(col("split") != TEST)
        model = Classifier.train(flows_df, ["features"], state)
        held_out_df = flows_df.where(col("split") == VAL).select(
            *fold.identity, "split", "label_id", "features"
        )
        predictions_df = materialize(model.predict(held_out_df))
        model.save(f"{version_dir}/fold-{fold_index}", predictions_df)
        return predictions_df.select(
            *fold.identity,
            lit(fold_index).alias("fold"),
            "label_id",
            "features",
            "predicted_id",
        )

    with Versions(recipe.spark, output).writing() as version_dir:
        fold_tasks = (
            partial(run_fold, version_dir, fold_index, cuts)
            for fold_index, cuts in enumerate(pairwise(periods))
        )
        return reduce(DataFrame.union, run_concurrently(recipe.spark, *fold_tasks))
