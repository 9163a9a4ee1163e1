"""The recipe for daily session files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from flowloom.names import SNAPSHOT, TRAIN
from flowloom.operators.cleaning import count_drops
from flowloom.operators.encoding import (
    ColumnCompleteness,
    SessionEncoder,
    replace_payloads_with_lengths,
)
from flowloom.operators.graph import GraphLayout
from flowloom.operators.joins import lookup_join
from flowloom.operators.reports import build_label_report
from flowloom.operators.scaling import Scaler
from flowloom.operators.sessions import (
    validate_sessions,
    session_classes,
    normalize_sessions,
    value_columns,
)
from flowloom.operators.splits.fallback import (
    FallbackRules,
    ValidationBoundary,
    resplit_at,
    find_validation_boundary,
)
from flowloom.plans.recipe import Recipe, number_snapshots
from flowloom.plans.state import SessionState
from flowloom.runtime.concurrency import lazy
from flowloom.runtime.staging import materialize, get_size, stage


class SessionRecipe(Recipe):
    """Split sessions by source file, and move the train/val boundary if val has too few attacks.

    Args:
        raw: The raw session records.
        file_splits: The split assigned to each file by `split_by_file`.
        fallback: Rules for when and how to move the train/val boundary.
        columns: The raw columns to use. Defaults to all columns that describe a session.
        time_formats: Additional Spark datetime patterns for the start and stop times.
        refit: Fit the features on the final train split. By default they are fitted on the train
            files, so sessions later moved to val still influence the fit.
        stage: Stage the cleaned sessions. Disable it for jobs that read them only once or twice.
    """

    layout = GraphLayout(edge_order=("file_rank", "row_id"), node_order=("ip",))

    def __init__(
        self,
        raw: DataFrame,
        file_splits: DataFrame,
        fallback: FallbackRules = FallbackRules(),
        *,
        columns: Sequence[str] | None = None,
        time_formats: Sequence[str] = (),
        refit: bool = False,
        stage: bool = True,
    ):
        super().__init__(raw.sparkSession)
        self.fallback = fallback
        self.refit = refit
        self.time_formats = time_formats
        self.columns = columns or value_columns(raw)
        unused = set(value_columns(raw)).difference(self.columns)
        self._tidied = replace_payloads_with_lengths(
            normalize_sessions(validate_sessions(raw, file_splits, time_formats)).drop(
                *unused
            )
        )
        self._stage = stage

    @lazy
    def sessions(self) -> DataFrame:
        """The cleaned sessions with their initial, file-based ``split``."""
        return self._judged.where("reason IS NULL").drop("reason")

    def dropped(self) -> DataFrame:
        return count_drops(self._judged)

    @lazy
    def initial_counts(self) -> DataFrame:
        """Session counts per snapshot and class for the initial, file-based split."""
        return materialize(
            self.sessions.groupBy(*SNAPSHOT, "label_id").agg(
                count("*").alias("n_flows")
            )
        )

    @lazy
    def cut(self) -> ValidationBoundary:
        return find_validation_boundary(self.initial_counts, self.fallback)

    @property
    def final_counts(self) -> DataFrame:
        return resplit_at(self.initial_counts, self.cut.boundary)

    @property
    def resplit(self) -> DataFrame:
        """The sessions with their final ``split``."""
        return resplit_at(self.sessions, self.cut.boundary)

    def split_windows(self) -> DataFrame:
        windows = self.final_counts.groupBy(*SNAPSHOT).agg(
            F.sum("n_flows").alias("n_flows")
        )
        return number_snapshots(windows, get_size(self.initial_counts).rows)

    @lazy
    def flows(self) -> DataFrame:
        return lookup_join(
            self._encoded_and_resplit(),
            self.snapshots,
            SNAPSHOT,
            ["snapshot_idx"],
            usage="n_flows",
        )

    @lazy
    def train(self) -> DataFrame:
        """The sessions used to fit the features."""
        return self._train_part(self.sessions)

    @lazy
    def presence(self) -> ColumnCompleteness:
        return ColumnCompleteness.measure(self.train, self.columns)

    @lazy
    def encoder(self) -> SessionEncoder:
        return SessionEncoder.fit(self.train, self.presence.kept, self.presence.n_rows)

    @lazy
    def scaler(self) -> Scaler:
        return self.encoder.fit_scaler(self._train_part(self._encoded))

    def fit(self) -> SessionState:
        return SessionState(self.encoder, self.scaler, self.time_formats)

    def reuse_state(self, state: SessionState) -> None:
        super().reuse_state(state)
        self.encoder, self.scaler = state.encoder, state.scaler

    def featured_flows(self) -> DataFrame:
        return self.state.features(self._encoded_and_resplit())

    def report(self) -> DataFrame:
        classes = session_classes(self.spark)
        initial, final = (
            build_label_report(counts, classes, keep_zeros=True).withColumn(
                "stage", lit(stage)
            )
            for stage, counts in (
                ("initial", self.initial_counts),
                ("final", self.final_counts),
            )
        )
        return initial.union(final)

    @lazy
    def _judged(self) -> DataFrame:
        return stage(self._tidied, "sessions") if self._stage else self._tidied

    @lazy
    def _encoded(self) -> DataFrame:
        """The sessions with categorical columns encoded, staged so that each vocabulary is joined only once."""
        return stage(self.encoder.with_measures(self.sessions), "encoded-sessions")

    def _encoded_and_resplit(self) -> DataFrame:
        return resplit_at(self._encoded, self.cut.boundary)

    def _train_part(self, sessions: DataFrame) -> DataFrame:
        return (
            resplit_at(sessions, self.cut.boundary) if self.refit else sessions
        ).where(col("split") == TRAIN)
