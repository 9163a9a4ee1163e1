"""The state fitted during a build, and the transformations that apply it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, lit

from flowloom.errors import InputError
from flowloom.functions.numbers import zero_non_finite
from flowloom.operators.cleaning import (
    CleaningRules,
    attach_label_ids,
    normalize_endpoints,
)
from flowloom.operators.encoding import SessionEncoder
from flowloom.operators.scaling import Scaler


@dataclass(frozen=True)
class FlowState:
    """The classes, scaler and subnet ids of a flow dataset, and the settings they were fitted with."""

    classes: DataFrame
    scaler: Scaler
    subnets: DataFrame
    cleaning: CleaningRules
    packet_column: str | None
    hub_feature: bool

    def node_inputs(self, flows: DataFrame) -> DataFrame:
        return scale_packets(flows, self.scaler, self.packet_column)

    def features(self, flows: DataFrame) -> DataFrame:
        """Add ``label_id`` to cleaned flows and replace their measures with the scaled ``features``."""
        return self.scaler.transform(attach_label_ids(flows, self.classes))

    def edge_inputs(self, flows: DataFrame) -> DataFrame:
        """Apply `features` and add a single-precision copy of the feature array as ``edge_attr``."""
        return self.features(flows).withColumn(
            "edge_attr", col("features").cast("array<float>")
        )


def scale_packets(
    flows: DataFrame, scaler: Scaler, packet_column: str | None
) -> DataFrame:
    """Scale ``packets`` if the packet column is a feature. A node's packet sum can then be negative."""
    if packet_column not in scaler.names:
        return flows.withColumn("packets", zero_non_finite(col("packets")))
    return flows.withColumn(
        "packets", scaler.scale_like(packet_column, flows, "packets")
    )


@dataclass(frozen=True)
class SessionState:
    """The fitted encoder and scaler of a session dataset. Session graphs have no subnet ids."""

    encoder: SessionEncoder
    scaler: Scaler
    time_formats: Sequence[str] = ()
    subnets: None = None

    def node_inputs(self, sessions: DataFrame) -> DataFrame:
        return prepare_session_endpoints(sessions, self.encoder.kept)

    def features(self, sessions: DataFrame) -> DataFrame:
        """Add the scaled ``features`` to cleaned sessions, encoding them first if ``measures`` is missing."""
        if "measures" not in sessions.columns:
            sessions = self.encoder.with_measures(sessions)
        return self.encoder.with_features(sessions, self.scaler)

    def edge_inputs(self, sessions: DataFrame) -> DataFrame:
        """Add ``features`` and ``edge_attr``, which combines the features with the raw packet totals."""
        segments, offset = [], 0
        for n_inserted, (name, position) in enumerate(
            self.encoder.packet_positions.items()
        ):
            packet_total = zero_non_finite(col(name).cast("double"))
            segments += [
                F.slice("features", offset + 1, position - n_inserted - offset),
                array(packet_total),
            ]
            offset = position - n_inserted
        attributes = concat(
            *segments, F.slice("features", offset + 1, len(self.scaler.features))
        )
        return self.features(self.node_inputs(sessions)).withColumn(
            "edge_attr", attributes.cast("array<float>")
        )


def prepare_session_endpoints(
    sessions: DataFrame, retained_columns: tuple[str, ...]
) -> DataFrame:
    """Normalize the endpoints and add the raw ``packets``. A pruned port or packet column defaults to 0."""
    pruned = [name for name in ("src_ip", "dst_ip") if name not in retained_columns]
    if pruned:
        raise InputError(
            f"Too few train sessions have a {' and a '.join(pruned)} to build graphs"
        )
    port, packets = (
        col(name) if name in retained_columns else lit(0)
        for name in ("src_port", "src_packets")
    )
    filled = sessions.withColumns(
        {"src_port": port, "packets": zero_non_finite(packets.try_cast("double"))}
    )
    return normalize_endpoints(filled)
