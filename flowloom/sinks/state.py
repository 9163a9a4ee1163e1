"""Persist fitted state so that new flows are transformed exactly like the training data.

State whose size is bounded by the schema is saved as JSON. Vocabularies grow with the data and are saved as Parquet.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import SparkSession

from flowloom.errors import InputError
from flowloom.operators.cleaning import CleaningRules
from flowloom.operators.encoding import SessionEncoder
from flowloom.operators.scaling import FeatureScale, Scaler
from flowloom.plans.state import FlowState, SessionState
from flowloom.runtime.concurrency import run_concurrently
from flowloom.runtime.files import read_json, read_parquet, write_json
from flowloom.runtime.staging import with_measured_size
from flowloom.sinks.versions import Versions

CLASS_SCHEMA = "label_id long, label string"
SUBNET_SCHEMA = "subnet_key string, subnet_id long, n_hosts long"
VOCABULARY_SCHEMA = "column_name string, value string, code long"


def write_scaler(spark: SparkSession, scaler: Scaler, folder: str) -> None:
    write_json(
        spark, f"{folder}/scaler.json", [asdict(feature) for feature in scaler.features]
    )


def read_scaler(spark: SparkSession, folder: str) -> Scaler:
    return Scaler(
        tuple(
            FeatureScale(**feature)
            for feature in read_json(spark, f"{folder}/scaler.json")
        )
    )


def write_encoder(spark: SparkSession, encoder: SessionEncoder, folder: str) -> None:
    encoder.vocabulary.write.parquet(f"{folder}/vocabulary")
    settings = {
        name: value for name, value in vars(encoder).items() if name != "vocabulary"
    }
    write_json(spark, f"{folder}/encoder.json", settings)


def read_encoder(spark: SparkSession, folder: str) -> SessionEncoder:
    vocabulary = read_parquet(spark, f"{folder}/vocabulary", schema=VOCABULARY_SCHEMA)
    return SessionEncoder(
        vocabulary=vocabulary, **read_json(spark, f"{folder}/encoder.json")
    )


def save_state(spark: SparkSession, state: FlowState | SessionState, root: str) -> None:
    """Save ``state`` as a new version under ``root``."""
    with Versions(spark, root).writing() as folder:
        write_scaler(spark, state.scaler, folder)
        settings = {"kind": type(state).__name__}
        if isinstance(state, SessionState):
            write_encoder(spark, state.encoder, folder)
            settings["time_formats"] = state.time_formats
        else:
            run_concurrently(
                spark,
                lambda: state.classes.select("label_id", "label").write.parquet(
                    f"{folder}/classes"
                ),
                lambda: state.subnets.write.parquet(f"{folder}/subnets"),
            )
            settings |= {
                "cleaning": asdict(state.cleaning),
                "packet_column": state.packet_column,
                "hub_feature": state.hub_feature,
            }
        write_json(spark, f"{folder}/state.json", settings)


def load_state(
    spark: SparkSession, root: str, expected_type: type | None = None
) -> FlowState | SessionState:
    """Load the latest complete state under ``root``. Raise if ``expected_type`` is given and does not match."""
    folder = Versions(spark, root).current().path
    settings = read_json(spark, f"{folder}/state.json")
    scaler = read_scaler(spark, folder)
    if expected_type and settings["kind"] != expected_type.__name__:
        raise InputError(
            f"{root} holds a {settings['kind']}, not a {expected_type.__name__}"
        )
    if settings["kind"] == SessionState.__name__:
        return SessionState(
            read_encoder(spark, folder), scaler, settings.get("time_formats", ())
        )
    classes, subnets = run_concurrently(
        spark,
        lambda: with_measured_size(
            read_parquet(spark, f"{folder}/classes", schema=CLASS_SCHEMA)
        ),
        lambda: with_measured_size(
            read_parquet(spark, f"{folder}/subnets", schema=SUBNET_SCHEMA)
        ),
    )
    cleaning = CleaningRules(**settings["cleaning"])
    return FlowState(
        classes,
        scaler,
        subnets,
        cleaning,
        settings["packet_column"],
        settings["hub_feature"],
    )
