"""Preprocessing jobs fitted on the train split: scaling, column pruning, vocabularies and feature lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowloom.operators.encoding import PAYLOAD_LENGTH_COLUMNS, SessionEncoder
from flowloom.operators.scaling import Scaler
from flowloom.queries import inputs
from flowloom.runtime.staging import scratch_folder
from flowloom.sinks.state import save_state, write_encoder, write_scaler
from flowloom.sinks.subnets import SubnetStore

_SCALER_COLUMNS = ("feature", "position", "train_max", "logged", "mean", "scale")
_CODE_NAMES = {
    "protocol_name": "protocol_code",
    "direction": "direction_code",
    "src_payload_text": "src_payload_code",
    "dst_payload_text": "dst_payload_code",
}


def fit_flow_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the log transform and standardisation parameters for each ``net_flows`` measure."""
    return _save_and_reload_scaler(
        spark, inputs.flow_recipe(spark, data_dir).scaler
    ).select(*_SCALER_COLUMNS)


def fit_clamped_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the ``tunnel_flows`` scaler, including the bounds used to clamp infinite values."""
    return _save_and_reload_scaler(
        spark, inputs.tunnel_recipe(spark, data_dir).scaler
    ).select(
        "feature",
        "position",
        "train_low",
        "train_high",
        "other_low",
        "other_high",
        "logged",
        "mean",
        "scale",
    )


def prune_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each session column's completeness in the train split and whether the column is retained."""
    return inputs.session_recipe(spark, data_dir, stage=False).presence.table(spark)


def one_hot_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save flag vocabularies on train, then one-hot encode each session's source and destination flags."""
    sessions, encoder = _fit_and_save_encoder(
        spark, data_dir, ("src_flags", "dst_flags")
    )
    indicators = (
        encoder.one_hot(f"{endpoint}_flags").alias(f"{endpoint}_hot")
        for endpoint in ("src", "dst")
    )
    return encoder.encode(sessions).select("row_id", "split", *indicators)


def encode_session_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode session text with saved train vocabularies and add payload lengths; pruned columns are null."""
    sessions, encoder = _fit_and_save_encoder(
        spark, data_dir, (*_CODE_NAMES, *PAYLOAD_LENGTH_COLUMNS)
    )
    encoded_columns = {*encoder.vocabulary_sizes, *encoder.length_columns.values()}
    aliases = _CODE_NAMES | {name: name for name in PAYLOAD_LENGTH_COLUMNS.values()}
    exprs = (
        f"CAST({name if name in encoded_columns else 'NULL'} AS LONG) AS {alias}"
        for name, alias in aliases.items()
    )
    return encoder.encode(sessions).selectExpr("row_id", "split", *exprs)


def fit_session_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the session feature list and scaler on the four train files and save them."""
    state = inputs.session_recipe(spark, data_dir).state
    save_state(spark, state, scratch_folder(spark, "state"))
    return state.scaler.table(spark).select(*_SCALER_COLUMNS)


def refit_after_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the session features and scaler on the final train split to avoid leaking validation data."""
    return (
        inputs.session_recipe(spark, data_dir, refit=True)
        .state.scaler.table(spark)
        .select(*_SCALER_COLUMNS)
    )


def subnet_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign IDs to the subnets in the ``net_flows`` train split in order of first appearance and save them."""
    store = SubnetStore(spark, scratch_folder(spark, "subnets"))
    store.save(inputs.flow_recipe(spark, data_dir, measures=()).subnets)
    return store.load()


def _save_and_reload_scaler(spark: SparkSession, scaler: Scaler) -> DataFrame:
    write_scaler(spark, scaler, scratch_folder(spark, "scaler"))
    return scaler.table(spark)


def _fit_and_save_encoder(
    spark: SparkSession, data_dir: str, columns: tuple[str, ...]
) -> tuple[DataFrame, SessionEncoder]:
    """Fit and save an encoder for ``columns`` only, and return the cleaned sessions and the encoder."""
    recipe = inputs.session_recipe(spark, data_dir, columns=columns)
    write_encoder(spark, recipe.encoder, scratch_folder(spark, "encoder"))
    return recipe.sessions, recipe.encoder
