"""Numeric encoding of session columns, fitted on the train split only.

Sparse columns are pruned, flag lists are one-hot encoded, other strings are ordinal encoded and
Base64 payloads are replaced by their lengths. The feature set therefore depends on the training data.

A flag list is carried as a single code, regardless of cardinality. Its indicators are scaled using the code
counts, and expanded only in the final feature array.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    get,
    greatest,
    length,
    lit,
    map_from_arrays,
    posexplode,
    when,
)

from flowloom.errors import InputError
from flowloom.functions.numbers import (
    without_whole_stage_codegen,
    double_array_literal,
    pack_columns,
)
from flowloom.functions.text import (
    SHA256_HEX_LENGTH,
    quoted,
    short_key,
    string_array_literal,
)
from flowloom.names import MISSING_TEXT
from flowloom.operators.columns import select_features
from flowloom.operators.joins import lookup_join
from flowloom.operators.numbering import number_rows
from flowloom.operators.scaling import FeatureScale, Scaler
from flowloom.runtime.concurrency import run_concurrently
from flowloom.runtime.staging import Size, local_table, materialize_with, with_size

SPARSITY_THRESHOLD = 0.3

FLAG_COLUMNS = ("src_flags", "dst_flags")
CATEGORICAL_COLUMNS = (
    "protocol_name",
    "direction",
    "src_payload_text",
    "dst_payload_text",
)
PAYLOAD_LENGTH_COLUMNS = {
    "src_payload_b64": "src_payload_length",
    "dst_payload_b64": "dst_payload_length",
}
PACKET_COUNT_COLUMNS = ("src_packets", "dst_packets")
NON_FEATURE_COLUMNS = ("app_name", "src_ip", "dst_ip", "src_port", "dst_port")


@dataclass(frozen=True)
class ColumnCompleteness:
    """The number of non-missing values per column among the ``n_rows`` training rows."""

    n_rows: int
    n_present: Mapping[str, int]
    sparse_share: float = SPARSITY_THRESHOLD

    @classmethod
    def measure(
        cls,
        train: DataFrame,
        columns: Sequence[str],
        sparsity_threshold: float = SPARSITY_THRESHOLD,
    ) -> ColumnCompleteness:
        """Count the values that are neither null nor NaN. Blank strings and infinities count as present."""
        float_cols = {
            name for name, dtype in train.dtypes if dtype in ("float", "double")
        }
        value_exprs = (
            f"nanvl({quoted(name)}, NULL)" if name in float_cols else quoted(name)
            for name in columns
        )
        n_rows, *counts = train.selectExpr(
            "count(1)", *(f"count({expr})" for expr in value_exprs)
        ).first()
        if not n_rows:
            raise InputError("The train split is empty, so no encoding can be learned")
        return cls(n_rows, dict(zip(columns, counts)), sparsity_threshold)

    @property
    def kept(self) -> tuple[str, ...]:
        """The columns whose fraction of non-missing training values exceeds ``sparse_share``."""
        return tuple(
            name
            for name, n in self.n_present.items()
            if n / self.n_rows > self.sparse_share
        )

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (name, n, n / self.n_rows, name in self.kept)
            for name, n in self.n_present.items()
        ]
        return local_table(
            spark,
            rows,
            "column_name string, n_present long, present_share double, kept boolean",
        )


def category(name: str) -> Column:
    """Cast a column to a category string, filling nulls with "" for flag lists and `MISSING_TEXT` otherwise."""
    return coalesce(
        col(name).cast("string"), lit("" if name in FLAG_COLUMNS else MISSING_TEXT)
    )


def build_text_vocabulary(
    train: DataFrame, columns: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Assign each distinct training ``value`` a 1-based ``code`` per ``column_name``, in code point order."""
    values = F.array(*map(category, columns)).cast("array<string>")
    pairs_df = train.select(
        explode(map_from_arrays(string_array_literal(columns), values)).alias(
            "column_name", "value"
        )
    )
    return number_rows(
        pairs_df.distinct(),
        "code",
        ["value"],
        by=["column_name"],
        start=1,
        largest_group=n_rows,
    )


def replace_payloads_with_lengths(sessions_df: DataFrame) -> DataFrame:
    """Replace each Base64 payload with its length, since only its length and presence are used."""
    payload_cols = [
        name
        for name, dtype in sessions_df.dtypes
        if name in PAYLOAD_LENGTH_COLUMNS and dtype == "string"
    ]
    return sessions_df.withColumns(
        {name: length(name).cast("long") for name in payload_cols}
    )


@dataclass(frozen=True)
class SessionEncoder:
    """A fitted encoder for session columns.

    Attributes:
        kept: The raw columns retained after pruning, in schema order.
        numeric: The retained columns that are already numeric.
        flag_categories: The ordered training categories of both flag columns; empty if either is pruned.
        vocabulary: The `build_text_vocabulary` output for the categorical and flag columns. It grows with
            the data, so it stays distributed.
        vocabulary_sizes: The number of vocabulary entries per categorical column.
    """

    kept: Sequence[str]
    numeric: Sequence[str]
    flag_categories: Mapping[str, Sequence[str]]
    vocabulary: DataFrame
    vocabulary_sizes: Mapping[str, int]

    @classmethod
    def fit(
        cls, train: DataFrame, kept: Sequence[str], n_rows: int | None = None
    ) -> SessionEncoder:
        """Fit on the raw columns ``kept`` by `ColumnCompleteness`; ``n_rows`` is the training row count, if known."""
        numeric_cols = [
            name
            for name in select_features(
                train, exclude=(*NON_FEATURE_COLUMNS, *PAYLOAD_LENGTH_COLUMNS)
            )
            if name in kept
        ]
        flag_cols = FLAG_COLUMNS if set(FLAG_COLUMNS) <= set(kept) else ()
        categorical_cols = [name for name in CATEGORICAL_COLUMNS if name in kept]

        column_name = col("column_name")
        count_exprs = {name: count_if(column_name == name) for name in categorical_cols}
        vocabulary_df, sizes = materialize_with(
            build_text_vocabulary(train, [*flag_cols, *categorical_cols], n_rows),
            **count_exprs,
        )
        # Flag categories determine feature names, so they are part of the schema.
        flag_rows = sorted(
            vocabulary_df.where(column_name.isin(*FLAG_COLUMNS)).collect(),
            key=lambda row: row.code,
        )
        categories = {
            name: [row.value for row in flag_rows if row.column_name == name]
            for name in flag_cols
        }
        return cls(kept, numeric_cols, categories, vocabulary_df, sizes)

    @property
    def length_columns(self) -> dict[str, str]:
        """The length column name for each retained payload column; empty if the source payload is not retained."""
        if "src_payload_b64" not in self.kept:
            return {}
        return {
            name: length_col
            for name, length_col in PAYLOAD_LENGTH_COLUMNS.items()
            if name in self.kept
        }

    @property
    def feature_names(self) -> list[str]:
        indicators = (
            f"{name}_{value}"
            for name, categories in self.flag_categories.items()
            for value in categories
        )
        return [*self._leading_measures(), *indicators, *self.length_columns.values()]

    @property
    def packet_positions(self) -> dict[str, int]:
        """The edge attribute indices of the retained packet counts, which are not features."""
        return {
            name: i
            for i, name in enumerate(self._numbers_and_codes())
            if name in PACKET_COUNT_COLUMNS
        }

    def encode(self, sessions_df: DataFrame) -> DataFrame:
        """Replace categorical and flag columns with their codes (0 if unseen in training) and add payload lengths.

        Strings are reduced to short join keys first, so payloads are never shuffled or broadcast. A missing
        payload gets the length of the `MISSING_TEXT` placeholder.
        """
        join_keys = {
            name: short_key(category(name))
            for name in (*self.flag_categories, *self.vocabulary_sizes)
        }
        lengths = {
            length_col: coalesce(name, lit(len(MISSING_TEXT)))
            for name, length_col in self.length_columns.items()
        }
        sessions_df = (
            replace_payloads_with_lengths(sessions_df)
            .withColumns({**join_keys, **lengths})
            .drop(*PAYLOAD_LENGTH_COLUMNS)
        )
        for name in join_keys:
            sessions_df = lookup_join(
                sessions_df, self._codes(name), {name: "key"}, {"_code": "code"}
            )
            sessions_df = sessions_df.withColumn(name, coalesce("_code", lit(0))).drop(
                "_code"
            )
        return sessions_df

    def one_hot(self, name: str) -> Column:
        """Return the one-hot array of an encoded flag column; all zeros for a value unseen in training."""
        zeros = array_repeat(lit(0), len(self.flag_categories.get(name, ())))
        return (
            _set_element_at(zeros, lit(1), name)
            if name in self.flag_categories
            else zeros
        )

    def with_measures(self, sessions_df: DataFrame) -> DataFrame:
        """Encode sessions and add the ``measures`` array: all unscaled features except the indicators."""
        measures = pack_columns(
            [*self._leading_measures(), *self.length_columns.values()]
        )
        return self.encode(sessions_df).withColumn(
            "measures", without_whole_stage_codegen(measures, "duration_minutes")
        )

    def fit_scaler(self, train: DataFrame) -> Scaler:
        """Fit a scaler for all features on training sessions returned by `with_measures`."""
        leading_cols = self._leading_measures()
        codes_df = train.select(
            posexplode(F.array(*self.flag_categories).cast("array<long>"))
        )
        measure_scales, count_rows = run_concurrently(
            train.sparkSession,
            lambda: Scaler.fit(
                train, [*leading_cols, *self.length_columns.values()]
            ).features,
            codes_df.groupBy("pos", "col").count().collect,
        )
        code_counts = {(col_index, code): n for col_index, code, n in count_rows}
        n_rows = sum(n for col_index, _, n in count_rows if col_index == 0)
        indicator_scales = (
            FeatureScale.of_indicator(
                f"{name}_{value}", code_counts.get((col_index, code), 0), n_rows
            )
            for col_index, (name, categories) in enumerate(self.flag_categories.items())
            for code, value in enumerate(categories, 1)
        )
        return Scaler(
            (
                *measure_scales[: len(leading_cols)],
                *indicator_scales,
                *measure_scales[len(leading_cols) :],
            )
        )

    def with_features(self, sessions_df: DataFrame, scaler: Scaler) -> DataFrame:
        """Replace the ``measures`` of encoded sessions with the full array of scaled ``features``."""
        start = stop = len(self._leading_measures())
        indicators = []
        for name, categories in self.flag_categories.items():
            scales = scaler.features[stop : (stop := stop + len(categories))]
            scaled_zeros, scaled_ones = (
                double_array_literal(
                    [(bit - scale.mean) / scale.scale for scale in scales]
                )
                for bit in (0, 1)
            )
            indicators.append(
                _set_element_at(
                    scaled_zeros, get(scaled_ones, col(name).cast("int") - 1), name
                )
            )
        scaled_df = Scaler(scaler.features[:start] + scaler.features[stop:]).transform(
            sessions_df
        )
        leading = F.slice("features", 1, start)
        lengths = F.slice("features", start + 1, len(self.length_columns))
        return scaled_df.withColumn("features", concat(leading, *indicators, lengths))

    def _codes(self, name: str) -> DataFrame:
        entries_df = self.vocabulary.where(col("column_name") == name)
        n_entries = (
            len(self.flag_categories[name])
            if name in FLAG_COLUMNS
            else self.vocabulary_sizes[name]
        )
        size = Size(n_entries, {"key": n_entries * SHA256_HEX_LENGTH})
        return with_size(
            entries_df.select(short_key(col("value")).alias("key"), "code"), size
        )

    def _numbers_and_codes(self) -> list[str]:
        return [
            name
            for name in self.kept
            if name in self.numeric or name in self.vocabulary_sizes
        ]

    def _leading_measures(self) -> list[str]:
        """Return the names of the features that precede the indicators."""
        return [
            *(
                name
                for name in self._numbers_and_codes()
                if name not in PACKET_COUNT_COLUMNS
            ),
            "duration_minutes",
        ]


def _set_element_at(array: Column, value: Column, index_col: str) -> Column:
    """Return ``array`` with ``value`` at the 1-based index in ``index_col``; index 0 leaves it unchanged."""
    index = col(index_col).cast("int")
    before = F.slice(array, 1, greatest(index - 1, lit(0)))
    after = F.slice(array, index + 1, F.size(array))
    return when(index > 0, concat(before, F.array(value), after)).otherwise(array)
