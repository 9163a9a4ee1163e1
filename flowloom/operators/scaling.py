"""Impute, log-transform and standardise numeric features, using statistics fitted on the train split only.

Each feature goes through three steps. Missing values become 0, and infinities become 0 or, when clamping, the
train bounds. If the train maximum then exceeds a threshold, ``x`` becomes ``ln(1 + |x|)``. Finally, the
train mean is subtracted and the result is divided by the train population standard deviation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, log1p, posexplode

from flowloom.errors import InputError
from flowloom.functions.numbers import (
    without_whole_stage_codegen,
    double_array,
    finite_or_null,
)
from flowloom.names import TRAIN
from flowloom.runtime.staging import local_table

LOG_THRESHOLD = 100.0

_INFINITY = "double('Infinity')"
_SCALER_SCHEMA = (
    "position int, feature string, train_max double, logged boolean, mean double, scale double,"
    " scaled_min double, scaled_max double, train_low double, train_high double, other_low double, other_high double"
)


@dataclass(frozen=True)
class FeatureScale:
    """Fitted scaling parameters for one feature.

    The scaled train values range from ``scaled_min`` to ``scaled_max``. The four bounds replace -Infinity
    and +Infinity: the ``train`` pair in train rows, the ``other`` pair in all others. They are all 0
    unless clamping is enabled.
    """

    name: str
    train_max: float
    logged: bool
    mean: float
    scale: float
    scaled_min: float
    scaled_max: float
    train_low: float
    train_high: float
    other_low: float
    other_high: float

    @classmethod
    def of_indicator(cls, name: str, n_ones: int, n_rows: int) -> FeatureScale:
        """Compute the scaling parameters of a binary feature that is 1 in ``n_ones`` of ``n_rows`` train rows."""
        mean = n_ones / n_rows
        scale = math.sqrt(n_ones * (n_rows - n_ones)) / n_rows or 1.0
        low = float(n_ones == n_rows)
        high = float(n_ones > 0)
        return cls(
            name,
            high,
            False,
            mean,
            scale,
            (low - mean) / scale,
            (high - mean) / scale,
            0.0,
            0.0,
            0.0,
            0.0,
        )

    def sql(self, value: str, is_train: str) -> str:
        """Build the SQL expression that scales ``value``. ``is_train`` is a SQL predicate matching train rows."""
        if self.train_low or self.train_high:
            low = f"IF({is_train}, {_literal(self.train_low)}, {_literal(self.other_low)})"
            high = f"IF({is_train}, {_literal(self.train_high)}, {_literal(self.other_high)})"
            fill_value = f"CASE {value} WHEN {_INFINITY} THEN {high} WHEN -{_INFINITY} THEN {low} ELSE 0D END"
        else:
            fill_value = "0D"
        imputed = f"IF(abs({value}) < {_INFINITY}, {value}, {fill_value})"
        transformed = f"log1p(abs({imputed}))" if self.logged else imputed
        return f"({transformed} - {_literal(self.mean)}) / {_literal(self.scale)}"


@dataclass(frozen=True)
class Scaler:
    """A fitted scaler for the elements of the array column ``measures``."""

    features: tuple[FeatureScale, ...]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        names: Sequence[str],
        *,
        clamp: bool = False,
        log_threshold: float = LOG_THRESHOLD,
    ) -> Scaler:
        """Fit imputation, log transform and standardisation in a single pass over ``train``.

        The pass computes the raw and log-transformed moments of the finite values, and only counts the
        others. Their fill values are constants, so they can be merged in once the bounds are known.
        """
        if not names:
            raise InputError("The input has no numeric column to use as a feature")
        stats = {row.position: row for row in _compute_feature_stats(train).collect()}
        if not stats:
            raise InputError("The train split is empty, so no scaling can be learned")
        return cls(
            tuple(
                _fit_feature(name, stats[i], clamp, log_threshold)
                for i, name in enumerate(names)
            )
        )

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.features]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace ``measures`` with the scaled ``features``. Values outside the train range are not clipped.

        The train bounds apply only to rows whose ``split`` is train. Without that column, all rows count as held out.
        """
        is_train = _train_predicate(df)
        scaled = (
            feature.sql(f"measures[{i}]", is_train)
            for i, feature in enumerate(self.features)
        )
        features = without_whole_stage_codegen(double_array(scaled), "measures")
        return df.withColumn("features", features).drop("measures")

    def scale_like(self, name: str, df: DataFrame, column: str) -> Column:
        """Scale one ``column`` of ``df`` with the parameters of feature ``name``, without reading other features."""
        return expr(
            self.features[self.names.index(name)].sql(column, _train_predicate(df))
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the fitted parameters as a DataFrame with one row per feature."""
        rows = [
            (position, *astuple(feature))
            for position, feature in enumerate(self.features)
        ]
        return local_table(spark, rows, _SCALER_SCHEMA)


class _Moments(NamedTuple):
    n: int
    low: float
    high: float
    mean: float
    variance: float

    @classmethod
    def constant(cls, n: int, value: float) -> _Moments:
        return cls(n, value, value, value, 0.0)

    @classmethod
    def merged(cls, *parts: _Moments) -> _Moments:
        parts = [part for part in parts if part.n]
        n = sum(part.n for part in parts)
        mean = sum(part.n / n * part.mean for part in parts)
        variance = sum(
            part.n / n * (part.variance + (part.mean - mean) * (part.mean - mean))
            for part in parts
        )
        return cls(
            n,
            min(part.low for part in parts),
            max(part.high for part in parts),
            mean,
            variance,
        )


def _compute_feature_stats(train: DataFrame) -> DataFrame:
    """Compute statistics per feature. Grouping by position keeps the plan size independent of the feature count."""
    values = train.select(posexplode("measures").alias("position", "raw"))
    values = values.withColumn("x", finite_or_null(col("raw"))).withColumn(
        "y", log1p(F.abs("x"))
    )
    aggregates = (
        "struct(count(x), min(x), max(x), avg(x), var_pop(x)) AS plain",
        "struct(count(x), min(y), max(y), avg(y), var_pop(y)) AS logged",
        "array(log1p(abs(min(x))), log1p(abs(max(x)))) AS logged_bounds",
        "count_if(raw IS NULL OR isnan(raw)) AS n_missing",
        f"count_if(raw = -{_INFINITY}) AS n_low",
        f"count_if(raw = {_INFINITY}) AS n_high",
    )
    return values.groupBy("position").agg(*map(expr, aggregates))


def _fit_feature(
    name: str, stats: Row, clamp: bool, log_threshold: float
) -> FeatureScale:
    def compute_imputed_moments(finite_stats: Row, low: float, high: float) -> _Moments:
        return _Moments.merged(
            _Moments(*finite_stats),
            _Moments.constant(stats.n_missing, 0.0),
            _Moments.constant(stats.n_low, low),
            _Moments.constant(stats.n_high, high),
        )

    finite_moments = _Moments(*stats.plain)
    use_bounds = clamp and finite_moments.n > 0
    low, high = (finite_moments.low, finite_moments.high) if use_bounds else (0.0, 0.0)
    # Held-out rows are clamped to the range of the imputed train column, where missing values are 0.
    other_low, other_high = (
        (min(low, 0.0), max(high, 0.0)) if stats.n_missing else (low, high)
    )

    moments = compute_imputed_moments(stats.plain, low, high)
    train_max = moments.high
    use_log = train_max > log_threshold
    if use_log:
        moments = compute_imputed_moments(
            stats.logged, *(stats.logged_bounds if use_bounds else (0.0, 0.0))
        )
    # Floating-point sums accumulate rounding error, so detect a constant column by its range, not its variance.
    if moments.low == moments.high:
        mean, scale = moments.low, 1.0
    else:
        mean = moments.mean
        scale = math.sqrt(moments.variance) or 1.0
    scaled_range = ((moments.low - mean) / scale, (moments.high - mean) / scale)
    return FeatureScale(
        name,
        train_max,
        use_log,
        mean,
        scale,
        *scaled_range,
        low,
        high,
        other_low,
        other_high,
    )


def _train_predicate(df: DataFrame) -> str:
    return f"split = '{TRAIN}'" if "split" in df.columns else "false"


def _literal(value: float) -> str:
    return f"double('{value!r}')"
