"""Column expressions for numeric values that may be null, non-finite or stored as strings."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, from_json, lit, stddev_pop, when

from flowloom.functions.text import PADDING_PATTERN, quoted, stripped

_DECIMAL_PATTERN = r"(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_NUMBER_PATTERN = rf"\A{PADDING_PATTERN}[+-]?(?:{_DECIMAL_PATTERN}|(?i:inf(?:inity)?)){PADDING_PATTERN}\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def zero_non_finite(value: Column) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return coalesce(finite_or_null(value), lit(0.0))


def is_number_text(text: Column) -> Column:
    """Check whether ``text`` is a decimal number or infinity. A cast would also accept ``1f`` or ``0x1p3``."""
    return text.rlike(_NUMBER_PATTERN)


def read_number(text: Column) -> Column:
    """Cast a string that passes `is_number_text` to double. Trimming is a fallback, as it is rarely needed."""
    return coalesce(text.try_cast("double"), stripped(text).try_cast("double"))


def coerce_numeric(text: Column) -> Column:
    """Parse ``text`` as a double, defaulting to 0 if it is null or non-numeric."""
    return when(is_number_text(text), read_number(text)).otherwise(0.0)


def double_array(expressions: Iterable[str]) -> Column:
    """Build an ``array<double>`` from any number of SQL expressions in a single ``F.expr`` call."""
    elements = ", ".join(f"CAST({expression} AS DOUBLE)" for expression in expressions)
    return expr(f"array({elements})" if elements else "CAST(array() AS ARRAY<DOUBLE>)")


def double_array_literal(values: Sequence[float]) -> Column:
    """Build a constant ``array<double>`` as a single expression, regardless of its length."""
    return from_json(lit(json.dumps(values)), "array<double>")


def without_whole_stage_codegen(wide_expr: Column, source_col: str) -> Column:
    """Evaluate ``wide_expr`` where ``source_col`` is not null, bypassing whole-stage codegen.

    Whole-stage codegen puts an array of many computed elements into one method. The JVM never JIT-compiles
    a method that large, so it runs several times slower. Adding a lambda to the projection makes Spark
    generate many small methods instead.
    """
    return when(
        expr(f"exists(array({quoted(source_col)} IS NOT NULL), given -> given)"),
        wide_expr,
    )


def pack_columns(column_names: Iterable[str]) -> Column:
    """Combine the given columns into one ``array<double>``."""
    return double_array(map(quoted, column_names))


def stable_stddev_pop(value: Column | str) -> Column:
    """Compute the population standard deviation, returning exactly 0 for constant groups to avoid rounding error."""
    return when(F.min(value) == F.max(value), 0.0).otherwise(stddev_pop(value))
