"""The many-to-one join used for all lookups, safe for any table size or key skew."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from flowloom.functions.text import quoted
from flowloom.runtime.limits import (
    max_broadcast_bytes,
    max_group_rows,
    shuffle_partitions,
)
from flowloom.runtime.staging import materialize, get_size

ColumnNames = Sequence[str] | Mapping[str, str]

# Keys outside the 1,000 most frequent each account for under 0.1% of the rows and are joined unsalted.
MAX_SALTED_KEYS = 1000
SAMPLED_ROWS_PER_HOT_KEY = 100


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: ColumnNames,
    value_columns: ColumnNames,
    *,
    how: str = "left",
    usage: str | None = None,
    broadcast: bool = True,
) -> DataFrame:
    """Enrich ``df`` with columns from ``lookup_df``, which must have one row per join key.

    ``on`` and ``value_columns`` list column names, or map names on the ``df`` side to names in ``lookup_df``.
    The lookup table is broadcast if ``broadcast`` is set and its measured size is within the limit. Otherwise
    a shuffle join is used, with hot keys salted across all partitions. ``usage`` may name a column of
    ``lookup_df`` that holds each key's row count in ``df``; without it, hot keys are detected by sampling ``df``.
    """
    keys = _as_mapping(on)
    columns = {**keys, **_as_mapping(value_columns)}
    lookup_df = materialize(lookup_df)
    right_df = lookup_df.selectExpr(
        *(f"{quoted(source)} AS {quoted(alias)}" for alias, source in columns.items())
    )
    if broadcast and can_broadcast(lookup_df, columns.values()):
        return df.join(F.broadcast(right_df), list(keys), how)
    right_df = with_shuffle_join_hint(
        right_df, get_size(lookup_df).bytes_of(columns.values())
    )
    if usage:
        hot_keys = _find_hot_keys(
            lookup_df.select(
                _key_hash(keys.values()).alias("key"), col(usage).alias("n")
            )
        )
    else:
        hot_keys = _find_hot_keys(_estimate_key_counts(df, list(keys)))
    return (
        _salted_join(df, right_df, list(keys), hot_keys, how)
        if hot_keys
        else df.join(right_df, list(keys), how)
    )


def can_broadcast(df: DataFrame, columns: Iterable[str] | None = None) -> bool:
    """Return whether the measured size of ``columns`` (all by default) is within the broadcast threshold."""
    return get_size(df).bytes_of(columns or df.columns) <= max_broadcast_bytes(
        df.sparkSession
    )


def with_shuffle_join_hint(df: DataFrame, n_bytes: int) -> DataFrame:
    """Add a shuffle join hint based on the table's measured size, since Spark has only an estimate.

    If each partition is small enough, use a shuffle hash join to avoid sorting the other side.
    """
    bytes_per_partition = n_bytes / shuffle_partitions(df.sparkSession)
    return df.hint(
        "shuffle_hash"
        if bytes_per_partition <= max_broadcast_bytes(df.sparkSession)
        else "merge"
    )


def _as_mapping(names: ColumnNames) -> dict[str, str]:
    return dict(names) if isinstance(names, Mapping) else {name: name for name in names}


def _key_hash(keys: Iterable[str]) -> Column:
    return xxhash64(*map(quoted, keys))


def _estimate_key_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / max_group_rows(df.sparkSession))
    sample = df.select(_key_hash(keys).alias("key")).sample(fraction, seed=0)
    return sample.groupBy("key").agg((count("*") / fraction).alias("n"))


def _find_hot_keys(key_counts: DataFrame) -> list[int]:
    hot_keys = key_counts.where(col("n") > max_group_rows(key_counts.sparkSession))
    return [
        row.key for row in hot_keys.orderBy(desc("n")).limit(MAX_SALTED_KEYS).collect()
    ]


def _salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: list[str],
    hot_keys: list[int],
    how: str,
) -> DataFrame:
    """Join on salted keys, replicating each hot key's right-side row once per shuffle partition.

    The salt is a hash of the row's content, so partitioning stays deterministic across task retries.
    """
    n_salts = shuffle_partitions(left_df.sparkSession)
    is_hot = _key_hash(keys).isin(hot_keys)
    row_hash = _key_hash(["row_id"] if "row_id" in left_df.columns else left_df.columns)
    salt = when(is_hot, pmod(row_hash, lit(n_salts)).cast("int")).otherwise(0)
    all_salts = explode(sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0)))
    joined = left_df.withColumn("_salt", salt).join(
        right_df.withColumn("_salt", all_salts), [*keys, "_salt"], how
    )
    return joined.drop("_salt")
