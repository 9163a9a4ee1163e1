"""Stratified random split of windows that preserves each dominant class's proportion in every split."""

from __future__ import annotations

import math
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    expr,
    lit,
    md5,
    min_by,
    struct,
    when,
)

from flowloom.functions.times import epoch_seconds
from flowloom.names import TEST, TRAIN, VAL
from flowloom.operators.joins import lookup_join
from flowloom.operators.numbering import number_rows
from flowloom.runtime.staging import local_table, materialize

SEED = 42
HOLDOUT_FRACTION = 0.2
TEST_FRACTION_OF_HOLDOUT = 0.5


def get_majority_class(classes: DataFrame) -> Row:
    """Return the ``label_id`` and ``label`` of the class with the most flows, treated as normal traffic."""
    majority = (
        classes.orderBy(desc("n_flows"), "label_id").select("label_id", "label").first()
    )
    return majority or Row(label_id=None, label=None)


def assign_window_strata(class_counts: DataFrame, normal_id: int | None) -> DataFrame:
    """Set each window's ``stratum`` to its most frequent attack class, or ``normal_id`` if it has no attacks."""
    normal_id_col = lit(normal_id).cast("long")
    attack_count = when(col("label_id") != normal_id_col, col("n_flows")).otherwise(0)
    return class_counts.groupBy("window_start").agg(
        F.sum("n_flows").alias("n_flows"),
        F.sum(attack_count).alias("n_attacks"),
        normal_id_col.alias("normal_id"),
        min_by("label_id", struct(-attack_count, "label_id")).alias("stratum"),
    )


def apportion(n_slots: int, sizes: Mapping[int, int]) -> dict[int, int]:
    """Allocate ``n_slots`` in proportion to ``sizes`` by largest remainder, breaking ties by lowest key."""
    total = sum(sizes.values()) or 1
    shares = {key: divmod(n_slots * size, total) for key, size in sizes.items()}
    n_unallocated = n_slots - sum(quotient for quotient, _ in shares.values())
    rounded_up = set(
        sorted(shares, key=lambda key: (-shares[key][1], key))[:n_unallocated]
    )
    return {
        key: quotient + (key in rounded_up) for key, (quotient, _) in shares.items()
    }


def compute_stratum_quotas(
    sizes: Mapping[int, int],
    holdout_fraction: float = HOLDOUT_FRACTION,
    test_fraction: float = TEST_FRACTION_OF_HOLDOUT,
) -> dict[int, tuple[int, int, int]]:
    """Return the number of train, val and test windows for each stratum."""
    n_windows = sum(sizes.values())
    n_holdout = math.ceil(Decimal(str(holdout_fraction)) * n_windows)
    n_test = math.ceil(Decimal(str(test_fraction)) * n_holdout)
    train = apportion(n_windows - n_holdout, sizes)
    holdout = {stratum: size - train[stratum] for stratum, size in sizes.items()}
    val = apportion(n_holdout - n_test, holdout)
    return {
        stratum: (train[stratum], val[stratum], holdout[stratum] - val[stratum])
        for stratum in sizes
    }


def split_stratified(
    strata: DataFrame,
    seed: int = SEED,
    holdout_fraction: float = HOLDOUT_FRACTION,
    test_fraction: float = TEST_FRACTION_OF_HOLDOUT,
) -> DataFrame:
    """Add ``split`` to each window, along with its stratum's quotas ``n_train``, ``n_val`` and ``n_test``.

    Quotas are met exactly. Windows within a stratum are ordered by a seeded hash of their start time, so
    the result is independent of input order and partitioning. There are no more strata than windows, so
    the counts collected to the driver are bounded by the time range, not the traffic volume.
    """
    strata = materialize(strata)
    sizes = dict(strata.groupBy("stratum").count().collect())
    quotas = local_table(
        strata.sparkSession,
        [
            (stratum, *quota)
            for stratum, quota in compute_stratum_quotas(
                sizes, holdout_fraction, test_fraction
            ).items()
        ],
        "stratum long, n_train long, n_val long, n_test long",
    )
    sort_hash = md5(concat_ws(":", lit(seed), epoch_seconds(col("window_start"))))
    max_stratum_size = max(sizes.values(), default=0)
    ranked = number_rows(
        strata,
        "drawn",
        [sort_hash, "window_start"],
        ["stratum"],
        largest_group=max_stratum_size,
    )
    split = (
        when(expr("drawn < n_train"), TRAIN)
        .when(expr("drawn < n_train + n_val"), VAL)
        .otherwise(TEST)
    )
    return (
        lookup_join(ranked, quotas, ["stratum"], ["n_train", "n_val", "n_test"])
        .withColumn("split", split)
        .drop("drawn")
    )
