"""Measure how val and test differ from train: unseen values and feature drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, get, least, lit, posexplode, when

from flowloom.functions.addresses import subnet_key
from flowloom.functions.text import name_at
from flowloom.names import SPLITS, TEST, TRAIN, VAL
from flowloom.operators.endpoints import explode_endpoints
from flowloom.operators.joins import lookup_join
from flowloom.operators.reports import feature_moments, union_with_key
from flowloom.operators.scaling import Scaler
from flowloom.runtime.staging import materialize

_NOT_IN_TRAIN = f"{TRAIN} = 0"


def unseen_in_train(flows: DataFrame, label_counts: DataFrame) -> DataFrame:
    """Count the hosts, subnets, host pairs and classes in each held-out split that are absent from train.

    ``label_counts`` holds ``n_flows`` per ``split`` and ``label``. Flows are aggregated once, by host pair
    with one count column per split, and then rolled up to hosts and subnets.
    """
    totals = [F.sum(split).alias(split) for split in SPLITS]
    classes = label_counts.groupBy("label").agg(*_count_per_split(col("n_flows")))
    pairs = materialize(
        flows.groupBy("src_ip", "dst_ip").agg(*_count_per_split(lit(1)))
    )
    hosts = materialize(
        explode_endpoints(pairs, *SPLITS)
        .groupBy("ip")
        .agg(*totals, subnet_key("ip").alias("subnet_key"))
    )
    subnets = materialize(hosts.groupBy("subnet_key").agg(*totals))

    # Take host and subnet flow counts from the pairs, to avoid counting a flow once per endpoint.
    flagged = _flag_unseen_endpoints(
        pairs.where(col(VAL) + col(TEST) > 0), hosts, subnets
    )
    counts_by_kind = {
        "host": _tally(hosts, flows=False).union(
            _tally(flagged, "has_new_host", values=False)
        ),
        "subnet": _tally(subnets, flows=False).union(
            _tally(flagged, "has_new_subnet", values=False)
        ),
        "pair": _tally(pairs),
        "class": _tally(classes),
    }
    return (
        union_with_key(counts_by_kind, "kind")
        .groupBy("split", "kind")
        .agg(
            expr("sum(n_values) AS n_distinct"),
            expr("sum(IF(unseen, n_values, 0)) AS n_unseen"),
            expr("sum(n_flows) AS n_flows"),
            expr("sum(IF(unseen, n_flows, 0)) AS n_flows_unseen"),
        )
    )


def _count_per_split(weight: Column) -> list[Column]:
    return [
        F.sum(when(col("split") == split, weight).otherwise(0)).alias(split)
        for split in SPLITS
    ]


def _flag_unseen_endpoints(
    pairs: DataFrame, hosts: DataFrame, subnets: DataFrame
) -> DataFrame:
    """Flag pairs with an unseen host or subnet. An unseen subnet implies an unseen host, so one lookup covers both."""
    new_hosts = materialize(
        lookup_join(
            hosts.where(_NOT_IN_TRAIN), subnets, ["subnet_key"], {"subnet_uses": TRAIN}
        )
    )
    for side in ("src", "dst"):
        pairs = lookup_join(
            pairs,
            new_hosts,
            {f"{side}_ip": "ip"},
            {f"{side}_subnet_uses": "subnet_uses"},
        )
    min_uses = least("src_subnet_uses", "dst_subnet_uses")
    return pairs.withColumns(
        {"has_new_host": min_uses.isNotNull(), "has_new_subnet": min_uses.eqNullSafe(0)}
    )


def _tally(
    counts: DataFrame,
    unseen_expr: str = _NOT_IN_TRAIN,
    *,
    values: bool = True,
    flows: bool = True,
) -> DataFrame:
    """Unpivot ``counts`` into each row's contribution to the distinct value and flow counts per held-out split."""
    by_split = counts.withColumn("unseen", expr(unseen_expr)).unpivot(
        "unseen", [VAL, TEST], "split", "n"
    )
    count_exprs = (f"{int(values)} AS n_values", f"{int(flows)} * n AS n_flows")
    return by_split.where("n > 0").selectExpr("split", "unseen", *count_exprs)


def feature_drift(flows: DataFrame, scaler: Scaler) -> DataFrame:
    """Compute each scaled feature's moments and count its values outside the train range, per held-out split."""
    scaled = scaler.transform(flows.where(col("split") != TRAIN))
    values = scaled.select("split", posexplode("features").alias("position", "value"))
    train_min = get(
        lit([feature.scaled_min for feature in scaler.features]), "position"
    )
    train_max = get(
        lit([feature.scaled_max for feature in scaler.features]), "position"
    )
    drift = values.groupBy("split", "position").agg(
        name_at(scaler.names, "position").alias("feature"),
        *feature_moments(),
        count_if(col("value") < train_min).alias("n_below"),
        count_if(col("value") > train_max).alias("n_above"),
    )
    return drift.drop("position")
