"""Assign subnet ids in order of first occurrence, reserving 0 for unknown subnets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from flowloom.functions.addresses import subnet_key
from flowloom.names import TIME_ORDER
from flowloom.operators.endpoints import explode_endpoints
from flowloom.operators.joins import lookup_join
from flowloom.operators.numbering import number_rows
from flowloom.runtime.staging import materialize, get_size

UNKNOWN_SUBNET = 0


def build_subnet_vocabulary(
    flows: DataFrame, order_by: Sequence[str] = TIME_ORDER
) -> DataFrame:
    """Return ``subnet_key``, ``subnet_id`` and ``n_hosts`` for each subnet in ``flows``.

    Ids start at 1 and follow ``order_by``, with all source subnets numbered before destination-only ones.
    """
    numbered = number_rows(
        _find_first_occurrences(flows, order_by), "subnet_id", ["first_seen"], start=1
    )
    return materialize(numbered.select("subnet_key", "subnet_id", "n_hosts"))


def find_new_subnets(
    vocabulary: DataFrame, flows: DataFrame, order_by: Sequence[str] = TIME_ORDER
) -> DataFrame:
    """Return the subnets in ``flows`` that are missing from ``vocabulary``, continuing its id sequence."""
    new_subnets = _find_first_occurrences(flows, order_by).join(
        vocabulary, "subnet_key", "left_anti"
    )
    numbered = number_rows(
        new_subnets, "subnet_id", ["first_seen"], start=get_size(vocabulary).rows + 1
    )
    return materialize(numbered.select("subnet_key", "subnet_id", "n_hosts"))


def attach_subnets(
    df: DataFrame,
    vocabulary: DataFrame,
    address_col: str = "ip",
    output_col: str = "subnet_id",
) -> DataFrame:
    """Look up the subnet id for ``address_col`` and add it as ``output_col``."""
    keyed = df.withColumn("subnet_key", subnet_key(address_col))
    joined = lookup_join(keyed, vocabulary, ["subnet_key"], {output_col: "subnet_id"})
    return joined.withColumn(
        output_col, coalesce(output_col, lit(UNKNOWN_SUBNET))
    ).drop("subnet_key")


def attach_endpoint_subnets(flows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``src_subnet_id`` and ``dst_subnet_id``."""
    for endpoint in ("src", "dst"):
        flows = attach_subnets(
            flows, vocabulary, f"{endpoint}_ip", f"{endpoint}_subnet_id"
        )
    return flows


def _find_first_occurrences(flows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the first occurrence and host count of each subnet.

    Aggregates by host first so that each distinct address is parsed only once.
    """
    sort_key = struct((~col("sent")).alias("as_destination"), *order_by)
    hosts = (
        explode_endpoints(flows, *order_by)
        .groupBy("ip")
        .agg(F.min(sort_key).alias("first_seen"))
    )
    return hosts.groupBy(subnet_key("ip").alias("subnet_key")).agg(
        F.min("first_seen").alias("first_seen"), count("*").alias("n_hosts")
    )
