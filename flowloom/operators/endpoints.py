"""Per-host aggregations over the source and destination endpoints of flows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

PRIVILEGED_PORT_LIMIT = 1024
RATIO_SMOOTHING = 1e-6
HUB_DEGREE = 50


def explode_endpoints(
    flows_df: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Explode each flow into two rows in one scan: ``ip``, its ``peer``, and whether ``ip`` ``sent`` the flow."""
    endpoints_sql = (
        "inline(array(struct(src_ip AS ip, dst_ip AS peer, true AS sent),"
        " struct(dst_ip AS ip, src_ip AS peer, false AS sent)))"
    )
    return flows_df.select(*passthrough_cols, expr(endpoints_sql))


def degree_aggregates() -> list[Column]:
    """Return the in-degree and out-degree aggregates for the output of `explode_endpoints`.

    Degrees count flows, not distinct neighbours; a self-loop adds one to each.
    """
    return [
        expr("count_if(NOT sent) AS in_degree"),
        expr("count_if(sent) AS out_degree"),
    ]


def total_degree() -> Column:
    return col("in_degree") + col("out_degree")


def is_hub(threshold: int = HUB_DEGREE) -> Column:
    return total_degree() > threshold


def aggregate_host_activity(
    flows_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute both degrees, ``priv_ratio`` and ``pkt_sum`` per ``group_cols`` and ``ip``, in batch or streaming.

    ``priv_ratio`` is the fraction of a host's outgoing flows with a privileged source port, and ``pkt_sum`` sums
    ``packets`` over all its outgoing flows. All four use partial aggregation before the shuffle, so a flooded
    host (a hot key) shuffles only one row per group and task.
    """
    privileged_count_sql = f"count_if(sent AND src_port < {PRIVILEGED_PORT_LIMIT})"
    return (
        explode_endpoints(flows_df, *group_cols, "src_port", "packets")
        .groupBy(*group_cols, "ip")
        .agg(
            *degree_aggregates(),
            expr(
                f"{privileged_count_sql} / (count_if(sent) + {RATIO_SMOOTHING}D) AS priv_ratio"
            ),
            expr("sum(IF(sent, packets, 0D)) AS pkt_sum"),
        )
    )
