"""Cleaning of raw flows: labels, timestamps, addresses, time windows and class IDs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    when,
)

from flowloom.functions.addresses import clean_address
from flowloom.functions.text import stripped
from flowloom.functions.times import day_first_time, floor_time
from flowloom.names import MISSING_TEXT
from flowloom.operators.columns import with_columns_no_pushdown
from flowloom.operators.joins import lookup_join
from flowloom.operators.numbering import number_rows
from flowloom.runtime.concurrency import lazy
from flowloom.runtime.staging import materialize, get_size, stage


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning configuration for one type of export.

    Attributes:
        window_seconds: Duration of the time windows.
        keep_unlabelled: Whether rows without a label form the class ``nan`` instead of being dropped.
        junk_labels: Lowercase labels whose rows are dropped. Rows with a blank label are always dropped.
        untimed_rows_name_classes: Whether a label counts as a class when it occurs only on rows with
            a missing timestamp. A label on a row with an unparseable timestamp always counts.
        require_addresses: Whether a missing address drops the row instead of becoming the host ``nan``.
        time_formats: Fallback Spark datetime patterns, tried in order when no default format matches.
    """

    window_seconds: int
    keep_unlabelled: bool = False
    junk_labels: Sequence[str] = ("nan", "none")
    untimed_rows_name_classes: bool = False
    require_addresses: bool = False
    time_formats: Sequence[str] = ()


EXPORT_RULES = CleaningRules(window_seconds=20, keep_unlabelled=True, junk_labels=())
CAPTURE_RULES = CleaningRules(
    window_seconds=20, untimed_rows_name_classes=True, require_addresses=True
)
TUNNEL_RULES = CleaningRules(window_seconds=60)


def validate_flows(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Add ``clean_label``, ``ts`` and a drop ``reason`` to every raw row; ``reason`` is null for valid rows."""
    label = stripped("label")
    if rules.keep_unlabelled:
        label = coalesce(label, lit(MISSING_TEXT))
    parsed_df = with_columns_no_pushdown(
        raw_df,
        clean_label=label,
        ts=day_first_time(col("time_text"), rules.time_formats),
    )
    return parsed_df.withColumn("reason", _drop_reason(rules))


def _drop_reason(rules: CleaningRules) -> Column:
    label = coalesce("clean_label", lit(""))
    is_invalid_label = (
        lower(label).isin("", *rules.junk_labels) if rules.junk_labels else label == ""
    )
    reason = when(is_invalid_label, "label").when(isnull("ts"), "time")
    if rules.require_addresses:
        reason = reason.when(isnull("src_ip") | isnull("dst_ip"), "address")
    return reason


def normalize_endpoints(df: DataFrame) -> DataFrame:
    """Trim both addresses, and fill in missing addresses and source ports."""
    return df.withColumns(
        {
            "src_ip": clean_address("src_ip"),
            "dst_ip": clean_address("dst_ip"),
            "src_port": coalesce("src_port", lit(0)),
        }
    )


def normalize_flows(validated_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Normalize labels and endpoints and add ``window_start``, which is null for invalid rows."""
    window_start = when(isnull("reason"), floor_time(col("ts"), rules.window_seconds))
    windowed_df = validated_df.withColumns(
        {"label": col("clean_label"), "window_start": window_start}
    )
    return normalize_endpoints(windowed_df).drop("clean_label", "time_text")


def filter_valid_flows(validated_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return the normalized rows that passed `validate_flows`."""
    return normalize_flows(validated_df.where("reason IS NULL"), rules).drop("reason")


def count_drops(validated_df: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Count dropped rows per ``reason`` as ``n_rows``, summing ``weight_col`` for pre-aggregated input."""
    return (
        validated_df.where("reason IS NOT NULL")
        .groupBy("reason")
        .agg(F.sum(weight_col or lit(1)).alias("n_rows"))
    )


def clean_rows(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Apply row-level cleaning to a batch or streaming DataFrame, without assigning class IDs."""
    return filter_valid_flows(validate_flows(raw_df, rules), rules)


def attach_label_ids(flows_df: DataFrame, classes_df: DataFrame) -> DataFrame:
    """Add each flow's ``label_id``, which is null for labels missing from ``classes_df``."""
    return lookup_join(flows_df, classes_df, ["label"], ["label_id"])


class CleanFlows:
    """A cleaned export with the summary tables used to assign splits.

    All summaries derive from one pass that counts rows by window and label. Their size scales with the
    capture duration, not the number of flows. Each is computed lazily. With ``stage``, the cleaned rows
    are staged as Parquet, so a job parses its input once and each pass reads only the columns it needs.
    """

    def __init__(self, raw_df: DataFrame, rules: CleaningRules, *, stage: bool = False):
        self.rules = rules
        self._stage = stage
        self._screened = validate_flows(raw_df, rules)

    @lazy
    def rows(self) -> DataFrame:
        """The valid flows."""
        if self._stage:
            return self._judged.where("window_start IS NOT NULL").drop(
                "reason", "names_class"
            )
        return filter_valid_flows(self._screened, self.rules)

    @lazy
    def labelled(self) -> DataFrame:
        """The valid flows with their ``label_id``."""
        return attach_label_ids(self.rows, self.classes)

    @lazy
    def classes(self) -> DataFrame:
        """The class table: ``label``, ``label_id``, ``n_flows`` and ``n_windows``, with IDs in code point order.

        IDs are assigned before rows with invalid timestamps are dropped, so a class may have no flows.
        """
        counts_df = (
            self._tally.where("names_class")
            .groupBy("label")
            .agg(
                F.sum(
                    when(isnotnull("window_start"), col("n_flows")).otherwise(0)
                ).alias("n_flows"),
                count("window_start").alias("n_windows"),
            )
        )
        return self._numbered(counts_df, "label_id", "label")

    @lazy
    def windows(self) -> DataFrame:
        """The non-empty windows: ``window_start``, ``n_flows`` and a 0-based chronological ``window_rank``."""
        counts_df = self.label_counts.groupBy("window_start").agg(
            F.sum("n_flows").alias("n_flows")
        )
        return self._numbered(counts_df, "window_rank", "window_start")

    @lazy
    def label_counts(self) -> DataFrame:
        """``n_flows`` per ``window_start`` and ``label``, omitting combinations with no flows."""
        return self._tally.where("window_start IS NOT NULL").drop(
            "reason", "names_class"
        )

    @lazy
    def class_counts(self) -> DataFrame:
        """`label_counts` with ``label_id`` added."""
        return attach_label_ids(self.label_counts, self.classes)

    @lazy
    def dropped(self) -> DataFrame:
        """Dropped row counts per reason; see `count_drops`."""
        return count_drops(self._tally, "n_flows")

    @lazy
    def _judged(self) -> DataFrame:
        """All rows, normalized. An invalid row has a ``reason`` and no window, but may still define a class."""
        passes_time_check = lit(self.rules.untimed_rows_name_classes) | isnotnull(
            "time_text"
        )
        defines_class = expr("reason IS DISTINCT FROM 'label'") & passes_time_check
        normalized_df = normalize_flows(
            self._screened.withColumn("names_class", defines_class), self.rules
        )
        return stage(normalized_df, "flows") if self._stage else normalized_df

    @lazy
    def _tally(self) -> DataFrame:
        grouped = self._judged.groupBy("window_start", "label", "reason", "names_class")
        return materialize(grouped.agg(count("*").alias("n_flows")))

    def _numbered(
        self, summary_df: DataFrame, output_col: str, order_col: str
    ) -> DataFrame:
        return materialize(
            number_rows(
                summary_df,
                output_col,
                [order_col],
                largest_group=get_size(self._tally).rows,
            )
        )
