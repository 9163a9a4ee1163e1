"""Reassemble multiline CSV records, whose quoted fields contain line breaks, in parallel.

A quote opens a field only at the start of that field. The field spans multiple lines if the next unescaped
quote closes it properly, before a comma or end of line. Otherwise the line is treated as truncated and remains
a separate record, so one malformed line cannot consume the rest of the file.

Only lines with an unescaped quote affect the parser state, and each is reduced to three flags. Blocks are
scanned independently; each block's initial state is derived from one summary row per preceding block.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    min_by,
    sort_array,
    struct,
)

from flowloom.operators.joins import lookup_join
from flowloom.operators.numbering import number_slices
from flowloom.runtime.limits import shuffle_partitions
from flowloom.runtime.staging import materialize

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_OPEN_FIELD = rf'(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT}\z'
_FLAGS = ("line_no", "opens", "closes", "reopens")

# Sentinel for the start line of a record that began in an earlier block.
_INHERITED_START = -1


def ends_in_quoted_field(line_col: str) -> Column:
    """Check whether a line ends inside a quoted field, assuming it starts a record."""
    return col(line_col).contains('"') & col(line_col).rlike(rf"\A{_OPEN_FIELD}")


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge each multiline record in the materialized ``lines`` into one row at the position of its first line."""
    numbered = number_slices(lines, "line_no", ["block"], ["part_id"], stored=True)
    tagged = lookup_join(
        numbered,
        _find_multiline_record_lines(numbered),
        ["part_id", "line_no"],
        ["first_line"],
    )
    text = array_join(sort_array(collect_list(struct("line_no", "line")))["line"], "\n")
    grouped = tagged.where("first_line IS NOT NULL").groupBy(
        "export_id", "part_id", "first_line"
    )
    merged = grouped.agg(
        F.min("block").alias("block"),
        min_by("serial", "line_no").alias("serial"),
        text.alias("line"),
    )
    records = (
        tagged.where("first_line IS NULL")
        .select(lines.columns)
        .union(merged.select(lines.columns))
    )
    n_partitions = max(
        lines.sparkSession.sparkContext.defaultParallelism,
        shuffle_partitions(lines.sparkSession),
    )
    repartitioned = records.repartition(n_partitions, "part_id", "block")
    return materialize(repartitioned.sortWithinPartitions("part_id", "block", "serial"))


def _find_multiline_record_lines(lines: DataFrame) -> DataFrame:
    """Return ``part_id``, ``line_no`` and the record's ``first_line`` for every line of a multiline record."""
    line = col("line")
    quote_flags = lines.where(
        line.contains('"') & line.rlike(rf'\A{_QUOTED_TEXT}"')
    ).select(
        "part_id",
        "block",
        "line_no",
        ends_in_quoted_field("line").alias("opens"),
        line.rlike(rf'\A{_QUOTED_TEXT}"(?:,|\r?\z)').alias("closes"),
        line.rlike(rf'\A{_QUOTED_TEXT}",{_OPEN_FIELD}').alias("reopens"),
    )
    blocks = materialize(quote_flags).groupBy("part_id", "block")
    summaries = blocks.applyInArrow(
        _summarize_quote_state, "part_id long, block long, if_closed long, if_open long"
    )
    inherited_starts, open_starts = {}, {}
    for part_id, block, if_closed, if_open in sorted(
        summaries.collect(), key=lambda row: row[:2]
    ):
        start = inherited_starts[part_id, block] = open_starts.get(part_id)
        open_starts[part_id] = (
            if_closed
            if start is None
            else start if if_open == _INHERITED_START else if_open
        )

    def list_spans(key: tuple[pa.Scalar, pa.Scalar], block: pa.Table) -> pa.Table:
        spans, _ = _scan_block(block, inherited_starts[key[0].as_py(), key[1].as_py()])
        return _to_int64_table(
            part_id=[key[0].as_py()] * len(spans),
            first_line=list(spans),
            last_line=list(spans.values()),
        )

    spans = blocks.applyInArrow(
        list_spans, "part_id long, first_line long, last_line long"
    )
    merged_spans = spans.groupBy("part_id", "first_line").agg(
        F.max("last_line").alias("last_line")
    )
    return merged_spans.selectExpr(
        "part_id", "first_line", "explode(sequence(first_line, last_line)) AS line_no"
    )


def _summarize_quote_state(
    key: tuple[pa.Scalar, pa.Scalar], block: pa.Table
) -> pa.Table:
    """Compute a block's final quote state for both initial states: outside and inside a quoted field."""
    if_closed, if_open = (
        _scan_block(block, start)[1] for start in (None, _INHERITED_START)
    )
    return _to_int64_table(
        part_id=[key[0].as_py()],
        block=[key[1].as_py()],
        if_closed=[if_closed],
        if_open=[if_open],
    )


def _scan_block(
    block: pa.Table, record_start: int | None
) -> tuple[dict[int, int], int | None]:
    """Return record spans as ``{first line: last line in this block}`` and the first line of any unclosed record."""
    spans = {}
    for line_no, opens, closes, reopens in zip(
        *block.sort_by("line_no").select(_FLAGS).to_pydict().values()
    ):
        if record_start is not None and closes:
            spans[record_start] = line_no
            record_start = record_start if reopens else None
        else:
            record_start = line_no if opens else None
    return spans, record_start


def _to_int64_table(**columns: list[int | None]) -> pa.Table:
    return pa.table(
        {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    )
